"""Declared schemas of the chat tables and a loader for a folder of Parquet files.

Times are Unix seconds (UTC) with 0 meaning "never"; ids are ``bigint`` with 0
meaning "none" in agent and group columns; enumerations are ``int``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "threads": _schema(
        ("thread_id", L), ("user_id", S), ("user_name", S), ("agent_id", L), ("agent_name", S),
        ("next_agent_id", L), ("group_id", L), ("state", I), ("invitation_state", I),
        ("revision", L), ("created_at", L), ("started_at", L), ("modified_at", L),
        ("closed_at", L), ("user_ping_at", L), ("agent_ping_at", L), ("user_typing", B),
        ("agent_typing", B), ("shown_message_id", L), ("message_count", S), ("address", S),
        ("referrer", S), ("locale", S), ("user_agent", S)),
    "messages": _schema(
        ("message_id", L), ("thread_id", L), ("kind", I), ("agent_id", L), ("sender", S),
        ("text", S), ("created_at", L), ("plugin", S), ("data", S)),
    "hits": _schema(
        ("hit_id", L), ("user_id", S), ("hit_at", L), ("url", S), ("entry_url", S),
        ("user_agent", S), ("address", S)),
    "page_views": _schema(
        ("view_id", L), ("visitor_id", L), ("url", S), ("visited_at", L), ("calculated", B)),
    "visitors": _schema(
        ("visitor_id", L), ("user_id", S), ("user_name", S), ("first_seen_at", L),
        ("last_seen_at", L), ("entry_url", S), ("details", S), ("invitations", L),
        ("chats", L), ("thread_id", L)),
    "thread_actions": _schema(
        ("action_id", L), ("thread_id", L), ("user_id", S), ("acted_at", L), ("action", S),
        ("by_visitor", B), ("agent_id", L), ("target_id", L), ("text", S), ("typing", B)),
    "heartbeats": _schema(("agent_id", L), ("beat_at", L), ("status", I)),
    "chat_requests": _schema(
        ("request_id", L), ("requested_at", L), ("user_id", S), ("thread_id", L),
        ("group_id", L), ("agent_code", S), ("user_agent", S), ("remote_addr", S),
        ("forwarded_for", S), ("remote_host", S), ("name_cookie", S), ("name_param", S),
        ("locale_param", S), ("locale_session", S), ("locale_cookie", S),
        ("accept_language", S)),
    "agents": _schema(
        ("agent_id", L), ("login", S), ("local_name", S), ("common_name", S), ("email", S),
        ("last_seen_at", L), ("status", I), ("disabled", B), ("permissions", I), ("code", S)),
    "agent_groups": _schema(
        ("group_id", L), ("parent_id", L), ("local_name", S), ("common_name", S),
        ("local_description", S), ("common_description", S), ("email", S), ("weight", I),
        ("title", S), ("chat_title", S), ("logo", S), ("host_url", S)),
    "memberships": _schema(("group_id", L), ("agent_id", L)),
    "bans": _schema(
        ("ban_id", L), ("address", S), ("comment", S), ("created_at", L), ("expires_at", L)),
    "canned_answers": _schema(("answer_id", L), ("locale", S), ("group_id", L), ("title", S), ("text", S)),
    "locale_lines": _schema(
        ("line_id", L), ("locale", S), ("plugin", S), ("file_no", I), ("line_no", I), ("line", S)),
    "staff_edits": _schema(
        ("edit_id", L), ("edited_at", L), ("action", S), ("answer_id", L), ("ban_id", L), ("agent_id", L),
        ("group_id", L), ("changes", T.ArrayType(_schema(("name", S), ("value", S))))),
    "old_threads": _schema(
        ("thread_id", L), ("user_name", S), ("agent_name", S), ("created", S), ("modified", S), ("user_ping", S),
        ("agent_ping", S), ("state", I), ("revision", L), ("address", S), ("referrer", S), ("locale", S)),
}

# Fact tables grow with the data; dimension tables keep a small, fixed size
# (staff, departments, memberships, bans) and are safe to broadcast.
DIMENSIONS = ("agents", "agent_groups", "memberships", "bans")


# Columns a row of each table cannot do without; a file lacking one is rejected.
REQUIRED = {
    "threads": ["thread_id", "user_name", "agent_id", "state", "invitation_state", "revision", "created_at"],
    "messages": ["message_id", "thread_id", "kind", "text", "created_at"],
    "hits": ["hit_id", "user_id", "hit_at"],
    "page_views": ["view_id", "visited_at", "calculated"],
    "visitors": ["visitor_id", "user_id", "first_seen_at", "last_seen_at"],
    "thread_actions": ["action_id", "thread_id", "user_id", "acted_at", "action"],
    "heartbeats": ["agent_id", "beat_at", "status"],
    "chat_requests": ["request_id", "requested_at", "user_id"],
    "agents": ["agent_id", "login"],
    "agent_groups": ["group_id", "local_name"],
    "memberships": ["group_id", "agent_id"],
    "bans": ["ban_id", "expires_at"],
    "canned_answers": ["answer_id", "locale", "text"],
    "locale_lines": ["line_id", "locale", "file_no", "line_no", "line"],
    "staff_edits": ["edit_id", "edited_at", "action"],
    "old_threads": ["thread_id", "created", "modified", "state"],
}


def read_table(spark: SparkSession, root: str, name: str, prefix: str = "", strict: bool = False) -> DataFrame:
    """Read ``<root>/<prefix><name>.parquet`` with its declared schema.

    With ``strict`` the files' own schema is checked first (a footer read) and a file
    lacking a required column is rejected instead of read as NULLs.
    """
    path = f"{root.rstrip('/')}/{prefix}{name}.parquet"
    if strict:
        present = set(spark.read.parquet(path).columns)
        missing = [c for c in REQUIRED[name] if c not in present]
        if missing:
            raise ValueError(f"{path} lacks required columns {missing}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, name: str, prefix: str = "", id_column: str | None = None,
                    bounds: tuple[int, int] | None = None, partitions: int = 64,
                    properties: dict | None = None) -> DataFrame:
    """Read a table of an operational database with its declared column names and types.

    With ``id_column`` and ``bounds`` the read is split into ``partitions`` ranges of the
    id, read in parallel. Fails when a declared column is missing.
    """
    props = dict(properties or {})
    if id_column and bounds:
        df = spark.read.jdbc(url, f"{prefix}{name}", column=id_column, lowerBound=bounds[0],
                             upperBound=bounds[1], numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, f"{prefix}{name}", properties=props)
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in SCHEMAS[name].fields if f.name.lower() not in lower]
    if missing:
        raise ValueError(f"{prefix}{name} lacks columns {missing}")
    return df.select(*[F.col(lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class Tables:
    """Lazy access to the tables of one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            df = read_table(self.spark, self.root, name, self.prefix)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)


def latest_by_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (a list of sort columns).

    Written as ``row_number() = 1`` so that Catalyst plans a partial
    window-group limit before the shuffle: each map task already drops all but
    its best row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1).drop("_rank"))


def current_threads(threads: DataFrame) -> DataFrame:
    """Fold the thread change feed into one row per thread: its greatest revision.

    Rows equal in (thread_id, revision) are redeliveries of one version.
    """
    return latest_by_key(threads, ["thread_id"], [F.col("revision").desc()])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Collapse redelivered messages: one row per message_id.

    Copies share their thread, so the table is hash-partitioned on thread_id
    first; the de-duplication and any later per-thread aggregation or join on
    thread_id then reuse that one shuffle.
    """
    return messages.repartition("thread_id").dropDuplicates(["thread_id", "message_id"])


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose repeated keys are exact copies."""
    return df.dropDuplicates([key])


# Reference SQL (DuckDB): the current snapshot of the thread feed.
CURRENT_THREADS_SQL = """
SELECT * FROM threads QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY revision DESC) = 1
"""
