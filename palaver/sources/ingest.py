"""Ingest jobs: the thread feed and the message stream into day-partitioned tables,
and the current-thread snapshot kept by merging the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.columns import utc_date
from palaver.sources.tables import SCHEMAS, current_threads

REQUIRED_THREAD_COLUMNS = ("thread_id", "user_name", "agent_id", "state", "invitation_state", "revision",
                           "created_at")


class MissingColumns(ValueError):
    pass


def check_columns(df: DataFrame, required) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(f"required columns missing: {missing}")


def normalize_threads(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of a thread feed.

    Fails when a required column is absent. Rows with NULL in a required column go to
    quarantine. Kept rows (repeats included) get group 0 as NULL, ``message_count_n``
    (the stored count when it is only digits after trimming blanks) and ``day``.
    """
    check_columns(feed, REQUIRED_THREAD_COLUMNS)
    complete = None
    for c in REQUIRED_THREAD_COLUMNS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    mc = F.trim(F.col("message_count"))
    rows = (feed.filter(complete)
                .withColumn("group_id", F.when(F.col("group_id") != 0, F.col("group_id")))
                .withColumn("message_count_n", F.when(mc.rlike(r"^[0-9]+\z"), mc.try_cast("bigint")))
                .withColumn("day", utc_date("created_at")))
    return rows, feed.filter(~complete)


def read_threads(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a thread feed with its declared schema and normalise it."""
    feed = spark.read.parquet(path)
    check_columns(feed, REQUIRED_THREAD_COLUMNS)
    feed = feed.select(*[F.col(f.name).cast(f.dataType) if f.name in feed.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["threads"].fields])
    return normalize_threads(feed)


def write_threads(rows: DataFrame, quarantine: DataFrame, out: str, quarantine_out: str) -> None:
    """Append normalised rows partitioned by creation day, and the quarantined rows."""
    rows.write.mode("append").partitionBy("day").parquet(out)
    quarantine.write.mode("append").parquet(quarantine_out)


def message_defaults(messages: DataFrame, now: int) -> DataFrame:
    """Fill absent values: agent 0, created now, empty plugin (sender and data stay NULL);
    add the UTC day."""
    m = (messages.withColumn("agent_id", F.coalesce("agent_id", F.lit(0).cast("long")))
                 .withColumn("created_at", F.coalesce("created_at", F.lit(now).cast("long")))
                 .withColumn("plugin", F.coalesce("plugin", F.lit(""))))
    return m.withColumn("day", utc_date("created_at"))


def append_messages(messages: DataFrame, now: int) -> DataFrame:
    """Batch form of the message ingest: one row per message_id with defaults and day."""
    return message_defaults(messages.dropDuplicates(["message_id"]), now).select(
        "message_id", "thread_id", "kind", "agent_id", "sender", "text", "created_at", "plugin", "data", "day")


def current_snapshot(feed: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Merge a thread feed into a snapshot: per thread the row with the greatest revision
    among both. Any split, order or repetition of the feed gives the same snapshot."""
    rows = feed if snapshot is None else snapshot.unionByName(feed)
    return current_threads(rows)


# Reference SQL (DuckDB) of the batch forms.

READ_THREADS_SQL = """
SELECT thread_id, revision, CASE WHEN group_id <> 0 THEN group_id END AS group_id, state, invitation_state,
       created_at,
       CASE WHEN regexp_full_match(trim(message_count), '[0-9]+') THEN try_cast(trim(message_count) AS BIGINT)
       END AS message_count_n,
       CAST(to_timestamp(created_at) AT TIME ZONE 'UTC' AS DATE) AS day
FROM threads
WHERE thread_id IS NOT NULL AND user_name IS NOT NULL AND agent_id IS NOT NULL AND state IS NOT NULL
  AND invitation_state IS NOT NULL AND revision IS NOT NULL AND created_at IS NOT NULL
"""

APPEND_MESSAGES_SQL = """
SELECT message_id, thread_id, kind, coalesce(agent_id, 0) AS agent_id, sender, text,
       coalesce(created_at, 1777593600) AS created_at, coalesce(plugin, '') AS plugin, data,
       CAST(to_timestamp(coalesce(created_at, 1777593600)) AT TIME ZONE 'UTC' AS DATE) AS day
FROM messages QUALIFY row_number() OVER (PARTITION BY message_id) = 1
"""
