"""Upkeep of the staff, department, ban and membership tables: audits, backfills,
cascading removals, membership replacement and conforming old exports.

Every change returns the next snapshot as a DataFrame; writing it to a new path is
the caller's step, so a failed run leaves the previous snapshot untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaver.functions.columns import non_empty
from palaver.operators.sql import CURRENT, MSG
from palaver.sources.tables import SCHEMAS, current_threads, distinct_messages

# Record rules: allowed characters of logins and agent codes, and the shape of an email
# address (one '@', no empty dot-separated part after it).
LOGIN_PATTERN = r"^[A-Za-z0-9_.]+\z"
CODE_PATTERN = r"^[A-Za-z0-9_]+\z"
EMAIL_PATTERN = r"^[^@]+@[^@.]+(\.[^@.]+)*\z"


def _violations(df: DataFrame, table: str, key: str, rules: dict) -> DataFrame:
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    flagged = df.select(F.col(key).alias("record_id"), flags.alias("rules"))
    return flagged.select(F.lit(table).alias("table_name"), "record_id", F.explode("rules").alias("rule"))


def _duplicated(value: str) -> F.Column:
    """More than one record shares ``value`` ignoring case (NULL and empty never do)."""
    v = F.lower(F.col(value))
    return non_empty(value) & (F.count("*").over(Window.partitionBy(v)) > 1)


def validate_records(agents: DataFrame, groups: DataFrame, bans: DataFrame,
                     now: int = 1777593600) -> DataFrame:
    """One row per (table, record, rule) broken."""
    login, code, email = F.col("login"), F.col("code"), F.col("email")
    a = _violations(agents, "agents", "agent_id", {
        "login": ~non_empty("login") | ~login.rlike(LOGIN_PATTERN),
        "code": non_empty("code") & ~code.rlike(CODE_PATTERN),
        "email": non_empty("email") & ~email.rlike(EMAIL_PATTERN),
        "duplicate_login": _duplicated("login"),
        "duplicate_email": _duplicated("email"),
    })
    g = _violations(groups, "agent_groups", "group_id", {
        "name": ~non_empty("local_name"),
        "duplicate_name": _duplicated("local_name"),
    })
    active = F.col("expires_at") > now
    active_per_address = F.count_if(active).over(Window.partitionBy("address"))
    b = _violations(bans, "bans", "ban_id", {
        "address": ~non_empty("address"),
        "duplicate_address": F.col("address").isNotNull() & active & (active_per_address > 1),
    })
    return a.unionByName(g).unionByName(b)


def agent_name_index(agents: DataFrame) -> DataFrame:
    """(lower-cased name, lowest agent id) over agents' local and common names."""
    names = agents.select("agent_id", F.explode(F.array("local_name", "common_name")).alias("name"))
    return (names.filter(non_empty("name")).groupBy(F.lower("name").alias("name_key"))
                 .agg(F.min("agent_id").alias("matched_id")))


def backfill_agent_ids(threads: DataFrame, messages: DataFrame, agents: DataFrame) -> DataFrame:
    """Agent ids for threads and agent messages stored with agent 0 but an agent name,
    matched case-insensitively against local or common names (lowest id wins)."""
    index = agent_name_index(agents)
    t = (current_threads(threads).filter((F.col("agent_id") == 0) & non_empty("agent_name"))
         .select(F.lit("threads").alias("source"), F.col("thread_id").alias("record_id"),
                 F.lower("agent_name").alias("name_key")))
    m = (distinct_messages(messages.filter((F.col("kind") == 2) & (F.col("agent_id") == 0) & non_empty("sender"))
                           .select("thread_id", "message_id", "sender"))
         .select(F.lit("messages").alias("source"), F.col("message_id").alias("record_id"),
                 F.lower("sender").alias("name_key")))
    return t.unionByName(m).join(index, "name_key").select("source", "record_id",
                                                           F.col("matched_id").alias("agent_id"))


def cascade_changes(memberships: DataFrame, threads: DataFrame, groups: DataFrame,
                    removed_agents: DataFrame, removed_groups: DataFrame,
                    moved_groups: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Side effects of removals: (memberships, threads, groups) after them.

    Memberships of removed agents or groups go; threads of removed groups lose their
    group (as a new version); a group that gains a parent (``moved_groups``: group_id,
    parent_id) releases its own children to the root, since departments are two levels.
    """
    ra = removed_agents.select(F.col("agent_id").alias("ra"))
    rg = removed_groups.select(F.col("group_id").alias("rg"))
    m = (memberships.join(ra, F.col("agent_id") == F.col("ra"), "left_anti")
                    .join(rg, F.col("group_id") == F.col("rg"), "left_anti"))
    cur = current_threads(threads)
    hit = cur.join(rg, F.col("group_id") == F.col("rg"), "left_semi")
    ungrouped = hit.withColumns({"group_id": F.lit(None).cast("long"), "revision": F.col("revision") + 1})
    g = groups.join(rg, F.col("group_id") == F.col("rg"), "left_anti")
    if moved_groups is not None:
        moved = moved_groups.select(F.col("group_id").alias("mg"), F.col("parent_id").alias("new_parent"))
        g = (g.join(moved, F.col("group_id") == F.col("mg"), "left")
              .withColumn("parent_id", F.coalesce("new_parent", "parent_id")).drop("mg", "new_parent"))
        released = moved.select(F.col("mg").alias("old_parent"))
        g = (g.join(released, F.col("parent_id") == F.col("old_parent"), "left")
              .withColumn("parent_id", F.when(F.col("old_parent").isNull(), F.col("parent_id")))
              .drop("old_parent"))
    return m, ungrouped, g.select(*groups.columns)


def disabled_agents(agents: DataFrame) -> DataFrame:
    """The removal set used by the scheduled cascade: disabled agents."""
    return agents.filter(F.coalesce("disabled", F.lit(False))).select("agent_id")


def replace_memberships(memberships: DataFrame, new: DataFrame, by: str = "group_id") -> DataFrame:
    """Replace the whole member set of every owner listed in ``new`` (by group or by
    agent). ``new`` has the owner column and the member column; a NULL member lists the
    owner with an empty set, which clears it."""
    member = "agent_id" if by == "group_id" else "group_id"
    owners = new.select(by).distinct()
    kept = memberships.join(owners, by, "left_anti")
    added = new.filter(F.col(member).isNotNull()).select("group_id", "agent_id")
    return kept.select("group_id", "agent_id").unionByName(added)


def apply_member_edits(memberships: DataFrame, edits: DataFrame) -> DataFrame:
    """Memberships after the log's 'members' edits, each replacing the whole set of a
    department or of an agent.

    The last edit of its department or agent, whichever is later, decides on a pair: it
    is a member if that edit lists it. Pairs that no edit touches stay. Edits that name
    no single owner, or anything but ids of the other side, are ignored.
    """
    sides = {"group_id": "agent_id", "agent_id": "group_id"}
    number = lambda value: value.rlike(r"^[0-9]+\z") & value.try_cast("long").isNotNull()
    sets = edits.filter((F.col("action") == "members") & F.col("answer_id").isNull() & F.col("ban_id").isNull()
                        & (F.col("group_id").isNull() != F.col("agent_id").isNull()))
    pairs = memberships.select("group_id", "agent_id")
    listed, last = {}, {}
    for owner, member in sides.items():
        good = F.forall(F.coalesce("changes", F.array().cast(SCHEMAS["staff_edits"]["changes"].dataType)),
                        lambda c: F.coalesce((c["name"] == member) & number(c["value"]), F.lit(False)))
        latest = (sets.filter(F.col(owner).isNotNull() & good).groupBy(owner)
                  .agg(F.max(F.struct("edited_at", "edit_id", "changes")).alias("_e")))
        listed[owner] = latest.select(owner, F.explode(F.col("_e.changes.value").cast("array<long>")).alias(member)).distinct()
        last[owner] = latest.select(owner, F.struct("_e.edited_at", "_e.edit_id").alias("_last_" + owner))
        pairs = pairs.unionByName(listed[owner].select("group_id", "agent_id"))
    for owner in sides:
        pairs = (pairs.join(last[owner], owner, "left")
                 .join(listed[owner].withColumn("_in_" + owner, F.lit(True)), ["group_id", "agent_id"], "left"))
    by_group, by_agent = F.col("_last_group_id"), F.col("_last_agent_id")
    member = (F.when(by_group.isNull() & by_agent.isNull(), True)
               .when(by_agent.isNull() | (by_group > by_agent), F.col("_in_group_id").isNotNull())
               .otherwise(F.col("_in_agent_id").isNotNull()))
    return pairs.filter(member).select("group_id", "agent_id").distinct()


# Older names of time columns, which held text.
OLD_TIMES = {"created": "created_at", "modified": "modified_at", "user_ping": "user_ping_at", "agent_ping": "agent_ping_at"}

THREAD_DEFAULTS = {"user_id": None, "user_name": "Guest", "agent_id": 0, "agent_name": None,
                   "next_agent_id": 0, "group_id": None, "state": 3, "invitation_state": 0, "revision": 0,
                   "created_at": 0, "modified_at": 0, "user_ping_at": 0, "agent_ping_at": 0,
                   "user_typing": False, "agent_typing": False, "shown_message_id": 0, "message_count": None,
                   "address": None, "referrer": None, "locale": None, "user_agent": None}


def upgrade_threads(old: DataFrame, messages: DataFrame, agents: DataFrame) -> DataFrame:
    """Conform a thread export of an older schema.

    Datetime columns and times written as text (UTC; NULL or all zeros mean never) become
    Unix seconds. A missing chat start takes the creation time
    and a missing closing time the modification time; other missing columns take their
    defaults. Agent ids stored as 0 next to a known agent name are backfilled, and the
    message count is recomputed from the visitor messages.
    """
    df = old
    for name, current in OLD_TIMES.items():
        if name in df.columns:
            time = F.concat(F.col(name).cast("string"), F.lit("Z")).try_cast("timestamp")
            df = df.withColumn(current, F.coalesce(F.unix_seconds(time), F.lit(0))).drop(name)
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            df = df.withColumn(f.name, F.unix_seconds(F.col(f.name).cast("timestamp")))
    cols = set(df.columns)
    if "created_at" in cols and "started_at" not in cols:
        df = df.withColumn("started_at", F.col("created_at"))
    if "modified_at" in cols and "closed_at" not in cols:
        df = df.withColumn("closed_at", F.col("modified_at"))
    for name, value in THREAD_DEFAULTS.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value).cast(SCHEMAS["threads"][name].dataType))
    index = agent_name_index(agents)
    df = (df.join(index, (F.col("agent_id") == 0) & (F.lower("agent_name") == F.col("name_key")), "left")
            .withColumn("agent_id", F.coalesce("matched_id", "agent_id")).drop("name_key", "matched_id"))
    counts = (distinct_messages(messages.filter(F.col("kind") == 1).select("thread_id", "message_id"))
              .groupBy(F.col("thread_id").alias("ctid")).agg(F.count("*").alias("_n")))
    df = (df.join(counts, F.col("thread_id") == F.col("ctid"), "left")
            .withColumn("message_count", F.coalesce(F.col("_n"), F.lit(0)).cast("string"))
            .drop("ctid", "_n"))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["threads"].fields])


def upgrade_agents(old: DataFrame) -> DataFrame:
    """Conform an agent export: datetimes to seconds, missing permissions become all bits
    (65535), other missing columns their defaults."""
    df = old
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            df = df.withColumn(f.name, F.unix_seconds(F.col(f.name).cast("timestamp")))
    defaults = {"permissions": 65535, "status": 0, "disabled": False, "last_seen_at": 0, "code": None,
                "email": None, "common_name": "", "local_name": ""}
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(value))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["agents"].fields])


# Reference SQL (DuckDB), default parameters.

VALIDATE_RECORDS_SQL = """
WITH a AS (
  SELECT agent_id AS id, login, code, email,
         count(*) OVER (PARTITION BY lower(login)) AS nl, count(*) OVER (PARTITION BY lower(email)) AS ne
  FROM agents),
g AS (SELECT group_id AS id, local_name, count(*) OVER (PARTITION BY lower(local_name)) AS nn FROM agent_groups),
b AS (SELECT ban_id AS id, address, expires_at,
             count(*) FILTER (WHERE expires_at > 1777593600) OVER (PARTITION BY address) AS na FROM bans)
SELECT 'agents' AS table_name, id AS record_id, 'login' AS rule FROM a
  WHERE login = '' OR NOT regexp_full_match(login, '[A-Za-z0-9_.]+')
UNION ALL SELECT 'agents', id, 'code' FROM a WHERE code <> '' AND NOT regexp_full_match(code, '[A-Za-z0-9_]+')
UNION ALL SELECT 'agents', id, 'email' FROM a
  WHERE email <> '' AND NOT regexp_full_match(email, '[^@]+@[^@.]+(\\.[^@.]+)*')
UNION ALL SELECT 'agents', id, 'duplicate_login' FROM a WHERE login <> '' AND nl > 1
UNION ALL SELECT 'agents', id, 'duplicate_email' FROM a WHERE email <> '' AND ne > 1
UNION ALL SELECT 'agent_groups', id, 'name' FROM g WHERE local_name = '' OR local_name IS NULL
UNION ALL SELECT 'agent_groups', id, 'duplicate_name' FROM g WHERE local_name <> '' AND nn > 1
UNION ALL SELECT 'bans', id, 'address' FROM b WHERE address IS NULL OR address = ''
UNION ALL SELECT 'bans', id, 'duplicate_address' FROM b
  WHERE address IS NOT NULL AND expires_at > 1777593600 AND na > 1
"""

BACKFILL_AGENT_IDS_SQL = f"""
WITH {CURRENT}, {MSG},
n AS (SELECT lower(name) AS k, min(agent_id) AS id FROM
        (SELECT agent_id, local_name AS name FROM agents UNION ALL SELECT agent_id, common_name FROM agents)
      WHERE name <> '' GROUP BY 1)
SELECT 'threads' AS source, c.thread_id AS record_id, n.id AS agent_id
FROM cur c JOIN n ON n.k = lower(c.agent_name) WHERE c.agent_id = 0 AND c.agent_name <> ''
UNION ALL
SELECT 'messages', m.message_id, n.id FROM msg m JOIN n ON n.k = lower(m.sender)
WHERE m.kind = 2 AND m.agent_id = 0 AND m.sender <> ''
"""

CASCADE_CHANGES_SQL = """
SELECT group_id, agent_id FROM memberships
WHERE agent_id NOT IN (SELECT agent_id FROM agents WHERE disabled)
"""
