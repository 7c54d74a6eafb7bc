"""Conversation lifecycle from the recorded action log and the thread change feed:
lost connections, invitation outcomes, field changes and agent presence spans.

Per-thread orderings use windows keyed by thread (a conversation's actions are
bounded); per-visitor and per-agent orderings go through the chunked helpers of
:mod:`palaver.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.operators.windows import HOUR, local_sessions
from palaver.sources.tables import SCHEMAS

PING_TIMEOUT = 30


def unique_actions(actions: DataFrame) -> DataFrame:
    """Actions with redeliveries collapsed (copies share their thread)."""
    return actions.repartition("thread_id").dropDuplicates(["thread_id", "action_id"])


def connection_drops(actions: DataFrame, timeout: int = PING_TIMEOUT) -> DataFrame:
    """A side is lost when the other side pings and its own latest ping is more than
    ``timeout`` seconds old; each silence is reported once, stamped ping + timeout."""
    # Filtering before collapsing copies is equivalent (copies are identical) and lets the
    # filter reach the scan.
    pings = unique_actions(actions.filter(F.col("action").isin("visitor_ping", "agent_ping"))
                           .select("thread_id", "action_id", "acted_at", "action"))
    w = (Window.partitionBy("thread_id").orderBy("acted_at", "action_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    is_v = F.col("action") == "visitor_ping"
    pings = (pings.withColumn("_last_v", F.last(F.when(is_v, F.col("acted_at")), ignorenulls=True).over(w))
                  .withColumn("_last_a", F.last(F.when(~is_v, F.col("acted_at")), ignorenulls=True).over(w)))
    other = F.when(is_v, F.col("_last_a")).otherwise(F.col("_last_v"))
    side = F.when(is_v, F.lit("agent")).otherwise(F.lit("visitor"))
    lost = (pings.select("thread_id", side.alias("lost_side"), other.alias("_p"), "acted_at")
                 .filter(F.col("_p").isNotNull() & ((F.col("acted_at") - F.col("_p")) > timeout)))
    return lost.groupBy("thread_id", "lost_side", "_p").agg(F.min("acted_at").alias("detected_at")).select(
        "thread_id", "lost_side", (F.col("_p") + timeout).alias("lost_at"), "detected_at")


def hand_overs(actions: DataFrame) -> DataFrame:
    """What became of each chat that was handed to another agent or department.

    A redirect starts a hand-over, unless one is waiting already. It ends when an agent takes
    the chat, when the named agent's console polls it (not once the visitor has reopened it),
    or when the visitor closes it. Only conversations with a redirect are put in order; each
    is folded over its own few staff actions.

    Returns action_id, thread_id, from_agent, to_agent, to_group, outcome (taken, closed or
    waiting), taken_by and wait in seconds.
    """
    redirects = ["redirect_agent", "redirect_group"]
    told = (actions.filter(F.col("action").isin(*redirects, "take", "agent_ping", "reopen") | ((F.col("action") == "close") & F.col("by_visitor")))
            .select("action_id", "thread_id", "acted_at", "action", "agent_id", "target_id").dropDuplicates(["action_id"]))
    moved = told.filter(F.col("action").isin(redirects)).select("thread_id").distinct()
    # A poll matters only where a redirect names its agent.
    named = (told.filter("action = 'redirect_agent'").select("thread_id", F.col("target_id").alias("agent_id")).distinct())
    polls = told.filter("action = 'agent_ping'").join(named, ["thread_id", "agent_id"], "left_semi")
    steps = told.filter("action <> 'agent_ping'").join(moved, "thread_id", "left_semi").unionByName(polls)
    chats = steps.groupBy("thread_id").agg(F.sort_array(F.collect_list(F.struct(
        "acted_at", "action_id", "action", "agent_id", "target_id"))).alias("steps"))

    row = ("struct<action_id: bigint, from_agent: bigint, to_agent: bigint, to_group: bigint, outcome: string, "
           "taken_by: bigint, wait: bigint>")
    state = f"struct<open: struct<step: struct<acted_at: bigint, action_id: bigint, action: string, agent_id: bigint, target_id: bigint>, reopened: boolean>, done: array<{row}>>"

    def result(step: Column, outcome: Column, taken_by: Column, wait: Column) -> Column:
        target = lambda action: F.when(step["action"] == action, step["target_id"])
        return F.struct(step["action_id"], step["agent_id"], target("redirect_agent"), target("redirect_group"),
                        outcome, taken_by, wait).cast(row)

    def fold(held: Column, step: Column) -> Column:
        waits, first = held["open"].isNotNull(), held["open"]["step"]
        polled = ((step["action"] == "agent_ping") & (first["action"] == "redirect_agent")
                  & (first["target_id"] == step["agent_id"]) & ~held["open"]["reopened"])
        taken = (step["action"] == "take") | polled
        ends = F.coalesce(waits & (taken | (step["action"] == "close")), F.lit(False))
        kept = F.struct(first.alias("step"), (held["open"]["reopened"] | (step["action"] == "reopen")).alias("reopened"))
        opened = (F.when(ends, None).when(waits, kept)
                  .when(step["action"].isin(redirects), F.struct(step.alias("step"), F.lit(False).alias("reopened"))))
        end = result(first, F.when(taken, "taken").otherwise("closed"), F.when(taken, step["agent_id"]), step["acted_at"] - first["acted_at"])
        return F.struct(opened.alias("open"), F.when(ends, F.array_append(held["done"], end)).otherwise(held["done"]).alias("done")).cast(state)

    def finish(held: Column) -> Column:
        nothing = F.lit(None).cast("long")
        last = F.when(held["open"].isNotNull(), result(held["open"]["step"], F.lit("waiting"), nothing, nothing))
        return F.concat(held["done"], F.array_compact(F.array(last)))

    start = F.struct(F.lit(None).alias("open"), F.array().alias("done")).cast(state)
    return (chats.select("thread_id", F.explode(F.aggregate("steps", start, fold, finish)).alias("row"))
            .select("row.action_id", "thread_id", *[f"row.{c}" for c in ("from_agent", "to_agent", "to_group", "outcome", "taken_by", "wait")]))


def invitation_outcomes(actions: DataFrame, lifetime: int = 60) -> DataFrame:
    """Each kept invitation's outcome: the first accept or reject of its thread within the
    lifetime, else ignored when the lifetime ends. An invitation sent before the previous
    kept one of the same visitor is decided is dropped.

    Decisions are never later than invitation + lifetime, so a chain of dropped
    invitations cannot cross a pause longer than the lifetime: invitations are cut into
    such bursts per visitor, and each burst is folded in order by a higher-order
    ``aggregate`` over its (short) sorted list.
    """
    acts = unique_actions(actions.filter(F.col("action").isin("invite", "accept", "reject")))
    inv = acts.filter(F.col("action") == "invite").select("action_id", "thread_id", "user_id", "agent_id",
                                                          F.col("acted_at").alias("invited_at"))
    resp = acts.filter(F.col("action").isin("accept", "reject")).select(
        F.col("thread_id").alias("r_thread"), F.col("acted_at").alias("r_at"), F.col("action_id").alias("r_id"),
        "action")
    first = (inv.join(resp, (F.col("thread_id") == F.col("r_thread")) & (F.col("r_at") >= F.col("invited_at"))
                      & (F.col("r_at") <= F.col("invited_at") + lifetime))
                .groupBy("action_id")
                .agg(F.min_by(F.struct("r_at", "action"), F.struct("r_at", "r_id")).alias("r")))
    decided = inv.join(first, "action_id", "left").select(
        "action_id", "thread_id", "user_id", "agent_id", "invited_at",
        F.when(F.col("r.action") == "accept", F.lit("accepted"))
         .when(F.col("r.action") == "reject", F.lit("rejected")).otherwise(F.lit("ignored")).alias("outcome"),
        F.coalesce(F.col("r.r_at"), F.col("invited_at") + lifetime).alias("decided_at"))
    item = F.struct("invited_at", "action_id", "decided_at")
    bursts = local_sessions(decided, "user_id", "invited_at", "action_id", lifetime, HOUR,
                            aggs={"_items": F.collect_list(item)})
    grouped = bursts.groupBy("user_id", "session_start").agg(
        F.array_sort(F.flatten(F.collect_list("_items"))).alias("items"))
    start = F.struct(F.lit(None).cast("long").alias("until"), F.array().cast("array<long>").alias("kept"))

    def step(acc, x):
        keep = acc["until"].isNull() | (x["invited_at"] >= acc["until"])
        return F.when(keep, F.struct(x["decided_at"].alias("until"),
                                     F.array_append(acc["kept"], x["action_id"]).alias("kept"))).otherwise(acc)

    kept = grouped.select(F.explode(F.aggregate("items", start, step)["kept"]).alias("action_id"))
    return decided.join(kept, "action_id", "left_semi").select(
        "action_id", "thread_id", "user_id", "agent_id", "invited_at", "outcome", "decided_at")


THREAD_FIELDS = [f.name for f in SCHEMAS["threads"].fields if f.name not in ("thread_id", "revision")]


def thread_field_changes(threads: DataFrame) -> DataFrame:
    """For each saved version after a thread's first, the fields (in table order) that
    differ from the previous version; NULL equals NULL; unchanged versions give no row."""
    versions = threads.dropDuplicates(["thread_id", "revision"])
    w = Window.partitionBy("thread_id").orderBy("revision")
    prev = F.lag(F.struct(*[F.col(c) for c in ["revision", *THREAD_FIELDS]])).over(w)
    v = versions.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_prev")[c]), F.lit(c))
                                        for c in THREAD_FIELDS]))
    return (v.select("thread_id", "revision", F.col("_prev.revision").alias("previous_revision"),
                     changed.alias("changed"))
             .filter(F.size("changed") > 0))


def presence_intervals(heartbeats: DataFrame, timeout: int = PING_TIMEOUT) -> DataFrame:
    """Spans of available (status 0) or away presence per agent from keep-alives.

    A beat continues the span when its status is the same and it comes less than
    ``timeout`` after the previous beat. A span closed by a status change ends at the new
    beat when that came within the timeout, otherwise (and for the last span) at the last
    beat + timeout.
    """
    beats = heartbeats.groupBy("agent_id", "beat_at").agg(F.max("status").alias("status"))
    local = local_sessions(beats, "agent_id", "beat_at", "beat_at", timeout - 1, HOUR, same="status",
                           aggs={"_beats": F.count("*")})
    per = local.groupBy("agent_id", "session_start").agg(
        F.max("_lend").alias("_last"), F.sum("_beats").alias("beats"), F.first("_fv").alias("status"))
    # Spans are few next to the keep-alives they summarise, so ordering an agent's spans
    # in one window is cheap; the keep-alives themselves went through chunked passes.
    w = Window.partitionBy("agent_id").orderBy("session_start")
    nxt, nxt_status = F.lead("session_start").over(w), F.lead("status").over(w)
    by_change = nxt.isNotNull() & (nxt - F.col("_last") < timeout) & ~nxt_status.eqNullSafe(F.col("status"))
    return per.select("agent_id", F.col("session_start").alias("started_at"),
                      F.when(by_change, nxt).otherwise(F.col("_last") + timeout).alias("ended_at"),
                      "status", "beats")


# Reference SQL (DuckDB), default parameters.

_ACTS = "a AS (SELECT * FROM thread_actions QUALIFY row_number() OVER (PARTITION BY action_id) = 1)"

CONNECTION_DROPS_SQL = f"""
WITH {_ACTS},
p AS (SELECT thread_id, action_id, acted_at, action,
             max(CASE WHEN action = 'visitor_ping' THEN acted_at END) OVER w AS last_v,
             max(CASE WHEN action = 'agent_ping' THEN acted_at END) OVER w AS last_a
      FROM a WHERE action IN ('visitor_ping', 'agent_ping')
      WINDOW w AS (PARTITION BY thread_id ORDER BY acted_at, action_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT thread_id, CASE WHEN action = 'visitor_ping' THEN 'agent' ELSE 'visitor' END AS lost_side,
             CASE WHEN action = 'visitor_ping' THEN last_a ELSE last_v END AS p, acted_at FROM p)
SELECT thread_id, lost_side, p + 30 AS lost_at, min(acted_at) AS detected_at
FROM c WHERE p IS NOT NULL AND acted_at - p > 30 GROUP BY thread_id, lost_side, p
"""

INVITATION_OUTCOMES_SQL = f"""
WITH RECURSIVE {_ACTS},
i AS (SELECT action_id, thread_id, user_id, agent_id, acted_at AS invited_at FROM a WHERE action = 'invite'),
r AS (SELECT i.action_id, arg_min(b.action, (b.acted_at, b.action_id)) AS action, min(b.acted_at) AS r_at
      FROM i JOIN a b ON b.thread_id = i.thread_id AND b.action IN ('accept', 'reject')
                     AND b.acted_at BETWEEN i.invited_at AND i.invited_at + 60
      GROUP BY i.action_id),
d AS (SELECT i.*, CASE r.action WHEN 'accept' THEN 'accepted' WHEN 'reject' THEN 'rejected' ELSE 'ignored' END
               AS outcome, coalesce(r.r_at, i.invited_at + 60) AS decided_at,
             row_number() OVER (PARTITION BY i.user_id ORDER BY i.invited_at, i.action_id) AS rn
      FROM i LEFT JOIN r ON r.action_id = i.action_id),
k AS (SELECT user_id, rn, action_id AS kept_id, decided_at AS until FROM d WHERE rn = 1
      UNION ALL
      SELECT d.user_id, d.rn, CASE WHEN d.invited_at >= k.until THEN d.action_id END,
             CASE WHEN d.invited_at >= k.until THEN d.decided_at ELSE k.until END
      FROM k JOIN d ON d.user_id = k.user_id AND d.rn = k.rn + 1)
SELECT action_id, thread_id, user_id, agent_id, invited_at, outcome, decided_at FROM d
WHERE action_id IN (SELECT kept_id FROM k WHERE kept_id IS NOT NULL)
"""

_FIELDS_DIFF = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in THREAD_FIELDS)

THREAD_FIELD_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM threads QUALIFY row_number() OVER (PARTITION BY thread_id, revision) = 1),
d AS (SELECT thread_id, revision, lag(revision) OVER w AS previous_revision,
             list_filter([{_FIELDS_DIFF}], lambda x: x IS NOT NULL) AS changed
      FROM v WINDOW w AS (PARTITION BY thread_id ORDER BY revision))
SELECT * FROM d WHERE previous_revision IS NOT NULL AND len(changed) > 0
"""

PRESENCE_INTERVALS_SQL = """
WITH b AS (SELECT agent_id, beat_at, max(status) AS status FROM heartbeats GROUP BY agent_id, beat_at),
n AS (SELECT *, CASE WHEN lag(beat_at) OVER w IS NULL OR beat_at - lag(beat_at) OVER w >= 30
                          OR status IS DISTINCT FROM lag(status) OVER w THEN 1 ELSE 0 END AS new_span
      FROM b WINDOW w AS (PARTITION BY agent_id ORDER BY beat_at)),
s AS (SELECT *, sum(new_span) OVER (PARTITION BY agent_id ORDER BY beat_at ROWS UNBOUNDED PRECEDING) AS span
      FROM n),
g AS (SELECT agent_id, span, min(beat_at) AS started_at, max(beat_at) AS last_beat, any_value(status) AS status,
             count(*) AS beats FROM s GROUP BY agent_id, span),
e AS (SELECT *, lead(started_at) OVER w AS next_start, lead(status) OVER w AS next_status
      FROM g WINDOW w AS (PARTITION BY agent_id ORDER BY started_at))
SELECT agent_id, started_at,
       CASE WHEN next_start IS NOT NULL AND next_start - last_beat < 30 AND next_status IS DISTINCT FROM status
            THEN next_start ELSE last_beat + 30 END AS ended_at,
       status, CAST(beats AS BIGINT) AS beats
FROM e
"""
