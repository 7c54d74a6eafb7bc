"""Housekeeping jobs that write their results: every output goes to a path given by
the caller, and inputs are never rewritten in place (the next snapshot is a new
folder), so a failed run leaves the previous state untouched. Rows appended to the
thread feed have fixed revisions, so a rerun after a crash only adds copies, which the
feed's readers collapse; notes already written are not written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.columns import utc_date
from palaver.operators import history, queue, service, staffing, tracking, upkeep
from palaver.operators.windows import global_rank
from palaver.session import materialized
from palaver.sources.tables import SCHEMAS, Tables
from palaver.streaming.common import path_exists

NOTE = 3  # message kind of notes for agents
NOTICE = 4  # message kind of notices that visitors see too


def append_notes(notes: DataFrame, messages: DataFrame, target: str, kind: int = NOTE) -> None:
    """Append system notes of one kind to the day-partitioned message table ``target``.

    ``notes`` has thread_id, created_at, text and source, a number that names what caused
    the note; it is stored in the data column. Notes that ``target`` already holds are left
    out, so a rerun adds nothing. New ids continue after the greatest id in use, in
    (thread, time) order.
    """
    spark = notes.sparkSession
    rows = notes.withColumn("data", F.concat(F.lit("i:"), F.col("source").cast("string"), F.lit(";")))
    top = messages.agg(F.max("message_id")).first()[0] or 0
    if path_exists(spark, target):
        stored = spark.read.parquet(target)
        rows = rows.join(stored.filter(F.col("kind") == kind).select("thread_id", "text", "data"),
                         ["thread_id", "text", "data"], "left_anti")
        top = max(top, stored.agg(F.max("message_id")).first()[0] or 0)
    ranked = global_rank(rows, [F.col("thread_id"), F.col("created_at"), F.col("source"), F.col("text")], "_n")
    (ranked.select(
        (F.lit(top) + F.col("_n")).cast("long").alias("message_id"), "thread_id", F.lit(kind).alias("kind"),
        F.lit(0).cast("long").alias("agent_id"), F.lit(None).cast("string").alias("sender"), "text", "created_at",
        F.lit("").alias("plugin"), "data", utc_date("created_at").alias("day"))
     .write.mode("append").partitionBy("day").parquet(target))


def close_stale(spark: SparkSession, root: str, feed_out: str, now: int, lifetime: int = 600) -> None:
    """Append closing versions (one revision up) of stale open threads to the feed."""
    queue.closed_versions(Tables(spark, root).threads, now, lifetime).select(
        *SCHEMAS["threads"].names).write.mode("append").parquet(feed_out)


def expire_invitations(spark: SparkSession, root: str, feed_out: str, visitors_out: str, notes_out: str,
                       now: int, lifetime: int = 60) -> None:
    """Unanswered invitations become IGNORED and CLOSED (new versions), their visits are
    unbound (next visitors snapshot) and one note per thread is appended."""
    t = Tables(spark, root)
    expired = materialized(tracking.expired_invitations(t.threads, now, lifetime), "expired")
    gone = expired.select(F.col("thread_id").alias("tid"))
    v = t.visitors.join(gone, F.col("thread_id") == F.col("tid"), "left")
    v.withColumn("thread_id", F.when(F.col("tid").isNull(), F.col("thread_id"))).select(
        *t.visitors.columns).write.mode("overwrite").parquet(visitors_out)
    append_notes(expired.select("thread_id", F.lit(now).cast("long").alias("created_at"),
                                F.lit("Invitation ignored").alias("text"), F.col("revision").alias("source")),
                 t.messages, notes_out)
    # Last, as these versions end the invitations: a rerun after a stop still finds them.
    versions = expired.withColumns({"state": F.lit(3), "invitation_state": F.lit(4),
                                    "modified_at": F.lit(now).cast("long"), "closed_at": F.lit(now).cast("long"),
                                    "revision": F.col("revision") + 1})
    versions.select(*SCHEMAS["threads"].names).write.mode("append").parquet(feed_out)


def prune(spark: SparkSession, root: str, visitors_out: str, page_views_out: str, now: int,
          lifetime: int = 600) -> None:
    """Next visitors and page-view snapshots after unbinding and idle expiry."""
    t = Tables(spark, root)
    tracking.prune_visitors(t.visitors, t.threads, now, lifetime).write.mode("overwrite").parquet(visitors_out)
    tracking.prune_page_views(t.page_views, t.visitors, now, lifetime).write.mode("overwrite").parquet(
        page_views_out)


def update_presence(spark: SparkSession, root: str, agents_out: str) -> int:
    """Next agents snapshot from keep-alives; returns the number of dropped beats."""
    t = Tables(spark, root)
    staffing.update_agent_presence(t.agents, t.heartbeats).write.mode("overwrite").parquet(agents_out)
    return int(staffing.unknown_beats(t.agents, t.heartbeats).first()[0])


def cascade(spark: SparkSession, root: str, memberships_out: str, feed_out: str, groups_out: str,
            removed_groups: DataFrame | None = None, moved_groups: DataFrame | None = None) -> None:
    """Remove disabled agents (and ``removed_groups``): next memberships and departments,
    ungrouped thread versions appended to the feed."""
    t = Tables(spark, root)
    removed_groups = removed_groups if removed_groups is not None else t.agent_groups.limit(0).select("group_id")
    m, ungrouped, g = upkeep.cascade_changes(t.memberships, t.threads, t.agent_groups,
                                             upkeep.disabled_agents(t.agents), removed_groups, moved_groups)
    m.write.mode("overwrite").parquet(memberships_out)
    ungrouped.select(*SCHEMAS["threads"].names).write.mode("append").parquet(feed_out)
    g.write.mode("overwrite").parquet(groups_out)


def write_transcripts(spark: SparkSession, root: str, out: str, tz: str = "UTC", buckets: int = 64) -> None:
    """Transcripts keyed by thread: hash-partitioned folders of thread buckets."""
    from palaver.streaming.common import key_bucket
    t = Tables(spark, root)
    (history.export_transcripts(t.threads, t.messages, tz).withColumn("bucket", key_bucket("thread_id", buckets))
     .write.mode("overwrite").partitionBy("bucket").parquet(out))


def _overwrite_days(df: DataFrame, out: str) -> None:
    """Replace exactly the day partitions present in ``df`` (a rerun rewrites, not adds)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))


def append_page_views(spark: SparkSession, root: str, out: str, lifetime: int = 600) -> None:
    """Collapsed beacons as page views by visit day; the days it covers are rewritten."""
    views = tracking.collapse_hits(Tables(spark, root).hits, lifetime)
    _overwrite_days(views.withColumn("day", utc_date("visited_at")), out)


def append_navigation_notes(spark: SparkSession, root: str, notes_out: str) -> None:
    """One kind 3 note per in-chat navigation, appended to a message table by day."""
    t = Tables(spark, root)
    nav = tracking.in_chat_navigation(t.hits, t.threads)
    append_notes(nav.select("thread_id", F.col("noted_at").alias("created_at"),
                            F.concat(F.lit("Visitor navigated to "), F.col("url")).alias("text"),
                            F.col("hit_id").alias("source")), t.messages, notes_out)


def append_request_notices(spark: SparkSession, root: str, notes_out: str, timeout: int = 30) -> None:
    """One kind 4 notice per chat that asks for an agent: the agent is away, or please wait."""
    t = Tables(spark, root)
    requests = service.agent_requests(t.thread_actions, t.heartbeats, t.agents, timeout)
    append_notes(service.request_notices(requests, t.threads, t.locale_lines), t.messages, notes_out, NOTICE)
