"""Queue jobs: bans, queue rows and ranks, liveness, housekeeping and change polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import queue
from palaver.sources.tables import Tables
from palaver.sources.tables import current_threads as latest_versions


def current_threads(spark: SparkSession, root: str) -> DataFrame:
    return latest_versions(Tables(spark, root).threads)


def flag_banned(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return queue.flag_banned(t.threads, t.bans, now)


def connections_by_address(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return queue.connections_by_address(Tables(spark, root).threads, limit)


def browser_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return queue.browser_breakdown(Tables(spark, root).threads)


def queue_rows(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return queue.queue_rows(t.threads, t.agents, t.agent_groups, t.messages, t.bans, now)


def rank_queue(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return queue.rank_queue(t.threads, t.bans, now)


def thread_liveness(spark: SparkSession, root: str, now: int = 1777593600,
                    lifetime: int = 600) -> DataFrame:
    return queue.thread_liveness(Tables(spark, root).threads, now, lifetime)


def close_stale_threads(spark: SparkSession, root: str, now: int = 1777593600,
                        lifetime: int = 600) -> DataFrame:
    return queue.close_stale_threads(Tables(spark, root).threads, now, lifetime)


def thread_changes(spark: SparkSession, root: str, since: int = 0) -> DataFrame:
    return queue.thread_changes(Tables(spark, root).threads, since)


def inherit_group_settings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return queue.inherit_group_settings(t.threads, t.agent_groups)


def live_queue(spark: SparkSession, root: str) -> DataFrame:
    return queue.live_queue(Tables(spark, root).threads)


def queue_events(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Run the thread-snapshot stream over the folder's thread feed (the files available
    now) and return the live-queue events it emitted: created, changed or closed."""
    import os

    from palaver.plans.refresh import new_store
    from palaver.streaming import feeds
    from palaver.streaming.common import table_glob
    store = store or new_store(spark, "queue")
    events = os.path.join(store, "events")
    feeds.maintain_threads(spark, table_glob(root, "threads"), os.path.join(store, "snapshot"),
                           os.path.join(store, "_checkpoint"), events=events)
    return spark.read.parquet(events).drop("batch")


def ban_list(spark: SparkSession, root: str, page: int = 1, size: int = 15) -> DataFrame:
    return queue.ban_list(Tables(spark, root).bans, page, size)
