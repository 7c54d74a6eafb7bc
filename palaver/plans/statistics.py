"""Statistics jobs: rollups by bucket, and range reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.functions.columns import DAY
from palaver.operators import reports, rollups
from palaver.sources.tables import Tables


def thread_message_summary(spark: SparkSession, root: str) -> DataFrame:
    return rollups.thread_message_summary(Tables(spark, root).messages)


def chat_volume(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.chat_volume(t.threads, t.messages, interval)


def missed_threads(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    return rollups.missed_threads(Tables(spark, root).threads, interval)


def waiting_time(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    return rollups.waiting_time(Tables(spark, root).threads, interval)


def invitation_funnel(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    return rollups.invitation_funnel(Tables(spark, root).threads, interval)


def thread_rollup(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.thread_rollup(t.threads, t.messages, interval)


def agent_activity(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.agent_activity(t.messages, t.threads, interval)


def agent_invitations(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    return rollups.agent_invitations(Tables(spark, root).threads, interval)


def agent_rollup(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.agent_rollup(t.messages, t.threads, interval)


def page_visits(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    return rollups.page_visits(Tables(spark, root).page_views, interval)


def page_attribution(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.page_attribution(t.page_views, t.threads, t.messages, interval)


def page_rollup(spark: SparkSession, root: str, interval: int = DAY) -> DataFrame:
    t = Tables(spark, root)
    return rollups.page_rollup(t.page_views, t.threads, t.messages, interval)


def _threads_between(spark: SparkSession, root: str, first_day, last_day) -> DataFrame:
    t = Tables(spark, root)
    return rollups.thread_rollup(t.threads, t.messages, window=reports.day_window(first_day, last_day))


def report_by_date(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    return reports.report_by_date(_threads_between(spark, root, first_day, last_day), first_day, last_day)


def report_totals(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    return reports.report_totals(_threads_between(spark, root, first_day, last_day), first_day, last_day)


def report_by_agent(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    t = Tables(spark, root)
    rollup = rollups.agent_rollup(t.messages, t.threads, window=reports.day_window(first_day, last_day))
    return reports.report_by_agent(rollup, t.agents, first_day, last_day)


def report_by_page(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    t = Tables(spark, root)
    rollup = rollups.page_rollup(t.page_views, t.threads, t.messages, window=reports.day_window(first_day, last_day))
    return reports.report_by_page(rollup, first_day, last_day)


def refresh_rollups(spark: SparkSession, root: str, now: int = 1777680000, store: str | None = None,
                    interval: int = DAY) -> DataFrame:
    """One scheduled refresh into ``store`` (a fresh folder under the shared checkpoint
    folder when not given); returns the daily rows it appended."""
    from palaver.plans import refresh
    t = Tables(spark, root)
    store = store or refresh.new_store(spark)
    return refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, now, interval)


def stream_rollups(spark: SparkSession, root: str, store: str | None = None, interval: int = DAY) -> DataFrame:
    """Run the rollup streams over the folder's threads, messages and page views (until
    the files available now are consumed); returns the finalised daily rollup."""
    from palaver.plans import refresh
    from palaver.streaming import rollups as streamed
    from palaver.streaming.common import table_glob
    store = store or refresh.new_store(spark, "streamed-rollups")
    sources = {t: table_glob(root, t) for t in ("threads", "messages", "page_views")}
    streamed.stream_rollups(spark, sources, store, f"{store}/_checkpoints", interval)
    return streamed.streamed_rollup(spark, store, "threads", interval)
