"""History jobs: search, paging, listings, transcripts and polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import history
from palaver.sources.tables import Tables


def search_history(spark: SparkSession, root: str, q: str = "", scope: str = "all",
                   include_system: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return history.search_history(t.threads, t.messages, q, scope, include_system)


def history_page(spark: SparkSession, root: str, q: str = "", scope: str = "all",
                 include_system: bool = False, page: int = 1, size: int = 15) -> DataFrame:
    t = Tables(spark, root)
    return history.history_page(t.threads, t.messages, q, scope, include_system, page, size)


def history_listing(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return history.history_listing(t.threads, t.messages, t.agent_groups, now)


def visitor_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.visitor_history(t.threads, t.visitors)


def thread_details(spark: SparkSession, root: str, locale: str = "en",
                   home_locale: str = "en") -> DataFrame:
    t = Tables(spark, root)
    return history.thread_details(t.threads, t.agent_groups, t.agents, locale, home_locale)


def export_transcripts(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, root)
    return history.export_transcripts(t.threads, t.messages, tz)


def export_html_transcripts(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return history.export_html_transcripts(Tables(spark, root).messages, tz)


def messages_since(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return history.messages_since(t.threads, t.messages)


def first_visitor_message(spark: SparkSession, root: str) -> DataFrame:
    return history.first_visitor_message(Tables(spark, root).messages)
