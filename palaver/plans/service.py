"""Service jobs: reply times, staffing, requested agents, offline mails, visits behind chats, staff edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators import edits, service
from palaver.sources.tables import Tables


def reply_times(spark: SparkSession, root: str, interval: int = 86400) -> DataFrame:
    t = Tables(spark, root)
    return service.reply_times(t.messages, t.threads, interval)


def chats_at_once(spark: SparkSession, root: str, span: int = 600) -> DataFrame:
    t = Tables(spark, root)
    return service.chats_at_once(t.messages, t.threads, span)


def forecast_requests(spark: SparkSession, root: str, now: int = 1776988800, hours: int = 168) -> DataFrame:
    return service.forecast_requests(Tables(spark, root).chat_requests, now, hours)


def staffing_coverage(spark: SparkSession, root: str, timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return service.staffing_coverage(t.threads, t.heartbeats, timeout)


def thread_visits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return service.thread_visits(t.threads, t.visitors)


def requested_agents(spark: SparkSession, root: str, timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return service.requested_agents(t.thread_actions, t.heartbeats, t.agents, timeout)


def offline_mails(spark: SparkSession, root: str, locale: str = "en", inbox: str = "desk@velmarind.example") -> DataFrame:
    t = Tables(spark, root)
    return service.offline_mails(t.threads, t.messages, t.agent_groups, t.locale_lines, locale, inbox)


def apply_edits(spark: SparkSession, root: str) -> DataFrame:
    """The canned answers after all staff edits."""
    t = Tables(spark, root)
    return edits.apply_edits(t.canned_answers, t.staff_edits, "answer_id")


def write_edits(spark: SparkSession, root: str, out: str) -> None:
    """Write the next snapshot of every edited table below ``out``, and the bad edits to ``bad_edits``."""
    t = Tables(spark, root)
    for key, table in edits.EDITED.items():
        edits.apply_edits(getattr(t, table), t.staff_edits, key).write.mode("overwrite").parquet(f"{out}/{table}.parquet")
    bad = edits.checked_edits(t.staff_edits).filter(~F.col("good")).drop("good")
    bad.write.mode("overwrite").parquet(f"{out}/bad_edits")
