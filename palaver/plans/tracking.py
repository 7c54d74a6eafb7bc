"""Tracking jobs: visits, page views, paths, invitations and housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import tracking
from palaver.sources.tables import Tables


def visitor_sessions(spark: SparkSession, root: str, lifetime: int = 600) -> DataFrame:
    return tracking.visitor_sessions(Tables(spark, root).hits, lifetime)


def collapse_hits(spark: SparkSession, root: str, lifetime: int = 600) -> DataFrame:
    return tracking.collapse_hits(Tables(spark, root).hits, lifetime)


def visitor_paths(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.visitor_paths(t.visitors, t.page_views)


def invitation_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.invitation_status(t.visitors, t.threads)


def prune_visitors(spark: SparkSession, root: str, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    t = Tables(spark, root)
    return tracking.prune_visitors(t.visitors, t.threads, now, lifetime)


def prune_page_views(spark: SparkSession, root: str, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    t = Tables(spark, root)
    return tracking.prune_page_views(t.page_views, t.visitors, now, lifetime)


def last_page_at(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.last_page_at(t.threads, t.visitors, t.page_views)


def visitor_counters(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.visitor_counters(t.visitors, t.threads)


def top_visitors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    return tracking.top_visitors(t.visitors, t.threads, t.agents, k)


def expire_invitations(spark: SparkSession, root: str, now: int = 1777593600, lifetime: int = 60) -> DataFrame:
    return tracking.expire_invitations(Tables(spark, root).threads, now, lifetime)


def in_chat_navigation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tracking.in_chat_navigation(t.hits, t.threads)


def visit_conversion(spark: SparkSession, root: str, lifetime: int = 600) -> DataFrame:
    t = Tables(spark, root)
    return tracking.visit_conversion(t.hits, t.threads, lifetime)
