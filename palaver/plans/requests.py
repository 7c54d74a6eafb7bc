"""Chat-request jobs: identities, languages, agent codes, department offers, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import requests
from palaver.sources.tables import Tables


def resolve_identities(spark: SparkSession, root: str, pattern: str = "{name}") -> DataFrame:
    return requests.resolve_identities(Tables(spark, root).chat_requests, pattern)


def locale_demand(spark: SparkSession, root: str, available=None, default_locale: str = "en") -> DataFrame:
    return requests.locale_demand(Tables(spark, root).chat_requests, available, default_locale)


def agents_by_code(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return requests.agents_by_code(t.chat_requests, t.agents)


def offered_groups(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return requests.offered_groups(t.chat_requests, t.agent_groups, t.memberships, t.agents, now, timeout)


def route_requests(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return requests.route_requests(t.chat_requests, t.threads, t.agents, t.agent_groups, t.memberships,
                                   t.visitors, now, heartbeats=t.heartbeats)
