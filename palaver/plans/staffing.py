"""Staffing jobs: presence, departments, isolation and visibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import staffing
from palaver.sources.tables import Tables


def agent_presence(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    return staffing.agent_presence(Tables(spark, root).agents, now, timeout)


def group_presence(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return staffing.group_presence(t.agent_groups, t.memberships, t.agents, now, timeout)


def group_availability(spark: SparkSession, root: str, now: int = 1777593600,
                       timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return staffing.group_availability(t.agent_groups, t.memberships, t.agents, now, timeout)


def group_tree(spark: SparkSession, root: str, by: str | None = None, descending: bool = False,
               skip: tuple = ()) -> DataFrame:
    return staffing.group_tree(Tables(spark, root).agent_groups, by, descending, skip)


def isolated_groups(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staffing.isolated_groups(t.agents, t.agent_groups, t.memberships)


def peer_agents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staffing.peer_agents(t.agents, t.agent_groups, t.memberships)


def visible_threads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staffing.visible_threads(t.threads, t.agents, t.agent_groups, t.memberships)


def thread_permissions(spark: SparkSession, root: str, bans_enabled: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return staffing.thread_permissions(t.threads, t.agents, t.agent_groups, t.memberships, bans_enabled)


def agent_directory(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30,
                    by: str = "login", descending: bool = False) -> DataFrame:
    return staffing.agent_directory(Tables(spark, root).agents, now, timeout, by, descending)


def update_agent_presence(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staffing.update_agent_presence(t.agents, t.heartbeats)


def redirect_targets(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30,
                     isolation: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return staffing.redirect_targets(t.threads, t.agents, t.agent_groups, t.memberships, now,
                                     timeout, isolation)


def redirect_lists(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30,
                   isolation: bool = True) -> DataFrame:
    """The hand-over target lists (the shared one and, under isolation, per agent)."""
    t = Tables(spark, root)
    return staffing.redirect_lists(t.agents, t.agent_groups, t.memberships, now, timeout, isolation)


def agent_workload(spark: SparkSession, root: str, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    t = Tables(spark, root)
    return staffing.agent_workload(t.threads, t.agents, now, timeout)
