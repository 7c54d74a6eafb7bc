"""Upkeep jobs over the dimension tables and the thread feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import upkeep
from palaver.sources.tables import Tables


def validate_records(spark: SparkSession, root: str, now: int = 1777593600) -> DataFrame:
    t = Tables(spark, root)
    return upkeep.validate_records(t.agents, t.agent_groups, t.bans, now)


def backfill_agent_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upkeep.backfill_agent_ids(t.threads, t.messages, t.agents)


def cascade_changes(spark: SparkSession, root: str) -> DataFrame:
    """Memberships after removing disabled agents (no department is removed)."""
    t = Tables(spark, root)
    no_groups = t.agent_groups.limit(0).select("group_id")
    memberships, _, _ = upkeep.cascade_changes(t.memberships, t.threads, t.agent_groups,
                                               upkeep.disabled_agents(t.agents), no_groups)
    return memberships


def replace_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Memberships after the member sets that staff have saved."""
    t = Tables(spark, root)
    return upkeep.apply_member_edits(t.memberships, t.staff_edits)


def upgrade_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Threads exported by an older version, in today's schema."""
    t = Tables(spark, root)
    return upkeep.upgrade_threads(t.old_threads, t.messages, t.agents)
