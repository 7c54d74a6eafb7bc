"""Lifecycle jobs over the action log, the thread feed and keep-alives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palaver.operators import lifecycle
from palaver.sources.tables import Tables


def connection_drops(spark: SparkSession, root: str, timeout: int = 30) -> DataFrame:
    return lifecycle.connection_drops(Tables(spark, root).thread_actions, timeout)


def hand_overs(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.hand_overs(Tables(spark, root).thread_actions)


def invitation_outcomes(spark: SparkSession, root: str, lifetime: int = 60) -> DataFrame:
    return lifecycle.invitation_outcomes(Tables(spark, root).thread_actions, lifetime)


def thread_field_changes(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.thread_field_changes(Tables(spark, root).threads)


def presence_intervals(spark: SparkSession, root: str, timeout: int = 30) -> DataFrame:
    return lifecycle.presence_intervals(Tables(spark, root).heartbeats, timeout)


def threads_from_actions(spark: SparkSession, root: str) -> DataFrame:
    from palaver.operators import conversations
    t = Tables(spark, root)
    return conversations.threads_from_actions(t.thread_actions, t.agents, t.memberships, t.heartbeats)


def chat_timeouts(spark: SparkSession, root: str) -> DataFrame:
    """Chats closed after silence and invitations never answered."""
    from palaver.operators import conversations
    t = Tables(spark, root)
    return conversations.chat_timeouts(t.thread_actions, t.agents, t.memberships, t.heartbeats)


def notices_from_actions(spark: SparkSession, root: str) -> DataFrame:
    """The system notices written while the action log is folded, in order per thread."""
    from palaver.operators import conversations
    t = Tables(spark, root)
    return conversations.notices_from_actions(t.thread_actions, t.agents, t.memberships, t.heartbeats)
