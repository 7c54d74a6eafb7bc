"""Rebuild conversations from the recorded action log.

Each thread's actions are folded in (acted_at, action_id) order by the state
machine in :mod:`palaver.functions.conversation`. Spark partitions the log by thread and
sorts it, and one ``mapInPandas`` pass per partition folds thread after thread; facts the
fold needs about agents are joined in beforehand.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palaver.functions import conversation as cv
from palaver.operators.lifecycle import PING_TIMEOUT, unique_actions

THREAD_SCHEMA = T.StructType([
    T.StructField("thread_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()), T.StructField("agent_id", T.LongType()),
    T.StructField("next_agent_id", T.LongType()), T.StructField("group_id", T.LongType()),
    T.StructField("state", T.IntegerType()), T.StructField("invitation_state", T.IntegerType()),
    T.StructField("revision", T.LongType()), T.StructField("created_at", T.LongType()),
    T.StructField("started_at", T.LongType()), T.StructField("modified_at", T.LongType()),
    T.StructField("closed_at", T.LongType()), T.StructField("user_ping_at", T.LongType()),
    T.StructField("agent_ping_at", T.LongType()), T.StructField("user_typing", T.BooleanType()),
    T.StructField("agent_typing", T.BooleanType()), T.StructField("shown_message_id", T.LongType()),
    T.StructField("message_count", T.LongType())])

NOTICE_SCHEMA = T.StructType([
    T.StructField("thread_id", T.LongType()), T.StructField("action_id", T.LongType()),
    T.StructField("seq", T.LongType()), T.StructField("noted_at", T.LongType()),
    T.StructField("kind", T.IntegerType()), T.StructField("key", T.StringType()),
    T.StructField("text", T.StringType())])

RECORD_SCHEMA = T.StructType([T.StructField("record", T.StringType()),
                              T.StructField("thread", THREAD_SCHEMA),
                              T.StructField("notice", NOTICE_SCHEMA)])

ACTION_COLUMNS = ["action_id", "thread_id", "user_id", "acted_at", "action", "by_visitor", "agent_id",
                  "target_id", "text", "typing", "target_known", "target_name", "target_groups"]


def with_target(actions: DataFrame, agents: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add the target agent's name (null: no such agent), departments, and whether it exists."""
    known = agents.select(F.col("agent_id").alias("kid"), F.coalesce("local_name", F.lit("")).alias("target_name"))
    groups = memberships.groupBy(F.col("agent_id").alias("gid_agent")).agg(
        F.collect_set("group_id").alias("target_groups"))
    return (actions.join(known, F.col("target_id") == F.col("kid"), "left")
            .join(groups, F.col("target_id") == F.col("gid_agent"), "left")
            .withColumn("target_known", F.col("kid").isNotNull()))


def prepared_actions(actions: DataFrame, agents: DataFrame, memberships: DataFrame,
                     heartbeats: DataFrame | None = None) -> DataFrame:
    """Distinct actions with what the fold needs to know about the target agent: whether
    it can take the chat, and its departments (for hand-overs).

    With keep-alives given, a requested agent can take a new chat when it was available
    at the request: its latest keep-alive at or before that second (the greatest status
    within one second) says available and is less than the ping timeout old, which is
    what its presence spans say at that moment. Only keep-alives in the timeout before a
    request matter, so requests and keep-alives meet on (agent, timeout-long slot) over
    the two slots that can hold them. Without keep-alives: when the agent exists.
    """
    acts = unique_actions(actions)
    if heartbeats is not None:
        slot = F.floor(F.col("acted_at") / PING_TIMEOUT).cast("long")
        asked = (acts.filter((F.col("action") == "start") & F.col("target_id").isNotNull())
                 .select("action_id", F.col("target_id").alias("agent_id"), "acted_at",
                         F.explode(F.array(slot - 1, slot)).alias("slot")))
        beats = heartbeats.select("agent_id", "beat_at", "status",
                                  F.floor(F.col("beat_at") / PING_TIMEOUT).cast("long").alias("slot"))
        recent = (asked.join(beats, ["agent_id", "slot"])
                  .filter((F.col("beat_at") <= F.col("acted_at"))
                          & (F.col("acted_at") - F.col("beat_at") < PING_TIMEOUT))
                  .groupBy("action_id")
                  .agg(F.max_by("status", F.struct("beat_at", "status")).alias("last_status")))
        online = recent.select(F.col("action_id").alias("oid"), (F.col("last_status") == 0).alias("target_online"))
        acts = acts.join(online, F.col("action_id") == F.col("oid"), "left").drop("oid")
    j = with_target(acts, agents, memberships)
    can_take = F.col("target_known")
    if heartbeats is not None:
        can_take = can_take & F.coalesce("target_online", F.lit(False))
    return j.select(*[can_take.alias("target_known") if c == "target_known" else F.col(c) for c in ACTION_COLUMNS])


def _records(thread: dict | None, notes: list[dict]) -> list[dict]:
    out = [dict(record="notice", thread=None, notice=n) for n in notes]
    if thread is not None:
        out.append(dict(record="thread", thread=thread, notice=None))
    return out


FLAT_SCHEMA = T.StructType([T.StructField("record", T.StringType())]
                           + [T.StructField(f.name, f.dataType) for f in THREAD_SCHEMA.fields]
                           + [T.StructField("n_" + f.name, f.dataType) for f in NOTICE_SCHEMA.fields
                              if f.name != "thread_id"])
_THREAD_NAMES = [f.name for f in THREAD_SCHEMA.fields]
_NOTICE_NAMES = [f.name for f in NOTICE_SCHEMA.fields if f.name != "thread_id"]


def _flat(thread: dict | None, notes: list[dict], out: dict) -> None:
    for n in notes:
        out["record"].append("notice")
        for name in _THREAD_NAMES:
            out[name].append(n["thread_id"] if name == "thread_id" else None)
        for name in _NOTICE_NAMES:
            out["n_" + name].append(n[name])
    if thread is not None:
        out["record"].append("thread")
        for name in _THREAD_NAMES:
            out[name].append(thread[name])
        for name in _NOTICE_NAMES:
            out["n_" + name].append(None)


def _fold_partitions(batches):
    """Fold every thread of a partition whose rows arrive sorted by (thread, time, id);
    a thread may continue from one Arrow batch into the next."""
    current, rows = None, []

    def flush(out):
        if current is not None:
            thread, notes = cv.fold(current, rows, until=int(rows[0]["log_end"]))
            _flat(thread, notes, out)

    for pdf in batches:
        out = {f.name: [] for f in FLAT_SCHEMA.fields}
        records = pdf.to_dict("records")
        for r in records:
            tid = int(r["thread_id"])
            if tid != current:
                flush(out)
                current, rows = tid, []
            tg = r.get("target_groups")
            r["target_groups"] = set(tg.tolist() if hasattr(tg, "tolist") else (tg or ()))
            for k in ("target_id", "agent_id"):
                r[k] = None if pd.isna(r[k]) else int(r[k])
            rows.append(r)
        yield pd.DataFrame(out, columns=[f.name for f in FLAT_SCHEMA.fields])
    out = {f.name: [] for f in FLAT_SCHEMA.fields}
    flush(out)
    yield pd.DataFrame(out, columns=[f.name for f in FLAT_SCHEMA.fields])


def conversation_records(actions: DataFrame, agents: DataFrame, memberships: DataFrame,
                         heartbeats: DataFrame | None = None) -> DataFrame:
    """Rebuilt thread rows and system notices in one pass (``record`` tells which).

    Actions are hashed on the thread and sorted within each partition, so every task
    folds its threads one after another in a single Arrow stream. Conversations whose time
    ran out before the log's last action are closed.
    """
    log_end = actions.select(F.max("acted_at")).scalar()
    prepared = prepared_actions(actions, agents, memberships, heartbeats).withColumn("log_end", log_end)
    ordered = prepared.repartition("thread_id").sortWithinPartitions("thread_id", "acted_at", "action_id")
    return ordered.mapInPandas(_fold_partitions, FLAT_SCHEMA)


def threads_from_actions(actions: DataFrame, agents: DataFrame, memberships: DataFrame,
                         heartbeats: DataFrame | None = None) -> DataFrame:
    """One rebuilt row per thread with actions: the state after its whole log."""
    rec = conversation_records(actions, agents, memberships, heartbeats)
    return rec.filter(F.col("record") == "thread").select(*_THREAD_NAMES)


def notices_from_actions(actions: DataFrame, agents: DataFrame, memberships: DataFrame,
                         heartbeats: DataFrame | None = None) -> DataFrame:
    """The system notices the log produces, in order per thread."""
    rec = conversation_records(actions, agents, memberships, heartbeats)
    return rec.filter((F.col("record") == "notice") & F.col("n_kind").isNotNull()).select(
        "thread_id", *[F.col("n_" + n).alias(n) for n in _NOTICE_NAMES])


def chat_timeouts(actions: DataFrame, agents: DataFrame, memberships: DataFrame,
                  heartbeats: DataFrame | None = None) -> DataFrame:
    """Conversations that ended by themselves: thread_id, ended_at, reason, notice.

    ``reason`` is 'silence' (neither side was heard of; nobody is told, so no notice) or
    'invitation' (never answered; ``notice`` is the key of the agents' note). A thread that
    is started again after its end can have several rows.
    """
    rec = conversation_records(actions, agents, memberships, heartbeats)
    silence, ignored = F.col("n_key") == cv.SILENCE, F.col("n_key") == "chat.visitor.invitation.ignored"
    return rec.filter((F.col("record") == "notice") & (silence | ignored)).select(
        "thread_id", F.col("n_noted_at").alias("ended_at"),
        F.when(silence, "silence").otherwise("invitation").alias("reason"), F.when(ignored, F.col("n_key")).alias("notice"))
