"""Keyed-state streaming: conversations rebuilt from the action stream.

Actions of one thread are buffered in the thread's state until the event-time
watermark passes them, then applied in (acted_at, action_id) order by the same state
machine as the batch job, so late actions (within the allowed lateness) are applied
in their proper place. An event-time timeout flushes buffered actions once the
watermark moves on, closes conversations whose time ran out, and at last forgets
those that ended long ago.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from palaver.functions import conversation as cv
from palaver.operators.conversations import ACTION_COLUMNS, RECORD_SCHEMA, _records, with_target
from palaver.streaming.common import read_stream, run

#: Seconds for which an ended conversation is remembered. A later action starts it afresh.
REMEMBERED = 30 * 86_400

STATE_SCHEMA = T.StructType([T.StructField("thread", T.StringType()), T.StructField("pending", T.StringType())])


def _clean(row: dict) -> dict:
    out = {}
    for k, v in row.items():
        if k == "target_groups":
            out[k] = sorted(int(x) for x in (v.tolist() if hasattr(v, "tolist") else (v or ())))
        elif isinstance(v, float) and pd.isna(v):
            out[k] = None
        elif hasattr(v, "item"):
            out[k] = v.item()
        else:
            out[k] = v
    return out


def _fold_with_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    thread_id = int(key[0])
    thread, pending = None, []
    if state.exists:
        saved_thread, saved_pending = state.get
        thread = json.loads(saved_thread) if saved_thread else None
        pending = json.loads(saved_pending) if saved_pending else []
    for pdf in batches:
        pending.extend(_clean(r) for r in pdf[ACTION_COLUMNS].to_dict("records"))
    watermark = state.getCurrentWatermarkMs() // 1000
    pending.sort(key=lambda a: (a["acted_at"], a["action_id"]))
    ready = [a for a in pending if a["acted_at"] <= watermark]
    rest = [a for a in pending if a["acted_at"] > watermark]
    for a in ready:
        a["target_groups"] = set(a.get("target_groups") or ())
    revision = thread["revision"] if thread else None
    thread, notes = cv.fold(thread_id, ready, thread, until=watermark)
    wakes = [a["acted_at"] for a in rest[:1]]
    if thread:
        end = cv.ends_at(thread)
        wakes.append(thread["modified_at"] + REMEMBERED if end is None else end)
    if not rest and wakes[0] < watermark:
        state.remove()
    else:
        state.update((json.dumps(thread) if thread else None, json.dumps(rest)))
        state.setTimeoutTimestamp((max(min(wakes), watermark) + 1) * 1000)
    if ready or (thread and thread["revision"] != revision):
        yield pd.DataFrame(_records(thread, notes), columns=["record", "thread", "notice"])


def rebuild_conversations(spark: SparkSession, source: str, agents: DataFrame, memberships: DataFrame,
                          sink: str, checkpoint: str, lateness: int = 3600, available_now: bool = True,
                          heartbeats: DataFrame | None = None):
    """Stream the action files under ``source`` into thread versions and notices at
    ``sink`` (Parquet, appended; ``record`` tells threads from notices).

    Actions may arrive up to ``lateness`` seconds late; redeliveries within that span
    are dropped by the watermark-bounded de-duplication. With ``heartbeats`` (a table), a
    requested agent takes a new chat only when one of its available presence spans covers
    the request, as in the batch rebuild.
    """
    acts = (read_stream(spark, source, "thread_actions")
            .withColumn("_ts", F.timestamp_seconds("acted_at"))
            .withWatermark("_ts", f"{lateness} seconds")
            .dropDuplicatesWithinWatermark(["action_id"]))
    prepared = with_target(acts, agents, memberships)
    if heartbeats is not None:
        from palaver.operators.lifecycle import presence_intervals
        spans = (presence_intervals(heartbeats).filter(F.col("status") == 0)
                 .select(F.col("agent_id").alias("span_agent"), "started_at", "ended_at"))
        covered = ((F.col("action") == "start") & (F.col("target_id") == F.col("span_agent"))
                   & (F.col("acted_at") >= F.col("started_at")) & (F.col("acted_at") < F.col("ended_at")))
        prepared = (prepared.join(spans, covered, "left")
                    .withColumn("target_known", F.col("target_known") & F.col("span_agent").isNotNull())
                    .drop("span_agent", "started_at", "ended_at"))
    out = prepared.groupBy("thread_id").applyInPandasWithState(
        _fold_with_state, RECORD_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    writer = (out.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return run(writer.start(), available_now)


def latest_threads(records: DataFrame) -> DataFrame:
    """The newest emitted version of each thread from a record sink."""
    from palaver.sources.tables import latest_by_key
    threads = records.filter(F.col("record") == "thread").select("thread.*")
    return latest_by_key(threads, ["thread_id"], [F.col("modified_at").desc(), F.col("revision").desc(),
                                                  F.greatest("user_ping_at", "agent_ping_at").desc()])
