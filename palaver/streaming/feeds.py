"""Streaming ingest of messages and of the thread change feed.

``ingest_messages`` appends new messages by day and absorbs redeliveries;
``maintain_threads`` keeps the current-thread snapshot and emits the live queue's
created / changed / closed events per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.sources.ingest import message_defaults
from palaver.sources.tables import SCHEMAS, current_threads
from palaver.streaming.common import (BUCKETS, key_bucket, overwrite_buckets, path_exists, read_buckets,
                                      read_stream, run, with_bucket)

MESSAGE_COLUMNS = ["message_id", "thread_id", "kind", "agent_id", "sender", "text", "created_at", "plugin",
                   "data", "day"]
OPEN_STATES = (0, 1, 2, 4)


def _append_new_messages(batch: DataFrame, target: str, now: int) -> None:
    spark = batch.sparkSession
    rows = message_defaults(batch.dropDuplicates(["message_id"]), now).select(*MESSAGE_COLUMNS)
    if path_exists(spark, target):
        days = [r.day for r in rows.select("day").distinct().collect()]
        stored = spark.read.parquet(target).filter(F.col("day").isin(days)).select("message_id")
        rows = rows.join(stored, "message_id", "left_anti")
    rows.write.mode("append").partitionBy("day").parquet(target)


def ingest_messages(spark: SparkSession, source: str, target: str, checkpoint: str, now: int,
                    available_now: bool = True):
    """Stream message files into ``target`` partitioned by day, one row per message id.

    A replayed or redelivered message is dropped by an anti-join against the stored
    rows of its own day (only the days present in the micro-batch are read).
    """
    stream = read_stream(spark, source, "messages")
    writer = (stream.writeStream.foreachBatch(lambda df, _: _append_new_messages(df, target, now))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return run(writer.start(), available_now)


def _merge_threads(batch: DataFrame, epoch: int, snapshot: str, events: str | None, buckets: int) -> None:
    spark = batch.sparkSession
    incoming = current_threads(batch).withColumn("bucket", key_bucket("thread_id", buckets)).cache()
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    stored = read_buckets(spark, snapshot, touched, with_bucket(SCHEMAS["threads"]))
    merged = incoming if stored is None else current_threads(stored.unionByName(incoming))
    # The snapshot buckets are rewritten below from rows read out of them, so the merge
    # is first materialised in the checkpoint folder and no longer depends on those files.
    merged = merged.checkpoint(eager=True)
    # Events are written before the snapshot. A replayed batch finds them complete and keeps them:
    # against the new snapshot nothing would seem to have changed.
    if events and not path_exists(spark, f"{events}/batch={epoch}/_SUCCESS"):
        before = (stored.join(incoming.select("thread_id"), "thread_id", "left_semi")
                  if stored is not None else incoming.limit(0))
        b = before.select("thread_id", F.col("revision").alias("old_rev"),
                          F.col("state").isin(*OPEN_STATES).alias("was_live"))
        a = (merged.join(incoming.select("thread_id"), "thread_id", "left_semi")
                   .select("thread_id", "revision", "state", "agent_id", "next_agent_id", "group_id",
                           "created_at", "modified_at", F.col("state").isin(*OPEN_STATES).alias("is_live")))
        j = a.join(b, "thread_id", "left")
        was = F.coalesce("was_live", F.lit(False))
        event = (F.when(F.col("is_live") & ~was, F.lit("created"))
                  .when(F.col("is_live") & was & (F.col("revision") > F.col("old_rev")), F.lit("changed"))
                  .when(~F.col("is_live") & was, F.lit("closed")))
        out = j.withColumn("event", event).filter(F.col("event").isNotNull()).drop("old_rev", "was_live",
                                                                                 "is_live")
        out.write.mode("overwrite").parquet(f"{events}/batch={epoch}")
    overwrite_buckets(merged, snapshot)
    incoming.unpersist()


def maintain_threads(spark: SparkSession, source: str, snapshot: str, checkpoint: str,
                     events: str | None = None, buckets: int = BUCKETS, available_now: bool = True):
    """Fold the thread change feed into a snapshot (one row per thread, its greatest
    revision) partitioned by a hash bucket of the thread id; optionally append the live
    queue's events: created, changed or closed, per micro-batch.

    Each micro-batch reads and rewrites only the buckets of the threads it carries; an
    older version arriving late never replaces a newer one, and replaying a batch
    rewrites the same snapshot rows.
    """
    stream = read_stream(spark, source, "threads")
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: _merge_threads(df, epoch, snapshot, events, buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return run(writer.start(), available_now)


def live_set(snapshot: DataFrame) -> DataFrame:
    """The live queue from a thread snapshot: threads queued, waiting, chatting or loading."""
    return snapshot.filter(F.col("state").isin(*OPEN_STATES)).select(
        "thread_id", "revision", "state", "agent_id", "next_agent_id", "group_id", "created_at", "modified_at")
