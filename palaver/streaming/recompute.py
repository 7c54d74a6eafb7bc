"""Exact streaming by recomputing touched keys.

For results that depend on the whole ordered history of a key (lost connections per
thread, invitation outcomes per visitor, presence spans per agent, field changes per
thread, in-chat navigation per visitor), each micro-batch

1. appends its new rows (redeliveries dropped) to an input store partitioned by a hash
   bucket of the key,
2. recomputes the batch job over the stored rows of the touched buckets only, and
3. rewrites exactly those output partitions.

Late rows land in their place, a replayed micro-batch rewrites the same output, and
the state survives restarts because it is the stored input itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from palaver.sources.tables import SCHEMAS
from palaver.streaming.common import (BUCKETS, key_bucket, overwrite_buckets, read_buckets, read_stream, run,
                                      with_bucket)


def _recompute(batch: DataFrame, table: str, key: str, unique: list[str] | None, store: str,
               compute: Callable[[DataFrame], DataFrame], out_key: str, buckets: int) -> None:
    spark = batch.sparkSession
    new = batch.dropDuplicates(unique) if unique else batch.distinct()
    held = new.withColumn("bucket", key_bucket(key, buckets)).cache()
    new, touched = held, [r.bucket for r in held.select("bucket").distinct().collect()]
    schema = with_bucket(SCHEMAS[table])
    stored = read_buckets(spark, f"{store}/input", touched, schema)
    if stored is not None:
        new = new.join(stored.select(*(unique or SCHEMAS[table].names)), unique or SCHEMAS[table].names,
                       "left_anti")
    new.write.mode("append").partitionBy("bucket").parquet(f"{store}/input")
    rows = read_buckets(spark, f"{store}/input", touched, schema).drop("bucket")
    result = compute(rows).withColumn("bucket", key_bucket(out_key, buckets))
    overwrite_buckets(result, f"{store}/output", touched)
    held.unpersist()


def recompute_stream(spark: SparkSession, source: str, table: str, key: str, store: str, checkpoint: str,
                     compute: Callable[[DataFrame], DataFrame], unique: list[str] | None = None,
                     out_key: str | None = None, buckets: int = BUCKETS, available_now: bool = True):
    """Keep ``<store>/output`` equal to ``compute`` over every row of the stream so far.

    ``key`` partitions the input (every row ``compute`` needs for a key shares its
    bucket); ``out_key`` is the same key's column name in the output.
    """
    stream = read_stream(spark, source, table)
    writer = (stream.writeStream
              .foreachBatch(lambda df, _: _recompute(df, table, key, unique, store, compute, out_key or key,
                                                     buckets))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return run(writer.start(), available_now)


def stored_output(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/output").drop("bucket")


def stream_connection_drops(spark, source, store, checkpoint, timeout: int = 30, **kw):
    from palaver.operators.lifecycle import connection_drops
    return recompute_stream(spark, source, "thread_actions", "thread_id", store, checkpoint,
                            lambda rows: connection_drops(rows, timeout), unique=["action_id"], **kw)


def stream_invitation_outcomes(spark, source, store, checkpoint, lifetime: int = 60, **kw):
    from palaver.operators.lifecycle import invitation_outcomes
    # A decision needs the invitation and its thread's answer; both are the visitor's
    # own actions, so the visitor token is the key.
    return recompute_stream(spark, source, "thread_actions", "user_id", store, checkpoint,
                            lambda rows: invitation_outcomes(rows, lifetime), unique=["action_id"], **kw)


def stream_presence_intervals(spark, source, store, checkpoint, timeout: int = 30, **kw):
    from palaver.operators.lifecycle import presence_intervals
    return recompute_stream(spark, source, "heartbeats", "agent_id", store, checkpoint,
                            lambda rows: presence_intervals(rows, timeout), unique=None, **kw)


def stream_thread_field_changes(spark, source, store, checkpoint, **kw):
    from palaver.operators.lifecycle import thread_field_changes
    return recompute_stream(spark, source, "threads", "thread_id", store, checkpoint, thread_field_changes,
                            unique=["thread_id", "revision"], **kw)


def stream_in_chat_navigation(spark, source, threads: DataFrame, store, checkpoint, **kw):
    """Navigation notes over the hit stream against a thread snapshot (joined per batch)."""
    from palaver.operators.tracking import in_chat_navigation
    return recompute_stream(spark, source, "hits", "user_id", store, checkpoint,
                            lambda rows: in_chat_navigation(rows, threads).join(
                                rows.select("hit_id", "user_id").dropDuplicates(["hit_id"]), "hit_id"),
                            unique=["hit_id"], out_key="user_id", **kw)
