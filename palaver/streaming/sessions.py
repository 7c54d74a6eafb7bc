"""Streaming visit tracking: beacons in, visits out, late beacons merged exactly.

Time is cut into slots one second longer than the lifetime of a visit, so all hits of a
visitor within one slot belong to the same visit, in whatever order they come. What a
stream must remember of a slot is therefore a single small summary, which Spark keeps in
its state store and merges with each batch. Visits are chains of neighbouring slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.functions.columns import non_empty
from palaver.operators.tracking import LIFETIME
from palaver.streaming.common import read_stream, run

SLOT_SCHEMA = ("user_id string, slot bigint, first_seen_at bigint, last_seen_at bigint, hits bigint, "
               "first struct<entry_url: string, user_agent: string, address: string>, batch bigint")


def _first_hit() -> Column:
    """Entry URL (else the URL), browser header and address of the earliest hit."""
    entry = F.when(non_empty("entry_url"), F.col("entry_url")).otherwise(F.col("url"))
    return F.min_by(F.struct(entry.alias("entry_url"), "user_agent", "address"), F.struct("hit_at", "hit_id"))


def visit_slots(hits: DataFrame, lifetime: int = LIFETIME) -> DataFrame:
    """One summary per visitor and slot: first and last hit time, hits, and the first hit's details.

    Works on tables and on streams. Each hit_id counts once; hits without a visitor or time are left out.
    """
    return (hits.filter(F.col("user_id").isNotNull() & F.col("hit_at").isNotNull())
            .dropDuplicates(["hit_id"])
            .groupBy("user_id", F.floor(F.col("hit_at") / (lifetime + 1)).alias("slot"))
            .agg(F.min("hit_at").alias("first_seen_at"), F.max("hit_at").alias("last_seen_at"),
                 F.count("*").alias("hits"), _first_hit().alias("first")))


def join_slots(slots: DataFrame, lifetime: int = LIFETIME) -> DataFrame:
    """Visits from slot summaries: a slot continues the visit of the one before it unless the
    visitor was idle for longer than ``lifetime`` between them.

    A visitor has at most one row per slot, however many hits there were, so even the busiest
    one is a short list.
    """
    earlier = Window.partitionBy("user_id").orderBy("slot")
    idle = F.col("first_seen_at") - F.lag("last_seen_at").over(earlier)
    return (slots.withColumn("_new", F.coalesce((idle > lifetime).cast("int"), F.lit(1)))
            .withColumn("_visit", F.sum("_new").over(earlier))
            .groupBy("user_id", "_visit")
            .agg(F.min("first_seen_at").alias("first_seen_at"), F.max("last_seen_at").alias("last_seen_at"),
                 F.sum("hits").alias("hits"), F.min_by("first", "slot").alias("first"))
            .select("user_id", "first_seen_at", "last_seen_at", "hits", "first.*"))


def track_visits(spark: SparkSession, source: str, store: str, checkpoint: str, lifetime: int = LIFETIME,
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the visits of the hit files under ``source``; :func:`stored_visits` reads them.

    A batch merges its hits into the state of their slots and writes the slots that changed to
    a folder of its own below ``store``. It reads nothing written earlier, so its work follows
    the new hits and not the history. A hit may come any time later and can join two visits.
    A batch repeated after a stop writes its folder again.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/slots/batch={batch}")

    slots = visit_slots(read_stream(spark, source, "hits", files_per_trigger), lifetime)
    writer = slots.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return run(writer.start(), available_now)


def stored_visits(spark: SparkSession, store: str, lifetime: int = LIFETIME) -> DataFrame:
    """The visits tracked so far, from the latest summary of each slot.

    ``lifetime`` must be the one that the visits are tracked with.
    """
    written = spark.read.schema(SLOT_SCHEMA).parquet(f"{store}/slots")
    summary = ["first_seen_at", "last_seen_at", "hits", "first"]
    latest = written.groupBy("user_id", "slot").agg(F.max_by(F.struct(*summary), "batch").alias("_s"))
    return join_slots(latest.select("user_id", "slot", "_s.*"), lifetime)


def stream_visits(spark: SparkSession, source: str, sink: str, checkpoint: str, lifetime: int = LIFETIME,
                  lateness: int = 3600, available_now: bool = True):
    """Visits from the hit stream with Spark's session windows: a visit closes once the
    watermark passes its last hit plus the lifetime and is appended to ``sink``.

    Hits later than ``lateness`` are dropped by the watermark; for late hits that must
    still merge into their visit, use :func:`track_visits`.
    """
    hits = (read_stream(spark, source, "hits")
            .withColumn("_ts", F.timestamp_seconds("hit_at"))
            .withWatermark("_ts", f"{lateness} seconds")
            .dropDuplicatesWithinWatermark(["hit_id"]))
    visits = (hits.groupBy(F.session_window("_ts", f"{lifetime} seconds"), "user_id")
              .agg(F.min("hit_at").alias("first_seen_at"), F.max("hit_at").alias("last_seen_at"),
                   F.count("*").alias("hits"), _first_hit().alias("f"))
              .select("user_id", "first_seen_at", "last_seen_at", "hits", "f.entry_url", "f.user_agent",
                      "f.address"))
    writer = (visits.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return run(writer.start(), available_now)
