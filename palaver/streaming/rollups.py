"""Rollups kept current from streams of threads, messages and page views.

Spark's state store remembers a few small summaries per conversation: its newest version,
and its messages per day and agent. A batch merges its rows into them and writes those that
changed. So it reads neither earlier feeds nor stored rollups, and versions may come in any
order. The rollups are added up from the latest summaries when they are read.

Each batch writes to a folder of its own; every hundredth also writes all that holds so far,
from which reading then starts. Folders before the newest such totals are no longer read and
may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.columns import DAY, bucket, utc_date
from palaver.operators import rollups
from palaver.streaming.common import read_stream, run

#: Key columns and values of the stored tables: conversations day by day, and page views.
KEYS = {"days": "thread_id bigint, bucket bigint, agent_id bigint", "views": "bucket bigint, url string, day date"}
VALUES = {"days": "version struct<revision: bigint, created_at: bigint, started_at: bigint, invitation_state: bigint, "
                  "agent_id: bigint, referrer: string>, agent_messages bigint, visitor_messages bigint, "
                  "length_sum bigint, last_message_at bigint, batch bigint",
          "views": "visits bigint, newest_view bigint"}

#: Batches after which the totals are written anew.
TOTAL_EVERY = 100


def conversation_days(threads: DataFrame, messages: DataFrame, interval: int = DAY) -> DataFrame:
    """Summaries of conversations: one with the newest version of the thread, and one with the
    messages for each bucket and agent (0: the visitor's).

    Works on tables and on streams. Each message_id counts once; a stream's state keeps every
    id, so it grows with the stream.
    """
    def number(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)

    version = F.struct(*map(number, ("revision", "created_at", "started_at", "invitation_state", "agent_id")), "referrer")
    versions = threads.select("thread_id", version.alias("version"))
    human = (messages.filter(F.col("kind").isin(*rollups.HUMAN)).dropDuplicates(["message_id"])
             .select("thread_id", F.coalesce(bucket("created_at", interval), F.lit(0)).alias("bucket"), number("agent_id"),
                     "kind", number("created_at"), F.coalesce(F.length("text"), F.lit(0)).alias("length")))
    by_agent = F.col("kind") == 2
    return (versions.unionByName(human, allowMissingColumns=True).filter(F.col("thread_id").isNotNull())
            .groupBy("thread_id", "bucket", "agent_id")
            .agg(F.max("version").alias("version"), F.count_if(by_agent).alias("agent_messages"),
                 F.count_if(F.col("kind") != 2).alias("visitor_messages"),
                 F.sum(F.when(by_agent, F.col("length"))).alias("length_sum"), F.max("created_at").alias("last_message_at")))


def _numbers(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the complete folders ``<kind>=<number>`` below ``path``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


def _written(spark: SparkSession, store: str, name: str, until: int | None = None) -> DataFrame:
    """What was written to a table since its newest totals, and these; only by batches up to number ``until``."""
    path = f"{store}/{name}"
    totals = [n for n in _numbers(spark, path, "total") if until is None or n < until]
    batches = [n for n in _numbers(spark, path, "batch")
               if (not totals or n > totals[-1]) and (until is None or n <= until)]
    schema = f"{KEYS[name]}, {VALUES[name]}"
    folders = [f"{path}/total={n}" for n in totals[-1:]] + [f"{path}/batch={n}" for n in batches]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _latest_days(written: DataFrame) -> DataFrame:
    """The latest summaries of :func:`conversation_days`."""
    keys = ["thread_id", "bucket", "agent_id"]
    summary = F.struct(*[c for c in written.columns if c not in keys])
    return written.groupBy(*keys).agg(F.max_by(summary, "batch").alias("_s")).select(*keys, "_s.*")


def _view_sums(written: DataFrame) -> DataFrame:
    return written.groupBy("bucket", "url", "day").agg(F.sum("visits").alias("visits"), F.max("newest_view").alias("newest_view"))


MERGED = {"days": _latest_days, "views": _view_sums}


def _write(rows: DataFrame, store: str, name: str, batch: int) -> None:
    """Store what a batch changes; a repeated batch replaces its own."""
    rows.write.mode("overwrite").parquet(f"{store}/{name}/batch={batch}")
    if batch % TOTAL_EVERY == TOTAL_EVERY - 1:
        total = MERGED[name](_written(rows.sparkSession, store, name, batch))
        total.write.mode("overwrite").parquet(f"{store}/{name}/total={batch}")


def _store_conversations(days: DataFrame, batch: int, store: str, interval: int) -> None:
    _write(days.withColumn("batch", F.lit(batch).cast("bigint")), store, "days", batch)


def _store_views(views: DataFrame, batch: int, store: str, interval: int) -> None:
    _write(views.groupBy(bucket("visited_at", interval).alias("bucket"), "url", utc_date("visited_at").alias("day"))
           .agg(F.count_if(~F.col("calculated")).alias("visits"), F.max("visited_at").alias("newest_view")),
           store, "views", batch)


def stream_rollups(spark: SparkSession, sources: dict[str, str], store: str, checkpoint: str,
                   interval: int = DAY, files_per_trigger: int | None = None, available_now: bool = True) -> list:
    """Keep the summaries in ``store`` current from the files of threads, messages and page_views in ``sources``.

    One query follows the conversations, one the page views. :func:`streamed_rollup` reads the rollups.
    """
    threads, messages, views = (read_stream(spark, sources[table], table, files_per_trigger)
                                for table in ("threads", "messages", "page_views"))
    jobs = {"conversations": (conversation_days(threads, messages, interval), _store_conversations),
            "page_views": (views.dropDuplicates(["view_id"]), _store_views)}
    queries = []
    for name, (stream, write) in jobs.items():
        writer = (stream.writeStream.outputMode("update")
                  .foreachBatch(lambda df, batch, write=write: write(df, batch, store, interval))
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return [run(query, available_now) for query in queries]


def final_until(spark: SparkSession, store: str, interval: int = DAY) -> int:
    """Buckets before this time are final: every stream is past them by an interval or more.

    Like a watermark over several inputs, progress is the newest time of the slowest stream.
    """
    days = _written(spark, store, "days").agg(F.max("version.created_at"), F.max("last_message_at")).first()
    views = _written(spark, store, "views").agg(F.max("newest_view")).first()
    return min(newest or 0 for newest in (*days, *views)) // interval * interval - interval


def streamed_rollup(spark: SparkSession, store: str, name: str, interval: int = DAY,
                    final: bool = True) -> DataFrame:
    """The rollup per day (``name`` "threads"), per agent ("agents") or per page ("pages").

    Only final buckets, unless ``final`` is off. Rows that arrive later still correct theirs.
    """
    if name not in ("threads", "agents", "pages"):
        raise ValueError(f"no rollup named {name!r}: use threads, agents or pages")
    days = _latest_days(_written(spark, store, "days"))
    inv = F.col("invitation_state")
    threads = (days.groupBy("thread_id")
               .agg(F.max("version").alias("_v"), F.sum("agent_messages").alias("agent_messages"),
                    F.sum("visitor_messages").alias("visitor_messages"), F.max("last_message_at").alias("last_message_at"))
               .filter(F.col("_v").isNotNull()).select("*", "_v.*").withColumn("bucket", bucket("created_at", interval)))
    if name == "threads":
        rollup = rollups.thread_rollup_of(threads.groupBy("bucket").agg(*rollups.thread_sums()))
    elif name == "agents":
        chats = days.filter(F.col("version.invitation_state").isin(*rollups.REAL)).select("thread_id")
        written = (days.filter(F.col("agent_messages") > 0).join(chats, "thread_id").groupBy("bucket", "agent_id")
                   .agg(F.count("*").alias("threads"), F.sum("agent_messages").alias("messages"), F.sum("length_sum").alias("length_sum")))
        invited = (threads.filter((F.col("agent_id") != 0) & inv.isin(*rollups.OUTCOMES)).groupBy("bucket", "agent_id")
                   .agg(F.count("*").alias("sent"), *rollups.outcome_counts()))
        rollup = rollups.agent_rollup_of(written, invited)
    else:
        views = _view_sums(_written(spark, store, "views")).filter(F.col("visits") > 0)
        referred = (threads.filter(F.col("referrer").isNotNull())
                    .groupBy(F.col("referrer").alias("url"), utc_date("created_at").alias("day"))
                    .agg(*rollups.referrer_counts(F.col("last_message_at").isNotNull())))
        attributed = rollups.attribute_pages(views.filter(F.col("url").isNotNull()).select("bucket", "url", "day"), referred)
        rollup = rollups.page_rollup_of(views.groupBy("bucket", "url").agg(F.sum("visits").alias("visits")), attributed)
    return rollup.filter(F.col("bucket") < final_until(spark, store, interval)) if final else rollup


def stream_page_visits(spark: SparkSession, source: str, sink: str, checkpoint: str, interval: int = DAY,
                       lateness: int | None = None, available_now: bool = True):
    """Page visits per (bucket, url) from a page-view stream: a tumbling event-time window
    of one interval, emitted once the watermark (``lateness``, default one interval)
    passes the window's end, appended to ``sink`` (Parquet). Redelivered views within the
    lateness are dropped."""
    lateness = interval if lateness is None else lateness
    views = (read_stream(spark, source, "page_views").filter(~F.col("calculated"))
             .withColumn("_ts", F.timestamp_seconds("visited_at"))
             .withWatermark("_ts", f"{lateness} seconds")
             .dropDuplicatesWithinWatermark(["view_id"]))
    counts = (views.groupBy(F.window("_ts", f"{interval} seconds"), "url").agg(F.count("*").alias("visits"))
              .select(F.unix_seconds(F.col("window.start")).alias("bucket"), "url", "visits"))
    writer = (counts.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return run(writer.start(), available_now)
