"""The scheduled statistics job: extend stored rollups with newly closed buckets.

Layout of a store folder: ``thread_stats``, ``agent_stats`` and ``page_stats``
(Parquet, partitioned by bucket), ``marks`` (a log of completed runs) and
``page_views`` (by day, the views of days with newly counted ones, flagged as counted).

Each rollup resumes after the greatest bucket of its last completed run and covers
source rows with start + I <= t < bucket(now) - I: the current and the previous bucket
are held back, since late rows may still arrive for them. The run is logged in ``marks``
only after all writes succeeded. Buckets that a stopped run left behind are later than
its last mark, so the next run computes and overwrites them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from palaver.functions.columns import DAY, utc_date
from palaver.operators import rollups

ROLLUPS = ("thread_stats", "agent_stats", "page_stats")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stored_start(spark: SparkSession, store: str, name: str) -> int:
    """Greatest bucket of a rollup that a completed run has stored, or 0."""
    stored = read_rollup(spark, store, name)
    if stored is None or not _exists(spark, f"{store}/marks"):
        return 0
    done = spark.read.parquet(f"{store}/marks").filter(F.col("rollup") == name).agg(F.max("until")).first()[0]
    top = stored.filter(F.col("bucket") < (done or 0)).agg(F.max("bucket")).first()[0]
    return int(top) if top is not None else 0


def read_rollup(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """A stored rollup with its bucket as bigint (partition values are read back untyped);
    None while nothing has been stored."""
    path = f"{store}/{name}"
    if not _exists(spark, path):
        return None
    try:
        df = spark.read.parquet(path)
    except AnalysisException:  # the folder exists but holds no rows yet
        return None
    return df.withColumn("bucket", F.col("bucket").cast("long"))


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("bucket").parquet(path))


def _mark_counted(page_views: DataFrame, path: str, upper: int) -> None:
    """Flag views older than ``upper`` as counted; only days with newly flagged views are written."""
    views = page_views.withColumn("day", utc_date("visited_at"))
    touched = views.filter(~F.col("calculated") & (F.col("visited_at") < upper)).select("day").distinct()
    flagged = (views.join(touched, "day", "left_semi")
               .withColumn("calculated", F.col("calculated") | (F.col("visited_at") < upper)))
    (flagged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def refresh_rollups(spark: SparkSession, threads: DataFrame, messages: DataFrame, page_views: DataFrame,
                    store: str, now: int, interval: int = DAY) -> DataFrame:
    """Run one refresh; returns the daily rows this run appended."""
    upper = (now - now % interval) - interval
    builders = {
        "thread_stats": lambda w: rollups.thread_rollup(threads, messages, interval, w),
        "agent_stats": lambda w: rollups.agent_rollup(messages, threads, interval, w),
        "page_stats": lambda w: rollups.page_rollup(page_views, threads, messages, interval, w),
    }
    windows = {}
    for name in ROLLUPS:
        start = stored_start(spark, store, name)
        window = (start + interval, upper)
        windows[name] = window
        if window[0] < window[1]:
            _write(builders[name](window), f"{store}/{name}")
    _mark_counted(page_views, f"{store}/page_views", upper)
    marks = spark.createDataFrame(
        [(name, now, windows[name][0], windows[name][1]) for name in ROLLUPS],
        "rollup string, run_at bigint, since bigint, until bigint")
    marks.write.mode("append").parquet(f"{store}/marks")
    since, until = windows["thread_stats"]
    daily = read_rollup(spark, store, "thread_stats")
    if daily is None:
        return spark.createDataFrame([], rollups.thread_rollup(threads, messages).schema)
    return (daily.filter((F.col("bucket") >= since) & (F.col("bucket") < until))
                 .select(*rollups.THREAD_ROLLUP_COLUMNS))


def new_store(spark: SparkSession, label: str = "rollups") -> str:
    """A fresh store folder under the cluster's shared checkpoint folder."""
    from uuid import uuid4

    from palaver.session import checkpoint_root
    return os.path.join(checkpoint_root(spark), "palaver", label, uuid4().hex)
