"""Keep the search index of message texts: one table, partitioned by day."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.functions.columns import utc_date
from palaver.operators import text_index
from palaver.session import checkpoint_root, materialized
from palaver.sources.tables import Tables
from palaver.streaming.common import path_exists


def read_index(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema("piece string, threads array<bigint>, day date").parquet(target).select("day", "piece", "threads")


def update_index(messages: DataFrame, target: str) -> None:
    """Add messages to the index in ``target``; only the days they fall on are written.

    A run that was stopped can be repeated: what it had added is found again.
    """
    spark, held = messages.sparkSession, None
    if path_exists(spark, target):
        days = messages.select(utc_date("created_at").alias("day")).distinct()
        held = read_index(spark, target).join(days, "day", "left_semi")
    rows = text_index.index_texts(messages, held)
    if held is not None:
        rows = materialized(rows, "text-index")  # read before its days are replaced
        rows = rows.repartition("day", F.pmod(F.hash("piece"), F.lit(text_index.BUCKETS)))
    (rows.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(target))


def index_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Index all messages of a folder; without ``target`` in a new folder below the checkpoint folder."""
    target = target or f"{checkpoint_root(spark)}/palaver/text-index/{uuid4().hex}"
    update_index(Tables(spark, root).messages, target)
    return read_index(spark, target)
