"""A search index of message texts: which conversations hold which three characters, by day."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.functions.columns import utc_date
from palaver.operators import history

PIECE = 3
#: Messages whose pieces one task should hold.
MESSAGES_PER_TASK = 50_000
#: Parts that a day's index rows are written in, at most.
BUCKETS = 8


def pieces(text: Column) -> Column:
    """The different runs of three characters in a text, in lower case."""
    letters = F.regexp_extract_all(F.lower(text), F.lit("(?s)."), F.lit(0))
    after = [F.slice(letters, start, 1 << 30).alias(f"c{start}") for start in range(1, PIECE + 1)]
    runs = F.transform(F.arrays_zip(*after), lambda run: F.concat(*[run[f"c{at}"] for at in range(1, PIECE + 1)]))
    return F.array_distinct(F.array_compact(runs))


def index_texts(messages: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """The index rows of some messages: day, piece, threads (ascending, each once).

    ``held`` are index rows of earlier runs, which the new ones are merged into. Sets are
    merged, so repeated and late messages, in any split and order, lead to the same index.

    Conversations of a day are brought together, in slices of bounded size, before their texts
    are cut: texts are much smaller than their pieces. Each slice sends one set per piece. The
    rows come dealt by day and a hash of the piece (BUCKETS for each day), ready to be written.
    """
    day = utc_date("created_at").alias("day")
    total, most = messages.groupBy(day).count().agg(F.sum("count"), F.max("count")).first()
    parts = max(math.ceil((total or 0) / MESSAGES_PER_TASK), messages.sparkSession.sparkContext.defaultParallelism)
    part = F.pmod(F.hash("thread_id"), F.lit(math.ceil((most or 1) / MESSAGES_PER_TASK))).alias("slice")
    texts = messages.select(day, part, "thread_id", "text").repartition(parts, "day", "slice")
    sets = (texts.select("day", "slice", "thread_id", F.explode(pieces(F.col("text"))).alias("piece"))
            .groupBy("day", "slice", "piece").agg(F.collect_set("thread_id").alias("threads")).select("day", "piece", "threads"))
    if held is not None:
        sets = sets.unionByName(held.select("day", "piece", "threads"))
    bucket = F.pmod(F.hash("piece"), F.lit(BUCKETS))
    return (sets.withColumn("bucket", bucket).repartition(parts, "day", "bucket").groupBy("day", "bucket", "piece")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("threads")))).alias("threads"))
            .select("day", "piece", "threads"))


def search_with_index(threads: DataFrame, messages: DataFrame, index: DataFrame, q: str, scope: str = "all",
                      include_system: bool = False) -> DataFrame:
    """What :func:`history.search_history` finds, reading only the texts of likely conversations.

    Conversations whose day holds every three characters of the term are candidates, and their
    messages are searched in full. A term without three plain characters in a row (``%`` and
    ``_`` stand for anything) is searched without the index.
    """
    spark = messages.sparkSession
    runs = [run for run in re.split(r"[%_\\]", q or "") if len(run) >= PIECE]
    if not runs:
        return history.search_history(threads, messages, q, scope, include_system)
    wanted = spark.createDataFrame([(run,) for run in runs], "run string").select(F.explode(pieces(F.col("run"))).alias("piece")).distinct()
    wanted = [r.piece for r in wanted.collect()]
    likely = (index.filter(F.col("piece").isin(wanted)).select("day", F.explode("threads").alias("thread_id"))
              .groupBy("day", "thread_id").count().filter(F.col("count") == len(wanted)).select("thread_id").distinct())
    texts = messages.select("thread_id", "kind", "text").join(likely, "thread_id", "left_semi")
    others = messages.select("thread_id").distinct().withColumns({"kind": F.lit(None).cast("int"), "text": F.lit(None).cast("string")})
    return history.search_history(threads, texts.unionByName(others), q, scope, include_system)
