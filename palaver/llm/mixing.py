"""Mix sources to target weights by exact word budgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.llm.common import read_documents, stored, with_running_total, word_count

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Words each source gives to the mix.

    ``totals`` has one row per source: source (null allowed), source_size. Sources in code
    point order, null last, take the weights in turn. They share ``share`` times all words
    by weight; none gives more than ``most`` times its words, and what it can't give is
    shared by the others. Adds ``target``.

    In the order of (largest gift / weight), the sources that stop at their largest gift
    come first; the first that doesn't stop sets the words per weight for all that follow.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighed = (totals
               .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
               .withColumn("_most", most * F.col("source_size")))
    tight = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    given = tight.rowsBetween(Window.unboundedPreceding, -1)
    left = tight.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = tight.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (weighed
            .withColumn("_level", (share * F.sum("source_size").over(everything)
                                   - F.coalesce(F.sum("_most").over(given), F.lit(0.0)))
                        / F.sum("_weight").over(left))
            .withColumn("_free", F.col("_most") > F.col("_level") * F.col("_weight"))
            .withColumn("_level", F.first(F.when(F.col("_free"), F.col("_level")), ignorenulls=True).over(everything))
            .withColumn("target", F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most"))))
            .select("source", "source_size", "target"))


def draw_key(seed: int) -> Column:
    """A document's random key; the text tells rows apart that share a doc_id or have none."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             most: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes.

    Documents get a random key, a hash of seed, doc_id and text, and stand in the order of that
    key within their source. A distributed running total of their words tells where the
    source's budget ends: whole passes over the source first, then its documents up to the
    last word of the budget. Same input and seed, same mix.

    Returns one row per document: doc_id, source, size (words; no text: 0), source_size,
    target, taken (words, repeats counted), draw (the key), passes (whole passes over the
    source). Sources, texts and ids may be null; an empty table gives an empty plan. Rows equal
    in doc_id and text share a key, so a budget that ends among them may take any of them.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"),
        word_count(F.col("text")).alias("size"), draw_key(seed).alias("draw")))
    totals = sized.groupBy("source", "_none", "_source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(totals.select("source", "source_size"), weights, share, most)
               .select(F.col("source").isNull().alias("_none"), F.coalesce("source", F.lit("")).alias("_source"),
                       "source_size", "target"))
    budget = F.round("target").cast("long")
    placed = with_running_total(sized, ["_none", "_source"], "draw", "size", "_before")
    return (placed.join(targets, ["_none", "_source"])
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
            .withColumn("_rest", budget - F.col("passes") * F.col("source_size"))
            .withColumn("taken", F.col("passes") * F.col("size")
                        + F.greatest(F.lit(0), F.least("size", F.col("_rest") - F.col("_before"))))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "draw", "passes"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                  most: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """The mixed corpus: each document as often as its source's budget asks for.

    Documents stay whole, so the one in which a budget ends is written out in full. Columns
    stay as they are; a document drawn twice gives two equal rows.
    """
    plan = stored(plan_mix(docs, weights, share, most, seed))
    cuts = stored(plan.groupBy("source").agg(
        F.max("passes").alias("_passes"),
        F.max(F.when(F.col("taken") > F.col("passes") * F.col("size"), F.col("draw"))).alias("_cut")))
    rows = docs.select(F.struct("*").alias("doc"), "source", draw_key(seed).alias("draw"))
    copies = F.col("_passes") + F.when(F.col("draw") <= F.col("_cut"), 1).otherwise(0)
    return (rows.join(cuts.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
            .select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mixing plan of all documents."""
    return (plan_mix(read_documents(spark, folder))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
