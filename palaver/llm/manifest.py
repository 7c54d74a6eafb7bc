"""Merkle manifest of a table: one digest for everything, and a proof for every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palaver.llm.common import read_documents, stored

FANOUT = 2
#: Tree levels that one grouping climbs; it spreads FANOUT ** LEVELS nodes into columns.
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = ["tree", "place"]


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values, each with its length in bytes, so no two rows share an input."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def _joined(digests: Sequence[Column]) -> Column:
    return F.concat_ws("", *digests) if digests else F.lit("")


def placed(leaves: DataFrame, group: str, order: str, fanout: int) -> DataFrame:
    """Number the leaves of each group in order: adds tree (a number that ascends with the
    group, null first), place (from 0) and height (levels above the leaves).

    The rows are range-sorted once and written with their range's number; a small table of
    row counts per range and group tells where each range begins. No group, however large,
    has to fit one task. Rows with equal ``order`` stand by their digest.
    """
    runs = stored(stored(leaves.withColumn("_row", F.monotonically_increasing_id()))  # the sort reads its rows twice
                  .orderBy(F.col(group).asc_nulls_first(), F.col(order).asc_nulls_first(), "leaf", "_row")
                  .withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy(F.col(group).asc_nulls_first(), "_range").rowsBetween(Window.unboundedPreceding, -1)
    alike = Window.partitionBy(group)
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(62)), lambda h: F.pow(F.lit(float(fanout)), h) < F.col("_size")))
    counts = (runs.groupBy(group, "_range").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("tree", F.min("_before").over(alike)).withColumn("_size", F.sum("_n").over(alike))
              .select(F.col(group).alias("_group"), F.col("_range").alias("_in"), "_before", "tree", height.alias("height")))
    within = Window.partitionBy(group, "_range").orderBy(F.col(order).asc_nulls_first(), "leaf", "_row")
    return (runs.withColumn("_number", F.row_number().over(within))
            .join(counts, (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("_before") - F.col("tree") + F.col("_number") - 1)
            .drop("_row", "_range", "_number", "_in", "_group", "_before"))


def _pivot(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per node ``levels`` further up: the nodes below it as columns n0_0, n0_1, ..., and
    each level's digests made of them, n1_0 and so on. Columns of missing nodes are null. A
    tree that has reached its root carries it up unchanged."""
    width = fanout ** levels
    slot = F.col("place") % width
    rows = (nodes.groupBy("tree", F.floor(F.col("place") / width).alias("place"))
            .agg(F.max("height").alias("height"), *[F.max(F.when(slot == i, F.col("digest"))).alias(f"n0_{i}") for i in range(width)]))
    for level in range(levels):
        width //= fanout
        below = [[F.col(f"n{level}_{i * fanout + j}") for j in range(fanout)] for i in range(width)]
        rows = rows.select("*", *[
            F.when((F.col("height") > level) & run[0].isNotNull(), F.sha2(_joined(run), 256)).otherwise(run[0])
            .alias(f"n{level + 1}_{i}") for i, run in enumerate(below)])
    return rows


def _siblings(pivot: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The nodes spread over a pivot's columns, each with its siblings: per level the digests
    before and after the own slot's column."""
    def step(level: int, slot: int) -> Column:
        own = slot // fanout ** level
        run = range(own - own % fanout, own - own % fanout + fanout)
        names = {i: F.col(f"n{level}_{i}") for i in run}
        return F.when(F.col("height") > level, F.struct(_joined([names[i] for i in run if i < own]).alias("before"),
                                                        _joined([names[i] for i in run if i > own]).alias("after")))
    slots = [F.when(F.col(f"n0_{i}").isNotNull(), F.struct(
        (F.col("place") * fanout ** levels + i).alias("place"),
        F.array_compact(F.array(*[step(level, i) for level in range(levels)])).alias("steps"))) for i in range(fanout ** levels)]
    return (pivot.select("tree", F.col("place").alias("_above"), F.explode(F.array_compact(F.array(*slots))).alias("_node"))
            .select("tree", "_above", "_node.*"))


def climb(nodes: DataFrame, fanout: int, levels: int = LEVELS) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees level by level: the stored pivots, lowest first, and the roots (tree, digest).

    ``nodes`` has tree, place, height and digest.
    """
    pivots = []
    while True:
        pivots.append(stored(_pivot(nodes, fanout, levels)))
        nodes = pivots[-1].select("tree", "place", F.greatest(F.col("height") - levels, F.lit(0)).alias("height"),
                                  F.col(f"n{levels}_0").alias("digest"))
        if nodes.where("height > 0").isEmpty():
            return pivots, nodes.select("tree", "digest")


def descend(pivots: list[DataFrame], roots: DataFrame, fanout: int, levels: int = LEVELS) -> DataFrame:
    """Proofs of all leaves: tree, place, the roots' further columns, and proof (their steps put
    before those of the root)."""
    found = roots.withColumn("place", F.lit(0).cast("long"))
    for pivot in reversed(pivots):
        above = found.withColumnRenamed("place", "_above")
        found = stored(_siblings(pivot, fanout, levels).join(above, ["tree", "_above"])
                       .withColumn("proof", F.concat("steps", "proof")).drop("steps", "_above"))
    return found


def merkle_manifest(leaves: DataFrame, group: str, order: str, fanout: int = FANOUT) -> DataFrame:
    """Hash trees over the leaves of every group, and one tree over the groups' roots.

    ``leaves`` has the columns ``group``, ``order`` and leaf (a hex digest); all columns are
    kept. Per group the leaves stand in order; every ``fanout`` consecutive nodes (the last
    run may be shorter) become the digest of their concatenation, until one is left. The
    groups' roots, null first, are joined likewise.

    Adds subroot (of the group), root, and proof: from the leaf up, the siblings before and
    after (array of before, after). Rows with equal ``order`` (or none, which comes first)
    stand by their digest; a group may be null; an empty table gives no rows.
    """
    nodes = stored(placed(leaves, group, order, fanout))
    lower, subroots = climb(nodes.select("tree", "place", "height", F.col("leaf").alias("digest")), fanout)
    subroots = stored(subroots.withColumnRenamed("tree", "group").withColumnRenamed("digest", "leaf")
                      .withColumn("all", F.lit(0)))
    tops = placed(subroots, "all", "group", fanout)
    upper, root = climb(tops.select("tree", "place", "height", F.col("leaf").alias("digest")), fanout)
    start = root.select("tree", F.col("digest").alias("root"),
                        F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("proof"))
    groups = (tops.join(descend(upper, start, fanout), NODE)
              .select(F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof"))
    return nodes.join(descend(lower, groups, fanout), NODE).drop("tree", "place", "height")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and a drill: every seventh row (by checksum of its id) is
    checked with a character count that is off by one, which its proof must uncover."""
    docs = read_documents(spark, folder)
    values = {name: F.col(name) for name in FIELDS}
    changed = values | {"n_chars": F.col("n_chars") + 1}
    hit = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf_digest(list(values.values())).alias("leaf"),
                         F.when(hit, leaf_digest(list(changed.values()))).alias("seen"))
    return (merkle_manifest(leaves, "lang", "doc_id")
            .withColumn("folded_root", folded(F.coalesce("seen", "leaf"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
