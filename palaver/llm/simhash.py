"""SimHash near-duplicates: fingerprints, block joins, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import only_rows, read_documents, stored

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: Shingles hashed at a time, so a very long text needs no more memory than a long one.
SLICE = 1 << 16
#: Fingerprints compared at once; larger blocks are cut into cells of this size.
CELL = 8192
#: Blocks up to this size are compared pair by pair.
SMALL = 8

RUN = ["blocks", "bits", "low", "high"]


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text's word shingles (0 for a text without words)."""
    words = (text or "").encode().lower().split()  # of bytes, both touch ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    ends = stops[width - 1:]
    starts = np.r_[0, stops[:-1] + 1][:len(ends)]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SLICE):
        spans = zip(starts[at:at + SLICE].tolist(), ends[at:at + SLICE].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def simhash_column(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash of a text column as a signed long."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))
    return fingerprints(text)


def block_masks(distance: int, fingerprints: int) -> list[int]:
    """Bit masks of which one at least covers equal bits of any two close fingerprints.

    Cut into n blocks, two fingerprints that differ in ``distance`` bits agree in
    n - distance blocks at least. More blocks make longer keys, so the number of blocks
    follows the number of fingerprints: a key then holds a few unrelated ones on average.
    Every choice finds every pair.
    """
    blocks = distance + 2
    while blocks < 12 and fingerprints > 4 * 2 ** (64 * (blocks - distance) // blocks):
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(spans, blocks - distance)]


def close_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked pairs that connect all close fingerprints of one block.

    Walks from fingerprint to fingerprint and links only those not yet reached, so a dense
    block costs one pass per step and gives fewer links than it has members.
    """
    left, reached, out = np.arange(1, len(prints)), [0], []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            continue
        here = reached.pop()
        near = np.bitwise_count(prints[left] ^ prints[here]) <= distance
        if near.any():
            found = left[near]
            out.append((np.full(len(found), here), found))
            reached.extend(found.tolist())
            left = left[~near]
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _links_of(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links within each run of equal keys; rows are sorted by key."""
    keys, nodes = rows[RUN].to_numpy(), rows["node"].to_numpy()
    prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(rows)])
    run = np.repeat(np.arange(len(starts)), np.where(sizes <= SMALL, sizes, 0))
    at = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
    ones, others = [], []
    for lag in range(1, SMALL):
        a, b = at[:-lag], at[lag:]
        near = (run[:-lag] == run[lag:]) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        ones.append(a[near])
        others.append(b[near])
    for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        a, b = close_links(prints[start:start + size], distance)
        ones.append(a + start)
        others.append(b + start)
    a, b = nodes[np.concatenate(ones)], nodes[np.concatenate(others)]
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)}).drop_duplicates()


def near_pairs(nodes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a > b, node ids) that connect all fingerprints at most ``distance`` bits apart.

    ``nodes`` has node (long, unique) and fingerprint (long, unique). Fingerprints meet on
    shared blocks of bits; keys that occur once go at once. A key with very many
    fingerprints is dealt out as pairs of cells, so no task holds a whole hot block.
    """
    masks = block_masks(distance, nodes.count())
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(
        F.lit(m - (1 << 64) if m >> 63 else m)).alias("bits")) for i, m in enumerate(masks)]))
    keyed = nodes.select("node", "fingerprint", keys.alias("key")).select("node", "fingerprint", "key.*")
    shared = (keyed.groupBy("blocks", "bits").agg(F.count("*").alias("_size")).where("_size > 1")
              .withColumn("_cells", F.ceil(F.col("_size") / CELL).cast("int")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("_cells")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("_cells") - 1), lambda other: F.struct(
        F.least(F.col("_own"), other).alias("low"), F.greatest(F.col("_own"), other).alias("high")))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            same = (rows[RUN].to_numpy() == rows[RUN].to_numpy()[-1]).all(axis=1)
            last = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
            held = rows.iloc[last:].reset_index(drop=True)
            if last:
                yield _links_of(rows.iloc[:last], distance)
        if held is not None and len(held):
            yield _links_of(held, distance)

    return (keyed.join(shared, ["blocks", "bits"]).withColumn("_own", own)
            .select("node", "fingerprint", "blocks", "bits", F.explode(cells).alias("cell"))
            .select("node", "fingerprint", "blocks", "bits", "cell.*")
            .repartition(*RUN).sortWithinPartitions(*RUN)
            .mapInPandas(link, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, root.

    ``links`` has a > b. Each round first hangs the larger neighbours of a node on its
    smallest one, then each node's smaller neighbours; it ends once nothing changes.
    Minimums are combined before the shuffle, so a hub needs no task of its own.
    """
    def state(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links)
    seen = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("root"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(
            F.col("b").alias("a"), F.col("root").alias("b")))).alias("e")).select("e.*").where("a > b").distinct())
        edges = stored(small)
        now = state(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def fingerprint_groups(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Linked groups of fingerprints: fingerprint, root (the group's smallest one), component_id (its smallest doc_id).

    ``prints`` has doc_id and fingerprint. Rows without a doc_id link like any other; a group
    of such rows alone has a null component_id.
    """
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected(near_pairs(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance))
    linked = (nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return linked.join(least, "root").select("fingerprint", "root", "component_id")


def simhash_groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small bit distances.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the
    smallest doc_id reachable over links, the row's own included). Texts without words
    have fingerprint zero and link like any other. So do rows without a doc_id; their
    component is null when no row with an id is reachable.
    """
    prints = stored(docs.select("doc_id", simhash_column(F.col("text"), shingle).alias("fingerprint")))
    return (prints.join(fingerprint_groups(prints, distance), "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The documents without near copies: one row of each group stays, that with the smallest
    doc_id (rows without one come last; texts under one doc_id stand by their hash)."""
    mark = F.xxhash64("text")
    prints = stored(docs.select("doc_id", mark.alias("mark"), simhash_column(F.col("text"), shingle).alias("fingerprint")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "mark")
    kept = (prints.join(fingerprint_groups(prints, distance), "fingerprint")
            .groupBy("root").agg(F.min(order).alias("kept")).select("kept.doc_id", "kept.mark"))
    return only_rows(docs.select(F.struct("*").alias("doc"), "doc_id", mark.alias("mark")), kept, "mark")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash_groups(read_documents(spark, folder))
