"""Exact de-duplication: counting quotient filters find candidates, their bytes decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import only_rows, read_documents, squeezed, stored

#: Fingerprints that one block of the merged filter should hold; at least 2 ** LEAST_BITS blocks.
BLOCK_ROWS = 1_000_000
LEAST_BITS = 6
#: Fingerprints gathered before a filter is written out (8 bytes each).
FILTER_ROWS = 8_000_000
FILTER = "block int, quotients binary, runs binary, remainders binary, counts binary"


def quotient_filter(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """A counting quotient filter of 64-bit fingerprints.

    The high half of a fingerprint is its quotient, the low half its remainder. Returns the
    occupied quotients in order, the length of each one's run, and over all runs the sorted
    remainders with their counts. Nothing is lost: quotient and remainder give the
    fingerprint back, so filters can be merged and their counts added.
    """
    order = np.argsort(fingerprints, kind="stable")
    ordered = fingerprints[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, np.int64)
    summed = np.add.reduceat(counts[order], first) if len(first) else counts[:0]
    distinct = ordered[first]
    quotients, runs = np.unique((distinct >> np.uint64(32)).astype(np.uint32), return_counts=True)
    return quotients, runs.astype(np.uint32), distinct.astype(np.uint32), summed.astype(np.uint64)


def filter_members(quotients: np.ndarray, runs: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The fingerprints that a filter holds."""
    return (np.repeat(quotients.astype(np.uint64), runs) << np.uint64(32)) | remainders.astype(np.uint64)


def _write_filter(parts: list[np.ndarray], bits: int) -> pd.DataFrame:
    found = np.concatenate(parts)
    quotients, runs, remainders, counts = quotient_filter(found, np.ones(len(found), np.uint64))
    blocks = quotients >> np.uint32(32 - bits)
    names, starts = np.unique(blocks, return_index=True)
    ends, slots = np.r_[starts[1:], len(quotients)], np.r_[0, np.cumsum(runs)]
    return pd.DataFrame({
        "block": names.astype(np.int32),
        "quotients": [quotients[a:b].tobytes() for a, b in zip(starts, ends)],
        "runs": [runs[a:b].tobytes() for a, b in zip(starts, ends)],
        "remainders": [remainders[slots[a]:slots[b]].tobytes() for a, b in zip(starts, ends)],
        "counts": [counts[slots[a]:slots[b]].tobytes() for a, b in zip(starts, ends)],
    })


def build_filters(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """One filter per partition (more for a very large one), cut into blocks by the quotients' high bits."""
    parts, rows = [], 0
    for batch in batches:
        parts.append(batch["fingerprint"].to_numpy(np.int64).view(np.uint64))
        rows += len(batch)
        if rows >= FILTER_ROWS:
            yield _write_filter(parts, bits)
            parts, rows = [], 0
    if rows:
        yield _write_filter(parts, bits)


def merge_filters(block: pd.DataFrame) -> pd.DataFrame:
    """Merge one block of all filters; returns the fingerprints counted more than once."""
    members = np.concatenate([
        filter_members(np.frombuffer(q, np.uint32), np.frombuffer(r, np.uint32), np.frombuffer(m, np.uint32))
        for q, r, m in zip(block["quotients"], block["runs"], block["remainders"])])
    counts = np.concatenate([np.frombuffer(c, np.uint64) for c in block["counts"]])
    quotients, runs, remainders, summed = quotient_filter(members, counts)
    repeated = filter_members(quotients, runs, remainders)[summed > 1]
    return pd.DataFrame({"fingerprint": repeated.view(np.int64)})


def exact_groups(docs: DataFrame) -> DataFrame:
    """Groups of texts that are equal once white space is removed.

    Every partition counts its texts' fingerprints in a quotient filter; the filters are
    merged block by block. Only texts whose fingerprint is counted more than once are
    compared in full. Of equal texts the longest original (code points) stays, then the
    smallest doc_id.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 (of the
    text without white space). No text counts as an empty text. Rows that repeat a doc_id
    and its text share the same values.
    """
    plain = docs.select("doc_id", squeezed(F.col("text")).alias("_text"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("_length"))
    hashed = plain.withColumn("fingerprint", F.xxhash64("_text"))
    digests = stored(hashed.select("doc_id", "fingerprint", F.sha2("_text", 256).alias("text_sha256")))
    bits = min(16, max(LEAST_BITS, math.ceil(math.log2(max(1, digests.count() / BLOCK_ROWS)))))
    repeated = (digests.select("fingerprint").mapInPandas(lambda rows: build_filters(rows, bits), FILTER)
                .groupBy("block").applyInPandas(merge_filters, "fingerprint long"))
    best = F.min(F.struct((-F.col("_length")).alias("length"), "doc_id"))
    groups = (hashed.join(repeated, "fingerprint", "leftsemi")
              .groupBy("_text").agg(best.alias("_best"), F.count("*").alias("group_size"))
              .select(F.sha2("_text", 256).alias("text_sha256"), F.col("_best.doc_id").alias("keep_id"), "group_size",
                      F.lit(True).alias("_found")))
    keep = F.when(F.col("_found"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return (digests.join(groups, "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies; columns stay as they are, whatever their names.

    Rows that repeat a doc_id stay if their texts differ. Of rows without a doc_id, each
    distinct text stays once.
    """
    kept = exact_groups(docs).where("kept").select("doc_id", F.col("text_sha256").alias("sha"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.sha2(squeezed(F.col("text")), 256).alias("sha"))
    return only_rows(rows, kept, "sha")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts among all documents."""
    return exact_groups(read_documents(spark, folder))
