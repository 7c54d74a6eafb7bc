"""Stupid-backoff language-model scores from n-gram counts over the whole corpus.

An n-gram is counted once per chunk of documents before anything is shuffled, so a phrase
that every document holds costs one row per chunk. There is a count table for each length of
n-grams, partitioned by their hash; the chunks' n-grams are joined to it there, and the counts
go back to the chunk's documents, where the scores are summed per document. The tables are made
one after the other, so only the n-grams of one length are on disk at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import pack, read_documents, stored, unpack

#: Words in the longest n-gram.
ORDER = 5
#: What a step down to a shorter n-gram costs.
BACKOFF = 0.4
#: Words in a chunk (a longer document is a chunk of its own).
CHUNK_WORDS = 2_000_000
#: N-grams that one partition of a count table should receive; at least 2 ** LEAST_BITS partitions.
TABLE_ROWS = 4_000_000
LEAST_BITS = 6

CHUNK = "chunk long, documents array<long>, lengths array<int>, words binary, vocabulary binary"


def chunk_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather documents into chunks: word numbers per document and the words' hashes."""
    part, made = TaskContext.get().partitionId(), 0
    ids: list = []
    texts: list[np.ndarray] = []
    held = 0
    number: defaultdict[bytes, int] = defaultdict(count().__next__)

    def chunk() -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
        return pd.DataFrame({"chunk": [part << 32 | made], "documents": [ids], "lengths": [[len(t) for t in texts]],
                             "words": [pack(np.concatenate(texts))], "vocabulary": [hashes.tobytes()]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            words = (text or "").encode().lower().split()
            if texts and held + len(words) > CHUNK_WORDS:
                yield chunk()
                made, ids, texts, held, number = made + 1, [], [], 0, defaultdict(count().__next__)
            ids.append(None if pd.isna(doc_id) else int(doc_id))
            texts.append(np.fromiter(map(number.__getitem__, words), np.uint32, len(words)))
            held += len(words)
    if texts:
        yield chunk()


def ngrams(words: np.ndarray, vocabulary: np.ndarray, lengths: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Hashes of the 1- to ``order``-grams that end at each word, length by length; 0 where the document is too young."""
    within = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    single = gram = vocabulary[words] | np.uint64(1)
    yield single
    for n in range(2, order + 1):
        mixed = gram[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        gram = np.zeros_like(single)
        gram[1:] = (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1)
        gram[within < n - 1] = 0
        yield gram


def _chunk_grams(row: dict, order: int) -> tuple[Iterator[np.ndarray], np.ndarray]:
    lengths = np.asarray(row["lengths"], np.int64)
    return ngrams(unpack(row["words"], np.uint32), np.frombuffer(row["vocabulary"], np.uint64), lengths, order), lengths


def alike(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams end, equal ones together in the order of the text, by hash; and how many are equal.

    A hash's first bits and its position are sorted as one number, which is faster than
    sorting positions. That fails if different hashes begin alike, which is rare.
    """
    at = np.flatnonzero(gram)
    bits = np.uint64(len(gram).bit_length())
    keys = np.sort(gram[at] >> bits << bits | at.astype(np.uint64))
    order = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = gram[order[1:]] != gram[order[:-1]]
    if (new & (keys[1:] >> bits == keys[:-1] >> bits)).any():
        order = at[np.argsort(gram[at], kind="stable")]
        new = gram[order[1:]] != gram[order[:-1]]
    return order, np.diff(np.flatnonzero(np.r_[True, new, True])) if len(order) else order


def count_elsewhere(table: pd.DataFrame) -> pd.DataFrame:
    """One partition of a count table: per chunk, how often its n-grams occur in other chunks."""
    grams = [np.cumsum(unpack(g, np.uint64), dtype=np.uint64) for g in table["grams"]]
    every = np.concatenate([unpack(c, np.uint32) for c in table["counts"]]).astype(np.int64)
    joined = np.concatenate(grams)
    order = np.argsort(joined)
    joined = joined[order]
    heads = np.flatnonzero(np.r_[True, joined[1:] != joined[:-1]])
    others = np.empty(len(every), np.int64)
    others[order] = np.repeat(np.add.reduceat(every[order], heads), np.diff(heads, append=len(order)))
    others -= every
    cuts = np.cumsum([len(g) for g in grams])[:-1]
    return pd.DataFrame({"chunk": table["chunk"], "length": table["length"], "part": table["part"],
                         "others": [pack(o.view(np.uint64)) for o in np.split(others, cuts)]})


def score_chunk(grams: Iterator[np.ndarray], lengths: np.ndarray, others: Callable[[int], np.ndarray], total: int) -> np.ndarray:
    """Summed log scores of a chunk's documents; each is scored by the counts of all others.

    ``others`` gives the counts in other chunks of the chunk's n-grams of one length.
    """
    doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    score = shorter = np.zeros(0)
    for n, gram in enumerate(grams, 1):
        at, sizes = alike(gram)
        outside = np.zeros(len(doc), np.int64)
        if len(at):
            first = np.zeros(len(at), bool)
            first[np.cumsum(sizes) - sizes] = True
            first[1:] |= doc[at[1:]] != doc[at[:-1]]
            own = np.diff(np.flatnonzero(first), append=len(at))  # times in one document
            outside[at] = np.repeat(sizes + others(n), sizes) - np.repeat(own, own)
        if n == 1:
            score = np.maximum(outside, 0.5) / np.maximum(total - lengths[doc], 1)
        else:
            lower = np.where(gram == 0, score, BACKOFF * score)  # a document's first words have no longer n-gram
            score = np.where(outside > 0, outside / np.maximum(np.r_[0, shorter[:-1]], 1), lower)
        shorter = outside
    return np.bincount(doc, np.log(score), len(lengths))


def backoff_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score each whole text by the n-grams of all other documents.

    A word's score is count(n-gram) / count(its beginning); an n-gram seen nowhere else
    falls back to BACKOFF times the score of the shorter one, and an unknown word counts as
    half an occurrence. A document's own n-grams are left out of the counts. Words are
    lower-cased (A-Z).

    Returns doc_id, n_words, log_score (sum of natural logs) and word_score (log_score per
    word; null without words), one row per input row.
    """
    chunks = stored(docs.select("doc_id", "text").mapInPandas(chunk_documents, CHUNK))
    total = chunks.select(F.explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 0
    bits = min(30, max(LEAST_BITS, math.ceil(math.log2(max(1, total / TABLE_ROWS)))))

    def counted(length: int) -> DataFrame:
        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.to_dict("records"):
                    *_, gram = _chunk_grams(row, length)[0]
                    at, counts = alike(gram)
                    found = gram[at[np.cumsum(counts) - counts]]
                    parts, starts = np.unique(found >> np.uint64(64 - bits), return_index=True)
                    ends = np.r_[starts[1:], len(found)].astype(np.int64)
                    yield pd.DataFrame({
                        "part": parts.astype(np.int64), "chunk": row["chunk"], "length": length,
                        "grams": [pack(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)],
                        "counts": [pack(counts[a:b].astype(np.uint32)) for a, b in zip(starts, ends)]})

        return stored(chunks.mapInPandas(deal, "part long, chunk long, length int, grams binary, counts binary")
                      .groupBy("part").applyInPandas(count_elsewhere, "chunk long, length int, part long, others binary"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                grams, lengths = _chunk_grams(row, order)
                tables = sorted(row["tables"] if row["tables"] is not None else [], key=lambda t: t["part"])
                others = lambda n: np.concatenate([unpack(t["others"], np.int64) for t in tables if t["length"] == n])
                yield pd.DataFrame({"doc_id": pd.array(list(row["documents"]), "Int64"), "n_words": lengths,
                                    "log_score": score_chunk(grams, lengths, others, total) if lengths.any() else 0.0})

    tables = (reduce(DataFrame.unionByName, map(counted, range(1, order + 1)))
              .groupBy("chunk").agg(F.collect_list(F.struct("length", "part", "others")).alias("tables")))
    return (chunks.join(tables, "chunk", "left")
            .mapInPandas(score, "doc_id long, n_words long, log_score double")
            .withColumn("word_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff scores of all documents."""
    return backoff_scores(read_documents(spark, folder))
