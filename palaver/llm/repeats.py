"""Remove passages that an earlier document holds, found by bucket-pointer refinement.

A suffix array sorted just ``length`` bytes deep would put equal passages side by side.
Bucket-pointer refinement gets there without comparing text: suffixes with the same first
bytes share a bucket, and a bucket is sorted further by the buckets that its members point
to at later offsets. Each round's buckets serve the next: 8 bytes name a bucket of their own,
three of those in a row make one of 24 bytes, two of these one of 48, and two overlapping ones
of 48 cover the whole length. Buckets are named by hashes, so tasks agree on them, and Spark does
the sorting.

Suffixes in buckets without another document need no refinement. To drop these early, only
sampled suffixes enter the first round: of every window of ``length`` bytes the one with the
least bucket. Equal windows choose the same place, so nothing is missed. Such a bucket is
refined at once by the text on both sides of it: of what a window holds beyond the bucket, at
least half lies on one side. Phrases that a large corpus repeats by chance are mostly shorter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import key_bits, may_hold, read_documents, repeated_keys, stored, whole_groups

LENGTH = 50
#: Bytes of a first bucket. Shorter ones would fill with chance matches as the corpus grows.
GRAM = 24
#: Bytes of text worked on at a time; a longer text is cut, its parts overlapping by a window.
SLICE = 1 << 20
#: Different runs that one bucket may have before its windows are dealt out one by one.
HOT = 20_000
RANGE = "key long, low long, high long"
FOUND = f"{RANGE}, bucket long, number long, text binary"
#: Up to so many ranges (16 bytes each) are sent to all tasks; more of them meet their texts by a shuffle.
SENT = 500_000


def point(own: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Name the bucket of suffixes by their bucket and the one they point to at a later offset."""
    names = own * np.uint64(0x9E3779B97F4A7C15) + (later ^ (later >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(29)
    names *= np.uint64(0xBF58476D1CE4E5B9)
    return names ^ (names >> np.uint64(32))


class Windows:
    """All windows of some texts, put together by the sampled suffix in them.

    Run i holds the windows that start from low[i] to high[i] (positions in the joined
    texts); all of them contain the suffix that begins at chosen[i].
    """

    def __init__(self, texts: list[bytes], length: int = LENGTH, choose: bool = True) -> None:
        if not GRAM <= length <= 4 * GRAM:
            raise ValueError(f"windows must have {GRAM} to {4 * GRAM} bytes")
        self.length = length
        self.data = b"".join(texts) + bytes(4 * GRAM)
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        self.buckets = point(point(eights[:-16], eights[8:-8]), eights[16:])
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begins = np.cumsum(sizes) - sizes
        if choose:
            self._choose(sizes)

    def _choose(self, sizes: np.ndarray) -> None:
        length = self.length
        least, at, span, wanted = self.buckets, np.arange(len(self.buckets), dtype=np.int32), 1, length - GRAM + 1
        while span < wanted:
            step = min(span, wanted - span)
            smaller = least[step:] < least[:-step]
            least, at = np.where(smaller, least[step:], least[:-step]), np.where(smaller, at[step:], at[:-step])
            span += step
        counts = np.maximum(sizes - length + 1, 0)
        owner = np.repeat(np.arange(len(sizes)), counts)
        starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + self.begins[owner]
        chosen = at[starts]
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.chosen, self.low = chosen[first], starts[first]
        self.high = starts[np.r_[first[1:], len(starts)][:len(first)] - 1]
        self.owner = owner[first]

    def sides(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Two names per run, of its bucket with the text before and after it, and which of them apply.

        Runs that share a window share one that applies to both.
        """
        beyond = self.length - GRAM
        half = (beyond + 1) // 2
        before, after = self.chosen - self.low >= half, self.high + beyond - self.chosen >= half
        own = self.buckets[self.chosen]
        return (point(self.buckets[np.maximum(self.chosen - half, 0)], own), before,
                point(own, self.buckets[self.chosen + half] + np.uint64(1)), after)

    def names(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two buckets of twice GRAM bytes that together name the windows at some positions."""
        wide = lambda at: point(self.buckets[at], self.buckets[at + min(GRAM, self.length - GRAM)])
        return wide(starts), wide(starts + max(0, self.length - 2 * GRAM))


def _held(batches: Iterator[pd.DataFrame], table: np.ndarray) -> Iterator[pd.DataFrame]:
    """Rows whose key may be in a bit table."""
    for batch in batches:
        yield batch[may_hold(table, batch["key"].to_numpy(np.int64).view(np.uint64))]


def _each_slice(batches: Iterator[pd.DataFrame], length: int, part: int) -> Iterator[tuple]:
    """Windows of the texts, about ``part`` bytes at a time, with each part's key, number and offset."""
    held, size = [], 0
    def out() -> tuple:
        keys, numbers, offsets, texts = zip(*held)
        return Windows(list(texts), length), np.array(keys, np.int64), np.array(numbers, np.int64), np.array(offsets, np.int64)
    for batch in batches:
        for key, number, text in zip(batch["key"], batch["number"], batch["text"]):
            for offset in range(0, max(len(text) - length + 1, 0), part):
                held.append((key, number, offset, text[offset:offset + part + length - 1]))
                size += len(held[-1][-1])
                if size >= part:
                    yield out()
                    held, size = [], 0
    if held:
        yield out()


def merged(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
    """Byte ranges with those joined that touch; rows of one key stand together, in order."""
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (low[1:] > high[:-1])][:len(keys)])
    return pd.DataFrame({"key": keys[new], "low": low[new], "high": high[np.r_[new[1:], len(keys)][:len(new)] - 1]})


def _expand(runs: pd.DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """All windows of some runs: the row of each, its start in that row's text, and its names."""
    texts = runs["text"].tolist()
    counts = np.fromiter(map(len, texts), np.int64, len(texts)) - length + 1
    row = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = Windows(texts, length, choose=False)
    return row, at, *found.names(found.begins[row] + at)


def _first_key(buckets: np.ndarray, names: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return point(point(buckets, names), numbers)


def _earlier(runs: pd.DataFrame, length: int) -> pd.DataFrame:
    """What windows of smaller numbers cover in the runs of whole buckets."""
    row, at, one, two = _expand(runs, length)
    numbers = runs["number"].to_numpy(np.int64)[row]
    order = np.lexsort((numbers, two, one))
    same = np.r_[False, (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])]
    least = numbers[order][np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    found = np.sort(order[numbers[order] > least])
    row, at = row[found], runs["low"].to_numpy(np.int64)[row[found]] + at[found]
    first = np.flatnonzero(np.diff(row, prepend=-1))  # all windows of a run overlap
    return pd.DataFrame({"key": runs["key"].to_numpy(np.int64)[row[first]], "low": at[first],
                         "high": at[np.r_[first[1:], len(row)][:len(first)] - 1] + length})


def repeated_ranges(texts: DataFrame, searched: DataFrame, length: int = LENGTH, part: int = SLICE, hot: int = HOT) -> DataFrame:
    """Byte ranges that repeat a passage of a text with a smaller number: key, low, high.

    ``texts`` has key (a hash that tells rows apart), number (long) and text (binary);
    ``searched`` has the keys of those to look at (others may be left out or not). Ranges may overlap.

    Three rounds over the texts: the first finds the buckets that several texts share, with the text beside them. The
    second names the runs of windows in them and finds each name's first text; all later ones
    are repeats from end to end. The third refines what is left, window by window, in the
    buckets that hold different runs. What a round learned goes to the next as bit tables of
    fixed size; what passes these by chance is only looked at once more. Buckets with more
    than ``hot`` different runs are spread over many tasks.
    """
    share = lambda keys: texts.sparkSession.sparkContext.broadcast(key_bits(keys))
    wanted = share(searched)
    slices = lambda batches: _each_slice(_held(batches, wanted.value), length, part)

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        for found, *_ in slices(batches):
            left, before, right, after = found.sides()
            names, owner = np.r_[left[before], right[after]], np.r_[found.owner[before], found.owner[after]]
            order = np.lexsort((names, owner))
            names, owner = names[order], owner[order]
            yield names[np.r_[True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])][:len(names)]]

    shared = share(repeated_keys(texts, sampled))

    def in_shared(found: Windows) -> tuple[np.ndarray, ...]:
        """Runs in shared buckets, their buckets, and names made of their first and last window."""
        buckets = found.buckets[found.chosen]
        left, before, right, after = found.sides()
        at = np.flatnonzero(before & may_hold(shared.value, left) | after & may_hold(shared.value, right))
        (a, b), (c, d) = found.names(found.low[at]), found.names(found.high[at])
        return at, buckets[at], point(point(a, d), point(c, b) + (found.high[at] - found.low[at]).astype(np.uint64))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found, _, numbers, _ in slices(batches):
            at, buckets, names = in_shared(found)
            yield pd.DataFrame({"bucket": buckets.view(np.int64), "name": names.view(np.int64), "number": numbers[found.owner[at]]})

    firsts = stored(texts.mapInPandas(runs, "bucket long, name long, number long")
                    .groupBy("bucket", "name").agg(F.min("number").alias("number")))
    first = share(firsts.mapInPandas(lambda batches: (pd.DataFrame({"key": _first_key(
        *[b[c].to_numpy(np.int64).view(np.uint64) for c in ("bucket", "name", "number")]).view(np.int64)}) for b in batches), "key long"))
    sizes = stored(firsts.groupBy(F.col("bucket").alias("key")).agg(F.count("*").alias("runs")).where("runs > 1"))
    mixed, large = share(sizes), share(sizes.where(F.col("runs") > hot))

    def last_round(batches: Iterator[pd.DataFrame], spread: bool) -> Iterator[pd.DataFrame]:
        """Ranges that are repeats for sure (with an empty text), and runs to look into: those of
        large buckets if ``spread``, else those of all others. Without a text: equal to all in its bucket."""
        for found, keys, numbers, offsets in slices(batches):
            at, buckets, names = in_shared(found)
            owner, low, high = found.owner[at], found.low[at], found.high[at] + length
            shift = (offsets - found.begins)[owner]
            later = ~may_hold(first.value, _first_key(buckets, names, numbers[owner].view(np.uint64)))
            if not spread:
                sure = merged(keys[owner[later]], (low + shift)[later], (high + shift)[later])
                yield sure.assign(bucket=sure["key"], number=0, text=b"")
            left = np.flatnonzero(~later & (may_hold(large.value, buckets) == spread))
            refine = may_hold(mixed.value, buckets[left])
            yield pd.DataFrame({
                "key": keys[owner[left]], "low": (low + shift)[left], "high": (high + shift)[left],
                "bucket": buckets[left].view(np.int64), "number": numbers[owner[left]],
                "text": [found.data[a:b] if r else None for r, a, b in zip(refine.tolist(), low[left].tolist(), high[left].tolist())]})

    def within_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "bucket"):
            size = rows["text"].str.len()
            alike = rows[size.isna()]  # more than one of a bucket passed as the first by chance
            later = alike[alike["number"] > alike.groupby("bucket")["number"].transform("min")]
            yield pd.concat([rows[size == 0], later])[["key", "low", "high"]]
            if (size > 0).any():
                yield _earlier(rows[size > 0], length)

    ranges = (texts.mapInPandas(lambda batches: last_round(batches, False), FOUND)
              .repartition("bucket").sortWithinPartitions("bucket").mapInPandas(within_buckets, RANGE))
    if sizes.where(F.col("runs") > hot).isEmpty():
        return ranges

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, at, one, two = _expand(batch, length)
            yield pd.DataFrame({"one": one.view(np.int64), "two": two.view(np.int64), "number": batch["number"].to_numpy()[row],
                                "key": batch["key"].to_numpy()[row], "low": batch["low"].to_numpy()[row] + at})

    spread = texts.mapInPandas(lambda batches: last_round(batches, True), FOUND).where("text IS NOT NULL")
    single = spread.mapInPandas(windows, "one long, two long, number long, key long, low long")
    least = stored(single.groupBy("one", "two").agg(F.min("number").alias("first"), F.max("number").alias("_last"))
                   .where("first < _last").drop("_last"))
    wide = (single.join(least, ["one", "two"]).where("number > first")
            .select("key", "low", (F.col("low") + length).alias("high")))
    return ranges.unionByName(wide)


def _cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Take the ranges out of each text."""
    for batch in rows:
        out = []
        for key, text, lows, highs in zip(batch["key"], batch["text"], batch["lows"], batch["highs"]):
            order = np.argsort(lows, kind="stable")
            low, reach = lows[order], np.maximum.accumulate(highs[order])
            new = np.flatnonzero(np.r_[True, low[1:] > reach[:-1]])
            begins, ends = low[new], reach[np.r_[new[1:], len(low)] - 1]
            kept = [text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)])]
            left = b"".join(kept)
            out.append((key, int((ends - begins).sum()), len(new), left, hashlib.sha256(left).hexdigest()))
        yield pd.DataFrame(out, columns=["key", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame, length: int = LENGTH, part: int = SLICE, hot: int = HOT) -> DataFrame:
    """Take out of every document each byte that lies in a passage of ``length`` bytes which a
    document with a smaller doc_id also holds.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs), and
    kept (the remaining bytes; null where nothing was removed) and kept_sha256. Texts are
    judged as they came, as UTF-8 bytes; no text is an empty one. Rows without a doc_id come
    after all others. Rows that share a doc_id, or have none, take nothing from each other.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    number = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    key = F.xxhash64("doc_id", text)
    rows = stored(docs.select("doc_id", number.alias("number"), key.alias("key"), F.octet_length(text).cast("long").alias("n_bytes"),
                              F.sha2(text, 256).alias("sha")))
    # Of equal texts only the first is searched; all of another one is a repeat.
    heads = stored(rows.groupBy("sha").agg(F.min("number").alias("head")))
    known = rows.join(heads, "sha")
    texts = docs.select(key.alias("key"), number.alias("number"), text.alias("text"))
    ranges = stored(repeated_ranges(texts, known.where("number = head").select("key"), length, part, hot).groupBy("key")
                    .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs")))
    touched = texts.select("key", "text")
    if (ranges.agg(F.sum(F.size("lows"))).first()[0] or 0) <= SENT:
        ranges = F.broadcast(ranges)
    else:  # only texts with ranges are shuffled
        table = docs.sparkSession.sparkContext.broadcast(key_bits(ranges.select("key")))
        touched = touched.mapInPandas(lambda batches: _held(batches, table.value), "key long, text binary")
    result = "key long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    cut = (touched.join(ranges, "key").mapInPandas(_cut, result)
           .groupBy("key").agg(*[F.first(c).alias(c) for c in ("n_removed", "n_spans", "kept", "kept_sha256")]))
    copy = (F.col("number") > F.col("head")) & (F.col("n_bytes") >= length)
    cut_out = lambda name, whole, none: F.when(copy, whole).otherwise(F.coalesce(name, none))
    return (known.join(cut, "key", "left")
            .select("doc_id", "n_bytes", cut_out("n_removed", F.col("n_bytes"), F.lit(0)).alias("n_removed"),
                    cut_out("n_spans", F.lit(1), F.lit(0)).alias("n_spans"),
                    F.when(copy, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
                    F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from every document."""
    return without_repeats(read_documents(spark, folder)).drop("kept")
