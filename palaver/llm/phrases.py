"""Phrases that belong together: mined shard by shard, counted over everything, then scored."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest as digest

from palaver.llm.common import key_bits, may_hold, read_documents, stored, table_shift

SUPPORT = 100
LONGEST = 5
BEST = 2000
#: Partitions to mine at most while the corpus is small, and the words that a shard may hold in memory.
SHARDS = 24
SHARD_WORDS = 6_000_000
#: Parts in which a shard's phrases of one length are sorted, so that little is in memory at once.
PARTS = 8
#: Tables of rows per language are joined in so many copies, so a hot language is spread.
SALTS = 32

UNKNOWN = "und"
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


def tokens(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only), with b"." where a piece of text ends."""
    return text.lower().translate(ENDS).replace(b".", b" . ").split()


def language_seed(lang: str) -> int:
    """Seed of a language's word hashes."""
    return xxhash.xxh32_intdigest(lang)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word per language: lang, phrase, key (a hash), count."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"]):
                found[lang].update(tokens(text))
            for lang, words in found.items():
                del words[b"."]
                seed = language_seed(lang)
                yield pd.DataFrame({"lang": lang, "phrase": list(words), "count": list(words.values()),
                                    "key": np.array([digest(w, seed) for w in words], np.uint64).view(np.int64)})
    return (_texts(docs).mapInPandas(count, "lang string, phrase binary, count long, key long")
            .groupBy("lang", "phrase", "key").agg(F.sum("count").alias("count")))


class Shard:
    """Texts of up to ``most`` words as one array of word numbers; -1 where no phrase goes on.

    The text that reaches ``most`` is the last one taken from ``rows`` (lang, text).
    """

    def __init__(self, rows: Iterator[tuple[str, bytes]], frequent: np.ndarray, most: int) -> None:
        self.words: list[tuple[str, bytes]] = []
        self.size = 0
        keys: list[int] = []
        shard, table, shift = self, memoryview(frequent), table_shift(frequent)

        class Numbers(dict):
            """Word numbers of one language; rare words are as good as an end."""

            def __init__(self, lang: str) -> None:
                super().__init__({b".": -1})
                self.lang, self.seed = lang, language_seed(lang)

            def __missing__(self, word: bytes) -> int:
                key = digest(word, self.seed)
                at = key >> shift
                if table[at >> 6] >> (at & 63) & 1:  # may_hold() for one key
                    self[word] = number = len(keys)
                    keys.append(key)
                    shard.words.append((self.lang, word))
                    return number
                return -1

        numbers, parts = {}, [np.full(1, -1, np.int32)]
        for lang, text in rows:
            found = tokens(text) + [b"."]
            if lang not in numbers:
                numbers[lang] = Numbers(lang)
            parts.append(np.fromiter(map(numbers[lang].__getitem__, found), np.int32, len(found)))
            self.size += len(found) - found.count(b".")
            if self.size >= most:
                break
        self.ids = np.concatenate(parts)
        self.keys = np.array(keys, np.uint64)

    def phrase_keys(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases at some positions, alike in all shards."""
        keys = self.keys[self.ids[starts]]
        for step in range(1, length):
            keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + self.keys[self.ids[starts + step]]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return keys ^ (keys >> np.uint64(32))

    def phrases(self, longest: int, keep: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> Iterator[tuple]:
        """Distinct phrases with their counts, length by length: length, a position, count.

        ``keep`` chooses among them by position, count and length. A longer phrase is looked
        at only where both its beginning and its end were kept.
        """
        last = self.ids
        for length in range(2, longest + 1):
            starts = np.flatnonzero((last[:-1] >= 0) & (last[1:] >= 0)).astype(np.int32)
            size, named = int(last.max()) + 1, 0
            following = np.full(len(last), -1, np.int32)
            for part in range(PARTS):
                some = starts[last[starts] % PARTS == part]
                if not len(some):
                    continue
                pairs = last[some].astype(np.int64) * size + last[some + 1]
                order = np.argsort(pairs, kind="stable")
                pairs = pairs[order]
                first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
                counts, at = np.diff(first, append=len(pairs)), some[order[first]]
                kept = keep(at, counts, length)
                yield length, at[kept], counts[kept]
                following[some[order]] = np.repeat(np.where(kept, named + np.cumsum(kept) - 1, -1), counts)
                named += int(kept.sum())
            last = following


def each_shard(batches: Iterator[pd.DataFrame], frequent: np.ndarray, most: int,
               work: Callable[[Shard], Iterator[pd.DataFrame]]) -> Iterator[pd.DataFrame]:
    """Work on a partition's texts shard by shard, so that memory doesn't grow with the partition."""
    rows = (row for batch in batches for row in zip(batch["lang"], batch["text"]))
    while (shard := Shard(rows, frequent, most)).size:
        yield from work(shard)
        del shard  # before the next one is read


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, shards: int = SHARDS,
                     shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``support`` times in their language.

    Words are counted first. Then the texts are mined in shards of ``shard_words`` words (the
    scan's partitions, put together without a shuffle and cut where they hold more): a phrase
    with the full support reaches a shard's share of it in some shard, so what no shard finds
    locally frequent is out, and so is what the shards' counts, with all that they may have
    left out, can't bring to the support. A last pass counts the other phrases everywhere.
    The shards learn of these as a bit table of fixed size; phrases that pass it by chance are
    counted as exactly as others.

    ``support`` should grow with the corpus: with more than ``support`` shards all phrases of
    frequent words are sent as hashes, which stays right but costs more.

    Returns lang, phrase (words as binary, space-joined), length, count; and n per lang.
    """
    words = stored(count_words(docs))
    totals = stored(words.groupBy("lang").agg(F.sum("count").alias("n")))
    total = totals.agg(F.sum("n")).first()[0] or 0
    session = docs.sparkSession.sparkContext
    often = words.where(F.col("count") >= support)
    frequent = session.broadcast(key_bits(often.select("key")))

    def mine(shard: Shard) -> Iterator[pd.DataFrame]:
        missed = (support * shard.size - 1) // total  # occurrences that a phrase may have here unnoticed
        yield pd.DataFrame({"key": [0], "more": [0], "missed": [missed]})
        for length, starts, counts in shard.phrases(longest, lambda at, counts, n: counts > missed):
            yield pd.DataFrame({"key": shard.phrase_keys(starts, length).view(np.int64), "more": counts - missed, "missed": 0})

    texts = _texts(docs).coalesce(max(shards, -(-total // shard_words)))
    mined = stored(texts.mapInPandas(lambda batches: each_shard(batches, frequent.value, shard_words, mine), "key long, more long, missed long"))
    missed = mined.agg(F.sum("missed")).first()[0] or 0
    candidates = session.broadcast(key_bits(mined.groupBy("key").agg(F.sum("more").alias("more"))
                                            .where(F.col("more") + missed >= support).select("key")))

    def count(shard: Shard) -> Iterator[pd.DataFrame]:
        known = lambda at, counts, length: may_hold(candidates.value, shard.phrase_keys(at, length))
        for length, starts, counts in shard.phrases(longest, known):
            for at in range(0, len(starts), 100_000):
                runs = [shard.ids[s:s + length].tolist() for s in starts[at:at + 100_000].tolist()]
                yield pd.DataFrame({"lang": [shard.words[run[0]][0] for run in runs],
                                    "phrase": [b" ".join([shard.words[i][1] for i in run]) for run in runs],
                                    "length": length, "count": counts[at:at + 100_000]})

    phrases = (texts.mapInPandas(lambda batches: each_shard(batches, frequent.value, shard_words, count), "lang string, phrase binary, length int, count long")
               .groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count")).where(F.col("count") >= support))
    return stored(phrases.unionByName(often.select("lang", "phrase", F.lit(1).alias("length"), "count"))), totals


def _with_total(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add n of each row's language; a hot language's rows meet one of several copies of its total."""
    copies = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("_salt", F.pmod(F.hash("phrase"), F.lit(SALTS))).join(copies, ["lang", "_salt"]).drop("_salt")


def collocations(docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, best: int = BEST, shards: int = SHARDS,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """The best-scored phrases per language.

    A phrase is cut in two where it holds together least: of all cuts the lowest
    1000 * a * n / (l * r) counts, with a, l and r the occurrences of the phrase and its two
    parts and n all words of the language. Phrases that always stand inside one longer
    phrase are left out.

    Returns lang, rank, phrase, a, l, r, n, score. No language counts as ``und``; no text has
    no words; an empty table gives no rows. Repeated rows count as often as they stand there.
    """
    found, totals = frequent_phrases(docs, support, longest, shards, shard_words)
    words = F.split(F.col("phrase").cast("string"), " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    size = F.col("length")
    longer = (found.where("length > 2")
              .select("lang", "count", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("_longer")))
    counts = found.select("lang", F.col("phrase").cast("string").alias("phrase"), "length", F.col("count").alias("a"))
    candidates = stored(counts.where("length > 1").join(longer, ["lang", "phrase"], "left")
                        .where("_longer IS NULL OR _longer < a").drop("_longer"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"_first": F.array_join(F.slice(F.split("phrase", " "), F.lit(1), F.col("cut")), " "),
                             "_rest": F.array_join(F.slice(F.split("phrase", " "), F.col("cut") + 1, size), " ")})
    for name, side in (("l", "_first"), ("r", "_rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    score = F.expr("(1000 * cast(a as decimal(38,0)) * cast(n as decimal(38,0))) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    lowest = (_with_total(cuts, totals).withColumn("score", score).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("_low")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "_low.l", "_low.r", "n", "_low.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents that hold together best, per language."""
    return collocations(read_documents(spark, folder))
