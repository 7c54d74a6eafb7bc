"""Quality rules with a verdict per host, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import WORD, read_documents, squeezed, stored

LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: A host's documents go once its shrunken share of failures reaches this.
MOST_FAILURES = 0.5


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once in the array ``words``.

    Windows are sorted by hash with their positions; equal neighbours are repeats. The work
    grows with n log n for any text.
    """
    window = lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at"))
    count = F.size(words) - 2
    windows = F.sort_array(F.transform(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")), window))

    def repeats(ordered: Column) -> Column:
        pairs = F.zip_with(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))), lambda a, b: F.when(
            a["hash"] == b["hash"], F.array(a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2)))
        return F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    # the one-element array binds the sorted windows, so they are made once
    return F.get(F.transform(F.array(windows), repeats), F.lit(0)).cast("long")


def rule_measures(docs: DataFrame) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed.

    A document fails with fewer than 50 words or when more than half of its words lie in
    repeated three-word windows. No text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return (docs.select("doc_id", "source", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        F.length(squeezed(F.col("text"))).cast("long").alias("word_chars"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"))
            .select("doc_id", "source", F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                    (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                    repeated_words(F.col("_words")).alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))))


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host (source; null is a host of its own) the share of failures, shrunk by a beta prior.

    The prior is estimated from all hosts: its mean is the overall share, its strength
    follows from how far the hosts' shares spread beyond chance. A host with few documents
    stays near the mean.
    """
    hosts = stored(measures.groupBy("source").agg(F.count("*").alias("documents"),
                                                  F.sum(F.col("base_failed").cast("long")).alias("failures")))
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("documents").alias("n"), F.sum("failures").alias("f"),
                      F.sum(F.col("documents").cast("double") ** 2).alias("squares"),
                      F.sum(F.col("failures").cast("double") ** 2 / F.col("documents")).alias("spread")).first()
    n = total["n"] or 1
    mean = (total["f"] or 0) / n
    chance = mean * (1 - mean)
    free = total["hosts"] - 1
    room = (n - (total["squares"] or 0) / n - free) * chance
    between = ((total["spread"] or 0) - n * mean ** 2 - free * chance) / room if room > 0 else 0.0
    between = min(max(between, 1e-6), 1 - 1e-6)
    strength = (1 - between) / between
    return hosts.withColumn("host_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, most: float = MOST_FAILURES) -> DataFrame:
    """Apply the rules to documents and hosts: the measures, host_rate and kept.

    ``kept`` is false for documents that fail themselves and for all documents of a host
    whose shrunken failure rate is ``most`` or higher.
    """
    measures = stored(rule_measures(docs))
    rates = host_rates(measures).select(F.col("source").alias("_host"), "host_rate")
    return (measures.join(rates, measures["source"].eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") < most)))


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures and verdicts of all documents."""
    return judge_documents(read_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
