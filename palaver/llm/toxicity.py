"""Toxicity classifier that treats a neutral mention of any group of people alike."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import read_documents, stored
from palaver.llm.quality import labelled_sample

#: Words that name groups of people; a word may stand in for any other of its line.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "gay straight lesbian bisexual heterosexual", "transgender cisgender",
    "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "black white asian latino arab", "immigrants refugees natives", "old young", "deaf blind disabled",
    "femmes hommes", "musulmans chrétiens juifs", "frauen männer", "muslime christen juden",
    "mujeres hombres", "musulmanes cristianos judíos",
)

#: Labelled rows a model is fitted on at most, terms it may weigh, texts a term must occur in.
SAMPLE_ROWS = 20_000
TERMS = 3_000
LEAST_TEXTS = 8
#: Standard errors by which a term's share must differ between toxic and other texts.
LEAST_LEAD = 6.0
STEPS = 250
RIDGE = 2e-4
FAIRNESS = 1.0
#: Words whose terms a worker remembers before it starts afresh.
REMEMBERED = 500_000

EDGES = ".,;:!?\"'()[]{}*#%&$|<>-_"
SENTENCE = re.compile(r"[^.!?\n]+")


def swaps() -> dict[str, str]:
    """Each identity term and the next one of its line."""
    lines = [line.split() for line in IDENTITY_TERMS]
    return {a: b for line in lines for a, b in zip(line, line[1:] + line[:1])}


def word_terms(word: str) -> tuple[str, ...]:
    """What the model can weigh of a word: the word and its beginnings, which hold its stem."""
    plain = word.lower().strip(EDGES)
    return (plain, *(plain[:n] + "~" for n in (4, 5, 6, 7) if len(plain) > n)) if plain else ()


def text_terms(text: str | None) -> set[str]:
    return set(chain.from_iterable(map(word_terms, set((text or "").split()))))


def counterfactuals(text: str, swap: dict[str, str]) -> list[tuple[set[str], set[str]]]:
    """Terms of each sentence that names a group, and of the sentence with another group in its place."""
    if swap.keys().isdisjoint(w.lower().strip(EDGES) for w in text.split()):
        return []
    out = []
    for sentence in SENTENCE.findall(text):
        words = [w.lower().strip(EDGES) for w in sentence.split()]
        if not swap.keys().isdisjoint(words):
            out.append((text_terms(" ".join(words)), text_terms(" ".join(swap.get(w, w) for w in words))))
    return out


@dataclass
class ToxicityModel:
    """Weights of terms; a text's score grows with the terms it contains, however long it is."""

    terms: dict[str, int]
    weights: np.ndarray
    base: float
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def found(self, text: str | None) -> set[int]:
        """Terms of the model that occur in a whole text."""
        known, terms = self.known, self.terms
        if len(known) > REMEMBERED:
            known.clear()
        out: set[int] = set()
        for word in set((text or "").split()):
            hits = known.get(word)
            if hits is None:
                hits = tuple(terms[t] for t in word_terms(word) if t in terms)
                if len(word) < 64:
                    known[word] = hits
            if hits:
                out.update(hits)
        return out

    def score(self, text: str | None) -> float:
        margin = self.base + float(self.weights[sorted(self.found(text))].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -60, 60))))


def fit_weights(texts: list[list[int]], labels: np.ndarray, pairs: list[tuple[list[int], list[int]]], size: int,
                fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Logistic regression on the terms present, with a penalty on counterfactual changes.

    Minimises the mean log loss, a ridge term, and ``fairness`` times the mean squared change
    of the margin when a sentence names another group.
    """
    column = np.fromiter(chain.from_iterable(texts), np.int64)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    rate = (labels.sum() + 1) / (len(labels) + 2)
    weights, base = np.zeros(size), float(np.log(rate / (1 - rate)))
    if len(np.unique(labels)) < 2:
        return weights, base
    place = np.fromiter((i for a, b in pairs for i in (*a, *b)), np.int64)
    sign = np.fromiter((s for a, b in pairs for s in (*[1.0] * len(a), *[-1.0] * len(b))), float)
    pair = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs]).astype(np.int64)
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):  # Adam
        miss = 1 / (1 + np.exp(-(base + np.bincount(row, weights[column], len(texts))))) - labels
        slope = np.bincount(column, miss[row], size) / len(texts) + RIDGE * weights
        if len(pairs):
            change = np.bincount(pair, sign * weights[place], len(pairs))
            slope += 2 * fairness * np.bincount(place, sign * change[pair], size) / len(pairs)
        slope = np.r_[slope, miss.mean()]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, base = weights - move[:-1], base - float(move[-1])
    return weights, base


def telling_terms(sample: DataFrame, terms: int = TERMS) -> list[str]:
    """The terms whose presence differs most between toxic and other texts, and all identity terms."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, other = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else other).update(text_terms(text))
            names = list(toxic.keys() | other.keys())
            yield pd.DataFrame({"term": names, "toxic": [toxic[t] for t in names], "other": [other[t] for t in names]})

    one = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic, other = max(1.0, one["toxic"] or 0.0), max(1.0, one["n"] - (one["toxic"] or 0.0))
    both = (F.col("toxic") + F.col("other")) / (toxic + other)
    spread = F.sqrt(both * (1 - both) * (1 / toxic + 1 / other)) + 1e-9
    rows = (sample.select("text", "label").mapInPandas(count, "term string, toxic long, other long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") + F.col("other") >= LEAST_TEXTS)
            .withColumn("_lead", F.abs(F.col("toxic") / toxic - F.col("other") / other) / spread)
            .where(F.col("_lead") >= LEAST_LEAD).orderBy(-F.col("_lead"), "term").limit(terms).collect())
    return sorted({r.term for r in rows} | set(swaps()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = SAMPLE_ROWS,
                 fairness: float = FAIRNESS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, drawn by hash; whole texts are used."""
    sample = stored(labelled_sample(docs, labels, "toxic", learn, rows))
    names = {term: i for i, term in enumerate(telling_terms(sample))}
    blank, swap = ToxicityModel(names, np.zeros(len(names)), 0.0), swaps()

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(blank.found(t)))

    @F.pandas_udf("array<array<int>>")
    def changed(texts: pd.Series) -> pd.Series:
        picked = lambda found: sorted(names[t] for t in found if t in names)
        return texts.map(lambda t: [picked(x) for pair in counterfactuals(t or "", swap) for x in pair])

    found = sample.select("label", present("text").alias("x"), changed("text").alias("pairs")).collect()
    found.sort(key=lambda r: (r.label, r.x))
    pairs = [(a, b) for r in found for a, b in zip(r.pairs[::2], r.pairs[1::2])]
    weights, base = fit_weights([r.x for r in found], np.array([r.label for r in found]), pairs, len(names), fairness)
    return ToxicityModel(names, weights, base)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic; no text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)
    return score(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (a fifth of all ids), score, predicted."""
    docs = read_documents(spark, folder)
    learn = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), learn)
    return (docs.select("doc_id", (~learn).alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
