"""Quality classifier: a generalised additive model with pairwise interactions."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.llm.common import read_documents

FEATURES = ("characters", "words", "word_length", "upper", "digits", "exclamations", "symbols", "bars", "stops",
            "line_words", "distinct_words", "echoes", "repeated_lines", "longest_word")
#: Labelled rows a model is fitted on at most, drawn by hash.
SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 10
ROUNDS = 120
RATE = 0.15


def text_features(text: str | None) -> list[float]:
    """Measures of one whole text, in the order of ``FEATURES``."""
    text = text or ""
    bytes_ = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    share = lambda codes: float(bytes_[list(codes)].sum()) / max(1, len(text))
    words, lines = text.split(), [x for x in text.split("\n") if x.strip()]
    n = max(1, len(words))
    upper = sum(map(str.isupper, words)) / n
    return [np.log1p(len(text)), np.log1p(len(words)), sum(map(len, words)) / n, upper, share(b"0123456789"),
            share(b"!?"), share(b"#*$%&<>@^~{}[]\\"), share(b"|"), share(b".,;:"), np.log1p(n / max(1, len(lines))),
            len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / max(1, len(lines)),
            np.log1p(max(map(len, words), default=0))]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; a score is the sum of the bins' entries."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(rows)))) if len(rows) else np.zeros(0)


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best single cut of a histogram."""
    g, h = gradient.cumsum(), weight.cumsum()
    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over one histogram, as a value per bin."""
    if depth and len(gradient) > 1:
        gain, cut = _best_cut(gradient, weight)
        if gain > 1e-6:
            return np.r_[_leaves(gradient[:cut], weight[:cut], depth - 1), _leaves(gradient[cut:], weight[cut:], depth - 1)]
    return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut of the first feature, then one of the second on each side: gain and values.

    Tries all cuts of the first with the best of the second, as an interaction may not show
    in either feature alone.
    """
    def below(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        g, h = g.cumsum(0).cumsum(1)[:-1], h.cumsum(0).cumsum(1)[:-1]
        return (g[:, :-1] ** 2 / (h[:, :-1] + 1) + (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)).max(axis=1)

    cut = int((below(gradient, weight) + below(gradient[::-1], weight[::-1])[::-1]).argmax()) + 1
    values, gain = np.empty_like(gradient), 0.0
    for side in (slice(0, cut), slice(cut, None)):
        g, h = gradient[side].sum(0), weight[side].sum(0)
        leaves = _leaves(g, h, 1)
        values[side] = leaves
        gain += float((leaves * g).sum())
    return gain, values


def fit_additive(rows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Boost shallow trees feature by feature in turn, then over the most telling pairs.

    Each tree sees one feature (or one pair), so their sum is one lookup table per feature
    (or pair). With labels of one kind, or none, the model returns their share.
    """
    inner = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, inner)) if len(rows) else np.zeros(0) for column in rows.T]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(rate / (1 - rate))), np.zeros((len(edges), BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(rows)
    margin = model.margin(bins)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for i in range(len(edges)):
            step = RATE * _leaves(*slopes(bins[:, i], BINS), 2)
            model.single[i] += step
            margin += step[bins[:, i]]
    cells = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(len(edges)), 2)}
    square = lambda at: [x.reshape(BINS, BINS) for x in slopes(cells[at], BINS * BINS)]
    chosen = sorted(cells, key=lambda at: -_quarters(*square(at))[0])[:pairs]
    model.pairs = {at: np.zeros((BINS, BINS)) for at in chosen}
    for _ in range(rounds // 2):
        for at in chosen:
            step = RATE * _quarters(*square(at))[1]
            model.pairs[at] += step
            margin += step.ravel()[cells[at]]
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents (text, label), drawn by a hash of doc_id.

    ``learn`` says which labels may be used. Only the drawn ids are broadcast.
    """
    drawn = (labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
            .select("text", F.col("_label").alias("label")))


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents; Spark measures the texts, the fit sees only the measures."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    found = labelled_sample(docs, labels, "quality", learn, rows).select("label", measured("text").alias("x")).collect()
    found.sort()
    return fit_additive(np.array([r.x for r in found], float).reshape(-1, len(FEATURES)), np.array([r.label for r in found]))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """Probability that a text is of good quality; no text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([text_features(t) for t in texts], float).reshape(-1, len(FEATURES))))
    return score(text)


def quality_learners() -> Column:
    """Labels a model may learn from; the rest (about a third of all ids) is held out."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents scored at ``least`` or higher; columns stay as they are."""
    return docs.where(quality_score(fit_quality(docs, labels, quality_learners()), docs["text"]) >= least)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, folder)
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), quality_learners())
    return (docs.select("doc_id", (~quality_learners()).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
