"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from palaver.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count long"


def plain(rows, support, longest, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        chosen = [p for p, a in found.items() if len(p) > 1 and a >= support]
        inside = {q[i:i + n] for q in chosen for n in range(2, len(q)) for i in range(len(q) - n + 1) if found[q] >= found[q[i:i + n]]}
        scored = []
        for p in chosen:
            if p not in inside:
                a, n = found[p], total[lang]
                score, cut = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = ["Sun", "river", "é", "of", "the", "stone", "tree x", "a", "big", "cloud"]
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", " \r\n", ". ", "!"]) for _ in range(draw.randrange(60)))
        rows.append((text + (" new york city of the big apple" if i % 4 == 0 else ""), ["en", "de", None][i % 7 % 3]))
    return rows + [(None, "en"), ("", "fr"), (" \n ", "fr"), ("the " * 3000, "en"), ("x" * 9000, None)] + rows[:9]


@pytest.mark.parametrize("shards,size", [(24, 10 ** 6), (2, 10 ** 6), (2, 100)])
def test_collocations_match_plain_counts(spark, rows, shards, size):
    docs = spark.createDataFrame([(i, t, lang, "clash", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(6)
    found = sorted(map(tuple, phrases.collocations(docs, 12, 5, 40, shards, size).collect()))
    assert found == plain(rows, 12, 5, 40) and len(found) > 60


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    big = 3 * 10 ** 12 + 1
    found = spark.createDataFrame([("en", b"a b", 2, big), ("en", b"a", 1, big + 1), ("en", b"b", 1, big)], "lang string, phrase binary, length int, count long")
    totals = spark.createDataFrame([("en", 7 * 10 ** 12)], "lang string, n long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (found, totals))
    assert phrases.collocations(found).first().score == 1000 * big * 7 * 10 ** 12 // ((big + 1) * big)


def test_no_rows_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_memory_is_bounded_within_a_partition():
    """A partition far larger than a shard is worked on in many shards, each text in one of them."""
    texts = [f"a{i} b, c".encode() for i in range(1000)]
    sizes = []
    batches = (pd.DataFrame({"lang": "en", "text": texts[at:at + 100]}) for at in range(0, 1000, 100))
    every = np.full(1, -1, np.int64).view(np.uint64)
    assert not list(phrases.each_shard(batches, every, 50, lambda shard: sizes.append(shard.size) or iter(())))
    assert sum(sizes) == 3000 and max(sizes) <= 52


def test_one_partition_in_many_shards_gives_the_same_phrases(spark, rows):
    docs = spark.createDataFrame([(i, t, lang, "clash", 1) for i, (t, lang) in enumerate(rows)], SCHEMA).coalesce(1)
    found = sorted(map(tuple, phrases.collocations(docs, 12, 5, 40, 1, 1500).collect()))
    assert found == plain(rows, 12, 5, 40)
