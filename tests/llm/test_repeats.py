"""Repeated passages against a plain search of every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from palaver.llm import repeats

SCHEMA = "doc_id long, text string, key long, number long, kept string"


def plain(rows, length):
    texts = [(2 ** 63 if i is None else i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in texts:
        for s in range(len(t) - length + 1):
            first[t[s:s + length]] = min(i, first.get(t[s:s + length], i))
    out = []
    for (doc, _), (i, t) in zip(rows, texts):
        gone = np.zeros(len(t) + 2, bool)
        for s in range(len(t) - length + 1):
            if first[t[s:s + length]] < i:
                gone[s + 1:s + length + 1] = True
        kept = bytes(b for b, g in zip(t, gone[1:]) if not g)
        out.append((doc, len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def invented(seed):
    """Made-up texts: shared and overlapping passages, copies, runs of one letter, odd rows."""
    draw = random.Random(seed)
    fresh = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [fresh(draw.randrange(30, 200)) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = []
        for _ in range(draw.randrange(5)):
            p = draw.choice(passages)
            a = draw.randrange(len(p) // 2)
            parts += [fresh(draw.randrange(40)), p[a:a + draw.randrange(20, 200)]]
        rows.append((i * 7 % 121, "".join(parts)))
    rows += [(rows[3][0], rows[5][1]), (None, rows[8][1]), (None, passages[0]), (None, rows[8][1]), rows[4], rows[4], (500, None), (501, ""),
             (2, "x" * 3000), (900, "x" * 70 + "y" + "x" * 49), (901, "ab" * 400), (3, "ba" * 60), (902, passages[2][:49])]
    return rows + [(200 + i, passages[1]) for i in range(20)]


@pytest.mark.parametrize("length,part,hot", [(50, 1 << 20, 10 ** 6), (50, 64, 1), (27, 1 << 20, 5), (64, 500, 10 ** 6)])
def test_removed_bytes_match_a_plain_search(spark, length, part, hot):
    rows = invented(length)
    docs = spark.createDataFrame([(i, t, 1, 2, "clash") for i, t in rows], SCHEMA).repartition(5)
    found = repeats.without_repeats(docs, length, part, hot).drop("kept").collect()
    assert sorted(map(tuple, found), key=str) == plain(rows, length)


def test_no_rows(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_full_bit_tables_change_nothing(spark, monkeypatch):
    """With tables of 64 bits nearly every key passes by chance."""
    small = repeats.key_bits
    monkeypatch.setattr(repeats, "key_bits", lambda keys: small(keys, 6))
    rows = invented(9)
    found = repeats.without_repeats(spark.createDataFrame([(i, t, 1, 2, "clash") for i, t in rows], SCHEMA)).drop("kept")
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, 50)


def test_short_phrases_shared_by_chance_are_not_looked_into():
    """Texts that share 30 bytes have the bucket in common, but no name of it with its neighbourhood."""
    draw = random.Random(3)
    fresh = lambda n: bytes(draw.choices(range(97, 123), k=n))
    def names(texts):
        found = repeats.Windows(texts)
        left, before, right, after = found.sides()
        assert (before | after).all()
        return [set(left[before & (found.owner == i)]) | set(right[after & (found.owner == i)]) for i in range(2)]
    for _ in range(200):
        short, long = fresh(30), fresh(50)
        a, b = names([fresh(60) + short + fresh(60), fresh(70) + short + fresh(50)])
        assert not a & b
        a, b = names([fresh(60) + long + fresh(60), fresh(70) + long + fresh(50)])
        assert a & b
