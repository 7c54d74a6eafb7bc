"""Text jobs on small invented documents: nulls, empty and long texts, ties, repeated rows, extra columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from palaver.llm import (backoff, exact, host_rules, mixing, quality, segmentation, sharding, simhash, token_counts,
                         toxicity)
from palaver.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, _text string"
WORDS = "sun river stone Tree cloud lamp paper green salt wind road bridge".split()


def invented(count: int = 240, seed: int = 3) -> list[tuple]:
    """Made-up documents: a hot source, copies, near copies, blanks, one very long word."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        text = " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(draw.randrange(5, 120)))
        if i % 7 == 3:
            text = rows[draw.randrange(i)][1]
        if i % 11 == 5 and rows[i - 1][1]:
            text = rows[i - 1][1] + "\n end"
        if i % 40 == 9:
            text = [None, "", " \t\n", "x" * 5000, "é " * 400, "a b ▁ 語"][i // 40 % 6]
        rows.append((i, text, "en", None if i % 10 == 4 else "hot" if i % 3 else f"s{i % 5}", None, "clash", None, "clash"))
    return rows


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_groups_match_a_plain_comparison(docs, rows, empty):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), i))
    found = {r.doc_id: r for r in exact.exact_groups(docs).collect()}
    for i, text, *_ in rows:
        same = groups[squeeze(text)]
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept) == (min(same)[1], len(same), min(same)[1] == i)
        assert r.text_sha256 == hashlib.sha256(squeeze(text).encode()).hexdigest()
    kept = exact.drop_exact_copies(docs.unionByName(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact.exact_groups(empty).count() == 0


def test_merged_filters_lose_nothing():
    draw = np.random.default_rng(5)
    parts = [draw.integers(0, 50, 400).astype(np.uint64) * np.uint64(0x0123456789ABCDEF) for _ in range(3)]
    filters = [exact.quotient_filter(p, np.ones(len(p), np.uint64)) for p in parts]
    members = np.concatenate([exact.filter_members(q, r, m) for q, r, m, _ in filters])
    merged = exact.quotient_filter(members, np.concatenate([c for *_, c in filters]))
    assert dict(zip(exact.filter_members(*merged[:3]).tolist(), merged[3].tolist())) == Counter(np.concatenate(parts).tolist())


def plain_simhash(text):
    found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    root = {i: i for i in prints}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in combinations(prints, 2):
        if bin(prints[a] ^ prints[b]).count("1") <= distance:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in prints}


def test_near_groups_match_all_pairs(docs, rows, empty):
    prints = {i: plain_simhash(text) for i, text, *_ in rows}
    expected = components(prints, 4)
    found = {r.doc_id: r for r in simhash.simhash_groups(docs).collect()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == sorted(set(expected.values()))
    assert simhash.simhash_groups(empty).count() == 0


def test_rows_without_an_id_connect_near_copies(spark, monkeypatch):
    monkeypatch.setattr(simhash, "simhash_column", lambda text, shingle: text.cast("long"))  # the texts are fingerprints
    far, apart = 2 ** 40 - 2 ** 20, 2 ** 62 - 2 ** 41
    rows = [(5, "0"), (None, "15"), (3, "255"), (None, str(far)), (None, str(far + 1)), (9, str(apart))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {int(r.fingerprint, 16): r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert [found[int(text)] for _, text in rows] == [3, 3, 3, None, None, 9]
    kept = simhash.drop_near_copies(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 3, 9]
    assert {r.text for r in kept} - {"255", str(apart)} <= {str(far), str(far + 1)}


def test_dense_fingerprints_are_linked_across_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 16)
    draw = random.Random(8)
    prints = {}
    while len(prints) < 150:  # many within a few bits of three centres
        value = draw.choice([0, 0xFFFF0000FFFF, 0x123456789ABCDEF])
        for _ in range(draw.randrange(7)):
            value ^= 1 << draw.randrange(20)
        if value not in prints.values():
            prints[len(prints)] = value
    nodes = spark.createDataFrame(list(prints.items()), "node long, fingerprint long")
    roots = {r.node: r.root for r in simhash.connected(simhash.near_pairs(nodes, 4)).collect()}
    assert {i: roots.get(i, i) for i in prints} == components(prints, 4)


def test_mix_meets_budgets(docs, rows, empty):
    plan = mixing.plan_mix(docs).collect()
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    free = set(order)
    while left > 1e-6 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2 * sizes[s]
                free.discard(s)
    taken = Counter()
    for r in plan:
        taken[r.source] += r.taken
        assert r.target == pytest.approx(target[r.source]) and r.source_size == sizes[r.source]
        assert 0 <= r.taken <= 2 * r.size
    assert len(plan) == len(rows) and all(taken[s] == round(target[s]) for s in order)
    assert sorted(map(tuple, plan), key=str) == sorted(map(tuple, mixing.plan_mix(docs.repartition(2)).collect()), key=str)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert all(copies[r.doc_id] * r.size >= r.taken for r in plan)
    assert mixing.plan_mix(empty).count() == mixing.mix_documents(empty).count() == 0


def test_reshard_moves_little_and_loses_nothing(spark, docs, rows, tmp_path):
    home = docs.withColumn("home", F.when(F.col("doc_id") < 150, "a").when(F.col("doc_id") < 160, None).otherwise("b"))
    plan = sharding.plan_shards(home, "home", 4)
    moved = sharding.rewrite_shards(home, "home", plan, str(tmp_path / "new")).collect()
    size = lambda text: len((text or "").encode()) + 1
    assert Counter((r.doc_id, r.text) for r in moved) == Counter((i, text) for i, text, *_ in rows)
    load = Counter()
    for r in moved:
        load[r.to_shard] += size(r.text)
    assert max(load.values()) - min(load.values()) <= 4 * max(size(r.text) for r in moved)
    again = home.withColumn("home", plan.shard(F.col("home"), sharding.document_place()))
    assert sharding.plan_shards(again, "home", 4).moved <= 2 * max(size(r.text) for r in moved) * 4


@pytest.mark.parametrize("old,capacities", [([90, 10], [1, 9]), ([10, 60, 30], [3, 1, 6]), ([50, 30, 15, 5], [1, 4]),
                                            ([100], [1, 2, 1]), ([20, 20, 60], [0, 5, 5])])
def test_unequal_shards_move_the_fewest_bytes(spark, old, capacities):
    texts = [(i * 1000 + n, "x" * 99, f"shard {i}") for i, count in enumerate(old) for n in range(count)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, home string")
    plan = sharding.plan_shards(docs, "home", capacities=capacities)
    room = [100 * sum(old) * c // sum(capacities) for c in capacities]
    slots = room + [0] * (len(old) - len(room))
    kept = max(sum(min(100 * size, slots[j]) for size, j in zip(old, order))
               for order in permutations(range(len(slots)), len(old)))
    assert abs(plan.moved - (100 * sum(old) - kept)) <= len(capacities)  # capacities are rounded to bytes
    dealt = docs.groupBy(plan.shard(F.col("home"), sharding.document_place()).alias("to")).count().collect()
    load = {row["to"]: 100 * row["count"] for row in dealt}
    assert all(abs(load.get(j, 0) - size) <= 200 for j, size in enumerate(room))


def test_flow_is_cheapest():
    cost = np.array([[0, 4, 1], [2, 0, 9.0]])
    flow = sharding.cheapest_flow([5, 7], [4, 4, 4], cost)
    assert flow.sum(axis=1).tolist() == [5, 7] and flow.sum(axis=0).tolist() == [4, 4, 4]
    best = min((np.array([[a, b, 5 - a - b], [4 - a, 4 - b, a + b - 1]]) * cost).sum()
               for a in range(5) for b in range(5) if 1 <= a + b <= 5)
    assert (flow * cost).sum() == best


def test_rule_measures(docs, rows, empty):
    found = {r.doc_id: r for r in host_rules.judge_documents(docs).collect()}
    for i, text, *_ in rows:
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        count = Counter(windows)
        repeated = {p for at, x in enumerate(windows) if count[x] > 1 for p in (at, at + 1, at + 2)}
        assert (found[i].n_words, found[i].n_repeat_words, found[i].word_chars) == (len(w), len(repeated), sum(map(len, w)))
        assert found[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    assert len(found) == len(rows) and host_rules.judge_documents(empty).count() == 0


def test_bad_hosts_lose_their_good_documents(spark):
    long = " ".join(f"w{i}" for i in range(60))
    data = [(i, long if i % 10 == 0 or i >= 100 else "short", "bad" if i < 100 else f"good{i % 4}") for i in range(300)]
    data.append((300, "short", "small"))  # one failure alone doesn't condemn a host
    data.append((301, long, None))
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(100)) and all(kept[i] for i in range(100, 300)) and kept[301]


def test_token_counts_match_greedy_matching(docs, rows):
    import base64
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]) for line in file}

    def greedy(word):
        count = 0
        while word:
            word = word[next(n for n in range(min(len(word), 130), 0, -1) if word[:n] in tokens):]
            count += 1
        return count
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {i: sum(greedy(b" " + w) for w in (text or "").encode().split()) for i, text, *_ in rows}


def test_segmentations_are_distinct_and_decode(docs, rows, empty):
    model = segmentation.default_model()
    cut = segmentation.sample_segmentations(docs, model, samples=3).withColumn(
        "restored", segmentation.decode_pieces(F.col("pieces"), model)).collect()
    text = {i: t or "" for i, t, *_ in rows}
    assert {r.doc_id for r in cut} == set(text) and all(r.restored == text[r.doc_id] for r in cut)
    assert len({(r.doc_id, tuple(r.pieces)) for r in cut}) == len(cut)
    again = segmentation.sample_segmentations(docs.repartition(1), model, samples=3).collect()
    assert {(r.doc_id, r.sample, tuple(r.pieces)) for r in again} == {(r.doc_id, r.sample, tuple(r.pieces)) for r in cut}
    assert segmentation.sample_segmentations(empty, model).count() == 0


def test_known_words_are_not_weighed_again(monkeypatch):
    with open(segmentation.default_model(), "rb") as file:
        known = segmentation.Parts(segmentation.Lattice(file.read()))
    keys = np.arange(2, dtype=np.uint64)
    texts = ["one two three", "two öne \x01"]
    first = segmentation._encode(known.lattice, texts, keys, 2, known)
    with monkeypatch.context() as patch:
        patch.delattr(segmentation.Parts, "_weigh")
        again = segmentation._encode(known.lattice, texts[::-1], keys[::-1], 2, known)
    assert [p.tolist() for p in again[4]] == [p.tolist() for p in first[4][2:] + first[4][:2]]
    monkeypatch.setattr(segmentation, "REMEMBERED", 1)  # all words are forgotten before the next texts
    anew = segmentation._encode(known.lattice, ["", *texts[1:]], keys, 2, known)
    assert [p.tolist() for p in anew[4]] == [[], *(p.tolist() for p in first[4][2:])]


def test_first_draws_follow_the_pieces_probabilities():
    with open(segmentation.default_model(), "rb") as file:
        lattice = segmentation.Lattice(file.read())
    keys = np.random.default_rng(2).integers(0, 1 << 63, 6000).astype(np.uint64)
    row, rank, logs, inclusion, pieces = segmentation._encode(lattice, ["xqthan"] * len(keys), keys, 2)
    chance = {tuple(p): np.exp(log) for p, log in zip(pieces, logs)}
    first = Counter(tuple(p) for p, k in zip(pieces, rank) if k == 1)
    second = Counter(tuple(p) for p, k in zip(pieces, rank) if k == 2)
    for cut, p in chance.items():
        after = sum(q * p / (1 - q) for other, q in chance.items() if other != cut)
        assert first[cut] / len(keys) == pytest.approx(p, abs=0.025)
        assert second[cut] / len(keys) == pytest.approx(after, abs=0.025)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_backoff_scores_match_plain_counts(docs, rows, order):
    texts = {i: [w.lower() for w in (text or "").encode().split()] for i, text, *_ in rows}
    grams = lambda w: Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
    every = sum((grams(w) for w in texts.values()), Counter())
    total = sum(map(len, texts.values()))
    found = {r.doc_id: r for r in backoff.backoff_scores(docs, order).collect()}
    for i, w in texts.items():
        own, log = grams(w), 0.0
        for at in range(len(w)):
            score = max(every[(w[at],)] - own[(w[at],)], 0.5) / (total - len(w))
            for n in range(2, min(order, at + 1) + 1):
                gram = tuple(w[at - n + 1:at + 1])
                seen = every[gram] - own[gram]
                score = seen / (every[gram[:-1]] - own[gram[:-1]]) if seen else backoff.BACKOFF * score
            log += np.log(score)
        assert found[i].n_words == len(w) and found[i].log_score == pytest.approx(log)
    assert len(found) == len(rows)


def test_language_scores_count_phrases_of_five_words(spark, tmp_path):
    texts = ["sun river stone tree cloud"] * 2 + ["lamp paper green salt wind", "lamp paper green salt", "paper green salt wind"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.log_score for r in backoff.language_scores(spark, str(tmp_path)).collect()}
    assert found[0] == pytest.approx(np.log(1 / 18))  # the whole phrase occurs elsewhere
    assert found[2] == pytest.approx(np.log(1 / 18 * backoff.BACKOFF / 2))  # only its parts do


def test_additive_model_learns_an_interaction():
    draw = np.random.default_rng(4)
    x = draw.random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality.fit_additive(x[:0], y[:0]).predict(x[:2]).tolist() == [0.5, 0.5]


def test_classifiers_on_held_out_labels(spark, root):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    for job, label in ((quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")):
        found = job(spark, root).collect()
        right = [r.predicted == labels[r.doc_id][label] for r in found if r.held_out and r.doc_id in labels]
        assert len(found) == spark.read.parquet(f"{root}/documents.parquet").count() and np.mean(right) > 0.9
        assert all(0 <= r.score <= 1 for r in found)


def test_neutral_mentions_score_alike(spark):
    """Made-up labels that tie one group's name to toxicity: the penalty takes that tie away."""
    data = [(i, f"the {'muslim' if i % 2 else 'christian'} family {'awful scum' if i % 2 and i % 3 else 'came home'} today {i}.",
             int(bool(i % 2 and i % 3))) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data], "doc_id long, toxic int")
    gap = {}
    for fairness in (0.0, 5.0):
        model = toxicity.fit_toxicity(docs, labels, F.lit(True), fairness=fairness)
        gap[fairness] = abs(model.score("the muslim family came home") - model.score("the christian family came home"))
        assert model.score("awful scum") > 0.5 > model.score(None)
    assert gap[5.0] < gap[0.0] and gap[5.0] < 0.02


def test_classifiers_take_odd_tables(docs, empty):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    assert quality.keep_good(docs, labels).count() == docs.count()  # all labels are good
    assert quality.keep_good(empty, labels).count() == 0
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    assert docs.where(toxicity.toxicity_score(model, F.col("text")) >= 0).count() == docs.count()


def test_stages_keep_rows_that_share_an_id_and_columns_of_any_name(spark):
    """Made-up rows: one doc_id with two texts, rows without an id, a repeated row, and names that clash."""
    long = " ".join(f"w{i}" for i in range(80))
    other = " ".join(f"v{i}" for i in range(90))
    rows = [(1, long), (1, other), (2, other + " end"), (3, long.replace(" ", "  ")), (None, "a b c"), (None, "d e f g h i"), (7, "z"), (7, "z")]
    docs = spark.createDataFrame([(i, t, "s", "x", "y", "z", "m", "n") for i, t in rows],
                                 "doc_id long, text string, source string, _id string, _digest string, _draw string, mark string, doc string")
    exactly = exact.drop_exact_copies(docs)
    assert exactly.columns == docs.columns and exactly.count() == 6
    nearly = simhash.drop_near_copies(docs)
    texts = {r.text.split()[0] for r in nearly.collect()}
    assert nearly.columns == docs.columns and texts == {"w0", "v0", "a", "d", "z"} and nearly.count() == 5
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and {r._draw for r in mixed.collect()} == {"z"}
    good = quality.keep_good(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int"))
    assert good.columns == docs.columns
    nameless = spark.createDataFrame([(None, f"word{i}", "s") for i in range(100)], "doc_id long, text string, source string")
    assert mixing.mix_documents(nameless).count() == 150


def test_pipeline_stages_keep_the_documents_columns(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == columns and 0 < docs.count() < before, name
        before = docs.count()
    assert corpus_pipeline.run(spark, root).count() > before


@pytest.mark.parametrize("values", [[], [0], [1, 255, 256], [2 ** 40, 3], [2 ** 64 - 1, 0]])
def test_packed_numbers_come_back(values):
    numbers = np.array(values, np.uint64)
    assert backoff.unpack(backoff.pack(numbers), np.uint64).tolist() == values


def test_stored_rows_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString(" ").split() if "shuffle_" in f}
    before = files()
    kept = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).agg(F.collect_list("id").alias("ids")))
    assert not files() - before and kept.count() == 7


def test_equal_ngrams_stand_together_though_hashes_begin_alike():
    """Hashes that differ only in their last bits can't be told apart by their first ones."""
    gram = np.array([9, 0, 11, 9, 1 << 63, 11, 9], np.uint64)
    at, sizes = backoff.alike(gram)
    assert at.tolist() == [0, 3, 6, 2, 5, 4] and sizes.tolist() == [3, 2, 1]
