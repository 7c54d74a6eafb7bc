"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from palaver.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long, leaf string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(leaves, fanout):
    """The root, and per leaf its siblings level by level."""
    proofs, nodes, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        up, groups = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for i in range(len(run)):
                for leaf in members[at + i]:
                    proofs[leaf].append((run[:i], run[i + 1:]))
            up.append(digest(*run))
            groups.append(sum(members[at:at + fanout], []))
        nodes, members = up, groups
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_trees(spark, fanout):
    sizes = {None: 1, "": 2, "de": 17, "en": 83, "é": 33}
    rows = [(None if i % 41 == 40 else 7 * i % 101, None if i % 5 == 0 else "x" * i, lang, None if i % 3 else "s", None if i % 4 else i)
            for lang, n in sizes.items() for i in range(n)]
    rows += rows[-3:]  # repeated rows
    docs = spark.createDataFrame([(d, t, lang, s, n, "clash", 1, "clash") for d, t, lang, s, n in rows], SCHEMA).repartition(5)
    leaves = docs.select("doc_id", "lang", manifest.leaf_digest([F.col(c) for c in manifest.FIELDS]).alias("leaf"))
    found = manifest.merkle_manifest(leaves, "lang", "doc_id", fanout).withColumn("again", manifest.folded(F.col("leaf"), F.col("proof")))
    expected, subroots = [], []
    for lang in sizes:
        own = sorted([(d is not None, d or 0, plain_leaf(d, s, lang, n, t), d) for d, t, of, s, n in rows if of == lang])
        root, proofs = plain_tree([leaf for _, _, leaf, _ in own], fanout)
        subroots.append(root)
        expected.append([(d, leaf, root, proof) for (*_, leaf, d), proof in zip(own, proofs)])
    root, tops = plain_tree(subroots, fanout)
    join = lambda proof: [("".join(a), "".join(b)) for a, b in proof]
    expected = [(d, leaf, sub, root, join(proof + top)) for group, top in zip(expected, tops) for d, leaf, sub, proof in group]
    got = found.collect()
    assert all(r.again == r.root for r in got)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got], key=str) == sorted(expected, key=str)


def test_changed_rows_fail_their_proof(spark, tmp_path):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "s", None if i % 10 == 0 else i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.manifest_check(spark, str(tmp_path)).collect()
    changed = {i for i, *_, n in rows if n is not None and zlib.crc32(str(i).encode()) % 7 == 0}
    assert len(found) == 60 and changed and {r.doc_id for r in found if not r.verified} == changed


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(None, None, "ab")], "doc_id long, lang string, leaf string")
    row = manifest.merkle_manifest(one, "lang", "doc_id").first()
    assert (row.subroot, row.root, row.proof) == ("ab", "ab", [])
    assert manifest.merkle_manifest(one.limit(0), "lang", "doc_id").count() == 0
