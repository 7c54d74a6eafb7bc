"""The text index against plain pieces, split runs, and searches without it."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from palaver.operators import history, text_index
from palaver.plans import text_index as job
from palaver.sources.tables import Tables
from tests.conftest import make


def test_index_matches_plain_pieces_in_any_split(spark, root, tmp_path):
    messages = Tables(spark, root).messages.filter("created_at < 1772800000")
    expected = defaultdict(set)
    for m in messages.collect():
        day, text = datetime.fromtimestamp(m.created_at, timezone.utc).date(), m.text.lower()
        for at in range(len(text) - 2):
            expected[day, text[at:at + 3]].add(m.thread_id)
    assert expected
    target = str(tmp_path / "index")
    for part in (1, 0, 1):  # late messages, then some once more
        job.update_index(messages.filter(F.col("message_id") % 2 == part), target)
    found = {(r.day, r.piece): r.threads for r in job.read_index(spark, target).collect()}
    assert found == {key: sorted(threads) for key, threads in expected.items()}


def test_a_later_run_writes_only_days_with_new_messages(spark, tmp_path):
    target, day = tmp_path / "index", 86400
    job.update_index(make(spark, "messages", [dict(message_id=i, thread_id=i, text="Abab 😀x", created_at=i * day) for i in (1, 2)]), str(target))
    before = {f: f.stat().st_mtime_ns for f in target.glob("day=1970-01-02/*.parquet")}
    job.update_index(make(spark, "messages", [dict(message_id=3, thread_id=9, text="bab", created_at=2 * day)]), str(target))
    assert before and {f: f.stat().st_mtime_ns for f in target.glob("day=1970-01-02/*.parquet")} == before
    found = {(r.day.day, r.piece): r.threads for r in job.read_index(spark, str(target)).collect()}
    assert found[3, "bab"] == [2, 9] and found[2, "bab"] == [1] and found[2, " 😀x"] == [1]


@pytest.fixture(scope="module")
def index(spark, root):
    return text_index.index_texts(Tables(spark, root).messages).cache()


@pytest.mark.parametrize("q,scope,system", [("fon", "all", False), ("LUM", "message", True), ("lum_kor", "message", False), ("o", "all", False),
                                            ("", "all", False), ("guest", "visitor", False), ("vo%kor qui", "message", True), ("no such words", "all", False)])
def test_search_finds_the_same(spark, root, index, q, scope, system):
    t = Tables(spark, root)
    ids = lambda df: [r.thread_id for r in df.select("thread_id").collect()]
    assert ids(text_index.search_with_index(t.threads, t.messages, index, q, scope, system)) == ids(
        history.search_history(t.threads, t.messages, q, scope, system))


def test_a_new_index_is_written_once_from_slices_of_days(spark, tmp_path, monkeypatch):
    def stored_twice(*_):
        raise AssertionError("a new index needs no intermediate copy")
    monkeypatch.setattr(job, "materialized", stored_twice)
    monkeypatch.setattr(text_index, "MESSAGES_PER_TASK", 5, raising=False)
    rows = [dict(message_id=i, thread_id=i % 20, text="abc", created_at=i % 2 * 86400) for i in range(60)]
    job.update_index(make(spark, "messages", rows), str(tmp_path / "index"))
    found = {(r.day.day, r.piece): r.threads for r in job.read_index(spark, str(tmp_path / "index")).collect()}
    assert found == {(1, "abc"): list(range(0, 20, 2)), (2, "abc"): list(range(1, 20, 2))}
