"""Tracking jobs against reference SQL, and chunk-boundary cases of the skew-safe helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from palaver.operators import tracking as tr
from palaver.operators.windows import asof_backward, global_rank, running_counts, sessionize
from palaver.plans import tracking
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    (tracking.visitor_sessions, tr.VISITOR_SESSIONS_SQL, False),
    (tracking.collapse_hits, tr.COLLAPSE_HITS_SQL, False),
    (tracking.visitor_paths, tr.VISITOR_PATHS_SQL, False),
    (tracking.invitation_status, tr.INVITATION_STATUS_SQL, False),
    (tracking.prune_visitors, tr.PRUNE_VISITORS_SQL, False),
    (tracking.prune_page_views, tr.PRUNE_PAGE_VIEWS_SQL, False),
    (tracking.last_page_at, tr.LAST_PAGE_AT_SQL, False),
    (tracking.visitor_counters, tr.VISITOR_COUNTERS_SQL, False),
    (tracking.top_visitors, tr.TOP_VISITORS_SQL, True),
    (tracking.expire_invitations, tr.EXPIRE_INVITATIONS_SQL, False),
    (tracking.in_chat_navigation, tr.IN_CHAT_NAVIGATION_SQL, False),
    (tracking.visit_conversion, tr.VISIT_CONVERSION_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, con, job, sql, ordered):
    got = job(spark, root)
    if ordered:
        got = got.orderBy("rank")
    assert_same(got, con, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_odd_rows(spark, job, sql, ordered):
    got = job(spark, ODD)
    if ordered:
        got = got.orderBy("rank")
    assert_same(got, duck(ODD), sql, ordered=ordered)


def test_gap_of_exactly_lifetime_continues(spark):
    hits = make(spark, "hits", [dict(hit_id=i, user_id="u", hit_at=t, url="A")
                                for i, t in enumerate([0, 600, 1201])])
    assert sorted(r.hits for r in tr.visitor_sessions(hits).collect()) == [1, 2]


def test_collapse_example(spark):
    urls = ["A", "A", "", "A", "B", "A"]
    hits = make(spark, "hits", [dict(hit_id=i, user_id="u", hit_at=10 * i, url=u) for i, u in enumerate(urls)])
    got = [r.url for r in tr.collapse_hits(hits).orderBy("visited_at").collect()]
    assert got == ["A", "B", "A"]


def brute_sessions(times, gap):
    starts, prev, cur = [], None, None
    for t in times:
        if prev is None or t - prev > gap:
            cur = t
        starts.append(cur)
        prev = t
    return starts


@pytest.mark.parametrize("chunk", [5, 7, 50, 1000])
def test_sessions_across_chunks(spark, chunk):
    # Made-up times chosen to cross chunk borders with and without a gap.
    times = [0, 3, 4, 9, 10, 22, 23, 24, 25, 26, 41, 42, 60, 61, 62, 63, 64, 65, 90, 95, 101]
    rows = [("u", t, i) for i, t in enumerate(times)] + [("v", t * 2, 100 + i) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "user_id string, hit_at bigint, hit_id bigint")
    got = sessionize(df, "user_id", "hit_at", "hit_id", 5, chunk).collect()
    for user, scale in (("u", 1), ("v", 2)):
        ts = [t * scale for t in times]
        expect = dict(zip(ts, brute_sessions(ts, 5)))
        assert {r.hit_at: r.session_start for r in got if r.user_id == user} == expect


@pytest.mark.parametrize("chunk", [3, 10, 1000])
def test_asof_across_chunks(spark, chunk):
    facts = spark.createDataFrame([("k", 1, 1, "a"), ("k", 5, 2, "b"), ("k", 5, 3, "c"), ("k", 40, 4, "d"),
                                   ("j", 2, 5, "z")], "key string, t bigint, id bigint, val string")
    events = spark.createDataFrame([("k", 0, 1), ("k", 1, 2), ("k", 4, 3), ("k", 5, 4), ("k", 39, 5),
                                    ("k", 41, 6), ("x", 9, 7)], "key string, at bigint, eid bigint")
    got = {r.eid: r.val for r in asof_backward(events, facts, "key", "at", "t", ["id"], ["val"], chunk).collect()}
    assert got == {1: None, 2: "a", 3: "a", 4: "c", 5: "c", 6: "d", 7: None}


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS v").repartition(7)
    got = global_rank(df, ["v", "id"]).collect()
    assert sorted((r.rank, r.v) for r in got) == [(i + 1, i) for i in range(1000)]


@pytest.mark.parametrize("chunk", [3, 10, 1000])
def test_visit_counters_across_chunks(spark, chunk):
    times = [1, 2, 2, 5, 9, 14, 15, 30, 31]
    threads = make(spark, "threads", [dict(thread_id=i + 1, user_id="u", created_at=t, invitation_state=2 if i % 2 else 3)
                                      for i, t in enumerate(times)] +
                   [dict(thread_id=50, user_id="v", created_at=3, invitation_state=2),
                    dict(thread_id=51, user_id="u", created_at=4, invitation_state=0)])
    spans = [(1, "u", 2, 14), (2, "u", 0, 1), (3, "u", 16, 29), (4, "u", 15, 31), (5, "v", 0, 100), (6, "w", 0, 9),
             (7, "u", 9, 5)]
    visitors = spark.createDataFrame([(i, u, a, b) for i, u, a, b in spans],
                                     "visitor_id bigint, user_id string, first_seen_at bigint, last_seen_at bigint")
    got = {r.visitor_id: (r.invitations, r.chats) for r in tr.visitor_counters(visitors, threads, chunk).collect()}
    expect = {}
    for i, u, a, b in spans:
        inside = [(n, t) for n, t in enumerate(times) if u == "u" and a <= t <= b]
        extra = 1 if u == "v" and a <= 3 <= b else 0
        expect[i] = (len(inside) + extra, sum(1 for n, _ in inside if n % 2) + extra)
    assert got == expect


@pytest.mark.parametrize("count", [1500, 6000])
def test_a_task_orders_no_more_hits_as_they_grow(spark, monkeypatch, count):
    monkeypatch.setattr(tr, "HITS_PER_TASK", 100, raising=False)
    hits = make(spark, "hits", [dict(hit_id=i, user_id=f"v{i % 50}", hit_at=i * 600) for i in range(count)])
    parts = tr.unique_hits(hits).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == count
    assert max(p["count"] for p in parts) < 200


def test_many_parts_give_the_same_visits_and_views(spark, root, con, monkeypatch):
    monkeypatch.setattr(tr, "HITS_PER_TASK", 500, raising=False)
    assert_same(tracking.visitor_sessions(spark, root), con, tr.VISITOR_SESSIONS_SQL)
    assert_same(tracking.collapse_hits(spark, root), con, tr.COLLAPSE_HITS_SQL)


def test_many_parts_give_the_same_conversion(spark, root, con, monkeypatch):
    monkeypatch.setattr(tr, "HITS_PER_TASK", 2000, raising=False)
    assert_same(tracking.visit_conversion(spark, root), con, tr.VISIT_CONVERSION_SQL)


@pytest.mark.parametrize("job", [tr.visitor_sessions, tr.collapse_hits, tr.hits_with_visits])
def test_a_task_joins_no_more_visits_as_hits_grow(spark, monkeypatch, job):
    monkeypatch.setattr(tr, "HITS_PER_TASK", 100)
    hits = make(spark, "hits", [dict(hit_id=i, user_id=f"v{i % 50}", hit_at=i * 600, url="A") for i in range(3000)])
    parts = job(hits).groupBy(F.spark_partition_id()).count().collect()
    assert sum(p["count"] for p in parts) == 3000
    assert max(p["count"] for p in parts) < 250


def test_lookups_are_dealt_into_the_parts_asked_for(spark):
    facts = spark.range(3000).selectExpr("id", "concat('v', id % 50) AS key", "id * 600 AS t")
    counted = running_counts(facts, "key", "t", "id", {"n": F.lit(True)}, 3600, parts=30)
    found = asof_backward(facts.selectExpr("key", "id AS eid", "t AS at"), counted, "key", "at", "t", ["id"], ["n"], 3600, parts=30)
    for rows in (counted, found):
        parts = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(p["count"] for p in parts) == 3000 and max(p["count"] for p in parts) < 250
    assert all(r.n == r.eid // 50 + 1 for r in found.collect())
