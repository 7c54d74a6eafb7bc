"""Randomized checks of the chunked ordered helpers against straightforward Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from palaver.operators.windows import asof_backward, local_sessions, running_counts, sessionize

EVENTS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 120), st.integers(0, 1)),
                  min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def brute_sessions(rows, gap, same):
    out = {}
    for key in {r[0] for r in rows}:
        mine = sorted((t, i, v) for (k, t, v), i in zip(rows, range(len(rows))) if k == key)
        start = prev = prev_v = None
        for t, i, v in mine:
            if prev is None or t - prev > gap or (same and v != prev_v):
                start = t
            out[i] = start
            prev, prev_v = t, v
    return out


@SETTINGS
@given(rows=EVENTS, gap=st.integers(0, 15), chunk=st.sampled_from([4, 9, 50]), same=st.booleans())
def test_sessionize_matches_brute_force(spark, rows, gap, chunk, same):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)],
                               "k string, t bigint, i bigint, v int")
    got = {r.i: r.session_start for r in sessionize(df, "k", "t", "i", gap, chunk, "v" if same else None).collect()}
    assert got == brute_sessions(rows, gap, same)
    local = local_sessions(df, "k", "t", "i", gap, chunk, "v" if same else None).collect()
    starts = {(r.k, r.session_start) for r in local}
    assert starts == {(rows[i][0], s) for i, s in brute_sessions(rows, gap, same).items()}


@SETTINGS
@given(facts=EVENTS, events=EVENTS, chunk=st.sampled_from([4, 9, 50]))
def test_asof_and_running_counts(spark, facts, events, chunk):
    f = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(facts)],
                              "k string, t bigint, id bigint, v int")
    e = spark.createDataFrame([(k, t, i) for i, (k, t, _) in enumerate(events)], "k string, at bigint, eid bigint")
    got = {r.eid: r.id for r in asof_backward(e, f.withColumn("id2", f.id), "k", "at", "t", ["id"], ["id2"], chunk)
           .withColumnRenamed("id2", "id").collect()}
    for i, (k, t, _) in enumerate(events):
        cands = [(ft, fi) for fi, (fk, ft, _) in enumerate(facts) if fk == k and ft <= t]
        assert got[i] == (max(cands)[1] if cands else None)
    counts = {r.id: (r.n, r.ones) for r in running_counts(
        f, "k", "t", "id", {"n": f.v >= 0, "ones": f.v == 1}, chunk).collect()}
    for i, (k, t, v) in enumerate(facts):
        before = [(fv) for fi, (fk, ft, fv) in enumerate(facts) if fk == k and (ft, fi) <= (t, i)]
        assert counts[i] == (len(before), sum(before))


HITS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 90), st.sampled_from(["A", "B", "", None])),
                min_size=1, max_size=40)


def brute_collapse(rows, gap):
    kept = set()
    for user in {r[0] for r in rows}:
        mine = sorted((t, i, u) for i, (k, t, u) in enumerate(rows) if k == user)
        prev_t = last_url = None
        for t, i, u in mine:
            if prev_t is None or t - prev_t > gap:
                last_url = None
            prev_t = t
            if not u:
                continue
            if u != last_url:
                kept.add(i)
            last_url = u
    return kept


@SETTINGS
@given(rows=HITS, gap=st.integers(0, 12), chunk=st.sampled_from([4, 9, 50]))
def test_collapse_matches_brute_force(spark, rows, gap, chunk):
    from palaver.operators.tracking import collapse_hits
    from palaver.sources.tables import SCHEMAS
    df = spark.createDataFrame([(i, k, t, u, None, None, None) for i, (k, t, u) in enumerate(rows)], SCHEMAS["hits"])
    got = {r.hit_id for r in collapse_hits(df, gap, chunk).collect()}
    assert got == brute_collapse(rows, gap)


THREADS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 80), st.integers(0, 40)),
                   min_size=1, max_size=8)


@SETTINGS
@given(threads=THREADS, rows=HITS, chunk=st.sampled_from([5, 13, 1000]))
def test_navigation_matches_brute_force(spark, threads, rows, chunk):
    from palaver.operators.tracking import in_chat_navigation
    from palaver.sources.tables import SCHEMAS
    from tests.conftest import make
    # Made-up threads: (visitor, created, duration); a duration of 0 means never closed.
    tdf = make(spark, "threads", [dict(thread_id=i + 1, user_id=u, created_at=c, closed_at=(c + d if d else 0))
                                  for i, (u, c, d) in enumerate(threads)])
    hdf = spark.createDataFrame([(i, k, t, u, None, None, None) for i, (k, t, u) in enumerate(rows)],
                                SCHEMAS["hits"])
    got = sorted((r.hit_id, r.thread_id) for r in in_chat_navigation(hdf, tdf, chunk).collect())
    expect = sorted((i, j + 1) for i, (k, t, u) in enumerate(rows) if u
                    for j, (tu, c, d) in enumerate(threads)
                    if tu == k and c <= t and (d == 0 or t < c + d))
    assert got == expect


def test_pages_equal_a_plain_sort(spark):
    """Wide rows over several partitions, with columns beside the sort key."""
    from palaver.operators.history import paginate
    from palaver.operators.windows import ordered_slice
    df = spark.range(0, 60000, 1, 7).selectExpr("id", "(id * 7919) % 60000 AS v", "repeat(cast(id as string), 9) AS wide")
    for page in (1, 700, 4000):
        rows = paginate(df, ["v"], page, 15).collect()
        assert [(r.position, r.v) for r in rows] == [(i + 1, i) for i in range(15 * page - 15, 15 * page)]
        assert all(r.wide == str(r.id) * 9 and r.total_rows == 60000 for r in rows)
    whole = ordered_slice(df, ["v"])
    assert whole.count() == 60000 and whole.filter("rank <> v + 1").count() == 0
