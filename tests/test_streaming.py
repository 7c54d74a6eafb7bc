"""Streaming jobs fed in parts (with redeliveries and late rows) end where the batch
jobs end, and a restart from the checkpoint neither loses nor doubles rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from palaver.operators import conversations, lifecycle, tracking
from palaver.operators.queue import live_queue
from palaver.sources import ingest
from palaver.sources.tables import current_threads
from palaver.streaming import feeds, recompute, sessions, state
from tests.conftest import make, rows_of


def _same(a, b):
    from collections import Counter
    cols = b.columns
    assert Counter(rows_of(a.select(*cols))) == Counter(rows_of(b))


def _split(root, table, parts, folder, order=None):
    """Write the table as ``parts`` files; later files repeat some earlier rows."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if order:
        t = t.sort_by(order)
    n = t.num_rows
    size = -(-n // parts)
    for i in range(parts):
        chunk = t.slice(i * size, size)
        if i:
            chunk = __import__("pyarrow").concat_tables([chunk, t.slice((i - 1) * size, min(5, size))])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return [os.path.join(folder, f"part-{i:03d}.parquet") for i in range(parts)]


def test_message_ingest_restart(spark, root):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, out, ck = (os.path.join(base, x) for x in ("src", "out", "ck"))
    os.makedirs(src)
    files = _split(root, "messages", 3, src)
    hold = files[-1] + ".held"
    os.rename(files[-1], hold)
    feeds.ingest_messages(spark, src, out, ck, now=1777593600)
    os.rename(hold, files[-1])
    feeds.ingest_messages(spark, src, out, ck, now=1777593600)  # resumes from the checkpoint
    got = spark.read.parquet(out).select(*feeds.MESSAGE_COLUMNS)
    _same(got, ingest.append_messages(spark.read.parquet(f"{root}/messages.parquet"), 1777593600))


def test_thread_snapshot_and_live_queue(spark, root):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, snap, ev, ck = (os.path.join(base, x) for x in ("src", "snap", "events", "ck"))
    os.makedirs(src)
    _split(root, "threads", 4, src, order=[("revision", "descending")])  # newest versions first
    feeds.maintain_threads(spark, src, snap, ck, events=ev, buckets=8)
    threads = spark.read.parquet(f"{root}/threads.parquet")
    got = spark.read.parquet(snap).drop("bucket")
    _same(got.select(*threads.columns), current_threads(threads))
    _same(feeds.live_set(got), live_queue(threads))
    assert spark.read.parquet(ev).filter("event = 'created'").count() > 0


def test_replayed_batches_change_nothing(spark, root):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    snap, ev, store = (os.path.join(base, x) for x in ("snap", "events", "store"))
    threads = spark.read.parquet(f"{root}/threads.parquet")
    acts = spark.read.parquet(f"{root}/thread_actions.parquet")
    seen = []
    for _ in range(2):  # the same batch number twice, as after a stop
        feeds._merge_threads(threads, 0, snap, ev, 4)
        recompute._recompute(acts, "thread_actions", "thread_id", ["action_id"], store, lifecycle.connection_drops,
                             "thread_id", 4)
        seen.append([sorted(map(str, spark.read.parquet(path).collect())) for path in (snap, ev, f"{store}/output")])
    assert seen[0] == seen[1] and all(seen[0])


def test_visit_tracking_with_late_hits(spark, root):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, store, ck = (os.path.join(base, x) for x in ("src", "store", "ck"))
    os.makedirs(src)
    _split(root, "hits", 3, src, order=[("hit_at", "descending")])  # later hits first
    sessions.track_visits(spark, src, store, ck, files_per_trigger=1)
    assert len(os.listdir(f"{store}/slots")) == 3
    hits = spark.read.parquet(f"{root}/hits.parquet")
    _same(sessions.stored_visits(spark, store), tracking.visitor_sessions(hits))


def test_late_hit_joins_two_visits_without_reading_history(spark):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, store, ck = (os.path.join(base, x) for x in ("src", "store", "ck"))

    def arrive(*hits):  # made-up beacons
        rows = [dict(hit_id=i, user_id=u, hit_at=at, url=f"/p{i}", entry_url=None, user_agent="b", address="a")
                for i, u, at in hits]
        make(spark, "hits", rows).coalesce(1).write.mode("append").parquet(src)
        sessions.track_visits(spark, src, store, ck)  # each call resumes from the checkpoint

    def visits():
        rows = sessions.stored_visits(spark, store).collect()
        return sorted((r.user_id, r.first_seen_at, r.last_seen_at, r.hits, r.entry_url) for r in rows)

    arrive((1, "u", 1000), (2, "u", 2200), (3, "v", 5), (4, None, 7))
    assert visits() == [("u", 1000, 1000, 1, "/p1"), ("u", 2200, 2200, 1, "/p2"), ("v", 5, 5, 1, "/p3")]
    before = {f: os.path.getmtime(os.path.join(store, "slots", f)) for f in os.listdir(f"{store}/slots")}
    # The stored summaries are out of reach while the next batch runs: it can't read them.
    os.rename(f"{store}/slots", f"{store}/away")
    arrive((5, "u", 1600), (1, "u", 1000))  # late, and a redelivery
    changed = spark.read.parquet(f"{store}/slots")
    assert [(r.user_id, r.hits) for r in changed.collect()] == [("u", 1)]
    for folder in before:
        os.rename(f"{store}/away/{folder}", f"{store}/slots/{folder}")
    assert visits() == [("u", 1000, 2200, 3, "/p1"), ("v", 5, 5, 1, "/p3")]
    arrive((6, "v", 606), (7, "u", 400))  # one second too late for the visit; an earlier first page
    assert visits() == [("u", 400, 2200, 4, "/p7"), ("v", 5, 5, 1, "/p3"), ("v", 606, 606, 1, "/p6")]


def test_conversations_stream_equals_batch(spark, root):
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    os.makedirs(src)
    _split(root, "thread_actions", 2, src, order=[("acted_at", "ascending")])
    acts = spark.read.parquet(f"{root}/thread_actions.parquet")
    last = acts.agg({"acted_at": "max"}).first()[0]
    # A made-up keep-alive far after the log moves the watermark past every real action.
    import pyarrow as pa
    schema = pq.read_schema(os.path.join(root, "thread_actions.parquet"))
    row = dict(action_id=-1, thread_id=-1, user_id="flush", acted_at=last + 100000, action="visitor_ping",
               by_visitor=True, agent_id=0, target_id=None, text=None, typing=None)
    pq.write_table(pa.Table.from_pylist([row], schema=schema), os.path.join(src, "part-999.parquet"))
    agents = spark.read.parquet(f"{root}/agents.parquet")
    memberships = spark.read.parquet(f"{root}/memberships.parquet")
    beats = spark.read.parquet(f"{root}/heartbeats.parquet")
    state.rebuild_conversations(spark, src, agents, memberships, sink, ck, heartbeats=beats)
    got = state.latest_threads(spark.read.parquet(sink)).filter("thread_id > 0")
    # The stream has seen time pass up to an hour (the allowed lateness) before that keep-alive.
    seen = acts.unionByName(spark.createDataFrame([dict(row, acted_at=last + 100000 - 3600)], acts.schema))
    expect = conversations.threads_from_actions(seen, agents, memberships, beats).filter("thread_id > 0")
    _same(got.select(*expect.columns), expect)


def _recompute_case(spark, root, table, starter, batch_job, order, **extra):
    from palaver.streaming import recompute
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, store, ck = (os.path.join(base, x) for x in ("src", "store", "ck"))
    os.makedirs(src)
    _split(root, table, 3, src, order=order)
    starter(spark, src, store=store, checkpoint=ck, buckets=8, **extra)
    expect = batch_job(spark.read.parquet(f"{root}/{table}.parquet"))
    got = recompute.stored_output(spark, store)
    _same(got.select(*expect.columns), expect)


def test_recomputed_streams_equal_batch(spark, root):
    from palaver.operators import lifecycle
    from palaver.streaming import recompute
    _recompute_case(spark, root, "thread_actions", recompute.stream_connection_drops, lifecycle.connection_drops,
                    [("acted_at", "descending")])
    _recompute_case(spark, root, "thread_actions", recompute.stream_invitation_outcomes,
                    lifecycle.invitation_outcomes, [("acted_at", "descending")])
    _recompute_case(spark, root, "heartbeats", recompute.stream_presence_intervals,
                    lifecycle.presence_intervals, [("beat_at", "descending")])
    _recompute_case(spark, root, "threads", recompute.stream_thread_field_changes,
                    lifecycle.thread_field_changes, [("revision", "descending")])


def test_navigation_stream_equals_batch(spark, root):
    from palaver.streaming import recompute
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, store, ck = (os.path.join(base, x) for x in ("src", "store", "ck"))
    os.makedirs(src)
    _split(root, "hits", 2, src, order=[("hit_at", "descending")])
    threads = spark.read.parquet(f"{root}/threads.parquet")
    recompute.stream_in_chat_navigation(spark, src, threads, store=store, checkpoint=ck, buckets=8)
    expect = tracking.in_chat_navigation(spark.read.parquet(f"{root}/hits.parquet"), threads)
    _same(recompute.stored_output(spark, store).select(*expect.columns), expect)


def test_lookup(spark, root):
    from palaver.operators.changes import lookup
    threads = spark.read.parquet(f"{root}/threads.parquet")
    keys = spark.createDataFrame([(1,), (2,), (2,), (10 ** 12,)], "thread_id bigint")
    got = {r.thread_id for r in lookup(threads, keys, "thread_id").collect()}
    assert got <= {1, 2} and lookup(threads, keys, "thread_id").count() == threads.filter("thread_id IN (1, 2)").count()


def _rollups_equal(spark, store, threads, messages, views):
    from palaver.operators import rollups
    from palaver.streaming import rollups as streamed
    for name, expect in (("threads", rollups.thread_rollup(threads, messages)),
                         ("agents", rollups.agent_rollup(messages, threads)),
                         ("pages", rollups.page_rollup(views, threads, messages))):
        got = streamed.streamed_rollup(spark, store, name, final=False)
        assert got.columns == expect.columns
        _same(got, expect)


def test_streamed_rollups_equal_batch_in_any_order(spark, root, monkeypatch):
    from palaver.streaming import rollups as streamed
    monkeypatch.setattr(streamed, "TOTAL_EVERY", 2)  # totals are written after the second batch
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    sources = {}
    for table, order in (("threads", "revision"), ("messages", "created_at"), ("page_views", "visited_at")):
        sources[table] = os.path.join(base, table)
        os.makedirs(sources[table])
        _split(root, table, 3, sources[table], order=[(order, "descending")])  # newest first, some twice
    store = os.path.join(base, "store")
    streamed.stream_rollups(spark, sources, store, os.path.join(base, "ck"), files_per_trigger=1)
    assert len(streamed._numbers(spark, f"{store}/days", "batch")) == 3
    assert streamed._numbers(spark, f"{store}/days", "total") == [1]
    _rollups_equal(spark, store, *(spark.read.parquet(f"{root}/{t}.parquet") for t in sources))


def test_new_version_takes_back_what_the_old_one_added(spark):
    from functools import reduce

    from palaver.streaming import rollups as streamed
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    store, seen = os.path.join(base, "store"), {}
    views = [dict(view_id=i, visitor_id=1, url="/a", visited_at=50, calculated=i == 3) for i in (1, 2, 3)]

    def arrive(number, **tables):  # made-up chats; earlier files are out of reach by then
        sources = {}
        for table in ("threads", "messages", "page_views"):
            sources[table] = os.path.join(base, table)
            if os.path.exists(sources[table]):
                os.rename(sources[table], f"{sources[table]}-{number}")
            rows = make(spark, table, tables.get(table, [])).coalesce(1)
            rows.write.parquet(sources[table])
            seen.setdefault(table, []).append(rows)
        streamed.stream_rollups(spark, sources, store, os.path.join(base, "ck"))
        _rollups_equal(spark, store, *(reduce(lambda a, b: a.unionByName(b), seen[t]).distinct() for t in sources))

    chat = dict(thread_id=1, agent_id=7, created_at=10, referrer="/a")
    arrive(1, threads=[dict(chat, revision=1)], page_views=views,
           messages=[dict(message_id=1, thread_id=2, kind=2, agent_id=8, text="early", created_at=90_000)])
    arrive(2, threads=[dict(chat, revision=5, started_at=20, invitation_state=2)],
           messages=[dict(message_id=2, thread_id=1, kind=2, agent_id=7, text="hello", created_at=30)])
    arrive(3, threads=[dict(chat, revision=3, invitation_state=4), dict(thread_id=2, created_at=5, started_at=6)],
           messages=[dict(message_id=2, thread_id=1, kind=2, agent_id=7, text="hello", created_at=30)])
    arrive(4, threads=[dict(chat, revision=9, started_at=20, invitation_state=3)], page_views=views[:1])
    days = {r.bucket: r for r in streamed.streamed_rollup(spark, store, "threads", final=False).collect()}
    assert (days[0].threads, days[0].accepted, days[0].rejected) == (1, 0, 1)


def test_conversations_are_summed_without_a_python_call_each(spark):
    from palaver.streaming import rollups as streamed
    # made-up chat: two versions, the agent's and the visitor's messages, one of them sent twice
    threads = make(spark, "threads", [dict(thread_id=1, revision=2, started_at=20), dict(thread_id=1, revision=1)])
    messages = make(spark, "messages", [dict(message_id=i, thread_id=1, kind=kind, agent_id=agent, text="hey", created_at=at)
                                        for i, kind, agent, at in ((1, 2, 7, 30), (1, 2, 7, 30), (2, 2, 7, 40), (3, 1, 0, 50),
                                                                   (4, 2, 7, 90_000))])
    days = streamed.conversation_days(threads, messages)
    assert "Pandas" not in days._jdf.queryExecution().toString()
    assert {(r.bucket, r.agent_id): (r.version and r.version.started_at, r.agent_messages, r.visitor_messages, r.length_sum)
            for r in days.collect()} == {(None, None): (20, 0, 0, None), (0, 7): (None, 2, 0, 6), (0, 0): (None, 0, 1, None),
                                         (86_400, 7): (None, 1, 0, 3)}


def test_windowed_page_visits(spark, root):
    import pyarrow as pa

    from palaver.operators import rollups
    from palaver.streaming import rollups as streamed
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    os.makedirs(src)
    _split(root, "page_views", 3, src, order=[("visited_at", "descending")])
    views = spark.read.parquet(f"{root}/page_views.parquet")
    last = views.agg({"visited_at": "max"}).first()[0]
    schema = pq.read_schema(os.path.join(root, "page_views.parquet"))
    # A made-up view far after the data moves the watermark past every real window.
    row = dict(view_id=-1, visitor_id=None, url="flush", visited_at=last + 10 * 86400, calculated=False)
    pq.write_table(pa.Table.from_pylist([row], schema=schema), os.path.join(src, "part-999.parquet"))
    streamed.stream_page_visits(spark, src, sink, ck)
    got = spark.read.parquet(sink)
    _same(got, rollups.page_visits(views.dropDuplicates(["view_id"])))


def test_session_window_visits(spark, root):
    import pyarrow as pa
    base = tempfile.mkdtemp(prefix="palaver-stream-")
    src, sink, ck = (os.path.join(base, x) for x in ("src", "sink", "ck"))
    os.makedirs(src)
    _split(root, "hits", 3, src, order=[("hit_at", "ascending")])
    hits = spark.read.parquet(f"{root}/hits.parquet")
    last = hits.agg({"hit_at": "max"}).first()[0]
    schema = pq.read_schema(os.path.join(root, "hits.parquet"))
    # A made-up beacon far after the data closes every real visit.
    row = dict(hit_id=-1, user_id="flush", hit_at=last + 20 * 86400, url=None, entry_url=None, user_agent=None,
               address=None)
    pq.write_table(pa.Table.from_pylist([row], schema=schema), os.path.join(src, "part-999.parquet"))
    sessions.stream_visits(spark, src, sink, ck, lateness=10 * 86400)
    _same(spark.read.parquet(sink), tracking.visitor_sessions(hits))
