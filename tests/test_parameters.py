"""Parameters that the default-parameter reference checks do not reach."""

from __future__ import annotations

from palaver.operators import history, queue, staffing
from tests.conftest import make


def test_transcript_time_zone(spark):
    threads = make(spark, "threads", [dict(thread_id=1)])
    msgs = make(spark, "messages", [dict(message_id=1, thread_id=1, kind=1, sender="Ann", text="hi",
                                         created_at=1767268800)])  # 2026-01-01 12:00:00 UTC
    utc = history.export_transcripts(threads, msgs).first().transcript
    berlin = history.export_transcripts(threads, msgs, tz="Europe/Berlin").first().transcript
    assert utc == "12:00:00 Ann: hi\n" and berlin == "13:00:00 Ann: hi\n"


def test_directory_sort_keys(spark):
    now = 1777593600
    agents = make(spark, "agents", [
        dict(agent_id=1, login="b", local_name="Zed", common_name="A", last_seen_at=now - 5),
        dict(agent_id=2, login="a", local_name="Amy", common_name="C", last_seen_at=now - 50),
        dict(agent_id=3, login="c", local_name="Bob", common_name="B", last_seen_at=now - 1)])

    def order(**kw):
        return [r.agent_id for r in staffing.agent_directory(agents, now, **kw).orderBy("position").collect()]

    assert order() == [2, 1, 3]
    assert order(by="local_name") == [2, 3, 1]
    assert order(by="common_name", descending=True) == [2, 3, 1]
    assert order(by="idle") == [3, 1, 2]


def test_tree_skips_subtrees(spark):
    groups = spark.createDataFrame([(1, None, "R", 0), (2, 1, "C", 0), (3, None, "S", 1)],
                                   "group_id bigint, parent_id bigint, local_name string, weight int")
    assert [r.group_id for r in staffing.group_tree(groups, skip=[1]).collect()] == [3]


def test_disabled_limits(spark):
    threads = make(spark, "threads", [dict(thread_id=i, state=0, address="1.1.1.1", created_at=0, user_ping_at=0,
                                           agent_ping_at=0) for i in range(1, 4)])
    assert not any(r.at_limit for r in queue.connections_by_address(threads, limit=0).collect())
    assert all(r.at_limit for r in queue.connections_by_address(threads, limit=3).collect())
    assert queue.close_stale_threads(threads, now=10 ** 9, lifetime=0).count() == 0
    assert all(r.can_reopen for r in queue.thread_liveness(threads, now=10 ** 9, lifetime=0).collect())


def test_page_size_has_a_minimum(spark):
    threads = make(spark, "threads", [dict(thread_id=i, created_at=i, invitation_state=0) for i in range(1, 6)])
    msgs = make(spark, "messages", [dict(message_id=i, thread_id=i) for i in range(1, 6)])
    rows = history.history_page(threads, msgs, size=1, page=2).collect()
    assert [r.thread_id for r in rows] == [3, 2] and rows[0].total_pages == 3
