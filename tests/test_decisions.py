"""One test per semantic decision where the behaviour is ours to choose."""

from __future__ import annotations

import os
import tempfile

from palaver.functions import conversation as cv
from palaver.operators import history, rollups, staffing
from palaver.plans import housekeeping, refresh
from tests.conftest import make

DAY = 86400


def test_refresh_counts_a_row_at_exactly_start_plus_interval(spark):
    store = tempfile.mkdtemp(prefix="palaver-store-")
    t0 = 100 * DAY
    threads = make(spark, "threads", [dict(thread_id=1, created_at=t0, started_at=0)])
    messages = make(spark, "messages", [])
    views = spark.createDataFrame([], "view_id bigint, visitor_id bigint, url string, visited_at bigint, "
                                      "calculated boolean")
    refresh.refresh_rollups(spark, threads, messages, views, store, now=t0 + 2 * DAY)
    later = make(spark, "threads", [dict(thread_id=1, created_at=t0, started_at=0),
                                    dict(thread_id=2, created_at=t0 + DAY, started_at=0)])
    got = refresh.refresh_rollups(spark, later, messages, views, store, now=t0 + 3 * DAY).collect()
    assert [(r.bucket, r.missed) for r in got] == [(t0 + DAY, 1)]


def test_search_term_zero_is_a_term(spark):
    threads = make(spark, "threads", [dict(thread_id=1, invitation_state=0, user_name="x")])
    messages = make(spark, "messages", [dict(message_id=1, thread_id=1, kind=4, text="room 0")])
    assert history.search_history(threads, messages, q="0", scope="message").count() == 0
    assert history.search_history(threads, messages, q="0", scope="message", include_system=True).count() == 1


def test_expiry_unbinds_only_its_own_visits(spark, root):
    out = tempfile.mkdtemp(prefix="palaver-house-")
    housekeeping.expire_invitations(spark, root, os.path.join(out, "feed"), os.path.join(out, "visitors"),
                                    os.path.join(out, "notes"), now=1777593600)
    expired = {r.thread_id for r in spark.read.parquet(os.path.join(out, "feed")).collect()}
    before = {r.visitor_id: r.thread_id for r in spark.read.parquet(f"{root}/visitors.parquet").collect()}
    after = {r.visitor_id: r.thread_id for r in spark.read.parquet(os.path.join(out, "visitors")).collect()}
    for vid, tid in before.items():
        assert after[vid] == (None if tid in expired else tid)


def test_isolated_agent_only_in_top_level_groups_sees_nobody(spark):
    groups = spark.createDataFrame([(1, None), (2, 1)], "group_id bigint, parent_id bigint")
    agents = spark.createDataFrame([(7, 0)], "agent_id bigint, permissions int")
    memberships = spark.createDataFrame([(1, 7)], "group_id bigint, agent_id bigint")
    assert staffing.isolated_groups(agents, groups, memberships).count() == 0


def test_cancelled_invitation_stays_pending():
    t = cv.new_thread(1, "u", 0)
    notes = []
    cv.apply(t, dict(action_id=1, action="invite", acted_at=1, agent_id=4, by_visitor=False, text="hi"), notes)
    cv.apply(t, dict(action_id=2, action="close", acted_at=2, agent_id=4, by_visitor=False), notes)
    assert (t["state"], t["invitation_state"]) == (cv.CLOSED, cv.WAIT)
    assert notes[-1]["key"] == "chat.visitor.invitation.canceled"


def test_availability_ignores_disabled_flag(spark):
    now = 1777593600
    groups = spark.createDataFrame([(1, None)], "group_id bigint, parent_id bigint")
    agents = make(spark, "agents", [dict(agent_id=1, login="a", local_name="", common_name="",
                                         last_seen_at=now - 1, status=0, disabled=True)])
    memberships = spark.createDataFrame([(1, 1)], "group_id bigint, agent_id bigint")
    got = {r.group_id: r.available for r in staffing.group_availability(groups, memberships, agents, now).collect()}
    assert got == {1: True, None: True}


def test_yesterday_across_new_year(spark):
    now = 1767225600 + 3600  # 2026-01-01 01:00 UTC
    threads = make(spark, "threads", [dict(thread_id=1, created_at=now - 7200, modified_at=now)])
    groups = spark.createDataFrame([], "group_id bigint, local_name string")
    (row,) = history.history_listing(threads, make(spark, "messages", []), groups, now).collect()
    assert row.day_label == "yesterday"


def test_chat_spanning_two_days_counts_in_both(spark):
    threads = make(spark, "threads", [dict(thread_id=1, invitation_state=0, created_at=DAY - 10)])
    messages = make(spark, "messages", [dict(message_id=1, thread_id=1, kind=2, agent_id=3, created_at=DAY - 5),
                                        dict(message_id=2, thread_id=1, kind=2, agent_id=3, created_at=DAY + 5)])
    rows = rollups.agent_activity(messages, threads).collect()
    assert sorted((r.bucket, r.threads) for r in rows) == [(0, 1), (DAY, 1)]
