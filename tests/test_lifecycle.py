"""Lifecycle jobs against reference SQL, and hand-built action logs."""

from __future__ import annotations

import pytest

from palaver.operators import lifecycle as lc
from palaver.plans import lifecycle
from tests.conftest import ODD, assert_same, duck

CASES = [
    (lifecycle.connection_drops, lc.CONNECTION_DROPS_SQL),
    (lifecycle.invitation_outcomes, lc.INVITATION_OUTCOMES_SQL),
    (lifecycle.thread_field_changes, lc.THREAD_FIELD_CHANGES_SQL),
    (lifecycle.presence_intervals, lc.PRESENCE_INTERVALS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, job, sql):
    assert_same(job(spark, ODD), duck(ODD), sql)


ACTION_COLS = ("action_id bigint, thread_id bigint, user_id string, acted_at bigint, action string, "
               "by_visitor boolean, agent_id bigint, target_id bigint, text string, typing boolean")


def _actions(spark, rows):
    return spark.createDataFrame([(i, t, u, at, a, a.startswith("visitor"), 0, None, None, None)
                                  for i, (t, u, at, a) in enumerate(rows, 1)], ACTION_COLS)


def test_drop_reported_once_per_silence(spark):
    acts = _actions(spark, [(1, "u", 0, "agent_ping"), (1, "u", 10, "visitor_ping"), (1, "u", 70, "visitor_ping"),
                            (1, "u", 80, "visitor_ping"), (1, "u", 90, "agent_ping"), (1, "u", 200, "visitor_ping")])
    got = sorted((r.lost_side, r.lost_at, r.detected_at) for r in lc.connection_drops(acts).collect())
    assert got == [("agent", 30, 70), ("agent", 120, 200)]


def test_invitations_in_a_burst(spark):
    acts = _actions(spark, [(1, "u", 0, "invite"), (2, "u", 30, "invite"), (1, "u", 40, "accept"),
                            (3, "u", 45, "invite"), (3, "u", 200, "reject"), (4, "u", 300, "invite"),
                            (4, "u", 310, "reject")])
    got = {r.thread_id: (r.outcome, r.decided_at) for r in lc.invitation_outcomes(acts).collect()}
    assert got == {1: ("accepted", 40), 3: ("ignored", 105), 4: ("rejected", 310)}


def test_presence_change_and_gap(spark):
    beats = spark.createDataFrame([(1, 0, 0), (1, 10, 0), (1, 20, 1), (1, 20, 0), (1, 100, 1), (1, 100, 1)],
                                  "agent_id bigint, beat_at bigint, status int")
    got = sorted((r.started_at, r.ended_at, r.status, r.beats) for r in lc.presence_intervals(beats).collect())
    assert got == [(0, 20, 0, 2), (20, 50, 1, 1), (100, 130, 1, 1)]
