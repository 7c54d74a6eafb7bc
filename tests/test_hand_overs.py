"""Hand-overs against a plain replay of the action log."""

from __future__ import annotations

from itertools import groupby

from palaver.operators import lifecycle
from palaver.sources.tables import SCHEMAS, Tables


def replay(actions):
    out = []
    rows = sorted({a.action_id: a for a in actions}.values(), key=lambda a: (a.thread_id, a.acted_at, a.action_id))
    for thread, steps in groupby(rows, key=lambda a: a.thread_id):
        first, reopened = None, False
        for a in steps:
            if first is None:
                if a.action in ("redirect_agent", "redirect_group"):
                    first, reopened = a, False
                continue
            reopened |= a.action == "reopen"
            polled = a.action == "agent_ping" and first.action == "redirect_agent" and a.agent_id == first.target_id and not reopened
            if a.action == "take" or polled or (a.action == "close" and a.by_visitor):
                out.append(_row(thread, first, "closed" if a.action == "close" else "taken", a))
                first = None
        if first:
            out.append(_row(thread, first, "waiting", None))
    return sorted(out)


def _row(thread, first, outcome, end):
    named = first.action == "redirect_agent"
    return (first.action_id, thread, first.agent_id, first.target_id if named else None, None if named else first.target_id, outcome,
            end.agent_id if outcome == "taken" else None, end.acted_at - first.acted_at if end else None)


def test_hand_overs_match_a_replay(spark, root):
    actions = Tables(spark, root).thread_actions
    found = sorted(map(tuple, lifecycle.hand_overs(actions).collect()))
    assert found == replay(actions.collect()) and {r[5] for r in found} >= {"taken", "waiting"}


def test_each_way_a_hand_over_ends(spark):
    """Invented actions: polled by the named agent, reopened first, refused second redirect, closed, still waiting."""
    log = [(1, 1, 10, "redirect_agent", 5, 6), (2, 1, 12, "agent_ping", 9, None), (3, 1, 15, "agent_ping", 6, None),
           (4, 2, 10, "redirect_agent", 5, 6), (5, 2, 11, "reopen", 0, None), (6, 2, 12, "agent_ping", 6, None), (7, 2, 20, "take", 8, None),
           (8, 3, 10, "redirect_group", 5, 3), (9, 3, 11, "redirect_agent", 5, 6), (10, 3, 12, "close", 5, None), (11, 3, 14, "close", 0, None),
           (12, 4, 10, "redirect_group", 5, 3)]
    rows = [dict(action_id=i, thread_id=t, user_id="u", acted_at=at, action=a, by_visitor=agent == 0, agent_id=agent, target_id=to)
            for i, t, at, a, agent, to in log]
    schema = SCHEMAS["thread_actions"]
    found = lifecycle.hand_overs(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows + rows[:2]], schema))
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 5, 6, None, "taken", 6, 5), (4, 2, 5, 6, None, "taken", 8, 10), (8, 3, 5, None, 3, "closed", None, 4),
        (12, 4, 5, None, 3, "waiting", None, None)]
