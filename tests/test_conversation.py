"""The conversation state machine on hand-built threads, and the Spark fold against
folding each thread's log directly."""

from __future__ import annotations

from palaver.functions import conversation as cv
from palaver.operators import conversations
from palaver.plans import lifecycle
from palaver.sources.tables import SCHEMAS
from palaver.streaming import state

NOW = 1_000_000


def thread(**kw):
    t = cv.new_thread(1, "u", NOW - 100)
    t.update(kw)
    return t


def act(action, at=NOW, agent=0, by_visitor=False, **kw):
    return dict(action_id=kw.pop("action_id", 1), action=action, acted_at=at, agent_id=agent,
                by_visitor=by_visitor, target_id=kw.pop("target_id", None), text=kw.pop("text", None), **kw)


def run(t, a):
    notes = []
    cv.apply(t, a, notes)
    return t, notes


def test_reopen_clears_next_only_when_waiting():
    t, n = run(thread(state=cv.WAITING, next_agent_id=2, user_ping_at=NOW, agent_ping_at=NOW), act("reopen"))
    assert t["next_agent_id"] == 0 and [x["kind"] for x in n] == [6]
    t, n = run(thread(state=cv.QUEUE, next_agent_id=2, user_ping_at=NOW, agent_ping_at=NOW), act("reopen"))
    assert t["next_agent_id"] == 2


def test_cannot_reopen_stale_or_closed():
    for st in (cv.CLOSED, cv.LEFT):
        assert not cv.can_reopen(thread(state=st, user_ping_at=NOW, agent_ping_at=NOW), NOW)
    assert not cv.can_reopen(thread(state=cv.CHATTING, user_ping_at=NOW - 1200, agent_ping_at=NOW - 1200), NOW)


def test_waiting_agent_ping_reassigns():
    cases = [((1, 5), None), ((2, 5), "chat.status.operator.returned"), ((1, 2), "chat.status.operator.changed")]
    for (current, nxt), key in cases:
        t, n = run(thread(state=cv.WAITING, agent_id=current, next_agent_id=nxt, user_ping_at=NOW),
                   act("agent_ping", agent=2))
        assert [x["key"] for x in n] == ([key] if key else [])
        assert t["state"] == (cv.CHATTING if key else cv.WAITING)


def test_loading_visitor_ping_queues():
    t, _ = run(thread(state=cv.LOADING), act("visitor_ping", by_visitor=True))
    assert t["state"] == cv.QUEUE


def test_stale_agent_detected_by_visitor_ping():
    t, n = run(thread(state=cv.WAITING, agent_ping_at=NOW - 60), act("visitor_ping", by_visitor=True))
    assert t["agent_ping_at"] == 0 and n == []
    t, n = run(thread(state=cv.CHATTING, agent_ping_at=NOW - 60), act("visitor_ping", by_visitor=True))
    assert t["agent_ping_at"] == 0 and t["state"] == cv.WAITING and [x["kind"] for x in n] == [5]


def test_stale_visitor_detected_by_agent_ping():
    t, n = run(thread(state=cv.CHATTING, agent_id=2, user_ping_at=NOW - 60), act("agent_ping", agent=2))
    assert t["user_ping_at"] == 0 and [x["kind"] for x in n] == [3]


def test_take():
    cases = [(dict(state=cv.CLOSED), None), (dict(state=cv.LEFT), None),
             (dict(state=cv.CHATTING, agent_id=2), None),
             (dict(state=cv.CHATTING, agent_id=1), "chat.status.operator.changed"),
             (dict(state=cv.WAITING, agent_id=2), "chat.status.operator.returned"),
             (dict(state=cv.WAITING, agent_id=1), "chat.status.operator.changed"),
             (dict(state=cv.QUEUE), "chat.status.operator.joined")]
    for before, key in cases:
        t, n = run(thread(**before), act("take", agent=2))
        assert [x["key"] for x in n] == ([key] if key else []), before


def test_take_sets_start_once():
    t, _ = run(thread(state=cv.QUEUE), act("take", agent=2, at=NOW))
    t["state"] = cv.WAITING
    t, _ = run(t, act("take", agent=3, at=NOW + 50))
    assert t["started_at"] == NOW


def test_invitation_cycle():
    t, n = run(thread(state=None), act("invite", agent=4, text="Hello"))
    assert (t["state"], t["invitation_state"], t["agent_id"]) == (cv.INVITED, cv.WAIT, 4)
    assert [x["kind"] for x in n] == [3, 2]
    t, _ = run(t, act("accept", by_visitor=True, at=NOW + 5))
    assert (t["state"], t["invitation_state"], t["started_at"]) == (cv.CHATTING, cv.ACCEPTED, NOW + 5)


def test_redirect_to_agent_outside_group_clears_group():
    t, _ = run(thread(state=cv.CHATTING, agent_id=1, group_id=7), act("redirect_agent", agent=1, target_id=9,
                                                                        target_groups={8}))
    assert (t["state"], t["next_agent_id"], t["group_id"], t["agent_id"]) == (cv.WAITING, 9, None, 0)


def test_unanswered_invitation_ends():
    sent = act("invite", agent=4, text="Hello")
    for answered_at, state, invitation in ((NOW + 60, cv.CHATTING, cv.ACCEPTED), (NOW + 61, cv.CLOSED, cv.IGNORED)):
        t, n = cv.fold(1, [sent, act("accept", by_visitor=True, at=answered_at)])
        assert (t["state"], t["invitation_state"]) == (state, invitation)
    assert (t["closed_at"], n[-1]["key"], n[-1]["kind"]) == (NOW + 60, "chat.visitor.invitation.ignored", 3)


def test_silent_chat_ends():
    log = [act("start", by_visitor=True), act("visitor_ping", by_visitor=True, at=NOW + 5), act("take", agent=2, at=NOW + 9),
           act("agent_ping", agent=2, at=NOW + 10)]
    t, n = cv.fold(1, log, until=NOW + 610)
    assert t["state"] == cv.CHATTING
    t, n = cv.fold(1, log, until=NOW + 611)
    assert (t["state"], t["closed_at"], n[-1]["key"], n[-1]["kind"]) == (cv.CLOSED, NOW + 610, cv.SILENCE, None)
    t, _ = cv.fold(1, log + [act("take", agent=3, at=NOW + 700)])
    assert (t["state"], t["agent_id"]) == (cv.CLOSED, 2)


def timeout_log():
    """A made-up log: an ignored invitation, a chat that falls silent, one closed by its visitor, a late keep-alive."""
    return [(1, 1, "a", NOW, "invite", False, 4, None, "Hello", None),
            (2, 2, "b", NOW, "start", True, 0, None, None, None),
            (3, 2, "b", NOW + 20, "visitor_ping", True, 0, None, None, False),
            (4, 3, "c", NOW, "start", True, 0, None, None, None),
            (5, 3, "c", NOW + 30, "close", True, 0, None, None, None),
            (6, 4, "d", NOW + 5000, "visitor_ping", True, 0, None, None, False)]


def test_timeouts_of_a_log(spark):
    actions = spark.createDataFrame(timeout_log(), SCHEMAS["thread_actions"])
    agents = spark.createDataFrame([(4, "Ann")], "agent_id bigint, local_name string")
    memberships = spark.createDataFrame([], "group_id bigint, agent_id bigint")
    got = {tuple(r) for r in conversations.chat_timeouts(actions, agents, memberships).collect()}
    assert got == {(1, NOW + 60, "invitation", "chat.visitor.invitation.ignored"), (2, NOW + 620, "silence", None)}
    keys = {r.key for r in conversations.notices_from_actions(actions, agents, memberships).collect()}
    assert cv.SILENCE not in keys


def test_timeouts_in_a_stream(spark, tmp_path):
    """Conversations end although no action of theirs follows; those ended long ago leave the state."""
    source, sink, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    agents = spark.createDataFrame([(4, "Ann")], "agent_id bigint, local_name string")
    memberships = spark.createDataFrame([], "group_id bigint, agent_id bigint")
    late = (7, 5, "e", NOW + state.REMEMBERED + 100_000, "visitor_ping", True, 0, None, None, False)
    for rows in (timeout_log(), [late]):
        spark.createDataFrame(rows, SCHEMAS["thread_actions"]).coalesce(1).write.mode("append").parquet(source)
        state.rebuild_conversations(spark, source, agents, memberships, sink, checkpoint)
    got = {r.thread_id: (r.state, r.closed_at) for r in state.latest_threads(spark.read.parquet(sink)).collect()}
    assert {k: got[k] for k in (1, 2, 3)} == {1: (cv.CLOSED, NOW + 60), 2: (cv.CLOSED, NOW + 620), 3: (cv.CLOSED, NOW + 30)}
    for operator in (0, 1):  # the fold and the removal of redeliveries
        kept = spark.read.format("statestore").option("operatorId", operator).load(checkpoint).select("key.*").collect()
        assert not {1, 2, 3} & {r[0] for r in kept}


def test_fold_matches_direct_fold(spark, root):
    got = {r.thread_id: r.asDict() for r in lifecycle.threads_from_actions(spark, root).collect()}
    prepared = conversations.prepared_actions(
        spark.read.parquet(f"{root}/thread_actions.parquet"), spark.read.parquet(f"{root}/agents.parquet"),
        spark.read.parquet(f"{root}/memberships.parquet"), spark.read.parquet(f"{root}/heartbeats.parquet")).collect()
    by_thread = {}
    for r in prepared:
        d = r.asDict()
        d["target_groups"] = set(d["target_groups"] or ())
        by_thread.setdefault(d["thread_id"], []).append(d)
    assert set(got) == set(by_thread)
    log_end = max(r.acted_at for r in prepared)
    for tid, rows in list(by_thread.items())[:200]:
        rows.sort(key=lambda x: (x["acted_at"], x["action_id"]))
        expect, _ = cv.fold(tid, rows, until=log_end)
        assert got[tid] == expect, tid


def test_requested_agent_must_be_available(spark):
    t0 = 10_000
    cols = ("action_id bigint, thread_id bigint, user_id string, acted_at bigint, action string, by_visitor boolean, "
            "agent_id bigint, target_id bigint, text string, typing boolean")
    starts = [(i, i, "u", t0, "start", True, 0, agent, None, None) for i, agent in enumerate([1, 2, 3, 4, 5], 1)]
    actions = spark.createDataFrame(starts, cols)
    beats = spark.createDataFrame([(1, t0 - 10, 0), (2, t0 - 10, 0), (2, t0 - 5, 1), (3, t0 - 31, 0),
                                   (4, t0 - 1, 0), (4, t0 - 1, 1), (5, t0 - 29, 0)],
                                  "agent_id bigint, beat_at bigint, status int")
    agents = spark.createDataFrame([(a, f"Agent {a}") for a in range(1, 6)], "agent_id bigint, local_name string")
    memberships = spark.createDataFrame([], "group_id bigint, agent_id bigint")
    got = {r.thread_id: r.next_agent_id for r in
           conversations.threads_from_actions(actions, agents, memberships, beats).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 5}
    told = {r.thread_id: (r.key, r.text) for r in
            conversations.notices_from_actions(actions, agents, memberships, beats).filter("kind = 4").collect()}
    away = "chat.requested_operator.offline"
    assert told == {1: ("chat.wait", None), 2: (away, "Agent 2"), 3: (away, "Agent 3"), 4: (away, "Agent 4"),
                    5: ("chat.wait", None)}


def test_span_rule_equals_latest_beat_rule(spark):
    from palaver.operators.lifecycle import presence_intervals
    t0 = 10_000
    beats = spark.createDataFrame([(1, t0 - 10, 0), (2, t0 - 10, 0), (2, t0 - 5, 1), (3, t0 - 31, 0),
                                   (4, t0 - 1, 0), (4, t0 - 1, 1), (5, t0 - 29, 0)],
                                  "agent_id bigint, beat_at bigint, status int")
    spans = presence_intervals(beats).filter("status = 0").collect()
    by_span = {a: any(r.agent_id == a and r.started_at <= t0 < r.ended_at for r in spans) for a in range(1, 6)}
    assert by_span == {1: True, 2: False, 3: False, 4: False, 5: True}
