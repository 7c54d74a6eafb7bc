"""Service jobs against reference SQL and plain Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from palaver.operators import i18n, service as sql
from palaver.operators.lifecycle import presence_intervals
from palaver.plans import languages, service
from palaver.sources.tables import SCHEMAS, Tables, current_threads
from tests.conftest import ODD, assert_same, duck, make

CASES = {"reply_times": (service.reply_times, sql.REPLY_TIMES_SQL), "thread_visits": (service.thread_visits, sql.THREAD_VISITS_SQL),
         "chats_at_once": (service.chats_at_once, sql.CHATS_AT_ONCE_SQL),
         "requested_agents": (service.requested_agents, sql.REQUESTED_AGENTS_SQL),
         "canned_menus": (languages.canned_menus, i18n.CANNED_MENUS_SQL)}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, root, con, name):
    job, text = CASES[name]
    assert_same(job(spark, root), con, text)
    assert_same(job(spark, ODD), duck(ODD), text)


def test_chats_at_once_by_hand(spark):
    lines = [(1, 1, 0), (1, 2, 0), (2, 1, 500), (2, 2, 599), (1, 1, 599), (1, 2, 600)]  # made-up chats: thread, kind, time
    messages = make(spark, "messages", [dict(message_id=i, thread_id=t, kind=k, agent_id=7 * (k == 2), created_at=at)
                                        for i, (t, k, at) in enumerate(lines)])
    threads = make(spark, "threads", [dict(thread_id=1), dict(thread_id=2)])
    rows = sql.chats_at_once(messages, threads).collect()
    assert {r.chats: (r.replies, r.agents, r.avg_delay, r.median_delay) for r in rows} == {
        1: (1, 1, 0.0, 0), 2: (2, 1, 50.0, 1)}


def test_forecast_beats_last_week(spark, root):
    now, week = 1776988800, 168 * 3600
    log = Tables(spark, root.replace("sf0.01", "sf0.1")).chat_requests
    rows = sql.forecast_requests(log, now).collect()
    expected = {r.hour: r.expected for r in rows}
    assert len(rows) == 168 and sorted(expected) == list(range(now, now + week, 3600))
    came = Counter(r.requested_at // 3600 * 3600 for r in log.select("requested_at").collect())
    missed = sum((came[h] - e) ** 2 for h, e in expected.items())
    assert missed <= 0.7 * sum((came[h] - came[h - week]) ** 2 for h in expected)
    past = log.filter(f"requested_at < {now}")
    again = {r.hour: r.expected for r in sql.forecast_requests(past.repartition(3), now).collect()}
    assert again == pytest.approx(expected)


def test_forecast_of_short_logs(spark):
    def at(*times):  # made-up requests
        return spark.createDataFrame([(t,) for t in times], "requested_at bigint")
    assert [tuple(r) for r in sql.forecast_requests(at(), 7200, 2).collect()] == [(7200, 0.0), (10800, 0.0)]
    assert {r.expected for r in sql.forecast_requests(at(7200), 7200, 30).collect()} == {0.0}
    day = {r.hour // 3600: r.expected for r in sql.forecast_requests(at(0, 1), 86400, 168).collect()}
    assert day[24 * 7] == pytest.approx(2) and sum(day.values()) == pytest.approx(2)


def test_staffing_by_the_second(spark, root):
    t = Tables(spark, root)
    free, expect = Counter(), defaultdict(Counter)
    for span in presence_intervals(t.heartbeats).filter("status = 0").collect():
        free.update(range(span.started_at, span.ended_at))
    for second, agents in free.items():
        hour = expect[second - second % 3600]
        hour["agent_seconds"] += agents
        hour["peak_agents"] = max(hour["peak_agents"], agents)
    for chat in current_threads(t.threads).filter("invitation_state = 0").collect():
        hour = expect[chat.created_at - chat.created_at % 3600]
        hour["requests"] += 1
        hour["missed"] += chat.started_at == 0
        hour["unstaffed"] += free[chat.created_at] == 0
    names = ("requests", "missed", "unstaffed", "agent_seconds", "peak_agents")
    got = {r.hour: tuple(r[n] for n in names) for r in service.staffing_coverage(spark, root).collect()}
    assert got == {hour: tuple(c[n] for n in names) for hour, c in expect.items()}


def test_offline_mails(spark, root):
    rows = service.offline_mails(spark, root).collect()
    t = Tables(spark, root)
    left = {r.thread_id: r.user_name for r in current_threads(t.threads).filter("state = 5").collect()}
    written = {r.thread_id for r in t.messages.filter("kind = 1").select("thread_id").distinct().collect()}
    assert {r.thread_id for r in rows} == left.keys() & written
    assert all("@" in r.recipient and "{0}" not in r.subject + r.body for r in rows)
    assert not any(r.subject.startswith("!") for r in rows)


def replayed(table, edits, key, kinds):
    """The edits applied one by one."""
    for e in sorted({e.edit_id: e for e in edits}.values(), key=lambda e: (e.edited_at, e.edit_id)):
        ids = [k for k in ("answer_id", "ban_id", "agent_id", "group_id") if e[k] is not None]
        if ids != [key] or e.action not in ("add", "save", "delete"):
            continue
        values = {}
        if e.action != "delete":
            try:
                for c in e.changes or []:
                    number = kinds[c.name] in ("bigint", "int") and c.value is not None
                    if number and not c.value.removeprefix("-").isdigit():
                        raise ValueError(c.value)
                    values[c.name] = int(c.value) if number else c.value
            except (KeyError, ValueError):
                continue
        if e.action == "delete":
            table.pop(e[key], None)
        elif e.action == "add":
            table[e[key]] = dict.fromkeys(kinds) | values
        elif e[key] in table:
            table[e[key]] |= values
    return table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edits_equal_a_replay(spark, root, folder):
    root = root.replace("sf0.01", folder)
    t = Tables(spark, root)
    kinds = {f.name: f.dataType.simpleString() for f in SCHEMAS["canned_answers"] if f.name != "answer_id"}
    start = {r.answer_id: {n: r[n] for n in kinds} for r in t.canned_answers.collect()}
    got = {r.answer_id: {n: r[n] for n in kinds} for r in service.apply_edits(spark, root).collect()}
    assert got == replayed(start, t.staff_edits.collect(), "answer_id", kinds)


def test_all_edited_tables_are_written(spark, root, tmp_path):
    service.write_edits(spark, root, str(tmp_path))
    for name in ("canned_answers", "bans", "agents", "agent_groups", "bad_edits"):
        path = tmp_path / (name if name == "bad_edits" else f"{name}.parquet")
        assert spark.read.parquet(str(path)).count() > 0
