"""Upkeep jobs against reference SQL, and hand-built removals and replacements."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from palaver.operators import upkeep as up
from palaver.plans import upkeep
from palaver.sources.tables import Tables
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    (upkeep.validate_records, up.VALIDATE_RECORDS_SQL),
    (upkeep.backfill_agent_ids, up.BACKFILL_AGENT_IDS_SQL),
    (upkeep.cascade_changes, up.CASCADE_CHANGES_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, job, sql):
    assert_same(job(spark, ODD), duck(ODD), sql)


def test_record_rules(spark):
    agents = make(spark, "agents", [
        dict(agent_id=1, login="ok_1.x", local_name="A", common_name="A", email="a@b.c", last_seen_at=0, code="X_1"),
        dict(agent_id=2, login="OK_1.X", local_name="B", common_name="B", email="a@b..c", last_seen_at=0, code="ö"),
        dict(agent_id=3, login="bad login", local_name="C", common_name="C", email="a@b@c", last_seen_at=0,
             code="")])
    groups = spark.createDataFrame([(1, "Sales"), (2, "sales"), (3, "")], "group_id bigint, local_name string")
    bans = spark.createDataFrame([(1, "1.2.3.4", 10), (2, "1.2.3.4", 2000000000), (3, "1.2.3.4", 2000000001),
                                  (4, None, 0)], "ban_id bigint, address string, expires_at bigint")
    got = sorted(tuple(r) for r in up.validate_records(agents, groups, bans, 1000).collect())
    assert got == sorted([("agents", 1, "duplicate_login"), ("agents", 2, "duplicate_login"),
                          ("agents", 2, "code"), ("agents", 2, "email"), ("agents", 3, "login"),
                          ("agents", 3, "email"), ("agent_groups", 1, "duplicate_name"),
                          ("agent_groups", 2, "duplicate_name"), ("agent_groups", 3, "name"),
                          ("bans", 2, "duplicate_address"), ("bans", 3, "duplicate_address"),
                          ("bans", 4, "address")])


def test_replace_clears_and_sets(spark):
    m = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 12)], "group_id bigint, agent_id bigint")
    new = spark.createDataFrame([(1, 12), (2, None)], "group_id bigint, agent_id bigint")
    got = sorted(tuple(r) for r in up.replace_memberships(m, new).collect())
    assert got == [(1, 12), (3, 12)]


def test_moved_group_releases_children(spark):
    groups = make(spark, "agent_groups", [
        dict(group_id=1, parent_id=None, local_name="A", common_name="", local_description="",
             common_description="", weight=0),
        dict(group_id=2, parent_id=None, local_name="B", common_name="", local_description="",
             common_description="", weight=0),
        dict(group_id=3, parent_id=2, local_name="C", common_name="", local_description="",
             common_description="", weight=0)])
    threads = make(spark, "threads", [dict(thread_id=1, group_id=1), dict(thread_id=2, group_id=3)])
    m = spark.createDataFrame([(1, 5), (3, 6)], "group_id bigint, agent_id bigint")
    removed_g = spark.createDataFrame([(1,)], "group_id bigint")
    removed_a = spark.createDataFrame([(6,)], "agent_id bigint")
    moved = spark.createDataFrame([(2, 9)], "group_id bigint, parent_id bigint")
    mem, ungrouped, g = up.cascade_changes(m, threads, groups, removed_a, removed_g, moved)
    assert mem.count() == 0
    assert [(r.thread_id, r.group_id, r.revision) for r in ungrouped.collect()] == [(1, None, 2)]
    assert sorted((r.group_id, r.parent_id) for r in g.collect()) == [(2, 9), (3, None)]


def test_upgrade_agents_defaults(spark):
    import datetime as dt
    old = spark.createDataFrame(
        [(1, "ann", "Ann", "Ann", dt.datetime(2026, 1, 1, 0, 0, 10, tzinfo=dt.timezone.utc))],
        "agent_id bigint, login string, local_name string, common_name string, last_seen_at timestamp")
    (row,) = up.upgrade_agents(old).collect()
    assert row.last_seen_at == 1767225610 and row.permissions == 65535 and row.disabled is False
    assert row.status == 0 and row.code is None


def test_member_edits_equal_a_replay(spark, root):
    t = Tables(spark, root)
    pairs = {(r.group_id, r.agent_id) for r in t.memberships.collect()}
    seen = {e.edit_id: e for e in t.staff_edits.filter("action = 'members'").collect()}
    for e in sorted(seen.values(), key=lambda e: (e.edited_at, e.edit_id)):
        owner, member = ("group_id", "agent_id") if e.group_id is not None else ("agent_id", "group_id")
        values = [c.value for c in e.changes or []]
        if (sum(e[c] is not None for c in ("answer_id", "ban_id", "agent_id", "group_id")) != 1 or e[owner] is None
                or any(c.name != member or not (c.value or "").isdigit() for c in e.changes or [])):
            continue
        at = 0 if owner == "group_id" else 1
        pairs = {p for p in pairs if p[at] != e[owner]}
        pairs |= {(e[owner], int(v)) if at == 0 else (int(v), e[owner]) for v in values}
    got = upkeep.replace_memberships(spark, root).collect()
    assert {tuple(r) for r in got} == pairs and len(got) == len(pairs)


def test_old_export_is_conformed(spark, root):
    t = Tables(spark, root)
    new = {r.thread_id: r for r in upkeep.upgrade_snapshot(spark, root).collect()}
    old = t.old_threads.collect()
    assert len(new) == len(old)
    for r in old:
        at = datetime.strptime(r.created, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
        assert new[r.thread_id].created_at == new[r.thread_id].started_at == at.timestamp()
        assert (new[r.thread_id].agent_ping_at == 0) == (not r.agent_ping or r.agent_ping.startswith("0000"))


def test_final_line_breaks_break_the_rules(spark):
    agents = make(spark, "agents", [dict(agent_id=1, login="bad\n", local_name="", common_name="", last_seen_at=0, code="x\n")])
    t = up.validate_records(agents, make(spark, "agent_groups", []), make(spark, "bans", []))
    assert {r.rule for r in t.collect()} == {"login", "code"}
