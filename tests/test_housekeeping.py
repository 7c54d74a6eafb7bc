"""Edits to snapshots and the writing housekeeping jobs."""

from __future__ import annotations

import os
import tempfile

from palaver.operators import changes
from palaver.plans import housekeeping, service
from tests.conftest import make


def test_apply_changes_latest_wins(spark):
    snap = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, name string, v bigint")
    ch = spark.createDataFrame([(1, None, 11, "upsert", 1), (1, "z", None, "upsert", 2), (2, None, None, "delete", 1),
                                (3, "c", 30, "upsert", 1)], "id bigint, name string, v bigint, op string, change_id int")
    got = sorted(tuple(r) for r in changes.apply_changes(snap, ch, "id").collect())
    assert got == [(1, "z", None), (3, "c", 30)]  # NULL empties a column
    named = changes.apply_changes(snap, ch.drop("v"), "id").collect()
    assert sorted(tuple(r) for r in named) == [(1, "z", 10), (3, "c", None)]  # a column not given stays


def test_permission_bits_and_bans(spark):
    agents = make(spark, "agents", [dict(agent_id=1, login="a", local_name="", common_name="", last_seen_at=0,
                                         permissions=5), dict(agent_id=2, login="b", local_name="", common_name="",
                                                              last_seen_at=0, permissions=None)])
    edits = spark.createDataFrame([(1, 1, True), (1, 0, False), (2, 3, True)], "agent_id bigint, bit int, on boolean")
    got = {r.agent_id: r.permissions for r in changes.set_permission_bits(agents, edits).collect()}
    assert got == {1: 6, 2: 8}
    bans = changes.ban_rows(spark.createDataFrame([(9, "1.2.3.4", "spam", 2)],
                                                  "ban_id bigint, address string, comment string, days int"), 100)
    assert bans.first().expires_at == 100 + 2 * 86400


def test_bind_new_threads(spark):
    visitors = spark.createDataFrame([(1, "u", None), (2, "u", 5), (3, "w", 7)],
                                     "visitor_id bigint, user_id string, thread_id bigint")
    threads = make(spark, "threads", [dict(thread_id=8, user_id="u", created_at=10),
                                      dict(thread_id=9, user_id="u", created_at=20)])
    got = {r.visitor_id: r.thread_id for r in changes.bind_new_threads(visitors, threads).collect()}
    assert got == {1: 9, 2: 9, 3: 7}


def test_housekeeping_writes(spark, root):
    out = tempfile.mkdtemp(prefix="palaver-house-")
    def p(name):
        return os.path.join(out, name)
    housekeeping.close_stale(spark, root, p("feed"), now=1777593600)
    housekeeping.expire_invitations(spark, root, p("feed"), p("visitors"), p("notes"), now=1777593600)
    housekeeping.prune(spark, root, p("visitors2"), p("page_views"), now=1777593600)
    dropped = housekeeping.update_presence(spark, root, p("agents"))
    housekeeping.write_transcripts(spark, root, p("transcripts"))
    housekeeping.append_navigation_notes(spark, root, p("nav_notes"))
    feed = spark.read.parquet(p("feed"))
    assert feed.filter("state = 3").count() == feed.count() > 0
    for folder in ("notes", "nav_notes"):
        notes = spark.read.parquet(p(folder))
        assert notes.select("message_id").distinct().count() == notes.count() > 0
    assert dropped >= 0 and spark.read.parquet(p("agents")).count() == spark.read.parquet(
        f"{root}/agents.parquet").count()


def test_notes_join_a_filled_message_table(spark, root):
    """Old messages stay, notes of both jobs get their own ids, and a rerun adds nothing."""
    from pyspark.sql import functions as F

    from palaver.functions.columns import utc_date
    from palaver.sources.tables import Tables
    out = tempfile.mkdtemp(prefix="palaver-house-")
    table = os.path.join(out, "messages")
    old = Tables(spark, root).messages.dropDuplicates(["message_id"]).withColumn("day", utc_date("created_at"))
    old.write.partitionBy("day").parquet(table)
    for turn in range(2):
        housekeeping.append_navigation_notes(spark, root, table)
        housekeeping.expire_invitations(spark, root, f"{out}/feed", f"{out}/visitors{turn}", table, now=1777593600)
        now = spark.read.parquet(table)
        counted = now.count(), now.select("message_id").distinct().count()
        assert counted[0] == counted[1] > old.count()
        assert old.join(now, "message_id", "left_anti").count() == 0
        assert turn == 0 or counted == before
        before = counted
    notes = now.join(old, "message_id", "left_anti")
    assert notes.filter(F.col("kind") != 3).count() == 0


def test_writers_are_rerun_safe(spark, root):
    out = tempfile.mkdtemp(prefix="palaver-house-")
    notes, views = os.path.join(out, "notes"), os.path.join(out, "views")
    for _ in range(2):
        housekeeping.append_navigation_notes(spark, root, notes)
        housekeeping.append_page_views(spark, root, views)
    n = spark.read.parquet(notes)
    assert n.count() == n.select("message_id").distinct().count() > 0
    v = spark.read.parquet(views)
    assert v.count() == v.select("hit_id").distinct().count() > 0


def test_notices_of_requested_agents(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="palaver-house-"), "notices")
    housekeeping.append_request_notices(spark, root, out)
    housekeeping.append_request_notices(spark, root, out)  # a rerun adds nothing
    notices = spark.read.parquet(out).collect()
    asked = service.requested_agents(spark, root).collect()
    assert sorted(n.data for n in notices) == sorted(f"i:{r.action_id};" for r in asked) and asked
    assert {n.kind for n in notices} == {4} and not any(n.text.startswith("!") for n in notices)
    names = {f"i:{r.action_id};": r.agent_name for r in asked if not r.online and r.agent_name}
    assert names and all(names[n.data] in n.text for n in notices if n.data in names)
