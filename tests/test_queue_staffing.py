"""Queue and staffing jobs against reference SQL, a brute-force browser parser and
hand-built departments."""

from __future__ import annotations

import re

import pytest

from palaver.functions.browser import browser_label, browser_level
from palaver.operators import queue as q
from palaver.operators import staffing as s
from palaver.plans import queue, staffing
from palaver.sources.tables import CURRENT_THREADS_SQL
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    (queue.current_threads, CURRENT_THREADS_SQL),
    (queue.flag_banned, q.FLAG_BANNED_SQL),
    (queue.connections_by_address, q.CONNECTIONS_BY_ADDRESS_SQL),
    (queue.rank_queue, q.RANK_QUEUE_SQL),
    (queue.thread_liveness, q.THREAD_LIVENESS_SQL),
    (queue.close_stale_threads, q.CLOSE_STALE_THREADS_SQL),
    (queue.thread_changes, q.THREAD_CHANGES_SQL),
    (queue.inherit_group_settings, q.INHERIT_GROUP_SETTINGS_SQL),
    (queue.live_queue, q.LIVE_QUEUE_SQL),
    (staffing.agent_presence, s.AGENT_PRESENCE_SQL),
    (staffing.group_presence, s.GROUP_PRESENCE_SQL),
    (staffing.group_availability, s.GROUP_AVAILABILITY_SQL),
    (staffing.group_tree, s.GROUP_TREE_SQL),
    (staffing.isolated_groups, s.ISOLATED_GROUPS_SQL),
    (staffing.peer_agents, s.PEER_AGENTS_SQL),
    (staffing.visible_threads, s.VISIBLE_THREADS_SQL),
    (staffing.thread_permissions, s.THREAD_PERMISSIONS_SQL),
    (staffing.agent_directory, s.AGENT_DIRECTORY_SQL),
    (staffing.update_agent_presence, s.UPDATE_AGENT_PRESENCE_SQL),
    (staffing.agent_workload, s.AGENT_WORKLOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, root, con, job, sql):
    assert_same(job(spark, root), con, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, job, sql):
    assert_same(job(spark, ODD), duck(ODD), sql)


def test_ban_list_page(spark, root, con):
    assert_same(queue.ban_list(spark, root), con, q.BAN_LIST_SQL, ordered=True)
    assert_same(queue.ban_list(spark, ODD), duck(ODD), q.BAN_LIST_SQL, ordered=True)


def test_queue_rows(spark, root, con):
    got = queue.queue_rows(spark, root)
    assert_same(got.drop("browser"), con, q.QUEUE_ROWS_BASE_SQL)


# Headers (made up or shortened) with the label and level worked out by hand.
BROWSERS = [
    (None, "", "ajaxed"),
    ("curl/8.0", "curl/8.0", "ajaxed"),
    ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/120.0.6099.109 Safari/537.36", "Chrome 120.0.6099.109", "ajaxed"),
    ("Mozilla/4.0 (compatible; MSIE 5.0; Windows 98)", "Msie 5.0", "old"),
    ("Mozilla/4.0 (compatible; MSIE 6.0; PowerPC)", "Msie 6.0", "old"),
    ("Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)", "Msie 6.0", "ajaxed"),
    ("Opera/8.01 (Windows NT 5.1)", "Opera 8.01", "old"),
    ("Opera/9.80 Presto/2.12 Version/12.16", "Opera 9.80", "ajaxed"),
    ("Mozilla/5.0 (iPhone) AppleWebKit/536.26 Version/6.0 Mobile/10A5376e Safari/8536.25", "iPhone 10 (safari 6.0)", "ajaxed"),
    ("Mozilla/5.0 (Macintosh) AppleWebKit/125.2 Safari/125.8", "Safari 1 or 2 (build 125.8)", "ajaxed"),
    ("Safari 100.1.2.3.4", "Safari 1 or 2 (build 100.1.2.3)", "old"),
    ("Mozilla/5.0 Gecko Firefox/0.9", "Firefox 0.9", "old"),
    ("MOZILLA/1.3", "Mozilla 1.3", "old"),
    ("Netscape6/6.2", "Netscape 6", "old"),
]


def test_browser_labels_and_levels(spark):
    df = spark.createDataFrame([(i, h) for i, (h, _, _) in enumerate(BROWSERS)], "i int, ua string")
    got = {r.i: (r.l, r.v) for r in df.select("i", browser_label("ua").alias("l"), browser_level("ua").alias("v")).collect()}
    assert got == {i: (label, level) for i, (_, label, level) in enumerate(BROWSERS)}


def test_browser_breakdown_counts_every_thread(spark, root, con):
    current = con.execute(f"SELECT count(*) FROM ({CURRENT_THREADS_SQL})").fetchone()[0]
    assert sum(r.threads for r in queue.browser_breakdown(spark, root).collect()) == current


def test_tree_and_isolation_example(spark):
    groups = spark.createDataFrame(
        [(1, None, "R", 0), (2, 1, "C", 1), (3, 1, "D", 0), (4, None, "A", 0), (5, 9, "orphan", 0),
         (6, 5, "lost", 0)], "group_id bigint, parent_id bigint, local_name string, weight int")
    agents = spark.createDataFrame([(7, 0, 0, 0)], "agent_id bigint, permissions int, status int, "
                                   "last_seen_at bigint")
    memberships = spark.createDataFrame([(2, 7)], "group_id bigint, agent_id bigint")
    tree = [(r.group_id, r.level) for r in s.group_tree(groups).orderBy("position").collect()]
    assert tree == [(4, 0), (1, 0), (3, 1), (2, 1)]
    by_name = [r.group_id for r in s.group_tree(groups, by="name", descending=True)
               .orderBy("position").collect()]
    assert by_name == [1, 3, 2, 4]
    iso = sorted(r.group_id for r in s.isolated_groups(agents, groups, memberships).collect())
    assert iso == [1, 2, 3]
    keys = sorted(r.group_key for r in s.visibility_keys(agents, groups, memberships).collect())
    assert keys == [0, 1, 2]


def test_presence_boundary(spark):
    now = 1777593600
    agents = make(spark, "agents", [
        dict(agent_id=1, login="a", local_name="", common_name="", last_seen_at=now - 29, status=0),
        dict(agent_id=2, login="b", local_name="", common_name="", last_seen_at=now - 30, status=0)])
    rows = {r.agent_id: r.online for r in s.agent_presence(agents, now).collect()}
    assert rows == {1: True, 2: False}


def test_redirect_targets_lists(spark, root):
    open_rows = staffing.redirect_targets(spark, root).collect()
    n_agents = spark.read.parquet(f"{root}/agents.parquet").count()
    assert open_rows and all(r.list_key == 0 and r.agents == n_agents for r in open_rows)
    iso = staffing.redirect_targets(spark, root, isolation=True).collect()
    assert len(iso) == len(open_rows)
    t = __import__("palaver.sources.tables", fromlist=["Tables"]).Tables(spark, root)
    lists = s.redirect_lists(t.agents, t.agent_groups, t.memberships, isolation=True)
    sizes = {r.list_key: r["count"] for r in lists.groupBy("list_key").count().collect()}
    assert all(sizes.get(r.list_key, 0) == r.agents + r.departments for r in iso)


def test_directory_for_isolated_viewer(spark, root):
    from palaver.sources.tables import Tables
    t = Tables(spark, root)
    peers = s.peer_agents(t.agents, t.agent_groups, t.memberships)
    viewer = peers.select("agent_id").first()[0]
    want = {r.peer_id for r in peers.filter(f"agent_id = {viewer}").collect()}
    got = {r.agent_id for r in s.agent_directory(t.agents, viewer=viewer, groups=t.agent_groups,
                                                 memberships=t.memberships).collect()}
    assert got == want
    shallow = s.group_tree(t.agent_groups, max_level=0).collect()
    assert shallow and all(r.level == 0 for r in shallow)


def test_strict_read_rejects_missing_columns(spark, tmp_path):
    from palaver.sources.tables import read_table
    spark.createDataFrame([(1, 2)], "thread_id bigint, revision bigint").write.parquet(str(tmp_path / "threads.parquet"))
    with pytest.raises(ValueError):
        read_table(spark, str(tmp_path), "threads", strict=True)


def test_department_available_at(spark):
    # Made-up keep-alives: agent 1 available 100-140, agent 2 away 100-130 then available 200-230.
    beats = spark.createDataFrame([(1, 100, 0), (1, 110, 0), (2, 100, 1), (2, 200, 0), (3, 100, 0)],
                                  "agent_id bigint, beat_at bigint, status int")
    groups = spark.createDataFrame([(10, None), (11, 10), (12, None)], "group_id bigint, parent_id bigint")
    members = spark.createDataFrame([(11, 1), (12, 2)], "group_id bigint, agent_id bigint")
    asks = spark.createDataFrame([(1, 10, 105), (2, 11, 139), (3, 11, 140), (4, 12, 150), (5, 12, 205),
                                  (6, None, 105), (7, None, 160), (8, 12, 100)],
                                 "ask_id bigint, group_id bigint, at bigint")
    got = sorted((r.ask_id, r.available) for r in s.department_available_at(asks, beats, groups, members).collect())
    assert got == [(1, True), (2, True), (3, False), (4, False), (5, True), (6, True), (7, False), (8, False)]
    agent_asks = spark.createDataFrame([(1, 1, 129), (2, 1, 140), (3, 2, 110), (4, 3, 100)],
                                       "ask_id bigint, agent_id bigint, at bigint")
    got = sorted((r.ask_id, r.available) for r in s.agent_available_at(agent_asks, beats).collect())
    assert got == [(1, True), (2, False), (3, False), (4, True)]
