"""Staffing: agent presence, departments, isolation and visibility.

Staff, departments and memberships are small, fixed dimensions. Thread-side
joins use equality on a group key (with 0 standing for "no group"), so visibility
is an equi-join and never a nested loop over threads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.operators.sql import CURRENT
from palaver.sources.tables import current_threads

ADMIN_BIT, TAKEOVER_BIT, VIEW_BIT = 0, 1, 2


def has_bit(perm, bit: int) -> F.Column:
    """Whether permission bit ``bit`` is set; NULL permissions have no bits."""
    c = F.col(perm) if isinstance(perm, str) else perm
    return F.coalesce(F.bit_get(c, F.lit(bit)) == 1, F.lit(False))


def agent_presence(agents: DataFrame, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    """Idle seconds and online, available, away and disabled flags per agent."""
    idle = F.lit(now) - F.col("last_seen_at")
    online = idle < timeout
    return agents.select(
        "agent_id", idle.alias("idle"), online.alias("online"),
        (online & F.coalesce(F.col("status") == 0, F.lit(True))).alias("available"),
        (online & F.coalesce(F.col("status") != 0, F.lit(False))).alias("away"),
        F.coalesce("disabled", F.lit(False)).alias("disabled"))


def group_presence(groups: DataFrame, memberships: DataFrame, agents: DataFrame,
                   now: int = 1777593600, timeout: int = 30) -> DataFrame:
    """Per department: membership rows, least idle time of available and of away direct
    members, and whether each is under the timeout."""
    idle = F.lit(now) - F.col("last_seen_at")
    a = agents.select("agent_id", idle.alias("idle"), "status")
    m = memberships.join(a, "agent_id", "left")
    per = m.groupBy("group_id").agg(
        F.count("*").alias("members"),
        F.min(F.when(F.col("status") == 0, F.col("idle"))).alias("idle_available"),
        F.min(F.when(F.col("status") != 0, F.col("idle"))).alias("idle_away"))
    j = groups.select("group_id").join(per, "group_id", "left")
    return j.select("group_id", F.coalesce("members", F.lit(0)).alias("members"),
                    "idle_available", "idle_away",
                    F.coalesce(F.col("idle_available") < timeout, F.lit(False)).alias("online"),
                    F.coalesce(F.col("idle_away") < timeout, F.lit(False)).alias("away"))


def group_availability(groups: DataFrame, memberships: DataFrame, agents: DataFrame,
                       now: int = 1777593600, timeout: int = 30) -> DataFrame:
    """Whether an available, online agent is a member of each department or of one of its
    children; plus a site-wide row (group_id NULL) over agents with any membership."""
    ready = agents.filter((F.col("status") == 0) & ((F.lit(now) - F.col("last_seen_at")) < timeout)
                          ).select("agent_id")
    staffed = memberships.join(ready, "agent_id", "left_semi").select("group_id").distinct()
    # A staffed department makes itself and its parent available.
    lifted = (staffed.join(groups.select("group_id", "parent_id"), "group_id", "left")
                     .select(F.explode(F.array("group_id", "parent_id")).alias("gid"))
                     .filter(F.col("gid").isNotNull()).distinct())
    per_group = (groups.select("group_id")
                 .join(lifted.withColumnRenamed("gid", "group_id").withColumn("hit", F.lit(True)),
                       "group_id", "left")
                 .select("group_id", F.coalesce("hit", F.lit(False)).alias("available")))
    site = memberships.join(ready, "agent_id", "left_semi").agg(
        (F.count("*") > 0).alias("available")).select(F.lit(None).cast("long").alias("group_id"),
                                                      "available")
    return per_group.unionByName(site)


def group_tree(groups: DataFrame, by: str | None = None, descending: bool = False,
               skip: list[int] | tuple = (), max_level: int | None = None) -> DataFrame:
    """Departments in pre-order with their depth.

    Siblings sort by weight, name and id; with ``by`` ('name' or 'weight') the roots
    sort by that key instead. Orphans (parent missing) and skipped departments drop
    out with their subtrees. The table is walked one level per step until a level is
    empty; each step is an equi-join on the parent id.
    """
    if by not in (None, "name", "weight"):
        raise ValueError(f"unknown sort key {by!r}")
    g = groups.select("group_id", "parent_id", "local_name", "weight")
    if skip:
        g = g.filter(~F.col("group_id").isin(*skip))
    sibling = Window.partitionBy("parent_id").orderBy("weight", "local_name", "group_id")
    roots = g.filter(F.col("parent_id").isNull())
    if by:
        key = F.col("local_name" if by == "name" else "weight")
        key = key.desc() if descending else key.asc()
        root_rank = F.row_number().over(Window.orderBy(key, "group_id"))
    else:
        root_rank = F.row_number().over(sibling)
    level = roots.select("group_id", "parent_id", "local_name", "weight", F.lit(0).alias("level"),
                         F.array(root_rank).alias("path"))
    ranked = g.filter(F.col("parent_id").isNotNull()).withColumn("rank", F.row_number().over(sibling))
    levels = [level]
    depth = 0
    while max_level is None or depth < max_level:
        depth += 1
        parents = levels[-1].select(F.col("group_id").alias("pid"), F.col("path").alias("ppath"))
        nxt = (ranked.join(parents, F.col("parent_id") == F.col("pid"))
                     .select("group_id", "parent_id", "local_name", "weight", F.lit(depth).alias("level"),
                             F.concat("ppath", F.array("rank")).alias("path")))
        if nxt.isEmpty():
            break
        levels.append(nxt)
    tree = levels[0]
    for lv in levels[1:]:
        tree = tree.unionByName(lv)
    return tree.select(F.row_number().over(Window.orderBy("path")).alias("position"), "group_id",
                       "parent_id", "level", "local_name", "weight")


def _member_groups(agents: DataFrame, groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Distinct (agent, group) for agents and groups that exist, with the group's parent."""
    m = (memberships.join(agents.select("agent_id"), "agent_id", "left_semi")
                    .join(groups.select("group_id", "parent_id"), "group_id")
                    .select("agent_id", "group_id", "parent_id").distinct())
    return m


def isolated_groups(agents: DataFrame, groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per non-admin agent, the parents of its departments and all children of those parents."""
    non_admin = agents.filter(~has_bit("permissions", ADMIN_BIT)).select("agent_id")
    parents = (_member_groups(non_admin, groups, memberships)
               .filter(F.col("parent_id").isNotNull())
               .select("agent_id", F.col("parent_id").alias("p")).distinct())
    g = groups.select("group_id", "parent_id")
    # Each group belongs to the family of its parent, and a parent to its own family.
    family = (g.select("group_id", F.explode(F.array("group_id", "parent_id")).alias("p"))
               .filter(F.col("p").isNotNull()))
    return parents.join(family, "p").select("agent_id", "group_id").distinct()


def peer_agents(agents: DataFrame, groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per non-admin agent, the existing members of its isolated departments."""
    iso = isolated_groups(agents, groups, memberships)
    members = (memberships.join(agents.select("agent_id"), "agent_id", "left_semi")
               .select("group_id", F.col("agent_id").alias("peer_id")))
    return iso.join(members, "group_id").select("agent_id", "peer_id").distinct()


def visibility_keys(agents: DataFrame, groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """(agent_id, group_key) pairs an agent sees: its departments, their parents, and key 0
    for threads without an existing department."""
    mine = _member_groups(agents, groups, memberships)
    keys = (mine.select("agent_id", F.explode(F.array("group_id", "parent_id")).alias("group_key"))
                .filter(F.col("group_key").isNotNull()))
    none = agents.select("agent_id", F.lit(0).cast("long").alias("group_key"))
    return keys.unionByName(none).distinct()


def thread_group_key(threads: DataFrame, groups: DataFrame) -> DataFrame:
    """Adds ``group_key``: the thread's department when it exists, else 0."""
    known = groups.select(F.col("group_id").alias("gid"))
    j = threads.join(known, (F.col("group_id") == F.col("gid")) & (F.col("group_id") != 0), "left")
    return j.withColumn("group_key", F.coalesce("gid", F.lit(0).cast("long"))).drop("gid")


def visible_threads(threads: DataFrame, agents: DataFrame, groups: DataFrame,
                    memberships: DataFrame, thread_columns: dict | None = None) -> DataFrame:
    """(agent, thread) for every open thread an agent sees in the queue with departments on.

    ``thread_columns`` maps output names to thread columns to carry along.
    """
    extra = thread_columns or {}
    cur = (current_threads(threads).filter(~F.col("state").isin(3, 5, 6))
           .select("thread_id", "group_id", *[F.col(c).alias(n) for n, c in extra.items()]))
    keyed = thread_group_key(cur, groups)
    pairs = keyed.join(visibility_keys(agents, groups, memberships), "group_key")
    return pairs.select("agent_id", "thread_id", *extra)


def thread_permissions(threads: DataFrame, agents: DataFrame, groups: DataFrame,
                       memberships: DataFrame, bans_enabled: bool = False) -> DataFrame:
    """Per visible (agent, thread): may the agent open, view, post to or ban it."""
    vis = visible_threads(threads, agents, groups, memberships,
                          {"state": "state", "t_agent": "agent_id", "next_agent_id": "next_agent_id"})
    perms = agents.select("agent_id", "permissions")
    j = vis.join(perms, "agent_id")
    me = F.col("agent_id")
    return j.select(
        "agent_id", "thread_id",
        (~((F.col("state") == 2) & (F.col("t_agent") != me) & ~has_bit("permissions", TAKEOVER_BIT)))
        .alias("can_open"),
        ((F.col("t_agent") != me) & (F.col("next_agent_id") != me) & has_bit("permissions", VIEW_BIT))
        .alias("can_view"),
        (F.col("t_agent") == me).alias("can_post"),
        F.lit(bool(bans_enabled)).alias("can_ban"))


SORT_KEYS = ("login", "local_name", "common_name", "idle")


def agent_directory(agents: DataFrame, now: int = 1777593600, timeout: int = 30, by: str = "login",
                    descending: bool = False, viewer: int | None = None, groups: DataFrame | None = None,
                    memberships: DataFrame | None = None) -> DataFrame:
    """The staff list with presence, ranked by the chosen key then agent id.

    With a ``viewer`` (and departments given) who is not an administrator, the list is
    narrowed to the viewer's peers under group isolation.
    """
    if by not in SORT_KEYS:
        raise ValueError(f"by must be one of {SORT_KEYS}")
    p = agent_presence(agents, now, timeout)
    j = agents.select("agent_id", "login", "local_name", "common_name").join(p, "agent_id")
    if viewer is not None and groups is not None and memberships is not None:
        admin = agents.filter((F.col("agent_id") == viewer) & has_bit("permissions", ADMIN_BIT)).count() > 0
        if not admin:
            peers = (peer_agents(agents, groups, memberships).filter(F.col("agent_id") == viewer)
                     .select(F.col("peer_id").alias("agent_id")))
            j = j.join(peers, "agent_id", "left_semi")
    key = F.col(by).desc() if descending else F.col(by).asc()
    return j.select(F.row_number().over(Window.orderBy(key, "agent_id")).alias("position"),
                    "agent_id", "login", "local_name", "common_name", "idle", "online", "available",
                    "away", "disabled")


def update_agent_presence(agents: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Fold keep-alives into the staff table: an agent whose latest beat is newer than its
    last-seen time takes that beat's time and status. Beats of unknown agents are dropped."""
    latest = (heartbeats.groupBy("agent_id")
              .agg(F.max_by(F.struct("beat_at", "status"), F.struct("beat_at", "status")).alias("b")))
    j = agents.join(latest, "agent_id", "left")
    newer = F.col("b.beat_at").isNotNull() & (F.col("b.beat_at") > F.col("last_seen_at"))
    return j.select("agent_id", "login", "local_name", "common_name", "email",
                    F.when(newer, F.col("b.beat_at")).otherwise(F.col("last_seen_at")).alias("last_seen_at"),
                    F.when(newer, F.col("b.status")).otherwise(F.col("status")).alias("status"),
                    "disabled", "permissions", "code")


def unknown_beats(agents: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Number of keep-alives naming agents absent from the staff table."""
    return heartbeats.join(agents.select("agent_id"), "agent_id", "left_anti").agg(
        F.count("*").alias("dropped_beats"))


def redirect_lists(agents: DataFrame, groups: DataFrame, memberships: DataFrame, now: int = 1777593600,
                   timeout: int = 30, isolation: bool = False) -> DataFrame:
    """The hand-over target lists, built once from the staff tables.

    List 0 holds every agent and every department with members; under isolation each
    non-admin agent also gets its own list, keyed by its id: its peers and its isolated
    departments. Each target carries its presence.
    """
    pres = agent_presence(agents, now, timeout).join(agents.select("agent_id", "local_name"), "agent_id")
    agent_rows = pres.select(F.col("agent_id").alias("target_id"), F.lit("agent").alias("target_kind"),
                             F.col("local_name").alias("name"), "online", "away")
    gp = (group_presence(groups, memberships, agents, now, timeout).filter(F.col("members") > 0)
          .join(groups.select("group_id", "local_name"), "group_id"))
    group_rows = gp.select(F.col("group_id").alias("target_id"), F.lit("group").alias("target_kind"),
                           F.col("local_name").alias("name"), "online", "away")
    lists = agent_rows.unionByName(group_rows).withColumn("list_key", F.lit(0).cast("long"))
    if isolation:
        peers = (peer_agents(agents, groups, memberships)
                 .join(agent_rows, F.col("peer_id") == F.col("target_id"))
                 .select(F.col("agent_id").alias("list_key"), *agent_rows.columns))
        own_groups = (isolated_groups(agents, groups, memberships)
                      .join(group_rows, F.col("group_id") == F.col("target_id"))
                      .select(F.col("agent_id").alias("list_key"), *group_rows.columns))
        lists = lists.unionByName(peers).unionByName(own_groups)
    return lists.select("list_key", "target_kind", "target_id", "name", "online", "away")


def redirect_targets(threads: DataFrame, agents: DataFrame, groups: DataFrame,
                     memberships: DataFrame, now: int = 1777593600, timeout: int = 30,
                     isolation: bool = False) -> DataFrame:
    """For each chatting thread, which hand-over list its agent sees and how many agents
    and departments it offers (the lists themselves are :func:`redirect_lists`).

    Joining the result with the lists on ``list_key`` enumerates a thread's targets;
    the lists are not copied into every thread.
    """
    chatting = (current_threads(threads).filter(F.col("state") == 2)
                .select("thread_id", "agent_id"))
    lists = redirect_lists(agents, groups, memberships, now, timeout, isolation)
    sizes = lists.groupBy("list_key").agg(F.count_if(F.col("target_kind") == "agent").alias("agents"),
                                          F.count_if(F.col("target_kind") == "group").alias("departments"))
    if isolation:
        isolated = (agents.filter(~has_bit("permissions", ADMIN_BIT))
                    .select(F.col("agent_id").alias("iso_agent")))
        keyed = (chatting.join(isolated, F.col("agent_id") == F.col("iso_agent"), "left")
                 .select("thread_id", "agent_id",
                         F.coalesce("iso_agent", F.lit(0).cast("long")).alias("list_key")))
        sized = keyed.join(sizes, "list_key", "left")
    else:
        open_list = sizes.filter(F.col("list_key") == 0)
        counts = (open_list.agg(F.coalesce(F.max("agents"), F.lit(0)).alias("a"),
                                F.coalesce(F.max("departments"), F.lit(0)).alias("d")))
        sized = chatting.select("thread_id", "agent_id", F.lit(0).cast("long").alias("list_key"),
                                counts.select("a").scalar().alias("agents"),
                                counts.select("d").scalar().alias("departments"))
    return sized.select("thread_id", "agent_id", "list_key", F.coalesce("agents", F.lit(0)).alias("agents"),
                        F.coalesce("departments", F.lit(0)).alias("departments"))


# Reference SQL (DuckDB), default parameters (now = 1777593600, timeout 30).


AGENT_PRESENCE_SQL = """
SELECT agent_id, 1777593600 - last_seen_at AS idle, 1777593600 - last_seen_at < 30 AS online,
       1777593600 - last_seen_at < 30 AND coalesce(status, 0) = 0 AS available,
       1777593600 - last_seen_at < 30 AND coalesce(status, 0) <> 0 AS away,
       coalesce(disabled, false) AS disabled
FROM agents
"""

GROUP_PRESENCE_SQL = """
WITH p AS (
  SELECT g.group_id,
         CAST((SELECT count(*) FROM memberships m WHERE m.group_id = g.group_id) AS BIGINT) AS members,
         (SELECT min(1777593600 - a.last_seen_at) FROM memberships m JOIN agents a ON a.agent_id = m.agent_id
           WHERE m.group_id = g.group_id AND a.status = 0) AS idle_available,
         (SELECT min(1777593600 - a.last_seen_at) FROM memberships m JOIN agents a ON a.agent_id = m.agent_id
           WHERE m.group_id = g.group_id AND a.status <> 0) AS idle_away
  FROM agent_groups g)
SELECT *, coalesce(idle_available < 30, false) AS online, coalesce(idle_away < 30, false) AS away FROM p
"""

GROUP_AVAILABILITY_SQL = """
WITH q AS (SELECT agent_id FROM agents WHERE status = 0 AND 1777593600 - last_seen_at < 30)
SELECT g.group_id,
       EXISTS (SELECT 1 FROM memberships m JOIN q ON q.agent_id = m.agent_id
               WHERE m.group_id = g.group_id
                  OR m.group_id IN (SELECT c.group_id FROM agent_groups c WHERE c.parent_id = g.group_id))
         AS available
FROM agent_groups g
UNION ALL
SELECT NULL, EXISTS (SELECT 1 FROM memberships m JOIN q ON q.agent_id = m.agent_id)
"""

GROUP_TREE_SQL = """
WITH RECURSIVE t AS (
  SELECT group_id, parent_id, local_name, weight, 0 AS level,
         [row_number() OVER (ORDER BY weight, local_name, group_id)] AS path
  FROM agent_groups WHERE parent_id IS NULL
  UNION ALL
  SELECT c.group_id, c.parent_id, c.local_name, c.weight, t.level + 1,
         list_append(t.path, c.rn)
  FROM (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY weight, local_name, group_id) AS rn
        FROM agent_groups WHERE parent_id IS NOT NULL) c
  JOIN t ON c.parent_id = t.group_id)
SELECT CAST(row_number() OVER (ORDER BY path) AS INTEGER) AS position, group_id, parent_id,
       CAST(level AS INTEGER) AS level, local_name, weight
FROM t
"""

_MEMBER_PARENTS = """mp AS (SELECT DISTINCT a.agent_id, g.parent_id AS p
  FROM agents a JOIN memberships m ON m.agent_id = a.agent_id
  JOIN agent_groups g ON g.group_id = m.group_id
  WHERE coalesce(a.permissions & 1, 0) = 0 AND g.parent_id IS NOT NULL)"""

ISOLATED_GROUPS_SQL = f"""
WITH {_MEMBER_PARENTS}
SELECT DISTINCT mp.agent_id, g.group_id FROM mp JOIN agent_groups g
  ON g.group_id = mp.p OR g.parent_id = mp.p
"""

PEER_AGENTS_SQL = f"""
WITH {_MEMBER_PARENTS},
iso AS (SELECT DISTINCT mp.agent_id, g.group_id FROM mp JOIN agent_groups g
          ON g.group_id = mp.p OR g.parent_id = mp.p)
SELECT DISTINCT iso.agent_id, m.agent_id AS peer_id
FROM iso JOIN memberships m ON m.group_id = iso.group_id
WHERE m.agent_id IN (SELECT agent_id FROM agents)
"""

VISIBLE_THREADS_SQL = f"""
WITH {CURRENT},
mine AS (SELECT DISTINCT m.agent_id, g.group_id, g.parent_id FROM memberships m
         JOIN agents a ON a.agent_id = m.agent_id JOIN agent_groups g ON g.group_id = m.group_id),
o AS (SELECT * FROM cur WHERE state NOT IN (3, 5, 6))
SELECT a.agent_id, o.thread_id FROM agents a JOIN o ON
  o.group_id IS NULL OR o.group_id = 0 OR o.group_id NOT IN (SELECT group_id FROM agent_groups)
  OR EXISTS (SELECT 1 FROM mine WHERE mine.agent_id = a.agent_id
             AND (mine.group_id = o.group_id OR mine.parent_id = o.group_id))
"""

THREAD_PERMISSIONS_SQL = f"""
WITH v AS ({VISIBLE_THREADS_SQL}), {CURRENT}
SELECT v.agent_id, v.thread_id,
       NOT (c.state = 2 AND c.agent_id <> v.agent_id AND coalesce((a.permissions >> 1) & 1, 0) = 0) AS can_open,
       c.agent_id <> v.agent_id AND c.next_agent_id <> v.agent_id
         AND coalesce((a.permissions >> 2) & 1, 0) = 1 AS can_view,
       c.agent_id = v.agent_id AS can_post, false AS can_ban
FROM v JOIN cur c ON c.thread_id = v.thread_id JOIN agents a ON a.agent_id = v.agent_id
"""

AGENT_DIRECTORY_SQL = f"""
WITH p AS ({AGENT_PRESENCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY a.login, a.agent_id) AS INTEGER) AS position, a.agent_id,
       a.login, a.local_name, a.common_name, p.idle, p.online, p.available, p.away, p.disabled
FROM agents a JOIN p ON p.agent_id = a.agent_id
"""

UPDATE_AGENT_PRESENCE_SQL = """
WITH b AS (SELECT agent_id, beat_at, status FROM heartbeats
           QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY beat_at DESC, status DESC) = 1)
SELECT a.agent_id, a.login, a.local_name, a.common_name, a.email,
       CASE WHEN b.beat_at > a.last_seen_at THEN b.beat_at ELSE a.last_seen_at END AS last_seen_at,
       CASE WHEN b.beat_at > a.last_seen_at THEN b.status ELSE a.status END AS status,
       a.disabled, a.permissions, a.code
FROM agents a LEFT JOIN b ON b.agent_id = a.agent_id
"""


def agent_workload(threads: DataFrame, agents: DataFrame, now: int = 1777593600, timeout: int = 30) -> DataFrame:
    """Per agent now: chats being handled, hand-overs waiting for the agent, and presence."""
    cur = current_threads(threads).select("state", "agent_id", "next_agent_id")
    chatting = (cur.filter(F.col("state") == 2).groupBy("agent_id").agg(F.count("*").alias("chats")))
    waiting = (cur.filter((F.col("state") == 1) & (F.col("next_agent_id") != 0))
               .groupBy(F.col("next_agent_id").alias("agent_id")).agg(F.count("*").alias("handovers")))
    pres = agent_presence(agents, now, timeout)
    j = pres.join(chatting, "agent_id", "left").join(waiting, "agent_id", "left")
    return j.select("agent_id", F.coalesce("chats", F.lit(0)).alias("chats"),
                    F.coalesce("handovers", F.lit(0)).alias("handovers"), "online", "available", "away")


AGENT_WORKLOAD_SQL = f"""
WITH {CURRENT},
c AS (SELECT agent_id, count(*) AS n FROM cur WHERE state = 2 GROUP BY agent_id),
h AS (SELECT next_agent_id AS agent_id, count(*) AS n FROM cur WHERE state = 1 AND next_agent_id <> 0
      GROUP BY next_agent_id),
p AS ({AGENT_PRESENCE_SQL})
SELECT p.agent_id, CAST(coalesce(c.n, 0) AS BIGINT) AS chats, CAST(coalesce(h.n, 0) AS BIGINT) AS handovers,
       p.online, p.available, p.away
FROM p LEFT JOIN c ON c.agent_id = p.agent_id LEFT JOIN h ON h.agent_id = p.agent_id
"""


def agent_available_at(asks: DataFrame, heartbeats: DataFrame, timeout: int = 30) -> DataFrame:
    """(ask_id, available) for asks (ask_id, agent_id, at): the agent's latest keep-alive
    at or before ``at`` (greatest status within a second) says available and is less than
    ``timeout`` old. Asks and keep-alives meet on (agent, timeout-long slot) over the two
    slots that can hold such a keep-alive."""
    slot = F.floor(F.col("at") / timeout).cast("long")
    a = asks.select("ask_id", "agent_id", "at", F.explode(F.array(slot - 1, slot)).alias("slot"))
    b = heartbeats.select("agent_id", "beat_at", "status", F.floor(F.col("beat_at") / timeout).cast("long")
                          .alias("slot"))
    recent = (a.join(b, ["agent_id", "slot"])
              .filter((F.col("beat_at") <= F.col("at")) & (F.col("at") - F.col("beat_at") < timeout))
              .groupBy("ask_id").agg(F.max_by("status", F.struct("beat_at", "status")).alias("_status")))
    return asks.select("ask_id").join(recent, "ask_id", "left").select(
        "ask_id", F.coalesce(F.col("_status") == 0, F.lit(False)).alias("available"))


def department_available_at(asks: DataFrame, heartbeats: DataFrame, groups: DataFrame, memberships: DataFrame,
                            timeout: int = 30, groups_enabled: bool = True) -> DataFrame:
    """(ask_id, available) for asks (ask_id, group_id, at): whether an available agent was
    online at ``at`` in the department or its children (group_id NULL: site-wide, over
    agents with a membership when departments are on, else over all agents).

    Each department gets a timeline of its members' available presence spans; an ask is
    answered by two backward as-of lookups of running counts: spans started by ``at``
    minus spans ended by ``at`` (more than 0: someone covers ``at``).
    """
    from palaver.operators.lifecycle import presence_intervals
    from palaver.operators.windows import asof_backward, running_counts
    spans = (presence_intervals(heartbeats, timeout).filter(F.col("status") == 0)
             .select("agent_id", "started_at", "ended_at"))
    member_of = (memberships.join(groups.select("group_id", "parent_id"), "group_id")
                 .select("agent_id", F.explode(F.array("group_id", "parent_id")).alias("gkey"))
                 .filter(F.col("gkey").isNotNull()).distinct())
    site = (memberships.select("agent_id").distinct() if groups_enabled
            else heartbeats.select("agent_id").distinct()).withColumn("gkey", F.lit(-1).cast("long"))
    keyed = spans.join(member_of.unionByName(site), "agent_id").withColumn(
        "_sid", F.concat_ws(":", F.col("agent_id").cast("string"), F.col("started_at").cast("string")))
    events = (keyed.select("gkey", F.col("started_at").alias("t"), F.concat("_sid", F.lit(":s")).alias("_ord"),
                           F.lit(1).alias("_start"))
                   .unionByName(keyed.select("gkey", F.col("ended_at").alias("t"),
                                             F.concat("_sid", F.lit(":e")).alias("_ord"), F.lit(0).alias("_start"))))
    # Counts and lookups share one order, so the last event at or before ``at`` carries
    # the counts of every event up to ``at``.
    cum = running_counts(events, "gkey", "t", "_ord", {"_starts": F.col("_start") == 1,
                                                       "_ends": F.col("_start") == 0}, 3600)
    q = asks.select("ask_id", F.coalesce(F.col("group_id"), F.lit(-1).cast("long")).alias("gkey"), "at")
    found = asof_backward(q, cum, "gkey", "at", "t", ["_ord"], ["_starts", "_ends"], 3600)
    return found.select("ask_id", (F.coalesce(F.col("_starts") - F.col("_ends"), F.lit(0)) > 0).alias("available"))
