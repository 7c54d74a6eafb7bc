"""Clickstream tracking: visits, page views, paths, invitations and housekeeping.

The visitor token is a hot key (one token can hold a large share of all hits),
so ordered work per visitor runs through :mod:`palaver.operators.windows`,
which orders rows per (token, time chunk) rather than per token.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.columns import non_empty, utc_date
from palaver.operators.sql import CURRENT
from palaver.operators.windows import (HOUR, asof_backward, chunk_of, dealt, local_sessions, mark_local,
                                      next_time, ordered_slice, running_counts, sessionize, stitch)
from palaver.sources.tables import current_threads

LIFETIME = 600
#: Hits that one task should order: it sorts them up to three times, with their URLs and browser headers.
HITS_PER_TASK = 100_000


def hit_parts(hits: DataFrame) -> int | None:
    """Parts into which many hits are dealt, so that a task's memory doesn't grow with them;
    None while the planner's number will do."""
    parts = math.ceil(hits.count() / HITS_PER_TASK)
    return parts if parts > hits.sparkSession.sparkContext.defaultParallelism else None


def unique_hits(hits: DataFrame, chunk: int = HOUR) -> DataFrame:
    """Hits with redeliveries collapsed. Copies share token and time, so the rows are
    hashed on (token, time chunk) once; the de-duplication and the per-chunk ordering of
    sessionizing both reuse that partitioning. It gets more parts as the hits grow, so a
    task's memory doesn't. Adds the ``_chunk`` column."""
    parts = hit_parts(hits)
    # Both keys are non-null by promise; stating it keeps every later branch over these rows
    # identical, so the planner can share their shuffle.
    return (hits.withColumn("_chunk", chunk_of("hit_at", chunk))
                .filter(F.col("user_id").isNotNull() & F.col("_chunk").isNotNull())
                .repartition(*([parts] if parts else []), "user_id", "_chunk")
                .dropDuplicates(["user_id", "_chunk", "hit_id"]))


def hits_with_visits(hits: DataFrame, lifetime: int = LIFETIME, chunk: int = HOUR) -> DataFrame:
    """Every distinct hit with ``visit_start``: a new visit begins after an idle gap
    longer than ``lifetime`` (a gap of exactly the lifetime continues the visit)."""
    return (sessionize(unique_hits(hits, chunk), "user_id", "hit_at", "hit_id", lifetime, chunk,
                       parts=hit_parts(hits))
            .withColumnRenamed("session_start", "visit_start"))


def visitor_sessions(hits: DataFrame, lifetime: int = LIFETIME, chunk: int = HOUR) -> DataFrame:
    """One row per visit: token, first and last hit time, hit count, and from the first hit
    its entry URL (else its URL), browser header and address."""
    first = F.min_by(F.struct(F.coalesce(F.when(non_empty("entry_url"), F.col("entry_url")), F.col("url"))
                              .alias("entry_url"), "user_agent", "address"),
                     F.struct("hit_at", "hit_id"))
    parts = hit_parts(hits)
    local = local_sessions(unique_hits(hits, chunk), "user_id", "hit_at", "hit_id", lifetime, chunk,
                           aggs={"_hits": F.count("*"), "_f": first}, parts=parts)
    v = dealt(local, parts, "user_id", "session_start").groupBy("user_id", "session_start").agg(
        F.max("_lend").alias("last_seen_at"), F.sum("_hits").alias("hits"),
        F.min_by("_f", "_lstart").alias("f"))
    return v.select("user_id", F.col("session_start").alias("first_seen_at"), "last_seen_at", "hits",
                    "f.entry_url", "f.user_agent", "f.address")


def collapse_hits(hits: DataFrame, lifetime: int = LIFETIME, chunk: int = HOUR) -> DataFrame:
    """Page views from beacons: within a visit, drop empty URLs and repeats of the page
    the visitor is already on (A, A, empty, A, B, A gives A, B, A).

    The previous non-empty hit is found in the same (token, chunk) window pass that cuts
    local sessions. Only a chunk's first local session can continue a visit from earlier
    chunks; for it the visit's last URL so far is carried through the border sessions.
    """
    ev = mark_local(unique_hits(hits, chunk), "user_id", "hit_at", "hit_id", lifetime, chunk, None)
    w = (Window.partitionBy("user_id", "_chunk").orderBy("hit_at", "hit_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    page = F.when(non_empty("url"), F.struct(F.col("_local").alias("local"), F.col("url").alias("url")))
    ev = ev.withColumn("_prev", F.last(page, ignorenulls=True).over(w))
    local = ev.groupBy("user_id", "_chunk", "_local").agg(
        F.min("_lstart").alias("_lstart"), F.max("hit_at").alias("_lend"),
        F.lit(None).alias("_fv"), F.lit(None).alias("_lv"),
        F.max(F.when(non_empty("url"), F.struct("hit_at", "hit_id", "url")))["url"].alias("_last_url"))
    parts, session = hit_parts(hits), ["user_id", "_chunk", "_local"]
    starts = stitch(local, "user_id", lifetime, carry="_last_url", parts=parts).select(
        *session, "session_start", "_carried")
    views = (dealt(ev.filter(non_empty("url")).select("hit_id", "hit_at", "url", "_prev", *session), parts, *session)
             .join(dealt(starts, parts, *session), session))
    same_session = F.col("_prev").isNotNull() & (F.col("_prev.local") == F.col("_local"))
    keep = (F.when(same_session, F.col("_prev.url") != F.col("url"))
             .when(F.col("_local") == 1, F.col("_carried").isNull() | (F.col("_carried") != F.col("url")))
             .otherwise(F.lit(True)))
    return views.filter(keep).select("hit_id", "user_id", F.col("session_start").alias("visit_start"), "url",
                                     F.col("hit_at").alias("visited_at"))


def visitor_paths(visitors: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per visitor row, its entry URL and its page path in time order, one page per second
    (the highest view id wins a second); NULL URLs are kept."""
    per_second = (page_views.filter(F.col("visitor_id").isNotNull())
                  .groupBy("visitor_id", "visited_at")
                  .agg(F.max_by("url", "view_id").alias("url")))
    paths = per_second.groupBy("visitor_id").agg(
        F.array_sort(F.collect_list(F.struct("visited_at", "url"))).alias("path"))
    j = visitors.select("visitor_id", "user_id", "thread_id", "entry_url").join(paths, "visitor_id", "left")
    empty = F.array().cast("array<struct<visited_at:bigint,url:string>>")
    return j.select("visitor_id", "user_id", "thread_id", "entry_url", F.coalesce("path", empty).alias("path"))


def _invitation_state_of_bound(visitors: DataFrame, threads: DataFrame) -> DataFrame:
    cur = current_threads(threads).select(F.col("thread_id").alias("tid"), "state", "invitation_state",
                                          F.col("agent_id").alias("t_agent"))
    j = visitors.join(cur, F.col("thread_id") == F.col("tid"), "left")
    invited = F.coalesce((F.col("state") == 6) & (F.col("invitation_state") == 1), F.lit(False))
    return j.withColumn("invited", invited)


def invitation_status(visitors: DataFrame, threads: DataFrame) -> DataFrame:
    """Per visitor row: whether its bound thread is a pending invitation, and the inviter."""
    j = _invitation_state_of_bound(visitors, threads)
    return j.select("visitor_id", "thread_id", "invited",
                    F.when(F.col("invited"), F.col("t_agent")).alias("inviter_id"))


def prune_visitors(visitors: DataFrame, threads: DataFrame, now: int = 1777593600,
                   lifetime: int = LIFETIME) -> DataFrame:
    """Unbind visits whose thread is finished or unknown, then drop unbound visits idle
    longer than the lifetime (0 disables dropping)."""
    cur = current_threads(threads).filter(~F.col("state").isin(3, 5)).select(F.col("thread_id").alias("tid"))
    j = visitors.join(cur, F.col("thread_id") == F.col("tid"), "left")
    j = j.withColumn("thread_id", F.col("tid")).drop("tid")
    if lifetime:
        j = j.filter(F.col("thread_id").isNotNull() | ((F.lit(now) - F.col("last_seen_at")) <= lifetime))
    return j.select(*visitors.columns)


def prune_page_views(page_views: DataFrame, visitors: DataFrame, now: int = 1777593600,
                     lifetime: int = LIFETIME) -> DataFrame:
    """Drop counted views older than the lifetime whose visit is gone.

    'Gone' follows NOT IN semantics: a NULL visitor id is never gone, unless there are
    no visitors at all.
    """
    ids = visitors.select(F.col("visitor_id").alias("vid")).distinct()
    no_visitors = visitors.agg(F.count("*") == 0).scalar()
    j = page_views.join(ids, F.col("visitor_id") == F.col("vid"), "left")
    gone = F.when(F.col("visitor_id").isNull(), no_visitors).otherwise(F.col("vid").isNull())
    drop = F.col("calculated") & ((F.lit(now) - F.col("visited_at")) > lifetime) & gone
    return j.filter(~drop).select(*page_views.columns)


def last_page_at(threads: DataFrame, visitors: DataFrame, page_views: DataFrame) -> DataFrame:
    """For each invitation, the visitor's latest page at or before the invitation (ties to
    the higher view id): a backward as-of lookup on the visitor token."""
    inv = (current_threads(threads).filter((F.col("invitation_state") != 0) & F.col("user_id").isNotNull())
           .select("thread_id", "user_id", "created_at"))
    views = (page_views.filter(F.col("url").isNotNull())
             .join(visitors.select("visitor_id", "user_id"), "visitor_id")
             .select("user_id", "view_id", "url", "visited_at"))
    found = asof_backward(inv, views, "user_id", "created_at", "visited_at", ["view_id"],
                          ["url", "visited_at"], HOUR)
    everyone = current_threads(threads).filter(F.col("invitation_state") != 0).select("thread_id")
    return everyone.join(found.select("thread_id", F.col("url").alias("page_url"),
                                      F.col("visited_at").alias("page_at")), "thread_id", "left")


def visitor_counters(visitors: DataFrame, threads: DataFrame, chunk: int = HOUR) -> DataFrame:
    """Per visitor row: invitations created during the visit, and how many were accepted.

    Counted without pairing visits with invitations: each token's invitations carry
    running counts (all, accepted), and a visit's count is the running count at its
    last second minus the one just before its first second, each found by a backward
    as-of lookup on the token.
    """
    inv = (current_threads(threads).filter((F.col("invitation_state") != 0) & F.col("user_id").isNotNull())
           .select("user_id", "thread_id", "created_at", "invitation_state"))
    cum = running_counts(inv, "user_id", "created_at", "thread_id",
                         {"_all": F.lit(True), "_acc": F.col("invitation_state") == 2}, chunk)
    v = visitors.select("visitor_id", "user_id", "first_seen_at", "last_seen_at")
    ends = (v.select("visitor_id", "user_id", F.col("last_seen_at").alias("_at"), F.lit(1).alias("_sign"))
             .unionByName(v.select("visitor_id", "user_id", (F.col("first_seen_at") - 1).alias("_at"),
                                   F.lit(-1).alias("_sign"))))
    found = asof_backward(ends, cum, "user_id", "_at", "created_at", ["thread_id"], ["_all", "_acc"], chunk)
    per = found.groupBy("visitor_id").agg(
        F.sum(F.col("_sign") * F.coalesce("_all", F.lit(0))).alias("invitations"),
        F.sum(F.col("_sign") * F.coalesce("_acc", F.lit(0))).alias("chats"))
    j = visitors.select("visitor_id", "first_seen_at", "last_seen_at").join(per, "visitor_id", "left")
    empty = F.col("last_seen_at") < F.col("first_seen_at")
    return j.select("visitor_id",
                    F.when(empty, F.lit(0)).otherwise(F.coalesce("invitations", F.lit(0))).cast("long")
                    .alias("invitations"),
                    F.when(empty, F.lit(0)).otherwise(F.coalesce("chats", F.lit(0))).cast("long").alias("chats"))


def top_visitors(visitors: DataFrame, threads: DataFrame, agents: DataFrame, k: int = 20) -> DataFrame:
    """The console's visitor list: free or currently invited visitors, unbound first, then
    by last seen (newest first), invitations, visitor id; the first ``k`` (0: all)."""
    j = _invitation_state_of_bound(visitors, threads)
    j = j.filter(F.col("thread_id").isNull() | F.col("invited"))
    names = agents.select(F.col("agent_id").alias("aid"), F.col("local_name").alias("agent_name"))
    j = j.join(names, F.col("invited") & (F.col("t_agent") == F.col("aid")), "left")
    j = j.select("visitor_id", "user_id", "user_name", "last_seen_at", "invitations", "invited",
                 F.when(F.col("invited"), F.col("agent_name")).alias("inviter"),
                 F.col("thread_id").isNotNull().alias("_bound"))
    order = [F.col("_bound").asc(), F.col("last_seen_at").desc(), F.col("invitations").asc(),
             F.col("visitor_id").asc()]
    ranked = ordered_slice(j, order, 0, k or None, "rank")
    return ranked.select(F.col("rank").cast("int"), "visitor_id", "user_id", "user_name", "last_seen_at",
                         "invitations", "invited", "inviter")


def expired_invitations(threads: DataFrame, now: int = 1777593600, lifetime: int = 60) -> DataFrame:
    """Current rows of pending invitations older than the lifetime."""
    return current_threads(threads).filter((F.col("state") == 6) & (F.col("invitation_state") == 1)
                                           & ((F.lit(now) - F.col("created_at")) > lifetime))


def expire_invitations(threads: DataFrame, now: int = 1777593600, lifetime: int = 60) -> DataFrame:
    """Expired invitations as they become: IGNORED and CLOSED, modified and closed now."""
    return expired_invitations(threads, now, lifetime).select(
        "thread_id", F.lit(3).alias("state"), F.lit(4).alias("invitation_state"),
        F.lit(now).cast("long").alias("modified_at"), F.lit(now).cast("long").alias("closed_at"))


def in_chat_navigation(hits: DataFrame, threads: DataFrame, chunk: int = HOUR) -> DataFrame:
    """A note per (hit, thread) when a visitor navigates while its thread is open.

    Two disjoint parts, each with work near its output size:

    - each hit meets the visitor's latest thread created at or before it (a backward
      as-of lookup on the token) and is noted when that thread is still open;
    - threads still open when the visitor's next thread starts ("overlapping" ones,
      rare) are listed under every time chunk they are open (never-closed ones up to the
      visitor's last hit) and range-joined with the hits on (token, chunk).

    A pair's thread is either overlapping or not, so no pair is produced twice.
    """
    h = (unique_hits(hits, chunk).filter(non_empty("url"))
         .select("hit_id", "user_id", "hit_at", "url", "_chunk"))
    t = (current_threads(threads).filter(F.col("user_id").isNotNull())
         .select("thread_id", "user_id", "created_at", "closed_at"))
    t = next_time(t, "user_id", "created_at", "thread_id", chunk, "_next_created")
    still_open = (F.col("closed_at") == 0) | (F.col("_next_created") < F.col("closed_at"))
    t = t.withColumn("_overlaps", F.col("_next_created").isNotNull() & still_open)
    latest = asof_backward(h.drop("_chunk"), t, "user_id", "hit_at", "created_at", ["thread_id"],
                           ["thread_id", "closed_at", "_overlaps"], chunk, hit_parts(hits))
    single = latest.filter(F.col("thread_id").isNotNull() & ~F.col("_overlaps")
                           & ((F.col("closed_at") == 0) | (F.col("hit_at") < F.col("closed_at"))))
    last_hit = hits.groupBy("user_id").agg(F.max("hit_at").alias("_last_hit"))
    ov = t.filter("_overlaps").join(last_hit, "user_id")
    end = F.when(F.col("closed_at") == 0, F.col("_last_hit")).otherwise(F.col("closed_at"))
    ov = (ov.filter(end >= F.col("created_at"))
            .withColumn("_chunk", F.explode(F.sequence(chunk_of("created_at", chunk), chunk_of(end, chunk)))))
    pairs = h.join(ov.select("user_id", "_chunk", "thread_id", "created_at", "closed_at"), ["user_id", "_chunk"])
    pairs = pairs.filter((F.col("created_at") <= F.col("hit_at"))
                         & ((F.col("closed_at") == 0) | (F.col("hit_at") < F.col("closed_at"))))
    cols = ["hit_id", "thread_id", F.col("hit_at").alias("noted_at"), "url"]
    return single.select(*cols).unionByName(pairs.select(*cols))


# Reference SQL (DuckDB), default parameters (now = 1777593600).

_VISITS = """h AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY hit_id) = 1),
g AS (SELECT *, CASE WHEN lag(hit_at) OVER (PARTITION BY user_id ORDER BY hit_at, hit_id) IS NULL
                       OR hit_at - lag(hit_at) OVER (PARTITION BY user_id ORDER BY hit_at, hit_id) > 600
                     THEN 1 ELSE 0 END AS new_visit FROM h),
s AS (SELECT *, sum(new_visit) OVER (PARTITION BY user_id ORDER BY hit_at, hit_id
                                     ROWS UNBOUNDED PRECEDING) AS visit_no FROM g),
v AS (SELECT *, min(hit_at) OVER (PARTITION BY user_id, visit_no) AS visit_start FROM s)"""

VISITOR_SESSIONS_SQL = f"""
WITH {_VISITS}
SELECT user_id, min(hit_at) AS first_seen_at, max(hit_at) AS last_seen_at, CAST(count(*) AS BIGINT) AS hits,
       arg_min_null(coalesce(nullif(entry_url, ''), url), (hit_at, hit_id)) AS entry_url,
       arg_min_null(user_agent, (hit_at, hit_id)) AS user_agent,
       arg_min_null(address, (hit_at, hit_id)) AS address
FROM v GROUP BY user_id, visit_no
"""

COLLAPSE_HITS_SQL = f"""
WITH {_VISITS},
k AS (SELECT *, lag(url) OVER (PARTITION BY user_id, visit_no ORDER BY hit_at, hit_id) AS prev_url
      FROM v WHERE url IS NOT NULL AND url <> '')
SELECT hit_id, user_id, visit_start, url, hit_at AS visited_at FROM k
WHERE prev_url IS NULL OR prev_url <> url
"""

VISITOR_PATHS_SQL = """
WITH p AS (SELECT visitor_id, visited_at, arg_max_null(url, view_id) AS url FROM page_views
           WHERE visitor_id IS NOT NULL GROUP BY visitor_id, visited_at),
l AS (SELECT visitor_id, list({'visited_at': visited_at, 'url': url} ORDER BY visited_at) AS path
      FROM p GROUP BY visitor_id)
SELECT v.visitor_id, v.user_id, v.thread_id, v.entry_url, coalesce(l.path, []) AS path
FROM visitors v LEFT JOIN l ON l.visitor_id = v.visitor_id
"""

INVITATION_STATUS_SQL = f"""
WITH {CURRENT}
SELECT v.visitor_id, v.thread_id, coalesce(c.state = 6 AND c.invitation_state = 1, false) AS invited,
       CASE WHEN c.state = 6 AND c.invitation_state = 1 THEN c.agent_id END AS inviter_id
FROM visitors v LEFT JOIN cur c ON c.thread_id = v.thread_id
"""

PRUNE_VISITORS_SQL = f"""
WITH {CURRENT},
b AS (SELECT v.visitor_id, v.user_id, v.user_name, v.first_seen_at, v.last_seen_at, v.entry_url, v.details,
             v.invitations, v.chats,
             CASE WHEN v.thread_id IN (SELECT thread_id FROM cur WHERE state NOT IN (3, 5)) THEN v.thread_id END
               AS thread_id
      FROM visitors v)
SELECT * FROM b WHERE thread_id IS NOT NULL OR 1777593600 - last_seen_at <= 600
"""

PRUNE_PAGE_VIEWS_SQL = """
SELECT * FROM page_views
WHERE NOT (calculated AND 1777593600 - visited_at > 600
           AND coalesce(visitor_id NOT IN (SELECT visitor_id FROM visitors), false))
"""

LAST_PAGE_AT_SQL = f"""
WITH {CURRENT},
i AS (SELECT thread_id, user_id, created_at FROM cur WHERE invitation_state <> 0),
pv AS (SELECT v.user_id, p.view_id, p.url, p.visited_at FROM page_views p
       JOIN visitors v ON v.visitor_id = p.visitor_id WHERE p.url IS NOT NULL),
best AS (SELECT i.thread_id, arg_max(pv.url, (pv.visited_at, pv.view_id)) AS page_url,
                max(pv.visited_at) AS page_at
         FROM i JOIN pv ON pv.user_id = i.user_id AND pv.visited_at <= i.created_at GROUP BY i.thread_id)
SELECT i.thread_id, best.page_url, best.page_at FROM i LEFT JOIN best ON best.thread_id = i.thread_id
"""

VISITOR_COUNTERS_SQL = f"""
WITH {CURRENT}
SELECT v.visitor_id, CAST(count(c.thread_id) AS BIGINT) AS invitations,
       CAST(count(c.thread_id) FILTER (WHERE c.invitation_state = 2) AS BIGINT) AS chats
FROM visitors v LEFT JOIN cur c ON c.user_id = v.user_id AND c.invitation_state <> 0
     AND c.created_at BETWEEN v.first_seen_at AND v.last_seen_at
GROUP BY v.visitor_id
"""

TOP_VISITORS_SQL = f"""
WITH {CURRENT},
e AS (SELECT v.*, coalesce(c.state = 6 AND c.invitation_state = 1, false) AS invited, c.agent_id AS t_agent
      FROM visitors v LEFT JOIN cur c ON c.thread_id = v.thread_id),
f AS (SELECT * FROM e WHERE thread_id IS NULL OR invited)
SELECT CAST(row_number() OVER (ORDER BY f.thread_id IS NOT NULL, f.last_seen_at DESC, f.invitations, f.visitor_id)
            AS INTEGER) AS rank,
       f.visitor_id, f.user_id, f.user_name, f.last_seen_at, f.invitations, f.invited,
       CASE WHEN f.invited THEN a.local_name END AS inviter
FROM f LEFT JOIN agents a ON a.agent_id = f.t_agent
ORDER BY rank LIMIT 20
"""

EXPIRE_INVITATIONS_SQL = f"""
WITH {CURRENT}
SELECT thread_id, 3 AS state, 4 AS invitation_state, CAST(1777593600 AS BIGINT) AS modified_at,
       CAST(1777593600 AS BIGINT) AS closed_at
FROM cur WHERE state = 6 AND invitation_state = 1 AND 1777593600 - created_at > 60
"""

IN_CHAT_NAVIGATION_SQL = f"""
WITH {CURRENT},
h AS (SELECT * FROM hits QUALIFY row_number() OVER (PARTITION BY hit_id) = 1)
SELECT h.hit_id, c.thread_id, h.hit_at AS noted_at, h.url
FROM h JOIN cur c ON c.user_id = h.user_id AND c.created_at <= h.hit_at
                 AND (c.closed_at = 0 OR h.hit_at < c.closed_at)
WHERE h.url IS NOT NULL AND h.url <> ''
"""


def visit_conversion(hits: DataFrame, threads: DataFrame, lifetime: int = LIFETIME, chunk: int = HOUR) -> DataFrame:
    """Per day of visit start and entry page: visits, visits during which the visitor was
    invited, and visits during which the visitor's chat started (a real thread created
    during the visit and taken by an agent).

    Visits come from the beacons; invitations and chats are counted per visit with running
    counts per token and as-of lookups at the visit's ends, so no visit is paired with
    every thread of its token.
    """
    parts = hit_parts(hits)
    visits = visitor_sessions(hits, lifetime, chunk)  # keyed by (user_id, first_seen_at)
    cur = current_threads(threads).filter(F.col("user_id").isNotNull()).select(
        "user_id", "thread_id", "created_at", "invitation_state", "started_at")
    cum = running_counts(cur, "user_id", "created_at", "thread_id",
                         {"_inv": F.col("invitation_state") != 0,
                          "_chat": F.col("invitation_state").isin(0, 2) & (F.col("started_at") != 0)}, chunk, parts)
    ends = (visits.select("user_id", "first_seen_at", F.col("last_seen_at").alias("_at"), F.lit(1).alias("_sign"))
                  .unionByName(visits.select("user_id", "first_seen_at", (F.col("first_seen_at") - 1).alias("_at"),
                                             F.lit(-1).alias("_sign"))))
    found = asof_backward(ends, cum, "user_id", "_at", "created_at", ["thread_id"], ["_inv", "_chat"], chunk, parts)
    per_visit = dealt(found, parts, "user_id", "first_seen_at").groupBy("user_id", "first_seen_at").agg(
        F.sum(F.col("_sign") * F.coalesce("_inv", F.lit(0))).alias("_inv"),
        F.sum(F.col("_sign") * F.coalesce("_chat", F.lit(0))).alias("_chat"))
    v = visits.join(per_visit, ["user_id", "first_seen_at"], "left")
    return (v.groupBy(utc_date("first_seen_at").alias("day"), "entry_url")
             .agg(F.count("*").alias("visits"), F.count_if(F.col("_inv") > 0).alias("invited"),
                  F.count_if(F.col("_chat") > 0).alias("chatted")))


VISIT_CONVERSION_SQL = f"""
WITH {CURRENT}, {_VISITS},
vv AS (SELECT user_id, visit_no, min(hit_at) AS first_seen_at, max(hit_at) AS last_seen_at,
              arg_min_null(coalesce(nullif(entry_url, ''), url), (hit_at, hit_id)) AS entry_url
       FROM v GROUP BY user_id, visit_no),
x AS (SELECT vv.*, (SELECT count(*) FROM cur c WHERE c.user_id = vv.user_id AND c.invitation_state <> 0
                      AND c.created_at BETWEEN vv.first_seen_at AND vv.last_seen_at) AS inv,
                   (SELECT count(*) FROM cur c WHERE c.user_id = vv.user_id AND c.invitation_state IN (0, 2)
                      AND c.started_at <> 0 AND c.created_at BETWEEN vv.first_seen_at AND vv.last_seen_at) AS chat
      FROM vv)
SELECT CAST(to_timestamp(first_seen_at) AT TIME ZONE 'UTC' AS DATE) AS day, entry_url,
       CAST(count(*) AS BIGINT) AS visits, CAST(count(*) FILTER (WHERE inv > 0) AS BIGINT) AS invited,
       CAST(count(*) FILTER (WHERE chat > 0) AS BIGINT) AS chatted
FROM x GROUP BY 1, 2
"""
