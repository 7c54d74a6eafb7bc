"""The live queue: bans, queue rows and ranks, liveness, housekeeping and the
console's change poll.

Dimension tables (agents, departments, bans) are small and fixed; joins to them
are left to the planner, which broadcasts them when their measured size is under
the broadcast threshold and sort-merges them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.browser import browser_label, browser_level
from palaver.functions.columns import non_empty
from palaver.functions.text import one_line
from palaver.operators.sql import CURRENT
from palaver.operators.windows import global_rank
from palaver.sources.tables import current_threads

OPEN_STATES = (0, 1, 2, 4)     # queue, waiting, chatting, loading
DONE_STATES = (3, 5)           # closed, left
IPV4 = r"(\d+\.\d+\.\d+\.\d+)"


def active_bans(bans: DataFrame, now: int) -> DataFrame:
    """Per banned address, the lowest active ban (expires after ``now``)."""
    return (bans.filter((F.col("expires_at") > now) & F.col("address").isNotNull())
                .groupBy("address")
                .agg(F.min_by(F.struct("ban_id", "comment"), F.col("ban_id")).alias("b"))
                .select("address", F.col("b.ban_id").alias("ban_id"), F.col("b.comment").alias("comment")))


def flag_banned(threads: DataFrame, bans: DataFrame, now: int = 1777593600) -> DataFrame:
    """Threads whose address exactly equals an actively banned address, with the lowest ban."""
    cur = current_threads(threads).select("thread_id", "address")
    return cur.join(active_bans(bans, now), "address").select("thread_id", "address", "ban_id", "comment")


def connections_by_address(threads: DataFrame, limit: int = 10) -> DataFrame:
    """Open threads per address and whether the per-address limit is reached (0 disables)."""
    cur = current_threads(threads).select("address", "state")
    per = (cur.filter(~F.col("state").isin(*DONE_STATES) & F.col("address").isNotNull())
              .groupBy("address").agg(F.count("*").alias("open_threads")))
    at_limit = (F.col("open_threads") >= limit) if limit else F.lit(False)
    return per.select("address", "open_threads", at_limit.alias("at_limit"))


def browser_breakdown(threads: DataFrame) -> DataFrame:
    """Threads per browser label and support level."""
    cur = current_threads(threads).select("user_agent")
    return (cur.select(browser_label("user_agent").alias("label"), browser_level("user_agent").alias("level"))
               .groupBy("label", "level").agg(F.count("*").alias("threads")))


def ipv4(address) -> F.Column:
    """First a.b.c.d digit pattern in the text, else NULL."""
    found = F.regexp_extract(F.col(address) if isinstance(address, str) else address, IPV4, 1)
    return F.when(found != "", found)


def queue_rows(threads: DataFrame, agents: DataFrame, groups: DataFrame, messages: DataFrame,
               bans: DataFrame, now: int = 1777593600) -> DataFrame:
    """Open threads as the agent console shows them: visitor name and IP, a handler
    label, the applying ban, the browser and the first visitor message on one line."""
    cur = (current_threads(threads).filter(F.col("state").isin(*OPEN_STATES))
           .select("thread_id", "user_name", "address", "agent_name", "next_agent_id", "group_id",
                   "state", "created_at", "modified_at", "shown_message_id", "user_agent"))
    nxt = agents.select(F.col("agent_id").alias("nid"), F.col("local_name").alias("next_name"))
    grp = groups.select(F.col("group_id").alias("gid"), F.col("local_name").alias("group_name"))
    # Only the first messages of open threads are looked up: the wanted ids (one per open
    # thread) filter the message scan before any redelivered copy is dropped.
    wanted = cur.filter(F.col("shown_message_id") != 0).select(F.col("shown_message_id").alias("message_id"))
    first = (messages.select("message_id", "text").join(wanted.distinct(), "message_id", "left_semi")
             .dropDuplicates(["message_id"])
             .select(F.col("message_id").alias("mid"), one_line("text").alias("first_message")))
    j = (cur.join(nxt, (F.col("next_agent_id") == F.col("nid")) & (F.col("next_agent_id") != 0), "left")
            .join(grp, (F.col("group_id") == F.col("gid")) & (F.col("group_id") != 0), "left")
            .join(active_bans(bans, now).select("address", "ban_id"), "address", "left")
            .join(first, (F.col("shown_message_id") == F.col("mid")) & (F.col("shown_message_id") != 0),
                  "left"))
    label = (F.when(F.col("nid").isNotNull(), F.col("next_name"))
              .when(non_empty("agent_name"), F.col("agent_name"))
              .when(F.col("gid").isNotNull() & non_empty("group_name"),
                    F.concat(F.lit("-"), F.col("group_name"), F.lit("-")))
              .otherwise(F.lit("-")))
    return j.select("thread_id", "user_name", ipv4("address").alias("user_ip"), label.alias("label"),
                    "ban_id", browser_label("user_agent").alias("browser"), "first_message", "state",
                    F.col("created_at").alias("total_since"), F.col("modified_at").alias("waiting_since"))


def rank_queue(threads: DataFrame, bans: DataFrame, now: int = 1777593600) -> DataFrame:
    """Priority class of each open thread (banned 4, waiting 1, queued or loading 2,
    chatting 3), its position in the class by modification time, first and last marks."""
    cur = (current_threads(threads).filter(F.col("state").isin(*OPEN_STATES))
           .select("thread_id", "address", "state", "modified_at"))
    j = cur.join(active_bans(bans, now).select("address", "ban_id"), "address", "left")
    state = F.col("state")
    cls = (F.when(F.col("ban_id").isNotNull() & (state != 2), F.lit(4))
            .when(state == 1, F.lit(1)).when(state.isin(0, 4), F.lit(2)).otherwise(F.lit(3)))
    ranked = j.select("thread_id", "modified_at", cls.alias("queue_class"))
    # One class may hold most open threads, so positions come from a distributed rank
    # over (class, time, id) minus the number of threads in lower classes.
    sizes = ranked.groupBy("queue_class").agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn(  # four classes at most
        "_before", F.coalesce(F.sum("_size").over(
            Window.orderBy("queue_class").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = global_rank(ranked, [F.col("queue_class"), F.col("modified_at"), F.col("thread_id")], "_rank")
    ranked = ranked.join(offsets, "queue_class").withColumn("position", (F.col("_rank") - F.col("_before")).cast("long"))
    return ranked.select("thread_id", "queue_class", "position",
                         (F.col("position") == 1).alias("is_first"),
                         (F.col("position") == F.col("_size")).alias("is_last"))


def thread_liveness(threads: DataFrame, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    """Whether each thread can still be reopened, and whether each side is typing now."""
    cur = current_threads(threads)
    open_ = ~F.col("state").isin(*DONE_STATES)

    def stale(c):
        return F.abs(F.lit(now) - F.col(c)) > lifetime

    if lifetime:
        can = open_ & ~(stale("user_ping_at") & stale("agent_ping_at"))
    else:
        can = open_

    def typing(flag, ping):
        return F.coalesce(F.col(flag), F.lit(False)) & (F.abs(F.lit(now) - F.col(ping)) < 30)

    return cur.select("thread_id", can.alias("can_reopen"),
                      typing("user_typing", "user_ping_at").alias("user_typing_now"),
                      typing("agent_typing", "agent_ping_at").alias("agent_typing_now"))


def stale_threads(threads: DataFrame, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    """Current rows of open threads whose creation and every non-zero ping are older than
    the lifetime (a lifetime of 0 closes nothing)."""
    cur = current_threads(threads)
    if not lifetime:
        return cur.limit(0)

    def old(c):
        return F.abs(F.lit(now) - F.col(c)) > lifetime

    cond = (~F.col("state").isin(*DONE_STATES) & old("created_at")
            & ((F.col("user_ping_at") == 0) | old("user_ping_at"))
            & ((F.col("agent_ping_at") == 0) | old("agent_ping_at")))
    return cur.filter(cond)


def close_stale_threads(threads: DataFrame, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    """The closing versions: state CLOSED, modified and closed at ``now``."""
    return stale_threads(threads, now, lifetime).select(
        "thread_id", F.lit(3).alias("state"), F.lit(now).cast("long").alias("modified_at"),
        F.lit(now).cast("long").alias("closed_at"))


def closed_versions(threads: DataFrame, now: int = 1777593600, lifetime: int = 600) -> DataFrame:
    """Full thread rows of the closing versions, one revision above the current one, ready
    to append to the thread feed."""
    return (stale_threads(threads, now, lifetime)
            .withColumns({"state": F.lit(3), "modified_at": F.lit(now).cast("long"),
                          "closed_at": F.lit(now).cast("long"),
                          "revision": F.col("revision") + 1}))


def thread_changes(threads: DataFrame, since: int = 0) -> DataFrame:
    """Threads changed after revision ``since``, never invitations; the first poll
    (since 0) lists open threads only, later polls also closed ones as removals.
    next_cursor is the greatest returned revision (``since`` when none)."""
    cur = current_threads(threads).filter((F.col("revision") > since) & (F.col("state") != 6))
    if since == 0:
        cur = cur.filter(~F.col("state").isin(*DONE_STATES))
    rows = cur.select("thread_id", "revision", "state", "agent_id", "next_agent_id", "group_id",
                      "modified_at")
    cursor = rows.agg(F.max("revision")).scalar()  # a scalar subquery, run once
    return rows.withColumn("next_cursor", F.coalesce(cursor, F.lit(since)).cast("long"))


def inherit_group_settings(threads: DataFrame, groups: DataFrame, email: str | None = None,
                           title: str | None = None, chat_title: str | None = None,
                           logo: str | None = None, host_url: str | None = None) -> DataFrame:
    """Per thread, the mailbox (own department's, else its parent's, else global) and the
    branding of the top department (itself when a root, else its parent), else global."""
    cur = current_threads(threads).select("thread_id", "group_id")
    g = groups.select("group_id", "parent_id", "email", "title", "chat_title", "logo", "host_url")
    own = g.select(*[F.col(c).alias("g_" + c) for c in g.columns])
    par = g.select(*[F.col(c).alias("p_" + c) for c in g.columns])
    j = (cur.join(own, (F.col("group_id") == F.col("g_group_id")) & (F.col("group_id") != 0), "left")
            .join(par, F.col("g_parent_id") == F.col("p_group_id"), "left"))

    def text(c):
        return F.when(non_empty(c), F.col(c))

    top_is_self = F.col("g_group_id").isNotNull() & F.col("g_parent_id").isNull()
    top_is_parent = F.col("p_group_id").isNotNull()

    def branded(name, default):
        return F.coalesce(F.when(top_is_self, text("g_" + name)).when(top_is_parent, text("p_" + name)),
                          F.lit(default).cast("string")).alias(name)

    mail = F.coalesce(text("g_email"), text("p_email"), F.lit(email).cast("string")).alias("email")
    return j.select("thread_id", mail, branded("title", title), branded("chat_title", chat_title),
                    branded("logo", logo), branded("host_url", host_url))


def live_queue(threads: DataFrame) -> DataFrame:
    """The live set: threads whose latest version is queued, waiting, chatting or loading."""
    return (current_threads(threads).filter(F.col("state").isin(*OPEN_STATES))
            .select("thread_id", "revision", "state", "agent_id", "next_agent_id", "group_id",
                    "created_at", "modified_at"))


# Reference SQL (DuckDB), default parameters (now = 1777593600).


_BANS = """ab AS (SELECT address, min(ban_id) AS ban_id FROM bans
           WHERE expires_at > 1777593600 AND address IS NOT NULL GROUP BY address)"""

FLAG_BANNED_SQL = f"""
WITH {CURRENT}, {_BANS}
SELECT c.thread_id, c.address, ab.ban_id, b.comment
FROM cur c JOIN ab ON ab.address = c.address JOIN bans b ON b.ban_id = ab.ban_id
"""

CONNECTIONS_BY_ADDRESS_SQL = f"""
WITH {CURRENT}
SELECT address, CAST(count(*) AS BIGINT) AS open_threads, count(*) >= 10 AS at_limit
FROM cur WHERE state NOT IN (3, 5) AND address IS NOT NULL GROUP BY address
"""

RANK_QUEUE_SQL = f"""
WITH {CURRENT}, {_BANS},
q AS (SELECT c.thread_id, c.modified_at,
             CASE WHEN ab.ban_id IS NOT NULL AND c.state <> 2 THEN 4 WHEN c.state = 1 THEN 1
                  WHEN c.state IN (0, 4) THEN 2 ELSE 3 END AS queue_class
      FROM cur c LEFT JOIN ab ON ab.address = c.address WHERE c.state IN (0, 1, 2, 4)),
r AS (SELECT thread_id, queue_class,
             row_number() OVER (PARTITION BY queue_class ORDER BY modified_at, thread_id) AS position,
             count(*) OVER (PARTITION BY queue_class) AS n FROM q)
SELECT thread_id, CAST(queue_class AS INTEGER) AS queue_class, CAST(position AS BIGINT) AS position,
       position = 1 AS is_first, position = n AS is_last FROM r
"""

THREAD_LIVENESS_SQL = f"""
WITH {CURRENT}
SELECT thread_id,
       state NOT IN (3, 5) AND NOT (abs(1777593600 - user_ping_at) > 600
                                    AND abs(1777593600 - agent_ping_at) > 600) AS can_reopen,
       coalesce(user_typing, false) AND abs(1777593600 - user_ping_at) < 30 AS user_typing_now,
       coalesce(agent_typing, false) AND abs(1777593600 - agent_ping_at) < 30 AS agent_typing_now
FROM cur
"""

CLOSE_STALE_THREADS_SQL = f"""
WITH {CURRENT}
SELECT thread_id, 3 AS state, CAST(1777593600 AS BIGINT) AS modified_at,
       CAST(1777593600 AS BIGINT) AS closed_at
FROM cur
WHERE state NOT IN (3, 5) AND abs(1777593600 - created_at) > 600
  AND (user_ping_at = 0 OR abs(1777593600 - user_ping_at) > 600)
  AND (agent_ping_at = 0 OR abs(1777593600 - agent_ping_at) > 600)
"""

THREAD_CHANGES_SQL = f"""
WITH {CURRENT},
r AS (SELECT thread_id, revision, state, agent_id, next_agent_id, group_id, modified_at FROM cur
      WHERE revision > 0 AND state <> 6 AND state NOT IN (3, 5))
SELECT *, CAST(coalesce((SELECT max(revision) FROM r), 0) AS BIGINT) AS next_cursor FROM r
"""

INHERIT_GROUP_SETTINGS_SQL = f"""
WITH {CURRENT},
g AS (SELECT group_id, parent_id, nullif(email, '') AS email, nullif(title, '') AS title,
             nullif(chat_title, '') AS chat_title, nullif(logo, '') AS logo,
             nullif(host_url, '') AS host_url FROM agent_groups)
SELECT c.thread_id, coalesce(o.email, p.email) AS email,
       CASE WHEN o.group_id IS NOT NULL AND o.parent_id IS NULL THEN o.title ELSE p.title END AS title,
       CASE WHEN o.group_id IS NOT NULL AND o.parent_id IS NULL THEN o.chat_title ELSE p.chat_title END AS chat_title,
       CASE WHEN o.group_id IS NOT NULL AND o.parent_id IS NULL THEN o.logo ELSE p.logo END AS logo,
       CASE WHEN o.group_id IS NOT NULL AND o.parent_id IS NULL THEN o.host_url ELSE p.host_url END AS host_url
FROM cur c LEFT JOIN g o ON o.group_id = c.group_id AND c.group_id <> 0
           LEFT JOIN g p ON p.group_id = o.parent_id
"""

LIVE_QUEUE_SQL = f"""
WITH {CURRENT}
SELECT thread_id, revision, state, agent_id, next_agent_id, group_id, created_at, modified_at
FROM cur WHERE state IN (0, 1, 2, 4)
"""

QUEUE_ROWS_BASE_SQL = f"""
WITH {CURRENT}, {_BANS},
msg AS (SELECT DISTINCT message_id, text FROM messages)
SELECT c.thread_id, c.user_name, nullif(regexp_extract(c.address, '(\\d+\\.\\d+\\.\\d+\\.\\d+)', 1), '') AS user_ip,
       CASE WHEN c.next_agent_id <> 0 AND a.agent_id IS NOT NULL THEN a.local_name
            WHEN c.agent_name <> '' THEN c.agent_name
            WHEN c.group_id <> 0 AND g.group_id IS NOT NULL AND g.local_name <> '' THEN '-' || g.local_name || '-'
            ELSE '-' END AS label,
       ab.ban_id,
       CASE WHEN c.shown_message_id <> 0 THEN regexp_replace(m.text, '[\\r\\n\\t]+', ' ', 'g') END AS first_message,
       c.state, c.created_at AS total_since, c.modified_at AS waiting_since
FROM cur c LEFT JOIN agents a ON a.agent_id = c.next_agent_id
           LEFT JOIN agent_groups g ON g.group_id = c.group_id
           LEFT JOIN ab ON ab.address = c.address
           LEFT JOIN msg m ON m.message_id = c.shown_message_id
WHERE c.state IN (0, 1, 2, 4)
"""


def ban_list(bans: DataFrame, page: int = 1, size: int = 15) -> DataFrame:
    """One page of the blocked-address list (every ban, by ban id) with totals."""
    from palaver.operators.history import paginate
    return paginate(bans.select("ban_id", "expires_at", "address", "comment"), [F.col("ban_id")], page, size
                    ).orderBy("position")


BAN_LIST_SQL = """
WITH n AS (SELECT count(*) AS total FROM bans)
SELECT CAST(row_number() OVER (ORDER BY ban_id) AS BIGINT) AS position, ban_id, expires_at, address, comment,
       CAST(n.total AS BIGINT) AS total_rows, CAST(greatest(ceil(n.total / 15.0), 1) AS BIGINT) AS total_pages
FROM bans, n
QUALIFY position BETWEEN 1 AND 15
ORDER BY position
"""
