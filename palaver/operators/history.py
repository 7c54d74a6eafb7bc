"""History: search, paging, listings, transcripts and message polling.

Messages are reduced per thread before they meet threads (one boolean or one
summary row per thread), so a search never joins raw messages to threads.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.columns import non_empty, utc_date
from palaver.functions.text import (URL_PATTERN, allow_tags, clock, html_escape, like_pattern, one_line,
                                   preview, time_of_day)
from palaver.operators.sql import CURRENT, MSG
from palaver.operators.windows import global_rank
from palaver.sources.tables import current_threads, distinct_messages

SCOPES = ("all", "message", "agent", "visitor")
REAL = (0, 2)


def search_history(threads: DataFrame, messages: DataFrame, q: str = "", scope: str = "all",
                   include_system: bool = False) -> DataFrame:
    """Real threads with at least one message where the message text, agent name, or
    visitor name or address contains ``q`` (case-insensitive; '%' and '_' are wildcards).

    Newest first by creation time, then thread id.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, got {scope!r}")
    q = q or ""
    include_system = include_system or q == ""
    pattern = like_pattern(q)

    kinds_ok = F.lit(True) if include_system else F.col("kind").isin(1, 2)
    text_hit = F.coalesce(kinds_ok & F.col("text").ilike(pattern), F.lit(False))
    per_thread = messages.groupBy("thread_id").agg(F.bool_or(text_hit).alias("message_hit"))

    cur = (current_threads(threads)
           .filter(F.col("invitation_state").isin(*REAL))
           .select("thread_id", "created_at", "user_name", "address", "agent_name", "group_id",
                   "modified_at"))
    cand = cur.join(per_thread, "thread_id")

    def hit(c):
        return F.coalesce(F.col(c).ilike(pattern), F.lit(False))

    agent_hit = hit("agent_name")
    visitor_hit = hit("user_name") | hit("address")
    cond = {"message": F.col("message_hit"), "agent": agent_hit, "visitor": visitor_hit,
            "all": F.col("message_hit") | agent_hit | visitor_hit}[scope]
    return (cand.filter(cond).drop("message_hit")
                .orderBy(F.col("created_at").desc(), F.col("thread_id").desc()))


def paginate(df: DataFrame, order: list, page: int = 1, size: int = 15,
             columns: list[str] | None = None) -> DataFrame:
    """One page of ``df`` under ``order`` with its 1-based position, total rows and pages.

    The result is computed and ranked once; the total and the page are read from the ranked
    rows, so any page costs the same and no step orders the whole result in one task.
    """
    size = max(int(size or 15), 2)
    cols = columns or df.columns
    ranked = global_rank(df, order, "position")
    total = ranked.count()
    pages = max(math.ceil(total / size), 1)
    page = min(max(int(page or 1), 1), pages)
    offset = (page - 1) * size
    part = ranked.filter((F.col("position") > offset) & (F.col("position") <= offset + size))
    return (part.select(F.col("position").cast("long"), *cols,
                        F.lit(total).cast("long").alias("total_rows"),
                        F.lit(pages).cast("long").alias("total_pages")))


def history_page(threads: DataFrame, messages: DataFrame, q: str = "", scope: str = "all",
                 include_system: bool = False, page: int = 1, size: int = 15) -> DataFrame:
    """One page of history search results, with totals repeated on each row."""
    found = search_history(threads, messages, q, scope, include_system)
    order = [F.col("created_at").desc(), F.col("thread_id").desc()]
    return paginate(found, order, page, size,
                    ["thread_id", "created_at", "user_name", "agent_name"]).orderBy("position")


def history_listing(threads: DataFrame, messages: DataFrame, groups: DataFrame,
                    now: int = 1777593600) -> DataFrame:
    """Export rows for history pages: handler, visitor message count, duration and a
    relative day label ('never', 'today', 'yesterday' or the date)."""
    cur = (current_threads(threads).filter(F.col("invitation_state").isin(*REAL))
           .select("thread_id", "user_name", "address", "agent_name", "group_id", "created_at",
                   "modified_at"))
    visitor_msgs = (distinct_messages(messages.filter(F.col("kind") == 1)
                                      .select("thread_id", "message_id"))
                    .groupBy("thread_id").agg(F.count("*").alias("messages")))
    names = groups.select(F.col("group_id").alias("gid"), F.col("local_name").alias("group_name"))
    j = (cur.join(visitor_msgs, "thread_id", "left")
            .join(names, (F.col("group_id") == F.col("gid")) & (F.col("group_id") != 0), "left"))
    handler = (F.when(non_empty("agent_name"), F.col("agent_name"))
                .when(F.col("gid").isNotNull(), F.concat(F.lit("- "), F.col("group_name"), F.lit(" -")))
                .otherwise(F.lit("")))
    days = F.datediff(utc_date(F.lit(now)), utc_date("created_at"))
    label = (F.when(F.col("created_at") < 2592000, F.lit("never"))
              .when(days == 0, F.lit("today"))
              .when(days == 1, F.lit("yesterday"))
              .otherwise(F.date_format(utc_date("created_at"), "yyyy-MM-dd")))
    return j.select("thread_id", "user_name", "address", handler.alias("handler"),
                    F.coalesce("messages", F.lit(0)).alias("messages"),
                    clock(F.col("modified_at") - F.col("created_at")).alias("duration"),
                    label.alias("day_label"))


def visitor_history(threads: DataFrame, visitors: DataFrame) -> DataFrame:
    """Real threads of the visitors that have a tracked visit, by visitor, newest first."""
    ids = visitors.filter(non_empty("user_id")).select("user_id").distinct()
    cur = (current_threads(threads).filter(F.col("invitation_state").isin(*REAL))
           .select("user_id", "thread_id", "created_at", "state", "agent_name"))
    return (cur.join(ids, "user_id", "left_semi")
               .orderBy("user_id", F.col("created_at").desc(), F.col("thread_id").desc()))


def thread_details(threads: DataFrame, groups: DataFrame, agents: DataFrame, locale: str = "en",
                   home_locale: str = "en") -> DataFrame:
    """Threads with their agent and department display names in the viewer's language.

    In the home language the local names are shown; otherwise the common ones, where
    a department falls back to its local name or description when the common one is
    empty (an agent does not).
    """
    home = locale == home_locale
    cur = current_threads(threads).select("thread_id", "agent_id", "group_id")
    a = agents.select(F.col("agent_id").alias("aid"),
                      F.col("local_name" if home else "common_name").alias("agent_display"))
    if home:
        g_name, g_desc = F.col("local_name"), F.col("local_description")
    else:
        g_name = F.when(non_empty("common_name"), F.col("common_name")).otherwise(F.col("local_name"))
        g_desc = F.when(non_empty("common_description"), F.col("common_description")).otherwise(
            F.col("local_description"))
    g = groups.select(F.col("group_id").alias("gid"), g_name.alias("group_display"),
                      g_desc.alias("group_description"))
    j = (cur.join(a, (F.col("agent_id") == F.col("aid")) & (F.col("agent_id") != 0), "left")
            .join(g, (F.col("group_id") == F.col("gid")) & (F.col("group_id") != 0), "left"))
    return j.select("thread_id", "agent_id", "agent_display", "group_id", "group_display",
                    "group_description")


def _ordered_text(lines: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Concatenate ``value`` per ``key`` in ``order`` (one thread's lines per group)."""
    return lines.groupBy(key).agg(
        F.count("*").alias("lines"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, value))),
                                 lambda x: x[value]), "").alias("joined"))


def export_transcripts(threads: DataFrame, messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """One plain-text transcript per thread from what the visitor sees, in message id order."""
    msgs = distinct_messages(messages.filter(F.col("kind") != 3)
                             .select("thread_id", "message_id", "kind", "sender", "text", "created_at"))
    kind = F.col("kind")
    body = (F.when(kind.isin(1, 2) & non_empty("sender"),
                   F.concat(F.col("sender"), F.lit(": "), F.col("text")))
             .when(kind.isin(1, 2, 4), F.col("text"))
             .otherwise(F.concat(F.lit("["), F.col("text"), F.lit("]"))))
    line = F.concat(time_of_day("created_at", tz), F.lit(" "), body, F.lit("\n"))
    known = threads.select("thread_id").distinct()
    lines = msgs.join(known, "thread_id", "left_semi").select("thread_id", "message_id",
                                                             line.alias("line"))
    return _ordered_text(lines, "thread_id", "message_id", "line").select(
        "thread_id", "lines", F.col("joined").alias("transcript"))


def export_html_transcripts(messages: DataFrame, tz: str = "UTC") -> DataFrame:
    """One HTML transcript per thread, as the chat window renders messages.

    Text is escaped, http/https/ftp URLs become links and line feeds become
    ``<br/>``; only system messages (not visitor or agent ones) get their span and
    strong tags back. Each message is a ``div`` with its kind as class, hidden agent
    notes are left out.
    """
    msgs = distinct_messages(messages.filter(F.col("kind") != 3)
                             .select("thread_id", "message_id", "kind", "sender", "text", "created_at"))
    kind = F.col("kind")
    text = html_escape(F.coalesce("text", F.lit("")))
    system = ~kind.isin(1, 2)
    text = F.when(system, allow_tags(text)).otherwise(text)
    text = F.regexp_replace(text, URL_PATTERN, '<a href="$0" target="_blank">$0</a>')
    text = F.replace(text, F.lit("\n"), F.lit("<br/>"))
    kind_name = (F.when(kind == 1, "user").when(kind == 2, "agent").when(kind == 4, "inf")
                  .when(kind == 5, "conn").when(kind == 6, "event").when(kind == 7, "plugin")
                  .otherwise(""))
    name = F.when(kind.isin(1, 2) & non_empty("sender"),
                  F.concat(F.lit('<span class="n">'), html_escape("sender"), F.lit("</span>: ")))
    line = F.concat(F.lit('<div class="message '), kind_name, F.lit('"><span class="t">'),
                    time_of_day("created_at", tz), F.lit("</span> "),
                    F.coalesce(name, F.lit("")), text, F.lit("</div>\n"))
    lines = msgs.select("thread_id", "message_id", line.alias("line"))
    return _ordered_text(lines, "thread_id", "message_id", "line").select(
        "thread_id", "lines", F.col("joined").alias("html"))


def messages_since(threads: DataFrame, messages: DataFrame) -> DataFrame:
    """Per thread and audience (agent, visitor), the messages after the thread's cursor
    (its shown_message_id), with the next cursor. Visitors never see kind 3."""
    cur = current_threads(threads).select("thread_id", F.col("shown_message_id").alias("last_id"))
    msgs = distinct_messages(messages.select("thread_id", "message_id", "kind", "created_at", "text"))
    newer = msgs.join(cur, "thread_id").filter(F.col("message_id") > F.col("last_id"))
    audiences = F.when(F.col("kind") == 3, F.array(F.lit("agent"))).otherwise(
        F.array(F.lit("agent"), F.lit("visitor")))
    rows = newer.withColumn("audience", F.explode(audiences))
    w = Window.partitionBy("thread_id", "audience")
    return rows.select("thread_id", "audience", "message_id", "kind", "created_at", "text",
                       F.max("message_id").over(w).alias("next_cursor"))


def first_visitor_message(messages: DataFrame) -> DataFrame:
    """Per thread, the visitor message with the lowest id and a 30-character preview."""
    first = (messages.filter(F.col("kind") == 1)
             .groupBy("thread_id")
             .agg(F.min_by(F.struct("message_id", "text"), F.col("message_id")).alias("m")))
    return first.select("thread_id", F.col("m.message_id").alias("message_id"),
                        F.col("m.text").alias("text"), preview("m.text").alias("preview"))


def first_message_text(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Text of the messages named by ``ids`` (thread_id, message_id), on one line."""
    msgs = distinct_messages(messages.select("thread_id", "message_id", "text"))
    return msgs.join(ids, ["thread_id", "message_id"]).select(
        "thread_id", one_line("text").alias("first_message"))


# Reference SQL (DuckDB), default parameters.

def search_history_sql(q: str = "", scope: str = "all", include_system: bool = False) -> str:
    include_system = include_system or q == ""
    pat = "'%" + q.replace("'", "''") + "%'"
    kinds = "" if include_system else "kind IN (1, 2) AND "
    conds = {"message": ["mt.hit"], "agent": [f"coalesce(agent_name ILIKE {pat}, false)"],
             "visitor": [f"coalesce(user_name ILIKE {pat}, false)", f"coalesce(address ILIKE {pat}, false)"]}
    conds["all"] = conds["message"] + conds["agent"] + conds["visitor"]
    return f"""
WITH {CURRENT},
mt AS (SELECT thread_id, bool_or(coalesce({kinds}text ILIKE {pat}, false)) AS hit
       FROM messages GROUP BY thread_id)
SELECT c.thread_id, c.created_at, c.user_name, c.address, c.agent_name, c.group_id, c.modified_at
FROM cur c JOIN mt ON mt.thread_id = c.thread_id
WHERE c.invitation_state IN (0, 2) AND ({' OR '.join(conds[scope])})
ORDER BY c.created_at DESC, c.thread_id DESC
"""


SEARCH_HISTORY_SQL = search_history_sql()

HISTORY_PAGE_SQL = f"""
WITH s AS ({SEARCH_HISTORY_SQL}), n AS (SELECT count(*) AS total FROM s)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, thread_id DESC) AS BIGINT) AS position,
       thread_id, created_at, user_name, agent_name, CAST(n.total AS BIGINT) AS total_rows,
       CAST(greatest(ceil(n.total / 15.0), 1) AS BIGINT) AS total_pages
FROM s, n
QUALIFY position BETWEEN 1 AND 15
ORDER BY position
"""

HISTORY_LISTING_SQL = f"""
WITH {CURRENT}, {MSG},
vm AS (SELECT thread_id, count(*) AS n FROM msg WHERE kind = 1 GROUP BY thread_id),
t AS (SELECT c.*, greatest(c.modified_at - c.created_at, 0) AS d,
             CAST(to_timestamp(c.created_at) AT TIME ZONE 'UTC' AS DATE) AS cday
      FROM cur c WHERE c.invitation_state IN (0, 2))
SELECT t.thread_id, t.user_name, t.address,
       CASE WHEN t.agent_name <> '' THEN t.agent_name
            WHEN t.group_id <> 0 AND g.group_id IS NOT NULL THEN '- ' || g.local_name || ' -'
            ELSE '' END AS handler,
       CAST(coalesce(vm.n, 0) AS BIGINT) AS messages,
       CASE WHEN d < 3600 THEN printf('%02d:%02d', d // 60, d % 60)
            ELSE printf('%02d:%02d:%02d', d // 3600, (d % 3600) // 60, d % 60) END AS duration,
       CASE WHEN t.created_at < 2592000 THEN 'never'
            WHEN date_diff('day', cday, DATE '2026-05-01') = 0 THEN 'today'
            WHEN date_diff('day', cday, DATE '2026-05-01') = 1 THEN 'yesterday'
            ELSE strftime(cday, '%Y-%m-%d') END AS day_label
FROM t LEFT JOIN vm ON vm.thread_id = t.thread_id
       LEFT JOIN agent_groups g ON g.group_id = t.group_id
"""

VISITOR_HISTORY_SQL = f"""
WITH {CURRENT}
SELECT user_id, thread_id, created_at, state, agent_name FROM cur
WHERE invitation_state IN (0, 2)
  AND user_id IN (SELECT user_id FROM visitors WHERE user_id IS NOT NULL AND user_id <> '')
ORDER BY user_id, created_at DESC, thread_id DESC
"""

THREAD_DETAILS_SQL = f"""
WITH {CURRENT}
SELECT c.thread_id, c.agent_id, a.local_name AS agent_display, c.group_id,
       g.local_name AS group_display, g.local_description AS group_description
FROM cur c LEFT JOIN agents a ON a.agent_id = c.agent_id AND c.agent_id <> 0
           LEFT JOIN agent_groups g ON g.group_id = c.group_id AND c.group_id <> 0
"""

EXPORT_TRANSCRIPTS_SQL = f"""
WITH {MSG},
l AS (SELECT thread_id, message_id,
             strftime(to_timestamp(created_at) AT TIME ZONE 'UTC', '%H:%M:%S') || ' ' ||
             CASE WHEN kind IN (1, 2) AND sender IS NOT NULL AND sender <> '' THEN sender || ': ' || text
                  WHEN kind IN (1, 2, 4) THEN text ELSE '[' || text || ']' END || chr(10) AS line
      FROM msg WHERE kind <> 3 AND thread_id IN (SELECT thread_id FROM threads))
SELECT thread_id, CAST(count(*) AS BIGINT) AS lines, string_agg(line, '' ORDER BY message_id) AS transcript
FROM l GROUP BY thread_id
"""

MESSAGES_SINCE_SQL = f"""
WITH {CURRENT}, {MSG},
a AS (SELECT c.thread_id, aud.audience, m.message_id, m.kind, m.created_at, m.text
      FROM cur c JOIN msg m ON m.thread_id = c.thread_id AND m.message_id > c.shown_message_id
      CROSS JOIN (VALUES ('agent'), ('visitor')) aud(audience)
      WHERE aud.audience = 'agent' OR m.kind <> 3)
SELECT *, max(message_id) OVER (PARTITION BY thread_id, audience) AS next_cursor FROM a
"""

FIRST_VISITOR_MESSAGE_SQL = f"""
WITH {MSG},
f AS (SELECT thread_id, message_id, text,
             regexp_replace(text, '[\\r\\n\\t]+', ' ', 'g') AS flat
      FROM msg WHERE kind = 1 QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY message_id) = 1)
SELECT thread_id, message_id, text,
       CASE WHEN length(flat) > 30 THEN substr(flat, 1, 30) || '...' ELSE flat END AS preview
FROM f
"""
