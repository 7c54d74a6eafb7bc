"""Range reports over the stored rollups: by day, totals, by agent and by page.

Reports read rollup rows (daily buckets) and never the raw facts, so a report
over a month touches a few thousand rows whatever the traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palaver.functions.columns import DAY, rounded_ratio_tenths, tenths, utc_date

COUNTS = ["threads", "missed", "agent_messages", "visitor_messages",
          "sent", "accepted", "rejected", "ignored"]


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_range(now: int) -> tuple[dt.date, dt.date]:
    """The report's calendar default: the previous month before the 7th of the month,
    otherwise the current month up to today (UTC)."""
    today = dt.datetime.fromtimestamp(now, dt.timezone.utc).date()
    if today.day < 7:
        last = today.replace(day=1) - dt.timedelta(days=1)
        return last.replace(day=1), last
    return today.replace(day=1), today


def in_range(df: DataFrame, day_col: str, first_day=None, last_day=None) -> DataFrame:
    """Keep rows whose day lies in [first_day, last_day], both inclusive and optional."""
    first, last = _as_date(first_day), _as_date(last_day)
    if first is not None and last is not None and first > last:
        raise ValueError(f"first day {first} is after last day {last}")
    if first is not None:
        df = df.filter(F.col(day_col) >= F.lit(first))
    if last is not None:
        df = df.filter(F.col(day_col) <= F.lit(last))
    return df


def day_window(first_day=None, last_day=None) -> tuple[int, int] | None:
    """The Unix seconds (first, one past the last) of a range of days; None for all time.

    Rollups built for a report take it, so that they leave out facts of other days.
    """
    first, last = _as_date(first_day), _as_date(last_day)
    if first is None and last is None:
        return None
    start = dt.date(1970, 1, 1)
    return ((first - start).days * DAY if first else -2 ** 62, ((last - start).days + 1) * DAY if last else 2 ** 62)


def with_day(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("day", utc_date("bucket"))


def report_by_date(thread_stats: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """One row per daily rollup bucket in the range, newest first."""
    rows = in_range(with_day(thread_stats), "day", first_day, last_day)
    return (rows.select("day", "threads", "missed", "agent_messages", "visitor_messages",
                        "avg_wait", "avg_chat", "sent", "accepted", "rejected", "ignored")
                .orderBy(F.col("day").desc()))


def report_totals(thread_stats: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """The totals line: sums over the range and both means weighted by served threads.

    The weights are the daily ``threads`` also for waiting time, and the inputs are
    the already rounded daily means; the result is NULL when the weight is 0.
    """
    rows = in_range(with_day(thread_stats), "day", first_day, last_day)
    agg = rows.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.sum(tenths("avg_wait") * F.col("threads")).alias("_wait"),
        F.sum(tenths("avg_chat") * F.col("threads")).alias("_chat"))
    return agg.select(
        "threads", "missed", "agent_messages", "visitor_messages",
        rounded_ratio_tenths("_wait", "threads").alias("avg_wait"),
        rounded_ratio_tenths("_chat", "threads").alias("avg_chat"),
        "sent", "accepted", "rejected", "ignored")


def report_by_agent(agent_stats: DataFrame, agents: DataFrame, first_day=None,
                    last_day=None) -> DataFrame:
    """Sums per agent over the range, mean length weighted by messages, the agent's local
    name. Agents no longer in the staff table (and agent 0) drop out."""
    rows = in_range(with_day(agent_stats), "day", first_day, last_day)
    per_agent = rows.groupBy("agent_id").agg(
        *[F.sum(c).alias(c) for c in ("threads", "messages", "sent", "accepted", "rejected", "ignored")],
        F.sum(tenths("avg_length") * F.col("messages")).alias("_len"))
    names = agents.select("agent_id", F.col("local_name").alias("name"))
    return per_agent.join(names, "agent_id").select(
        "agent_id", "name", "threads", "messages",
        rounded_ratio_tenths("_len", "messages").alias("avg_length"),
        "sent", "accepted", "rejected", "ignored")


def report_by_page(page_stats: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Visits, chats and invitation outcomes summed per URL over the range."""
    rows = in_range(with_day(page_stats), "day", first_day, last_day)
    return rows.groupBy("url").agg(
        *[F.sum(c).alias(c) for c in ("visits", "chats", "sent", "accepted", "rejected", "ignored")])


# Reference SQL (DuckDB) over the whole data range.

def _rollup_sql():
    from palaver.operators.rollups import AGENT_ROLLUP_SQL, PAGE_ROLLUP_SQL, THREAD_ROLLUP_SQL
    return THREAD_ROLLUP_SQL, AGENT_ROLLUP_SQL, PAGE_ROLLUP_SQL


_TR, _AR, _PR = _rollup_sql()

REPORT_BY_DATE_SQL = f"""
SELECT CAST(to_timestamp(bucket) AT TIME ZONE 'UTC' AS DATE) AS day, threads, missed, agent_messages,
       visitor_messages, avg_wait, avg_chat, sent, accepted, rejected, ignored
FROM ({_TR}) ORDER BY day DESC
"""

REPORT_TOTALS_SQL = f"""
WITH r AS ({_TR}),
s AS (SELECT coalesce(sum(threads), 0) AS threads, coalesce(sum(missed), 0) AS missed,
             coalesce(sum(agent_messages), 0) AS agent_messages,
             coalesce(sum(visitor_messages), 0) AS visitor_messages,
             sum(CAST(round(avg_wait * 10) AS BIGINT) * threads) AS w,
             sum(CAST(round(avg_chat * 10) AS BIGINT) * threads) AS c,
             coalesce(sum(sent), 0) AS sent, coalesce(sum(accepted), 0) AS accepted,
             coalesce(sum(rejected), 0) AS rejected, coalesce(sum(ignored), 0) AS ignored FROM r)
SELECT CAST(threads AS BIGINT) AS threads, CAST(missed AS BIGINT) AS missed,
       CAST(agent_messages AS BIGINT) AS agent_messages, CAST(visitor_messages AS BIGINT) AS visitor_messages,
       CASE WHEN threads > 0 THEN CAST(sign(w) * ((2 * abs(w) + threads) // (2 * threads)) / 10.0 AS DOUBLE) END AS avg_wait,
       CASE WHEN threads > 0 THEN CAST(sign(c) * ((2 * abs(c) + threads) // (2 * threads)) / 10.0 AS DOUBLE) END AS avg_chat,
       CAST(sent AS BIGINT) AS sent, CAST(accepted AS BIGINT) AS accepted,
       CAST(rejected AS BIGINT) AS rejected, CAST(ignored AS BIGINT) AS ignored FROM s
"""

REPORT_BY_AGENT_SQL = f"""
WITH r AS ({_AR}),
s AS (SELECT agent_id, sum(threads) AS threads, sum(messages) AS messages,
             sum(CAST(round(avg_length * 10) AS BIGINT) * messages) AS l, sum(sent) AS sent,
             sum(accepted) AS accepted, sum(rejected) AS rejected, sum(ignored) AS ignored
      FROM r GROUP BY agent_id)
SELECT s.agent_id, a.local_name AS name, CAST(threads AS BIGINT) AS threads,
       CAST(messages AS BIGINT) AS messages,
       CASE WHEN messages > 0 THEN CAST(sign(l) * ((2 * abs(l) + messages) // (2 * messages)) / 10.0 AS DOUBLE) END AS avg_length,
       CAST(sent AS BIGINT) AS sent, CAST(accepted AS BIGINT) AS accepted,
       CAST(rejected AS BIGINT) AS rejected, CAST(ignored AS BIGINT) AS ignored
FROM s JOIN agents a ON a.agent_id = s.agent_id
"""

REPORT_BY_PAGE_SQL = f"""
SELECT url, CAST(sum(visits) AS BIGINT) AS visits, CAST(sum(chats) AS BIGINT) AS chats,
       CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(accepted) AS BIGINT) AS accepted,
       CAST(sum(rejected) AS BIGINT) AS rejected, CAST(sum(ignored) AS BIGINT) AS ignored
FROM ({_PR}) GROUP BY url
"""
