"""Service statistics by time bucket: threads, agents and pages.

All statistics count a thread once, as its current row (greatest revision), and
a message once per message_id. Buckets are epoch aligned: bucket(t) = t - t mod I.
Each rollup is one scan of its inputs with conditional aggregates, instead of one
grouped query per measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palaver.functions.columns import DAY, bucket, count_where, rounded_mean, sum_where, utc_date, zero
from palaver.operators.sql import CURRENT, MSG, bucket as b_sql, round1
from palaver.sources.tables import current_threads, distinct_messages

HUMAN = (1, 2)
REAL = (0, 2)          # invitation states of threads that are chats: not invited, accepted
OUTCOMES = (2, 3, 4)   # accepted, rejected, ignored


def in_window(df: DataFrame, time: str, window: tuple | None) -> DataFrame:
    """Rows whose ``time`` lies in [since, until) when a window is given.

    Incremental runs window each rollup's own source rows: threads by creation for the
    daily rollup (their message totals are not windowed), messages by their time and
    invitations by creation for the agent rollup, views by visit time for pages.
    """
    if window is None:
        return df
    since, until = window
    return df.filter((F.col(time) >= since) & (F.col(time) < until))


def thread_message_summary(messages: DataFrame, window: tuple | None = None) -> DataFrame:
    """Per thread with a human message: agent and visitor message counts, last human message time.

    The visitor count doubles as the thread's message count.
    """
    human = distinct_messages(in_window(
        messages.filter(F.col("kind").isin(*HUMAN)).select("thread_id", "message_id", "kind", "created_at"),
        "created_at", window))
    return human.groupBy("thread_id").agg(
        count_where(F.col("kind") == 2).alias("agent_messages"),
        count_where(F.col("kind") == 1).alias("visitor_messages"),
        F.max("created_at").alias("last_message_at"))


def _thread_bucket_sums(threads: DataFrame, messages: DataFrame | None, interval: int,
                        window: tuple | None = None) -> DataFrame:
    """Per creation bucket, the raw sums behind chat volume, misses, waiting and invitations."""
    cur = in_window(current_threads(threads).select("thread_id", "created_at", "started_at", "invitation_state"),
                    "created_at", window)
    if messages is not None:
        cur = cur.join(thread_message_summary(messages), "thread_id", "left")
    return (cur.withColumn("bucket", bucket("created_at", interval))
               .groupBy("bucket").agg(*thread_sums(messages is not None)))


def outcome_counts() -> list[Column]:
    """How many invitations were accepted, rejected and ignored."""
    inv = F.col("invitation_state")
    return [count_where(inv == state).alias(name)
            for state, name in zip(OUTCOMES, ("accepted", "rejected", "ignored"))]


def thread_sums(with_messages: bool = True) -> list[Column]:
    """Aggregates over threads joined with their message summary: the raw sums of the daily rollup."""
    inv, started = F.col("invitation_state"), F.col("started_at")
    sums = [
        count_where((started == 0) & (inv == 0)).alias("missed"),
        count_where((started != 0) & (inv == 0)).alias("waiting"),
        sum_where((started != 0) & (inv == 0), started - F.col("created_at")).alias("wait_sum"),
        *outcome_counts(),
    ]
    if with_messages:
        served = (started != 0) & inv.isin(*REAL) & F.col("last_message_at").isNotNull()
        chat = F.greatest(F.col("last_message_at") - started, F.lit(0))
        sums += [
            count_where(served).alias("threads"),
            sum_where(served, "agent_messages").alias("agent_messages"),
            sum_where(served, "visitor_messages").alias("visitor_messages"),
            sum_where(served, chat).alias("chat_sum"),
        ]
    return sums


def chat_volume(threads: DataFrame, messages: DataFrame, interval: int = DAY) -> DataFrame:
    """Per creation bucket: served chats (started, real, with a human message), their
    message totals and mean chat time max(last human message - start, 0)."""
    s = _thread_bucket_sums(threads, messages, interval)
    return (s.filter(F.col("threads") > 0)
             .select("bucket", "threads", "agent_messages", "visitor_messages",
                     rounded_mean("chat_sum", "threads").alias("avg_chat")))


def missed_threads(threads: DataFrame, interval: int = DAY) -> DataFrame:
    """Per creation bucket: uninvited threads no agent ever started (offline messages included)."""
    s = _thread_bucket_sums(threads, None, interval)
    return s.filter(F.col("missed") > 0).select("bucket", "missed")


def waiting_time(threads: DataFrame, interval: int = DAY) -> DataFrame:
    """Per creation bucket: mean start - creation over started, uninvited threads (not clamped)."""
    s = _thread_bucket_sums(threads, None, interval)
    return (s.filter(F.col("waiting") > 0)
             .select("bucket", "waiting", rounded_mean("wait_sum", "waiting").alias("avg_wait")))


def _with_sent(df: DataFrame) -> DataFrame:
    return df.withColumn("sent", F.col("accepted") + F.col("rejected") + F.col("ignored"))


def invitation_funnel(threads: DataFrame, interval: int = DAY) -> DataFrame:
    """Per creation bucket: invitations accepted, rejected, ignored; sent is their sum.
    Pending invitations count nowhere."""
    s = _with_sent(_thread_bucket_sums(threads, None, interval))
    return s.filter(F.col("sent") > 0).select("bucket", "sent", "accepted", "rejected", "ignored")


THREAD_ROLLUP_COLUMNS = ["bucket", "threads", "missed", "agent_messages", "visitor_messages",
                         "avg_wait", "avg_chat", "sent", "accepted", "rejected", "ignored"]


def thread_rollup(threads: DataFrame, messages: DataFrame, interval: int = DAY,
                  window: tuple | None = None) -> DataFrame:
    """Daily service statistics: the outer merge of chat volume, misses, waiting time and
    the invitation funnel on the bucket, gaps filled with zero.

    Computed as one conditional aggregation; a bucket is kept when any of the four
    measures has a row for it.
    """
    return thread_rollup_of(_thread_bucket_sums(threads, messages, interval, window))


def thread_rollup_of(sums: DataFrame) -> DataFrame:
    """The daily rollup from the raw sums of each bucket (:func:`thread_sums`)."""
    s = _with_sent(sums)
    s = s.filter((F.col("threads") > 0) | (F.col("missed") > 0) | (F.col("waiting") > 0)
                 | (F.col("sent") > 0))
    return s.select(
        "bucket", "threads", "missed",
        zero("agent_messages").alias("agent_messages"),
        zero("visitor_messages").alias("visitor_messages"),
        F.coalesce(rounded_mean("wait_sum", "waiting"), F.lit(0.0)).alias("avg_wait"),
        F.coalesce(rounded_mean("chat_sum", "threads"), F.lit(0.0)).alias("avg_chat"),
        "sent", "accepted", "rejected", "ignored")


def _agent_activity_sums(messages: DataFrame, threads: DataFrame, interval: int,
                         window: tuple | None = None) -> DataFrame:
    """Per (bucket, agent): distinct threads, messages and total text length.

    Two-level aggregation: first per (bucket, agent, thread), which reuses the
    thread_id partitioning of the de-duplicated messages and spreads a hot agent
    over many tasks; then per (bucket, agent) with map-side partial sums.
    """
    agent_msgs = distinct_messages(in_window(
        messages.filter(F.col("kind") == 2)
                .select("message_id", "thread_id", "agent_id", "created_at",
                        F.length("text").alias("text_length")), "created_at", window))
    real = current_threads(threads).filter(F.col("invitation_state").isin(*REAL)).select("thread_id")
    agent_msgs = agent_msgs.join(real, "thread_id", "left_semi")
    per_thread = (agent_msgs.withColumn("bucket", bucket("created_at", interval))
                            .groupBy("bucket", "agent_id", "thread_id")
                            .agg(F.count("*").alias("messages"),
                                 F.sum(F.coalesce("text_length", F.lit(0))).alias("length_sum")))
    return per_thread.groupBy("bucket", "agent_id").agg(
        F.count("*").alias("threads"),
        F.sum("messages").alias("messages"),
        F.sum("length_sum").alias("length_sum"))


def agent_activity(messages: DataFrame, threads: DataFrame, interval: int = DAY) -> DataFrame:
    """Per message bucket and the message's own agent: threads written in, messages, mean
    text length in characters (unrounded). Only agent messages of real threads."""
    s = _agent_activity_sums(messages, threads, interval)
    return s.select("bucket", "agent_id", "threads", "messages",
                    (F.col("length_sum") / F.col("messages")).alias("avg_length"))


def agent_invitations(threads: DataFrame, interval: int = DAY, window: tuple | None = None) -> DataFrame:
    """Per creation bucket and inviting agent (agent_id <> 0): invitation outcomes and sent."""
    cur = in_window(current_threads(threads).select("agent_id", "created_at", "invitation_state"),
                    "created_at", window)
    inv = F.col("invitation_state")
    s = (cur.filter((F.col("agent_id") != 0) & inv.isin(*OUTCOMES))
            .withColumn("bucket", bucket("created_at", interval))
            .groupBy("bucket", "agent_id").agg(*outcome_counts()))
    return _with_sent(s).select("bucket", "agent_id", "sent", "accepted", "rejected", "ignored")


AGENT_ROLLUP_COLUMNS = ["bucket", "agent_id", "threads", "messages", "avg_length",
                        "sent", "accepted", "rejected", "ignored"]


def agent_rollup(messages: DataFrame, threads: DataFrame, interval: int = DAY,
                 window: tuple | None = None) -> DataFrame:
    """Full outer merge of agent activity and agent invitations on (bucket, agent),
    zero-filled; the mean length is rounded to one decimal."""
    act = _agent_activity_sums(messages, threads, interval, window)
    return agent_rollup_of(act, agent_invitations(threads, interval, window))


def agent_rollup_of(activity: DataFrame, invitations: DataFrame) -> DataFrame:
    """The agent rollup from each agent's message sums and invitation outcomes."""
    m = activity.join(invitations, ["bucket", "agent_id"], "full")
    return m.select(
        "bucket", "agent_id", zero("threads").alias("threads"), zero("messages").alias("messages"),
        F.coalesce(rounded_mean("length_sum", "messages"), F.lit(0.0)).alias("avg_length"),
        zero("sent").alias("sent"), zero("accepted").alias("accepted"),
        zero("rejected").alias("rejected"), zero("ignored").alias("ignored"))


def page_visits(page_views: DataFrame, interval: int = DAY, window: tuple | None = None) -> DataFrame:
    """Per (bucket, url) of views not yet counted: the number of views. NULL url is a group."""
    return (in_window(page_views, "visited_at", window).filter(~F.col("calculated"))
                      .withColumn("bucket", bucket("visited_at", interval))
                      .groupBy("bucket", "url").agg(F.count("*").alias("visits")))


def page_attribution(page_views: DataFrame, threads: DataFrame, messages: DataFrame,
                     interval: int = DAY, window: tuple | None = None) -> DataFrame:
    """Per (bucket, url) of uncounted views: threads whose referrer is that URL and which
    were created on the same UTC day, split into chats and invitation outcomes.

    Both sides are aggregated before they meet: views to distinct (bucket, url, day)
    and threads to counts per (url, day). A hot URL is then one row per day on each
    side, and the join is linear instead of views x threads.
    """
    view_keys = (in_window(page_views, "visited_at", window)
                 .filter(~F.col("calculated") & F.col("url").isNotNull())
                           .select(bucket("visited_at", interval).alias("bucket"), "url",
                                   utc_date("visited_at").alias("day"))
                           .distinct())
    cur = (current_threads(threads)
           .filter(F.col("referrer").isNotNull())
           .select("thread_id", "referrer", "created_at", "started_at", "invitation_state"))
    with_human = thread_message_summary(messages).select("thread_id", F.lit(True).alias("has_human"))
    cur = cur.join(with_human, "thread_id", "left")
    per_day = (cur.groupBy(F.col("referrer").alias("url"), utc_date("created_at").alias("day"))
                  .agg(*referrer_counts(F.col("has_human").isNotNull())))
    return attribute_pages(view_keys, per_day)


def referrer_counts(has_human: Column) -> list[Column]:
    """Chats and invitation outcomes of the threads that started from a page."""
    chat = F.col("invitation_state").isin(*REAL) & (F.col("started_at") != 0) & has_human
    return [count_where(chat).alias("chats"), *outcome_counts()]


def attribute_pages(view_keys: DataFrame, per_day: DataFrame) -> DataFrame:
    """Counts per (url, day) summed up for each (bucket, url) that was viewed on that day."""
    joined = view_keys.join(per_day, ["url", "day"])
    out = joined.groupBy("bucket", "url").agg(
        *[F.sum(c).alias(c) for c in ("chats", "accepted", "rejected", "ignored")])
    return out.filter((F.col("chats") + F.col("accepted") + F.col("rejected") + F.col("ignored")) > 0)


PAGE_ROLLUP_COLUMNS = ["bucket", "url", "visits", "chats", "sent", "accepted", "rejected", "ignored"]


def page_rollup(page_views: DataFrame, threads: DataFrame, messages: DataFrame,
                interval: int = DAY, window: tuple | None = None) -> DataFrame:
    """Page visits with the chats and invitation outcomes attributed to the page,
    zero-filled; sent = accepted + rejected + ignored."""
    visits = page_visits(page_views, interval, window)
    return page_rollup_of(visits, page_attribution(page_views, threads, messages, interval, window))


def page_rollup_of(visits: DataFrame, attributed: DataFrame) -> DataFrame:
    """The page rollup from page visits and what is attributed to each page."""
    m = visits.join(attributed, ["bucket", "url"], "left")
    m = m.select("bucket", "url", "visits", *[zero(c).alias(c) for c in
                                              ("chats", "accepted", "rejected", "ignored")])
    return _with_sent(m).select(*PAGE_ROLLUP_COLUMNS)


# Reference SQL (DuckDB) for the default daily interval.

THREAD_MESSAGE_SUMMARY_SQL = f"""
WITH {MSG}
SELECT thread_id,
       CAST(count(*) FILTER (WHERE kind = 2) AS BIGINT) AS agent_messages,
       CAST(count(*) FILTER (WHERE kind = 1) AS BIGINT) AS visitor_messages,
       max(created_at) AS last_message_at
FROM msg WHERE kind IN (1, 2) GROUP BY thread_id
"""

_SUMMARY = f"""{CURRENT}, {MSG},
summ AS (SELECT thread_id, count(*) FILTER (WHERE kind = 2) AS am,
                count(*) FILTER (WHERE kind = 1) AS vm, max(created_at) AS last_at
         FROM msg WHERE kind IN (1, 2) GROUP BY thread_id)"""

_CHAT_VOLUME = f"""cv AS (
  SELECT {b_sql('c.created_at')} AS bucket, count(*) AS threads, sum(am) AS am, sum(vm) AS vm,
         sum(greatest(last_at - started_at, 0)) AS chat_sum
  FROM cur c JOIN summ s ON s.thread_id = c.thread_id
  WHERE started_at <> 0 AND invitation_state IN (0, 2) GROUP BY 1)"""
_MISSED = f"""mt AS (SELECT {b_sql('created_at')} AS bucket, count(*) AS missed FROM cur
  WHERE started_at = 0 AND invitation_state = 0 GROUP BY 1)"""
_WAITING = f"""wt AS (SELECT {b_sql('created_at')} AS bucket, count(*) AS waiting,
  sum(started_at - created_at) AS wait_sum FROM cur
  WHERE started_at <> 0 AND invitation_state = 0 GROUP BY 1)"""
_FUNNEL = f"""fn AS (SELECT {b_sql('created_at')} AS bucket,
  count(*) FILTER (WHERE invitation_state = 2) AS accepted,
  count(*) FILTER (WHERE invitation_state = 3) AS rejected,
  count(*) FILTER (WHERE invitation_state = 4) AS ignored
  FROM cur WHERE invitation_state IN (2, 3, 4) GROUP BY 1)"""

CHAT_VOLUME_SQL = f"""
WITH {_SUMMARY}, {_CHAT_VOLUME}
SELECT bucket, CAST(threads AS BIGINT) AS threads, CAST(am AS BIGINT) AS agent_messages,
       CAST(vm AS BIGINT) AS visitor_messages, {round1('chat_sum', 'threads')} AS avg_chat
FROM cv
"""

MISSED_THREADS_SQL = f"""
WITH {CURRENT}, {_MISSED}
SELECT bucket, CAST(missed AS BIGINT) AS missed FROM mt
"""

WAITING_TIME_SQL = f"""
WITH {CURRENT}, {_WAITING}
SELECT bucket, CAST(waiting AS BIGINT) AS waiting, {round1('wait_sum', 'waiting')} AS avg_wait FROM wt
"""

INVITATION_FUNNEL_SQL = f"""
WITH {CURRENT}, {_FUNNEL}
SELECT bucket, CAST(accepted + rejected + ignored AS BIGINT) AS sent, CAST(accepted AS BIGINT) AS accepted,
       CAST(rejected AS BIGINT) AS rejected, CAST(ignored AS BIGINT) AS ignored FROM fn
"""

THREAD_ROLLUP_SQL = f"""
WITH {_SUMMARY}, {_CHAT_VOLUME}, {_MISSED}, {_WAITING}, {_FUNNEL},
keys AS (SELECT bucket FROM cv UNION SELECT bucket FROM mt UNION SELECT bucket FROM wt
         UNION SELECT bucket FROM fn)
SELECT k.bucket,
       CAST(coalesce(cv.threads, 0) AS BIGINT) AS threads,
       CAST(coalesce(mt.missed, 0) AS BIGINT) AS missed,
       CAST(coalesce(cv.am, 0) AS BIGINT) AS agent_messages,
       CAST(coalesce(cv.vm, 0) AS BIGINT) AS visitor_messages,
       coalesce({round1('wt.wait_sum', 'wt.waiting')}, 0.0) AS avg_wait,
       coalesce({round1('cv.chat_sum', 'cv.threads')}, 0.0) AS avg_chat,
       CAST(coalesce(fn.accepted + fn.rejected + fn.ignored, 0) AS BIGINT) AS sent,
       CAST(coalesce(fn.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(fn.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(fn.ignored, 0) AS BIGINT) AS ignored
FROM keys k LEFT JOIN cv USING (bucket) LEFT JOIN mt USING (bucket)
     LEFT JOIN wt USING (bucket) LEFT JOIN fn USING (bucket)
"""

_AGENT_ACTIVITY = f"""{CURRENT}, {MSG},
aa AS (SELECT {b_sql('m.created_at')} AS bucket, m.agent_id, count(DISTINCT m.thread_id) AS threads,
              count(*) AS messages, sum(length(m.text)) AS len_sum
       FROM msg m WHERE m.kind = 2
         AND m.thread_id IN (SELECT thread_id FROM cur WHERE invitation_state IN (0, 2))
       GROUP BY 1, 2)"""
_AGENT_INVITATIONS = f"""ai AS (SELECT {b_sql('created_at')} AS bucket, agent_id,
  count(*) FILTER (WHERE invitation_state = 2) AS accepted,
  count(*) FILTER (WHERE invitation_state = 3) AS rejected,
  count(*) FILTER (WHERE invitation_state = 4) AS ignored
  FROM cur WHERE agent_id <> 0 AND invitation_state IN (2, 3, 4) GROUP BY 1, 2)"""

AGENT_ACTIVITY_SQL = f"""
WITH {_AGENT_ACTIVITY}
SELECT bucket, agent_id, CAST(threads AS BIGINT) AS threads, CAST(messages AS BIGINT) AS messages,
       CAST(len_sum AS DOUBLE) / messages AS avg_length FROM aa
"""

AGENT_INVITATIONS_SQL = f"""
WITH {CURRENT}, {_AGENT_INVITATIONS}
SELECT bucket, agent_id, CAST(accepted + rejected + ignored AS BIGINT) AS sent,
       CAST(accepted AS BIGINT) AS accepted, CAST(rejected AS BIGINT) AS rejected,
       CAST(ignored AS BIGINT) AS ignored FROM ai
"""

AGENT_ROLLUP_SQL = f"""
WITH {_AGENT_ACTIVITY}, {_AGENT_INVITATIONS}
SELECT coalesce(aa.bucket, ai.bucket) AS bucket, coalesce(aa.agent_id, ai.agent_id) AS agent_id,
       CAST(coalesce(aa.threads, 0) AS BIGINT) AS threads,
       CAST(coalesce(aa.messages, 0) AS BIGINT) AS messages,
       coalesce({round1('aa.len_sum', 'aa.messages')}, 0.0) AS avg_length,
       CAST(coalesce(ai.accepted + ai.rejected + ai.ignored, 0) AS BIGINT) AS sent,
       CAST(coalesce(ai.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(ai.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(ai.ignored, 0) AS BIGINT) AS ignored
FROM aa FULL JOIN ai ON aa.bucket = ai.bucket AND aa.agent_id = ai.agent_id
"""

PAGE_VISITS_SQL = f"""
SELECT {b_sql('visited_at')} AS bucket, url, CAST(count(*) AS BIGINT) AS visits
FROM page_views WHERE NOT calculated GROUP BY 1, 2
"""

_PAGE_ATTRIBUTION = f"""{_SUMMARY},
pairs AS (
  SELECT DISTINCT {b_sql('v.visited_at')} AS bucket, v.url, c.thread_id, c.invitation_state,
         (c.invitation_state IN (0, 2) AND c.started_at <> 0 AND s.thread_id IS NOT NULL) AS is_chat
  FROM page_views v
  JOIN cur c ON c.referrer = v.url
       AND CAST(to_timestamp(c.created_at) AT TIME ZONE 'UTC' AS DATE)
         = CAST(to_timestamp(v.visited_at) AT TIME ZONE 'UTC' AS DATE)
  LEFT JOIN summ s ON s.thread_id = c.thread_id
  WHERE NOT v.calculated),
pa AS (SELECT bucket, url, count(*) FILTER (WHERE is_chat) AS chats,
              count(*) FILTER (WHERE invitation_state = 2) AS accepted,
              count(*) FILTER (WHERE invitation_state = 3) AS rejected,
              count(*) FILTER (WHERE invitation_state = 4) AS ignored
       FROM pairs GROUP BY 1, 2)"""

PAGE_ATTRIBUTION_SQL = f"""
WITH {_PAGE_ATTRIBUTION}
SELECT bucket, url, CAST(chats AS BIGINT) AS chats, CAST(accepted AS BIGINT) AS accepted,
       CAST(rejected AS BIGINT) AS rejected, CAST(ignored AS BIGINT) AS ignored
FROM pa WHERE chats + accepted + rejected + ignored > 0
"""

PAGE_ROLLUP_SQL = f"""
WITH {_PAGE_ATTRIBUTION},
pv AS ({PAGE_VISITS_SQL})
SELECT pv.bucket, pv.url, pv.visits, CAST(coalesce(pa.chats, 0) AS BIGINT) AS chats,
       CAST(coalesce(pa.accepted + pa.rejected + pa.ignored, 0) AS BIGINT) AS sent,
       CAST(coalesce(pa.accepted, 0) AS BIGINT) AS accepted,
       CAST(coalesce(pa.rejected, 0) AS BIGINT) AS rejected,
       CAST(coalesce(pa.ignored, 0) AS BIGINT) AS ignored
FROM pv LEFT JOIN pa ON pa.bucket = pv.bucket AND pa.url = pv.url
"""
