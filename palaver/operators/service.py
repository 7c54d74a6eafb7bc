"""How visitors are served: reply times, hourly staffing, requested agents, offline mails, visits behind chats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.functions.columns import DAY, non_empty
from palaver.operators.i18n import DEFAULT_LOCALE, localize_messages
from palaver.operators.lifecycle import presence_intervals
from palaver.operators.sql import CURRENT, MSG
from palaver.sources.catalog import catalog
from palaver.sources.tables import current_threads, distinct_by, distinct_messages

HOUR = 3600


def _chat_lines(messages: DataFrame, threads: DataFrame) -> DataFrame:
    """What visitors and agents wrote, each message once; invitations that weren't accepted are left out."""
    chats = current_threads(threads).filter(F.col("invitation_state").isin(0, 2)).select("thread_id")
    lines = distinct_messages(messages.filter(F.col("kind").isin(1, 2))
                              .select("thread_id", "message_id", "kind", "agent_id", "created_at"))
    return lines.join(chats, "thread_id", "left_semi")


def _replies(lines: DataFrame) -> DataFrame:
    """Agent messages right after a visitor's, with ``delay``: the seconds since the first of the
    visitor's unanswered messages."""
    w = Window.partitionBy("thread_id").orderBy("message_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    asked = F.when((F.col("kind") == 1) & F.coalesce(F.col("_before") == 2, F.lit(True)), F.col("created_at"))
    return (lines.withColumn("_before", F.lag("kind").over(w)).withColumn("_asked", asked)
            .withColumn("_since", F.last("_asked", ignorenulls=True).over(earlier))
            .filter((F.col("kind") == 2) & (F.col("_before") == 1))
            .withColumn("delay", F.greatest(F.col("created_at") - F.col("_since"), F.lit(0))))


def _delay_share(share: float) -> Column:
    """The smallest occurring delay that at least this share of the delays doesn't exceed."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY delay)").cast("long")


def reply_times(messages: DataFrame, threads: DataFrame, interval: int = DAY) -> DataFrame:
    """Per bucket and agent: replies to visitors and their mean, median and 90th percentile delay.

    A reply is an agent message right after a visitor's; its delay runs from the first of
    the visitor's unanswered messages. Invitations that weren't accepted are left out.
    """
    return (_replies(_chat_lines(messages, threads))
            .groupBy((F.col("created_at") - F.col("created_at") % interval).alias("bucket"), "agent_id")
            .agg(F.count("*").alias("replies"), F.avg("delay").alias("avg_delay"),
                 _delay_share(0.5).alias("median_delay"), _delay_share(0.9).alias("p90_delay")))


def chats_at_once(messages: DataFrame, threads: DataFrame, span: int = 600) -> DataFrame:
    """Reply delays by the number of chats the agent is busy with, to see how many one can handle.

    An agent is busy with a chat for ``span`` seconds from each message written in it. These
    times are joined up per chat, cut at full hours and then only counted, so no two messages
    are ever paired, and a busy agent's work is spread over the hours.
    """
    lines = _chat_lines(messages, threads)
    written = Window.partitionBy("thread_id", "agent_id").orderBy("created_at")
    idle = F.col("created_at") - F.lag("created_at").over(written) >= span
    busy = (lines.filter((F.col("kind") == 2) & (F.col("agent_id") != 0))
            .withColumn("_new", F.coalesce(idle, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(written))
            .groupBy("thread_id", "agent_id", "_run")
            .agg(F.min("created_at").alias("since"), (F.max("created_at") + span).alias("until")))
    hours = F.sequence(F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR))
    parts = busy.withColumn("hour", F.explode(hours))
    changes = (parts.select("agent_id", "hour", F.explode(F.array(
        F.struct(F.greatest("since", F.col("hour") * HOUR).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .groupBy("agent_id", "hour", "c.at").agg(F.sum("c.change").alias("change")))
    replies = (_replies(lines).filter(F.col("agent_id") != 0)
               .select("agent_id", F.floor(F.col("created_at") / HOUR).alias("hour"), F.col("created_at").alias("at"),
                       F.lit(0).cast("long").alias("change"), "delay"))
    so_far = (Window.partitionBy("agent_id", "hour").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (replies.unionByName(changes, allowMissingColumns=True)
            .withColumn("chats", F.sum("change").over(so_far)).filter(F.col("delay").isNotNull())
            .groupBy("chats").agg(F.count("*").alias("replies"), F.count_distinct("agent_id").alias("agents"),
                                  F.avg("delay").alias("avg_delay"), _delay_share(0.5).alias("median_delay")))


def forecast_requests(requests: DataFrame, now: int, hours: int = 168, half_life: int = 28) -> DataFrame:
    """Chat requests to expect in each hour from ``now`` on, learned from those before.

    The expected number is the hour of day's mean times the weekday's mean, divided by the
    overall mean. Hours without requests count as zero, and an hour weighs half as much for every
    ``half_life`` days it is older. Without any earlier request, zero is expected.
    """
    start = now // HOUR
    counts = (requests.withColumn("hour", F.floor(F.col("requested_at") / HOUR)).filter(F.col("hour") < start)
              .groupBy("hour").agg(F.count("*").alias("requests")))
    past = counts.agg(F.min("hour").alias("first")).select(
        F.explode(F.sequence("first", F.lit(start - 1).cast("long"))).alias("hour"))
    weight = F.pow(F.lit(0.5), (F.lit(start) - F.col("hour")) / (24.0 * half_life))
    past = (past.join(counts, "hour", "left").withColumn("_weight", weight)
            .withColumn("_requests", F.col("_weight") * F.coalesce("requests", F.lit(0))))
    hour_of_day, weekday = F.col("hour") % 24, F.floor(F.col("hour") / 24) % 7
    totals = [F.sum("_requests").alias("_requests"), F.sum("_weight").alias("_weight")]
    everything = Window.partitionBy(F.lit(0))  # 24 rows
    overall = F.sum("_requests").over(everything) / F.sum("_weight").over(everything)
    by_hour = past.groupBy(hour_of_day.alias("_of_day")).agg(*totals).select(
        "_of_day", (F.col("_requests") / F.col("_weight") / overall).alias("_share"))
    by_weekday = past.groupBy(weekday.alias("_weekday")).agg(*totals).select(
        "_weekday", (F.col("_requests") / F.col("_weight")).alias("_mean"))
    ahead = requests.sparkSession.range(start, start + hours).withColumnRenamed("id", "hour")
    return (ahead.withColumns({"_of_day": hour_of_day, "_weekday": weekday})
            .join(by_hour, "_of_day", "left").join(by_weekday, "_weekday", "left")
            .select((F.col("hour") * HOUR).alias("hour"),
                    F.coalesce(F.col("_share") * F.col("_mean"), F.lit(0.0)).alias("expected")))


def staffing_coverage(threads: DataFrame, heartbeats: DataFrame, timeout: int = 30) -> DataFrame:
    """Per hour: chat requests, missed ones, those made while nobody was available, and agents on duty.

    Requests and changes in the number of available agents are summed per second first, so
    an hour is at most 3,600 rows, whatever its traffic.
    """
    spans = presence_intervals(heartbeats, timeout).filter((F.col("status") == 0) & (F.col("ended_at") > F.col("started_at")))
    hours = F.sequence(F.floor(F.col("started_at") / HOUR) * HOUR, F.floor((F.col("ended_at") - 1) / HOUR) * HOUR,
                       F.lit(HOUR).cast("long"))
    parts = (spans.withColumn("hour", F.explode(hours))
             .select("hour", F.greatest("started_at", "hour").alias("since"),
                     F.least("ended_at", F.col("hour") + HOUR).alias("until")))
    zero = F.lit(0)
    changes = parts.select("hour", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), (F.col("until") - F.col("since")).alias("seconds")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), zero.cast("long").alias("seconds")))).alias("c")
    ).select("hour", "c.*", zero.alias("requests"), zero.alias("missed"))
    asked = (current_threads(threads).filter(F.col("invitation_state") == 0)
             .select((F.col("created_at") - F.col("created_at") % HOUR).alias("hour"), F.col("created_at").alias("at"),
                     zero.alias("change"), zero.cast("long").alias("seconds"), F.lit(1).alias("requests"),
                     (F.col("started_at") == 0).cast("int").alias("missed")))
    seconds = changes.unionByName(asked).groupBy("hour", "at").agg(
        *[F.sum(c).alias(c) for c in ("change", "seconds", "requests", "missed")])
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (seconds.withColumn("_free", F.sum("change").over(so_far)).groupBy("hour")
            .agg(F.sum("requests").alias("requests"), F.sum("missed").alias("missed"),
                 F.sum(F.when(F.col("_free") == 0, F.col("requests")).otherwise(0)).alias("unstaffed"),
                 F.sum("seconds").alias("agent_seconds"), F.max("_free").alias("peak_agents")))


def thread_visits(threads: DataFrame, visitors: DataFrame) -> DataFrame:
    """The tracked visit behind each thread: the one bound to it, else the visitor's latest."""
    visit = F.struct("last_seen_at", "visitor_id", "first_seen_at", "entry_url")
    best = lambda key: (visitors.filter(non_empty(key) if key == "user_id" else F.col(key).isNotNull())
                        .groupBy(F.col(key).alias("_" + key)).agg(F.max(visit).alias("_by_" + key)))
    cur = current_threads(threads).select("thread_id", "user_id")
    found = (cur.join(best("thread_id"), F.col("thread_id") == F.col("_thread_id"), "left")
                .join(best("user_id"), F.col("user_id") == F.col("_user_id"), "left")
                .withColumn("v", F.coalesce("_by_thread_id", "_by_user_id")).filter(F.col("v").isNotNull()))
    return found.select("thread_id", "v.visitor_id",
                        F.when(F.col("_by_thread_id").isNotNull(), "thread").otherwise("user").alias("matched_by"),
                        "v.first_seen_at", "v.last_seen_at", "v.entry_url")


def requested_agents(thread_actions: DataFrame, heartbeats: DataFrame, agents: DataFrame, timeout: int = 30) -> DataFrame:
    """Chats that ask for an agent: whether the agent was online, who took the chat and after how long."""
    return agent_requests(thread_actions, heartbeats, agents, timeout).drop("requested_at")


def request_notices(requests: DataFrame, threads: DataFrame, locale_lines: DataFrame) -> DataFrame:
    """What the visitor is told after asking for an agent, in the language of the chat: that the
    agent is away, or to wait. ``requests`` is the result of :func:`agent_requests`.

    Returns thread_id, created_at, text and source (the action_id of the request).
    """
    spoken = current_threads(threads).select("thread_id", "locale")
    notices = (requests.join(spoken, "thread_id", "left")
               .select("thread_id", F.col("requested_at").alias("created_at"), F.col("action_id").alias("source"),
                       F.coalesce("locale", F.lit(DEFAULT_LOCALE)).alias("locale"),
                       F.when(F.col("online"), "chat.wait").otherwise("chat.agent_offline").alias("key"),
                       F.when(~F.col("online"), F.array("agent_name")).alias("params")))
    return localize_messages(notices, catalog(locale_lines)).select(
        "thread_id", "created_at", F.col("message").alias("text"), "source")


def agent_requests(thread_actions: DataFrame, heartbeats: DataFrame, agents: DataFrame, timeout: int = 30) -> DataFrame:
    """The rows of :func:`requested_agents` with the time of each request.

    A keep-alive less than ``timeout`` old lies in the request's own slot of ``timeout``
    seconds or in the one before, so two equi-joins on (agent, slot) find it.
    """
    actions = distinct_by(thread_actions.filter(F.col("action").isin("start", "take"))
                          .select("action_id", "thread_id", "acted_at", "action", "agent_id", "target_id"), "action_id")
    later = (Window.partitionBy("thread_id").orderBy(F.desc("acted_at"), F.desc("action_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    take = F.when(F.col("action") == "take", F.struct("agent_id", "acted_at"))
    starts = (actions.withColumn("_take", F.last(take, ignorenulls=True).over(later)).filter(F.col("action") == "start")
              .drop("agent_id").join(agents.select("agent_id", "local_name"), F.col("target_id") == F.col("agent_id"))
              .withColumn("_slot", F.floor(F.col("acted_at") / timeout)))
    beats = (heartbeats.groupBy("agent_id", F.floor(F.col("beat_at") / timeout).alias("_slot"))
             .agg(F.min("beat_at").alias("_first"), F.max("beat_at").alias("_last")))
    same = beats.select("agent_id", "_slot", "_first")
    previous = beats.select("agent_id", (F.col("_slot") + 1).alias("_slot"), "_last")
    online = (F.coalesce(F.col("_first") <= F.col("acted_at"), F.lit(False))
              | F.coalesce(F.col("acted_at") - F.col("_last") < timeout, F.lit(False)))
    return (starts.join(same, ["agent_id", "_slot"], "left").join(previous, ["agent_id", "_slot"], "left")
            .select("action_id", "thread_id", F.col("acted_at").alias("requested_at"), "agent_id",
                    F.col("local_name").alias("agent_name"), online.alias("online"),
                    F.col("_take.agent_id").alias("taken_by"), (F.col("_take.acted_at") - F.col("acted_at")).alias("wait")))


def offline_mails(threads: DataFrame, messages: DataFrame, groups: DataFrame, locale_lines: DataFrame,
                  locale: str = "en", inbox: str = "desk@velmarind.example") -> DataFrame:
    """A mail per thread whose visitor left a message while nobody was available.

    It goes to the department's address, else its parent's, else ``inbox``. Subject and body
    come from the catalogue; {0} is the visitor, {1} the messages, {2} the thread.
    """
    keys = ("offline.subject", "offline.body")
    texts = {(r.locale, r.key): r.text for r in catalog(locale_lines).filter(
        F.col("key").isin(*keys) & F.col("locale").isin(locale, "en")).collect()}  # four short texts at most
    template = lambda key: F.lit(texts.get((locale, key), texts.get(("en", key), "!" + key)))
    cur = current_threads(threads).filter(F.col("state") == 5).select("thread_id", "user_name", "group_id")
    left = (distinct_messages(messages.filter(F.col("kind") == 1).select("thread_id", "message_id", "text"))
            .groupBy("thread_id").agg(F.array_sort(F.collect_list(F.struct("message_id", "text"))).alias("_lines")))
    own = groups.select(F.col("group_id").alias("_own"), F.when(non_empty("email"), F.col("email")).alias("_mail"),
                        F.col("parent_id").alias("_up"))
    parent = own.select(F.col("_own").alias("_parent"), F.col("_mail").alias("_parent_mail"))

    def filled(text):
        for i, value in enumerate((F.col("user_name"), F.array_join("_lines.text", "\n"), F.col("thread_id").cast("string"))):
            text = F.replace(text, F.lit(f"{{{i}}}"), value)
        return text
    return (cur.join(left, "thread_id").join(own, F.col("group_id") == F.col("_own"), "left")
            .join(parent, F.col("_up") == F.col("_parent"), "left")
            .select("thread_id", F.coalesce("_mail", "_parent_mail", F.lit(inbox)).alias("recipient"),
                    filled(template(keys[0])).alias("subject"), filled(template(keys[1])).alias("body")))


# Reference SQL (DuckDB), default parameters.

_REPLIES = f"""{CURRENT}, {MSG},
m AS (SELECT *, lag(kind) OVER w AS before, count(*) FILTER (WHERE kind = 2) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run
      FROM msg WHERE kind IN (1, 2) AND thread_id IN (SELECT thread_id FROM cur WHERE invitation_state IN (0, 2))
      WINDOW w AS (PARTITION BY thread_id ORDER BY message_id)),
asked AS (SELECT thread_id, run, arg_min(created_at, message_id) AS since FROM m WHERE kind = 1 GROUP BY ALL),
r AS (SELECT agent_id, m.created_at AS said_at, greatest(m.created_at - since, 0) AS delay, message_id
      FROM m JOIN asked USING (thread_id, run) WHERE kind = 2 AND before = 1)"""

REPLY_TIMES_SQL = f"""
WITH {_REPLIES}
SELECT said_at - said_at % 86400 AS bucket, agent_id, count(*) AS replies, avg(delay) AS avg_delay,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS median_delay, CAST(quantile_disc(delay, 0.9) AS BIGINT) AS p90_delay
FROM r GROUP BY bucket, agent_id
"""

CHATS_AT_ONCE_SQL = f"""
WITH {_REPLIES},
c AS (SELECT r.message_id, r.agent_id, any_value(delay) AS delay, count(DISTINCT thread_id) AS chats
      FROM r JOIN m ON m.agent_id = r.agent_id AND m.kind = 2 AND m.created_at > said_at - 600 AND m.created_at <= said_at
      WHERE r.agent_id <> 0 GROUP BY r.message_id, r.agent_id)
SELECT chats, count(*) AS replies, count(DISTINCT agent_id) AS agents, avg(delay) AS avg_delay,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS median_delay
FROM c GROUP BY chats
"""

THREAD_VISITS_SQL = f"""
WITH {CURRENT},
c AS (SELECT c.thread_id, v.*, CASE WHEN v.thread_id = c.thread_id THEN 'thread' ELSE 'user' END AS matched_by,
             c.thread_id AS tid
      FROM cur c JOIN visitors v ON v.thread_id = c.thread_id OR (v.user_id = c.user_id AND v.user_id <> ''))
SELECT tid AS thread_id, visitor_id, matched_by, first_seen_at, last_seen_at, entry_url FROM c
QUALIFY row_number() OVER (PARTITION BY tid ORDER BY matched_by, last_seen_at DESC, visitor_id DESC) = 1
"""

REQUESTED_AGENTS_SQL = """
WITH a AS (SELECT * FROM thread_actions QUALIFY row_number() OVER (PARTITION BY action_id) = 1),
s AS (SELECT a.action_id, a.thread_id, a.acted_at, g.agent_id, g.local_name AS agent_name
      FROM a JOIN agents g ON g.agent_id = a.target_id WHERE a.action = 'start'),
t AS (SELECT s.action_id, arg_min(t.agent_id, (t.acted_at, t.action_id)) AS taken_by, min(t.acted_at) AS taken_at
      FROM s JOIN a t ON t.thread_id = s.thread_id AND t.action = 'take' AND (t.acted_at, t.action_id) > (s.acted_at, s.action_id)
      GROUP BY s.action_id)
SELECT s.action_id, s.thread_id, s.agent_id, s.agent_name,
       EXISTS (SELECT 1 FROM heartbeats h WHERE h.agent_id = s.agent_id AND s.acted_at - h.beat_at BETWEEN 0 AND 29) AS online,
       t.taken_by, t.taken_at - s.acted_at AS wait
FROM s LEFT JOIN t USING (action_id)
"""
