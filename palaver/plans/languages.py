"""Language jobs: the text catalogue, localized notices, canned answers, the translation audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palaver.operators import conversations, i18n
from palaver.sources.catalog import catalog
from palaver.sources.tables import Tables, current_threads

# Catalogue entry of each notice that has one, and what fills its places: the acting agent, the
# visitor, who the chat is handed to, the page the visitor came from, or the notice's own text.
NOTICE_TEXTS = {
    "chat.came.from": ("desk.came_from", ["referrer"]),
    "chat.wait": ("chat.wait", []),
    "chat.requested_operator.offline": ("chat.agent_offline", ["text"]),
    "chat.status.operator.joined": ("chat.joined", ["agent"]),
    "chat.status.operator.returned": ("chat.joined", ["agent"]),
    "chat.status.operator.changed": ("chat.joined", ["agent"]),
    "chat.status.operator.redirect": ("chat.moved", ["agent", "target"]),
    "chat.status.operator.left": ("chat.left", ["agent"]),
    "chat.status.user.left": ("chat.left", ["visitor"]),
    "chat.status.user.reopenedthread": ("chat.joined", ["visitor"]),
}
# What people wrote themselves needs no translation.
OWN_WORDS = ["message", "invitation.message", "chat.left_message"]


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """All locale texts: locale, key, text."""
    return catalog(Tables(spark, root).locale_lines)


def localize_messages(spark: SparkSession, root: str) -> DataFrame:
    """The system notices of the rebuilt conversations, in each conversation's language.

    Agents, departments, visitors and pages are named as far as the tables know them; an
    unknown name leaves its place empty. A notice the catalogue has no text for is shown as
    '!key'.
    """
    t = Tables(spark, root)
    notes = (conversations.notices_from_actions(t.thread_actions, t.agents, t.memberships, t.heartbeats)
             .filter(~F.col("key").isin(OWN_WORDS)))
    named = lambda own, common: F.coalesce(F.nullif(F.trim(own), F.lit("")), F.trim(common))
    agents = t.agents.select("agent_id", named(F.col("local_name"), F.col("common_name")).alias("name"))
    groups = t.agent_groups.select("group_id", named(F.col("local_name"), F.col("common_name")).alias("target_group"))
    actors = (t.thread_actions.select("action_id", "action", "agent_id", "target_id").dropDuplicates(["action_id"])
              .join(agents.withColumnRenamed("name", "agent"), "agent_id", "left")
              .join(agents.select(F.col("agent_id").alias("target_id"), F.col("name").alias("target_agent")), "target_id", "left")
              .join(groups.withColumnRenamed("group_id", "target_id"), "target_id", "left")
              .select("action_id", "agent", F.when(F.col("action") == "redirect_group", F.col("target_group"))
                      .otherwise(F.col("target_agent")).alias("target")))
    chats = current_threads(t.threads).select("thread_id", "locale", "referrer", F.col("user_name").alias("visitor"))
    rows = notes.join(chats, "thread_id", "left").join(actors, "action_id", "left")
    key, params = F.col("key"), F.array_compact(F.array("text"))
    for notice, (entry, places) in NOTICE_TEXTS.items():
        here = F.col("key") == notice
        key = F.when(here, entry).otherwise(key)
        params = F.when(here, F.array(*places) if places else F.array().cast("array<string>")).otherwise(params)
    notices = rows.select("thread_id", "action_id", "seq", F.coalesce("locale", F.lit(i18n.DEFAULT_LOCALE)).alias("locale"),
                          key.alias("key"), params.alias("params"))
    return i18n.localize_messages(notices, read_catalog(spark, root))


def canned_menus(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return i18n.canned_menus(t.canned_answers, t.agent_groups)


def canned_for_threads(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return i18n.canned_for_threads(t.threads, t.canned_answers, t.agent_groups)


def seed_canned(spark: SparkSession, root: str) -> DataFrame:
    return i18n.seed_canned(Tables(spark, root).canned_answers, read_catalog(spark, root))


def translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return i18n.translation_coverage(read_catalog(spark, root))
