"""Language work over catalogues: localized notices, canned answers, seeding and a
translation coverage audit. Catalogues and canned answers are small dimension
tables; fact rows (notices, threads) meet them through equi-joins on the locale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.sources.tables import current_threads

DEFAULT_LOCALE = "en"


def localize_messages(notices: DataFrame, catalog: DataFrame, fallback: str = DEFAULT_LOCALE) -> DataFrame:
    """Text of (locale, key, params) notices: the entry in the notice's own locale, else
    in ``fallback``, else '!key'; then {0}, {1}, ... are filled one after another."""
    own = catalog.select(F.col("locale").alias("l1"), F.col("key").alias("k1"), F.col("text").alias("t1"))
    base = catalog.filter(F.col("locale") == fallback).select(F.col("key").alias("k2"), F.col("text").alias("t2"))
    j = (notices.join(own, (F.col("locale") == F.col("l1")) & (F.col("key") == F.col("k1")), "left")
                .join(base, F.col("key") == F.col("k2"), "left"))
    template = F.coalesce("t1", "t2", F.concat(F.lit("!"), F.col("key")))
    params = F.coalesce(F.col("params"), F.array().cast("array<string>"))
    indexed = F.arrays_zip(F.sequence(F.lit(0), F.greatest(F.size(params) - 1, F.lit(0))).alias("i"),
                           params.alias("p"))
    filled = F.aggregate(F.slice(indexed, 1, F.size(params)), template,
                         lambda acc, x: F.replace(acc, F.concat(F.lit("{"), x["i"].cast("string"), F.lit("}")),
                                                  F.coalesce(x["p"], F.lit(""))))
    return j.select(*notices.columns, F.when(F.size(params) > 0, filled).otherwise(template).alias("message"))


def answer_label(title: Column, text: Column, width: int = 97) -> Column:
    """The title, or the text when there is none; a long text is cut before a blank and gets '...'."""
    words = F.regexp_extract(text, f"(?s)^(.{{1,{width}}}) ", 1)
    cut = F.when(words != "", words).otherwise(F.substring(text, 1, width))
    return (F.when(title != "", title).when(F.char_length(text) <= width, text)
             .otherwise(F.concat(cut, F.lit("..."))))


def canned_menus(canned: DataFrame, groups: DataFrame) -> DataFrame:
    """The canned answers in the order an agent sees them, one row per menu entry.

    Each locale has a menu per department (its own answers, then the global ones) and one
    without a department (group_id NULL, global answers only); both parts are sorted by text.
    The departments are a short staff table, so their ids travel as one array.
    """
    own = F.col("group_id").isNotNull() & (F.col("group_id") != 0)
    known = groups.select("group_id").distinct()
    ids = groups.agg(F.collect_set("group_id")).scalar()
    shared = (canned.filter(~own).drop("group_id")
              .withColumn("group_id", F.explode(F.concat(ids, F.array(F.lit(None).cast("long"))))))
    entries = (canned.filter(own).join(known, "group_id", "left_semi").withColumn("_part", F.lit(0))
               .unionByName(shared.withColumn("_part", F.lit(1))))
    w = Window.partitionBy("locale", "group_id").orderBy("_part", "text", "answer_id")
    return entries.select("locale", "group_id", F.row_number().over(w).alias("position"), "answer_id",
                          answer_label(F.col("title"), F.col("text")).alias("label"), "text")


def canned_for_threads(threads: DataFrame, canned: DataFrame, groups: DataFrame) -> DataFrame:
    """Per thread the canned-answer menu its agent picks from, and how many answers it has.

    (locale, group_id) names the menu in :func:`canned_menus`, which lists the answers
    themselves; group_id is NULL without a department or when it no longer exists.
    """
    menus = canned_menus(canned, groups).groupBy("locale", "group_id").agg(F.count("*").alias("answers"))
    known = groups.select(F.col("group_id").alias("_known")).distinct()
    cur = current_threads(threads).select("thread_id", "locale", "group_id")
    cur = (cur.join(known, F.col("group_id") == F.col("_known"), "left")
              .select("thread_id", "locale", F.col("_known").alias("group_id")))
    sizes = menus.select(F.col("locale").alias("_l"), F.coalesce("group_id", F.lit(0)).alias("_g"), "answers")
    return (cur.join(sizes, (F.col("locale") == F.col("_l")) & (F.coalesce("group_id", F.lit(0)) == F.col("_g")), "left")
               .select("thread_id", "locale", "group_id", F.coalesce("answers", F.lit(0)).alias("answers")))


def seed_canned(canned: DataFrame, catalog: DataFrame, key: str = "chat.canned") -> DataFrame:
    """New global canned answers for locales that have none: one per non-empty line of the
    catalogue's default entry ``key`` in that locale. Ids continue after the largest."""
    missing = catalog.filter(F.col("key") == key).join(canned.select("locale"), "locale", "left_anti")
    lines = (missing.select("locale", F.posexplode(F.split("text", "\n")).alias("n", "text"))
                    .filter(F.trim("text") != ""))
    top = canned.agg(F.max("answer_id")).scalar()
    w = Window.orderBy("locale", "n")  # over the few new lines of a handful of locales
    return lines.select((F.coalesce(top, F.lit(0)) + F.row_number().over(w)).alias("answer_id"), "locale",
                        F.lit(None).cast("long").alias("group_id"), F.lit("").alias("title"),
                        F.trim("text").alias("text"))


# Who reads a text, by the beginning of its key.
AUDIENCES = {"chat.": "visitor", "desk.": "agent"}


def _text_form(text: Column) -> dict[str, Column]:
    """What a translation has to share with its source: placeholders, tags and kind of ending."""
    return {"placeholders": F.array_sort(F.regexp_extract_all(text, F.lit("[{][0-9]+[}]"), 0)),
            "tags": F.array_sort(F.regexp_extract_all(text, F.lit("</?[A-Za-z][A-Za-z0-9]*"), 0)),
            "ending": F.regexp_extract(text, "[.!?:]\\s*\\z", 0) != ""}


def translation_coverage(catalog: DataFrame, source: str = DEFAULT_LOCALE) -> DataFrame:
    """Per locale and key: 'ok', 'absent' (in the source locale only), 'unknown' (not in the
    source locale) or 'format', with what differs from the source, and the key's audience.

    Absent pairs come from each source key's set of translating locales, compared with
    the set of all locales (a bounded list), so no locale-by-key grid is built.
    """
    src = catalog.filter(F.col("locale") == source).select("key", F.col("text").alias("_source"))
    others = catalog.filter(F.col("locale") != source)
    mine, theirs = _text_form(F.col("text")), _text_form(F.col("_source"))
    differs = F.array_compact(F.array(*[F.when(mine[part] != theirs[part], F.lit(part)) for part in mine]))
    seen = (others.join(src, "key", "left")
            .withColumn("differs", F.when(F.col("_source").isNotNull(), differs).otherwise(F.array().cast("array<string>")))
            .select("locale", "key", F.when(F.col("_source").isNull(), "unknown").when(F.size("differs") > 0, "format")
                    .otherwise("ok").alias("status"), "differs"))
    locales = others.agg(F.collect_set("locale")).scalar()
    have = others.groupBy("key").agg(F.collect_set("locale").alias("have"))
    absent = (src.join(have, "key", "left")
              .select(F.explode(F.array_except(locales, F.coalesce("have", F.array().cast("array<string>")))).alias("locale"),
                      "key", F.lit("absent").alias("status"), F.array().cast("array<string>").alias("differs")))
    audience = F.lit("other")
    for start, name in AUDIENCES.items():
        audience = F.when(F.col("key").startswith(start), name).otherwise(audience)
    return seen.unionByName(absent).withColumn("audience", audience)


# Reference SQL (DuckDB).
CANNED_MENUS_SQL = """
WITH m AS (SELECT DISTINCT locale, g.group_id FROM canned_answers, (SELECT group_id FROM agent_groups UNION ALL SELECT NULL) g),
e AS (SELECT m.locale, m.group_id, c.answer_id, c.title, c.text, CASE WHEN coalesce(c.group_id, 0) = 0 THEN 1 ELSE 0 END AS part
      FROM m JOIN canned_answers c ON c.locale = m.locale AND (coalesce(c.group_id, 0) = 0 OR c.group_id = m.group_id))
SELECT locale, group_id, CAST(row_number() OVER (PARTITION BY locale, group_id ORDER BY part, text, answer_id) AS INT) AS position,
       answer_id, CASE WHEN coalesce(title, '') <> '' THEN title WHEN length(text) <= 97 THEN text
       WHEN regexp_extract(text, '(?s)^(.{1,97}) ', 1) <> '' THEN regexp_extract(text, '(?s)^(.{1,97}) ', 1) || '...'
       ELSE substring(text, 1, 97) || '...' END AS label, text
FROM e
"""
