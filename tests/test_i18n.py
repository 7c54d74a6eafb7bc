"""Catalogues, localized notices, canned menus, seeding and the coverage audit on
small hand-written catalogues."""

from __future__ import annotations

import os
import tempfile

from palaver.operators import i18n
from palaver.plans import languages
from palaver.sources.catalog import read_catalog
from tests.conftest import make


def _write(root, rel, lines):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _catalog(spark):
    root = tempfile.mkdtemp(prefix="palaver-catalog-")
    _write(root, "main/en/properties", ["encoding=UTF-8", "chat.hello=Hello {0}!", "desk.title=Title: {0}",
                                        "chat.bye= Bye?", "chat.hello=Hello again, {0}.", "x.multi=a\\nb=c"])
    _write(root, "main/fr/properties", ["chat.hello=Bonjour {0}.", "desk.title=Titre", "fr.only=oui"])
    _write(root, "plugins/p1/fr/properties", ["chat.hello=Salut {0}."])
    return read_catalog(spark, [os.path.join(root, "main"), os.path.join(root, "plugins")])


def test_catalog_rules(spark):
    got = {(r.locale, r.key): r.text for r in _catalog(spark).collect()}
    assert got[("en", "chat.hello")] == "Hello again, {0}."
    assert got[("en", "chat.bye")] == "Bye?"
    assert got[("en", "x.multi")] == "a\nb=c"
    assert got[("fr", "chat.hello")] == "Salut {0}."
    assert ("en", "encoding") not in got


def test_localize_with_fallback(spark):
    cat = _catalog(spark)
    notices = spark.createDataFrame([(1, "fr", "chat.hello", ["Ann"]), (2, "de", "chat.bye", []),
                                     (3, "fr", "nope", ["x"]), (4, "en", "desk.title", ["{1}", "z"])],
                                    "n int, locale string, key string, params array<string>")
    got = {r.n: r.message for r in i18n.localize_messages(notices, cat).collect()}
    assert got == {1: "Salut Ann.", 2: "Bye?", 3: "!nope", 4: "Title: z"}


def test_coverage_statuses(spark):
    got = {(r.locale, r.key): (r.status, r.differs, r.audience) for r in i18n.translation_coverage(_catalog(spark)).collect()}
    assert got[("fr", "chat.hello")] == ("ok", [], "visitor")
    assert got[("fr", "desk.title")] == ("format", ["placeholders"], "agent")
    assert got[("fr", "fr.only")] == ("unknown", [], "other")
    assert got[("fr", "chat.bye")] == ("absent", [], "visitor")


def test_canned_menus_and_labels(spark):
    canned = spark.createDataFrame(
        [(1, "en", None, "", "zeta"), (2, "en", 0, "T", "alpha"), (3, "en", 5, "", "word " * 30),
         (4, "fr", None, "x", "b"), (5, "en", 99, "gone", "gone")],
        "answer_id bigint, locale string, group_id bigint, title string, text string")
    groups = spark.createDataFrame([(5,), (6,)], "group_id bigint")
    menus = {(r.locale, r.group_id, r.position): (r.answer_id, r.label) for r in i18n.canned_menus(canned, groups).collect()}
    assert [menus[("en", 5, p)][0] for p in (1, 2, 3)] == [3, 2, 1]
    assert menus[("en", None, 1)] == (2, "T") and menus[("en", 6, 2)] == (1, "zeta")
    assert menus[("en", 5, 1)][1] == ("word " * 19).rstrip() + "..." and len(menus) == 10
    threads = make(spark, "threads", [dict(thread_id=1, locale="en", group_id=5), dict(thread_id=2, locale="en"),
                                      dict(thread_id=3, locale="fr", group_id=5), dict(thread_id=4, locale="de"),
                                      dict(thread_id=5, locale="en", group_id=99)])
    got = {r.thread_id: (r.group_id, r.answers) for r in i18n.canned_for_threads(threads, canned, groups).collect()}
    assert got == {1: (5, 3), 2: (None, 2), 3: (5, 1), 4: (None, 0), 5: (None, 2)}


def test_seed_only_missing_locales(spark):
    cat = spark.createDataFrame([("en", "chat.canned", "Hi\nBye"), ("fr", "chat.canned", "Salut\n\nAu revoir")],
                                "locale string, key string, text string")
    canned = spark.createDataFrame([(7, "en", None, "", "Hi")],
                                   "answer_id bigint, locale string, group_id bigint, title string, text string")
    got = sorted((r.answer_id, r.locale, r.text) for r in i18n.seed_canned(canned, cat).collect())
    assert got == [(8, "fr", "Salut"), (9, "fr", "Au revoir")]


def test_language_jobs_on_the_tables(spark, root):
    texts = languages.read_catalog(spark, root)
    assert texts.count() == texts.select("locale", "key").distinct().count() > 0
    assert texts.filter("key IN ('encoding', 'output_encoding')").count() == 0
    seeded = {r.locale for r in languages.seed_canned(spark, root).select("locale").distinct().collect()}
    assert len(seeded) == 2
    notices = languages.localize_messages(spark, root)
    known = {r.key for r in texts.filter("locale = 'en'").collect()}
    for r in notices.collect():
        assert r.message.startswith("!") == (r.key not in known), r
    shown = notices.groupBy("key").count().collect()
    assert {"chat.joined", "chat.left", "chat.moved", "chat.wait", "desk.came_from"} <= {r.key for r in shown}
    assert sum(r["count"] for r in shown if r.key in known) > 0.5 * sum(r["count"] for r in shown)
    assert {r.status for r in languages.translation_coverage(spark, root).collect()} == {"ok", "absent", "unknown", "format"}
