"""History jobs against their reference SQL, plus edge cases built in the test."""

from __future__ import annotations

import pytest

from palaver.operators import history as h
from palaver.plans import history
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    ("search_history", h.SEARCH_HISTORY_SQL, True),
    ("history_page", h.HISTORY_PAGE_SQL, True),
    ("history_listing", h.HISTORY_LISTING_SQL, False),
    ("visitor_history", h.VISITOR_HISTORY_SQL, True),
    ("thread_details", h.THREAD_DETAILS_SQL, False),
    ("export_transcripts", h.EXPORT_TRANSCRIPTS_SQL, False),
    ("messages_since", h.MESSAGES_SINCE_SQL, False),
    ("first_visitor_message", h.FIRST_VISITOR_MESSAGE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, sql, ordered):
    assert_same(getattr(history, name)(spark, root), con, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, sql, ordered):
    assert_same(getattr(history, name)(spark, ODD), duck(ODD), sql, ordered=ordered)


@pytest.mark.parametrize("q,scope,system", [("a", "all", False), ("ВАС", "message", False),
                                            ("gu_st", "visitor", False), ("10%", "all", True),
                                            ("an", "agent", False), ("\\", "message", True)])
def test_search_terms(spark, root, con, q, scope, system):
    assert_same(history.search_history(spark, root, q, scope, system), con,
                h.search_history_sql(q, scope, system), ordered=True)


def test_search_rejects_unknown_scope(spark, root):
    with pytest.raises(ValueError):
        history.search_history(spark, root, "x", "everything")


def test_page_is_clamped(spark, root, con):
    total = con.execute(f"SELECT count(*) FROM ({h.SEARCH_HISTORY_SQL})").fetchone()[0]
    rows = history.history_page(spark, root, page=10 ** 6, size=1).collect()
    pages = -(-total // 2)
    assert rows[0].total_pages == pages and rows[-1].position == total
    assert all(r.total_rows == total for r in rows)


def test_duration_and_labels(spark):
    now = 1777593600 + 7200
    threads = make(spark, "threads", [
        dict(thread_id=1, created_at=now - 59, modified_at=now, agent_name="Ann"),
        dict(thread_id=2, created_at=now - 86400, modified_at=now - 86400 + 3599),
        dict(thread_id=3, created_at=100, modified_at=3700),
        dict(thread_id=4, created_at=now - 3 * 86400, modified_at=now - 3 * 86400 - 5)])
    messages = make(spark, "messages", [dict(message_id=1, thread_id=1, kind=1),
                                        dict(message_id=1, thread_id=1, kind=1)])
    groups = spark.createDataFrame([], "group_id bigint, local_name string")
    rows = {r.thread_id: r for r in h.history_listing(threads, messages, groups, now).collect()}
    assert (rows[1].duration, rows[1].day_label, rows[1].messages, rows[1].handler) == (
        "00:59", "today", 1, "Ann")
    assert (rows[2].duration, rows[2].day_label) == ("59:59", "yesterday")
    assert (rows[3].duration, rows[3].day_label) == ("01:00:00", "never")
    assert (rows[4].duration, rows[4].day_label) == ("00:00", "2026-04-28")


def test_preview_cuts_by_characters(spark):
    text = "héllo\r\n\tworld " + "ж" * 30
    msgs = make(spark, "messages", [dict(message_id=5, thread_id=1, kind=1, text=text),
                                    dict(message_id=3, thread_id=1, kind=2, text="agent")])
    (row,) = h.first_visitor_message(msgs).collect()
    assert row.preview == ("héllo world " + "ж" * 18) + "..."


def test_html_transcript_escapes_and_links(spark):
    # Made-up chat lines for the test.
    msgs = make(spark, "messages", [
        dict(message_id=1, thread_id=1, kind=1, sender="Bo", text="<b>&\nsee https://x.org/a?b=1"),
        dict(message_id=2, thread_id=1, kind=4, text="<strong>Hi</strong>"),
        dict(message_id=3, thread_id=1, kind=3, text="hidden")])
    (row,) = h.export_html_transcripts(msgs).collect()
    assert "&lt;b&gt;&amp;<br/>see <a href=\"https://x.org/a?b=1\" target=\"_blank\">" in row.html
    assert "<strong>Hi</strong>" in row.html and "hidden" not in row.html and row.lines == 2
