"""Rollups and reports against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import pytest

from palaver.operators import reports, rollups
from palaver.plans import statistics as st
from palaver.sources.tables import SCHEMAS
from tests.conftest import ODD, assert_same, duck, make

CASES = [
    ("thread_message_summary", rollups.THREAD_MESSAGE_SUMMARY_SQL),
    ("chat_volume", rollups.CHAT_VOLUME_SQL),
    ("missed_threads", rollups.MISSED_THREADS_SQL),
    ("waiting_time", rollups.WAITING_TIME_SQL),
    ("invitation_funnel", rollups.INVITATION_FUNNEL_SQL),
    ("thread_rollup", rollups.THREAD_ROLLUP_SQL),
    ("agent_activity", rollups.AGENT_ACTIVITY_SQL),
    ("agent_invitations", rollups.AGENT_INVITATIONS_SQL),
    ("agent_rollup", rollups.AGENT_ROLLUP_SQL),
    ("page_visits", rollups.PAGE_VISITS_SQL),
    ("page_attribution", rollups.PAGE_ATTRIBUTION_SQL),
    ("page_rollup", rollups.PAGE_ROLLUP_SQL),
    ("report_totals", reports.REPORT_TOTALS_SQL),
    ("report_by_agent", reports.REPORT_BY_AGENT_SQL),
    ("report_by_page", reports.REPORT_BY_PAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, root, con, name, sql):
    assert_same(getattr(st, name)(spark, root), con, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, sql):
    assert_same(getattr(st, name)(spark, ODD), duck(ODD), sql)


def test_report_by_date_is_newest_first(spark, root, con):
    assert_same(st.report_by_date(spark, root), con, reports.REPORT_BY_DATE_SQL, ordered=True)


def test_report_range_rejects_reversed_days(spark, root):
    with pytest.raises(ValueError):
        st.report_by_date(spark, root, "2026-04-02", "2026-04-01")


def test_report_range_is_inclusive(spark, root):
    rows = st.report_by_date(spark, root, "2026-03-05", "2026-03-07").collect()
    assert [str(r.day) for r in rows] == ["2026-03-07", "2026-03-06", "2026-03-05"]


def test_empty_range_totals_one_row(spark, root):
    rows = st.report_totals(spark, root, "2030-01-01", "2030-01-02").collect()
    assert len(rows) == 1 and rows[0].threads == 0 and rows[0].avg_wait is None


def _threads(spark, rows):
    return make(spark, "threads", rows)


def _messages(spark, rows):
    return make(spark, "messages", [dict(message_id=i + 1, thread_id=t, kind=k, created_at=c)
                                    for i, (t, k, c) in enumerate(rows)])


def test_hand_worked_day(spark):
    base = 1704067200
    spec = [(1, 100, 110, 0), (2, 200, 225, 0), (3, 300, 0, 0), (4, 400, 430, 2),
            (5, 500, 0, 3), (6, 600, 0, 4), (7, 700, 0, 1), (8, 800, 806, 0)]
    threads = _threads(spark, [dict(thread_id=t, created_at=base + c,
                                    started_at=base + s if s else 0, invitation_state=i)
                               for t, c, s, i in spec])
    msgs = [(1, 1, 105), (1, 2, 120), (1, 1, 170), (1, 6, 500), (2, 1, 201), (3, 1, 300),
            (4, 2, 400), (4, 1, 470), (5, 2, 500), (6, 2, 600), (7, 2, 700), (8, 4, 800)]
    messages = _messages(spark, [(t, k, base + c) for t, k, c in msgs])
    (row,) = rollups.thread_rollup(threads, messages).collect()
    assert (row.threads, row.missed, row.agent_messages, row.visitor_messages) == (3, 1, 2, 4)
    assert (row.avg_chat, row.avg_wait) == (33.3, 13.7)
    assert (row.sent, row.accepted, row.rejected, row.ignored) == (3, 1, 1, 1)


def test_weighted_total(spark):
    df = spark.createDataFrame(
        [(86400 * d, t, 0, 0, 0, w, 0.0, 0, 0, 0, 0) for d, (t, w) in
         enumerate([(3, 13.7), (1, 20.0), (0, 99.0)])],
        "bucket bigint, threads bigint, missed bigint, agent_messages bigint, visitor_messages bigint,"
        " avg_wait double, avg_chat double, sent bigint, accepted bigint, rejected bigint, ignored bigint")
    assert reports.report_totals(df).collect()[0].avg_wait == 15.3


def test_page_rollup_same_day_only(spark):
    day = 1704067200
    views = spark.createDataFrame(
        [(i, 1, "http://a/", day + 10 * i, False) for i in range(1, 4)], SCHEMAS["page_views"])
    threads = _threads(spark, [
        dict(thread_id=1, created_at=day + 50, started_at=day + 60, invitation_state=0, referrer="http://a/"),
        dict(thread_id=2, created_at=day + 86400 + 5, started_at=day + 86410, invitation_state=0,
             referrer="http://a/")])
    messages = _messages(spark, [(1, 1, day + 55), (2, 1, day + 86406)])
    (row,) = rollups.page_rollup(views, threads, messages).collect()
    assert (row.visits, row.chats) == (3, 1)


def test_month_range_default():
    import datetime as dt
    assert reports.month_range(int(dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc).timestamp())) == (
        dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    assert reports.month_range(int(dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc).timestamp())) == (
        dt.date(2026, 4, 1), dt.date(2026, 4, 20))
