"""Reports over some days read only those days' facts and equal the cut of the full rollups."""

from __future__ import annotations

from collections import Counter

import pytest

from palaver.operators import reports
from palaver.plans import statistics
from palaver.sources.tables import Tables
from tests.conftest import rows_of


@pytest.mark.parametrize("days", [("2026-03-10", "2026-03-20"), ("2026-04-20", None), (None, "2026-03-05")])
def test_range_equals_cut_of_full_rollup(spark, root, days):
    threads = statistics.thread_rollup(spark, root)
    expected = {
        "report_by_date": reports.report_by_date(threads, *days),
        "report_totals": reports.report_totals(threads, *days),
        "report_by_agent": reports.report_by_agent(statistics.agent_rollup(spark, root), Tables(spark, root).agents, *days),
        "report_by_page": reports.report_by_page(statistics.page_rollup(spark, root), *days),
    }
    for name, rows in expected.items():
        got = getattr(statistics, name)(spark, root, *days)
        assert Counter(rows_of(got)) == Counter(rows_of(rows)), name


def test_day_window():
    assert reports.day_window() is None
    assert reports.day_window("1970-01-02", "1970-01-02") == (86400, 172800)
