"""The scheduled refresh: incremental runs equal one full run, and reruns add nothing."""

from __future__ import annotations

import tempfile

from palaver.operators import rollups
from palaver.plans import refresh
from palaver.sources.tables import Tables


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_equals_full(spark, root):
    t = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="palaver-store-")
    first = refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, 1775000000)
    assert first.count() > 0
    again = refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, 1775000000)
    assert again.count() == 0
    refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, 1777680000)
    cols = rollups.THREAD_ROLLUP_COLUMNS
    _same(refresh.read_rollup(spark, store, "thread_stats").select(*cols),
          rollups.thread_rollup(t.threads, t.messages).select(*cols))
    cols = rollups.AGENT_ROLLUP_COLUMNS
    _same(refresh.read_rollup(spark, store, "agent_stats").select(*cols),
          rollups.agent_rollup(t.messages, t.threads).select(*cols))
    cols = rollups.PAGE_ROLLUP_COLUMNS
    _same(refresh.read_rollup(spark, store, "page_stats").select(*cols),
          rollups.page_rollup(t.page_views, t.threads, t.messages).select(*cols))
    marks = spark.read.parquet(f"{store}/marks").count()
    assert marks == 9
    flagged = spark.read.parquet(f"{store}/page_views").drop("day")
    assert flagged.filter("visited_at < 1777593600 AND NOT calculated").count() == 0
    missed = t.page_views.filter("visited_at < 1777593600 AND NOT calculated").join(flagged, "view_id", "left_anti")
    assert missed.count() == 0


def test_refresh_after_a_stop_loses_no_day(spark, root):
    """A run that stopped after writing only its newest day is made good by the next one."""
    t = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="palaver-store-")
    full = rollups.thread_rollup(t.threads, t.messages)
    newest = full.agg({"bucket": "max"}).first()[0]
    full.filter(f"bucket = {newest}").write.partitionBy("bucket").parquet(f"{store}/thread_stats")
    refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, 1777680000)
    cols = rollups.THREAD_ROLLUP_COLUMNS
    _same(refresh.read_rollup(spark, store, "thread_stats").select(*cols), full.select(*cols))


def test_empty_store_equals_rollup(spark, root):
    t = Tables(spark, root)
    store = tempfile.mkdtemp(prefix="palaver-store-")
    got = refresh.refresh_rollups(spark, t.threads, t.messages, t.page_views, store, 1777680000)
    _same(got, rollups.thread_rollup(t.threads, t.messages))


def test_streamed_rollups_hold_back_the_open_buckets(spark, root):
    from palaver.plans import statistics
    store = tempfile.mkdtemp(prefix="palaver-store-")
    got = statistics.stream_rollups(spark, root, store=store)
    full = rollups.thread_rollup(Tables(spark, root).threads, Tables(spark, root).messages)
    held = full.join(got, "bucket", "left_anti").select("bucket").collect()
    assert len(held) == 2
    _same(got, full.join(got.select("bucket"), "bucket", "left_semi"))
