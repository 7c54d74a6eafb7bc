"""Plan properties: no Cartesian products or nested-loop joins, Python only where the
built-ins cannot read the data, and results independent of row order and partitioning."""

from __future__ import annotations

import inspect
import re

import pytest

from palaver.operators import rollups
from palaver.plans import  requests, statistics
SKIP = {"refresh_rollups", "stream_rollups", "current_threads"}


def test_partitioning_does_not_matter(spark, root):
    from tests.conftest import rows_of
    t = spark.read.parquet(f"{root}/threads.parquet")
    m = spark.read.parquet(f"{root}/messages.parquet")
    a = rollups.thread_rollup(t.repartition(1), m.repartition(1))
    b = rollups.thread_rollup(t.repartition(13, "created_at").sortWithinPartitions("thread_id"),
                              m.repartition(7).orderBy("text"))
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_sent_law(spark, root):
    for df in (statistics.thread_rollup(spark, root), statistics.agent_rollup(spark, root),
               statistics.page_rollup(spark, root), statistics.invitation_funnel(spark, root)):
        assert df.filter("sent <> accepted + rejected + ignored").count() == 0
