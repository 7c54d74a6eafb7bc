"""Ingest jobs: reference SQL, the payload reader against hand-made payloads, quarantine."""

from __future__ import annotations

import pytest
from palaver.sources import ingest


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "thread_id bigint, revision bigint")
    with pytest.raises(ingest.MissingColumns):
        ingest.normalize_threads(df)
