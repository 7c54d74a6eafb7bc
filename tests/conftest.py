"""Shared fixtures: one Spark session, the test tables and a DuckDB connection over them."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from palaver.session import build_session
from palaver.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="palaver-test-")
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": scratch + "/checkpoints"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def root():
    return SF


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def con():
    return duck(SF)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, con, sql, ordered=False):
    """The Spark result equals the DuckDB reference result, as multisets (or in order)."""
    ref = con.execute(sql)
    ref_cols = [d[0] for d in ref.description]
    ref_rows = [tuple(_norm(v) for v in r) for r in ref.fetchall()]
    assert ref_cols == df.columns, (ref_cols, df.columns)
    got = rows_of(df)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        got, ref_rows = sorted(got, key=key), sorted(ref_rows, key=key)
    assert len(got) == len(ref_rows), (len(got), len(ref_rows))
    for g, r in zip(got, ref_rows):
        assert g == r, (g, r)


DEFAULTS = {
    "threads": dict(user_id="u", user_name="Guest", agent_id=0, agent_name="", next_agent_id=0,
                    group_id=None, state=3, invitation_state=0, revision=1, created_at=0,
                    started_at=0, modified_at=0, closed_at=0, user_ping_at=0, agent_ping_at=0,
                    user_typing=False, agent_typing=False, shown_message_id=0, message_count=None,
                    address=None, referrer=None, locale="en", user_agent=None),
    "messages": dict(kind=1, agent_id=0, sender=None, text="x", created_at=0, plugin="", data=None),
}


def make(spark, table, rows):
    """A DataFrame of ``table``'s schema from partial row dicts, defaults filled in."""
    schema = SCHEMAS[table]
    base = DEFAULTS.get(table, {})
    data = [tuple({**base, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
