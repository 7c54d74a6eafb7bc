"""Skew-safe ordered computations per key.

A visitor token, an agent or a URL may hold a large share of all rows, so a
window over everything of one key would put that share into one task. These
helpers order rows within (key, time chunk) partitions instead, and carry
state across chunk boundaries through one summary row per (key, chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palaver.session import materialized

HOUR = 3600


def chunk_of(t, chunk: int) -> Column:
    t = F.col(t) if isinstance(t, str) else t
    return F.floor(t / F.lit(chunk)).cast("long")


def _with_chunk(events: DataFrame, time: str, chunk: int) -> DataFrame:
    return events if "_chunk" in events.columns else events.withColumn("_chunk", chunk_of(time, chunk))


def dealt(rows: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``rows`` hashed on ``keys`` into ``parts`` partitions; None leaves their number to the planner.

    The planner's number doesn't grow with the rows, so large tables name their own.
    """
    return rows.repartition(parts, *keys) if parts else rows


def mark_local(events: DataFrame, key: str, time: str, tiebreak: str, gap: int, chunk: int,
                same: str | None) -> DataFrame:
    """Cut sessions inside each (key, chunk): adds ``_local`` (1-based session number in the
    chunk) and ``_lstart`` (its first time)."""
    ev = _with_chunk(events, time, chunk)
    w = Window.partitionBy(key, "_chunk").orderBy(time, tiebreak)
    prev = F.lag(time).over(w)
    new = prev.isNull() | ((F.col(time) - prev) > gap)
    if same:
        new = new | ~F.col(same).eqNullSafe(F.lag(same).over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ev.withColumn("_new", new)
              .withColumn("_local", F.sum(F.col("_new").cast("int")).over(running))
              .withColumn("_lstart", F.max(F.when(F.col("_new"), F.col(time))).over(running))
              .drop("_new"))


def stitch(local: DataFrame, key: str, gap: int, carry: str | None = None, parts: int | None = None) -> DataFrame:
    """Given one row per local session (key, _chunk, _local, _lstart, _lend, _fv, _lv),
    adds ``session_start``.

    A local session strictly inside its chunk is a whole session. Only a chunk's first
    and last local sessions can continue across a chunk border, so only those (at most
    two per key and chunk) are ordered per key: one continues the previous border
    session when it lies in an earlier chunk, within ``gap``, with the same carried value.
    """
    n = F.max("_local").over(Window.partitionBy(key, "_chunk"))
    border = (F.col("_local") == 1) | (F.col("_local") == F.col("_n"))
    # Interior sessions keep their chunk as window group (spread over many tasks); border
    # sessions of a key share group -1, which holds at most two rows per chunk.
    marked = (local.withColumn("_n", n).withColumn("_border", border)
                   .withColumn("_grp", F.when(F.col("_border"), F.lit(-1)).otherwise(F.col("_chunk"))))
    marked = dealt(marked, parts, key, "_grp")
    wk = Window.partitionBy(key, "_grp").orderBy("_chunk", "_local")
    prev = F.lag(F.struct("_chunk", "_lend", "_lv")).over(wk)
    joins = (prev.isNotNull() & (prev["_chunk"] < F.col("_chunk"))
             & ((F.col("_lstart") - prev["_lend"]) <= gap) & F.col("_fv").eqNullSafe(prev["_lv"]))
    starts = F.when(~F.col("_border") | ~joins, F.col("_lstart"))
    marked = marked.withColumn("_starts", starts)
    stitched = F.last("_starts", ignorenulls=True).over(
        wk.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = marked.withColumn("session_start",
                            F.when(F.col("_border"), stitched).otherwise(F.col("_lstart")))
    if carry:
        # The last non-null ``carry`` value of the same session in earlier chunks; border
        # sessions of one visit are neighbours in the border group.
        wv = (Window.partitionBy(key, "_grp", "session_start").orderBy("_chunk", "_local")
              .rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn("_carried", F.when(F.col("_border") & (F.col("_local") == 1),
                                                F.last(carry, ignorenulls=True).over(wv)))
    return out.drop("_n", "_border", "_grp", "_starts")


def local_sessions(events: DataFrame, key: str, time: str, tiebreak: str, gap: int, chunk: int = HOUR,
                   same: str | None = None, aggs: dict | None = None, parts: int | None = None) -> DataFrame:
    """One row per session with ``session_start`` and the aggregates in ``aggs`` (name to
    aggregate column, evaluated per local session and then combined by the caller).

    Events are ordered only within (key, chunk) partitions; local sessions are stitched
    across chunk borders by :func:`stitch`, so one hot key never lands in one task.
    """
    ev = mark_local(events, key, time, tiebreak, gap, chunk, same)
    order = F.struct(time, tiebreak)
    value = F.col(same) if same else F.lit(None)
    local = ev.groupBy(key, "_chunk", "_local").agg(
        F.min("_lstart").alias("_lstart"), F.max(time).alias("_lend"),
        F.min_by(value, order).alias("_fv"), F.max_by(value, order).alias("_lv"),
        *[agg.alias(name) for name, agg in (aggs or {}).items()])
    return stitch(local, key, gap, parts=parts)


def sessionize(events: DataFrame, key: str, time: str, tiebreak: str, gap: int,
               chunk: int = HOUR, same: str | None = None, parts: int | None = None) -> DataFrame:
    """Adds ``session_start`` to every event: the time of the first event of its session.

    Per ``key``, events in (time, tiebreak) order; an event whose time exceeds the
    previous event's by more than ``gap`` starts a new session, and so does an event
    whose ``same`` column differs from the previous event's (when given).
    """
    ev = mark_local(events, key, time, tiebreak, gap, chunk, same)
    order = F.struct(time, tiebreak)
    value = F.col(same) if same else F.lit(None)
    local = ev.groupBy(key, "_chunk", "_local").agg(
        F.min("_lstart").alias("_lstart"), F.max(time).alias("_lend"),
        F.min_by(value, order).alias("_fv"), F.max_by(value, order).alias("_lv"))
    starts = stitch(local, key, gap, parts=parts).select(key, "_chunk", "_local", "session_start")
    session = [key, "_chunk", "_local"]
    return (dealt(ev, parts, *session).join(dealt(starts, parts, *session), session)
            .drop("_chunk", "_local", "_lstart"))


def asof_backward(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str,
                  fact_order: list[str], payload: list[str], chunk: int = 86400, parts: int | None = None) -> DataFrame:
    """For each event, the payload of the latest fact of the same key at or before it.

    Facts are ordered by ``fact_time`` then ``fact_order`` (the greatest wins). Inside
    each (key, chunk) a running last-non-null over the time-ordered union of events and
    facts answers most events; the rest take the best fact of the nearest earlier chunk,
    found by a window over per-chunk summaries (one row per key and chunk). Events keep
    all their columns and gain the payload columns (NULL when no fact qualifies).
    """
    ev_cols = events.columns
    pay = F.struct(*[F.col(c) for c in payload])
    f = facts.select(F.col(key), F.col(fact_time).alias("_t"), F.lit(0).alias("_kind"),
                     F.struct(*[F.col(c) for c in fact_order]).alias("_tb"), pay.alias("_pay"),
                     F.lit(None).alias("_ev"))
    e = events.select(F.col(key), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(f.schema["_tb"].dataType).alias("_tb"),
                      F.lit(None).cast(f.schema["_pay"].dataType).alias("_pay"),
                      F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"))
    u = f.unionByName(e, allowMissingColumns=False).withColumn("_chunk", chunk_of("_t", chunk))
    u = dealt(u, parts, key, "_chunk")
    w = (Window.partitionBy(key, "_chunk").orderBy("_t", "_kind", "_tb")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_in", F.last("_pay", ignorenulls=True).over(w))
    answered = u.filter(F.col("_kind") == 1)
    summary = (facts.withColumn("_chunk", chunk_of(fact_time, chunk))
               .groupBy(key, "_chunk")
               .agg(F.max_by(pay, F.struct(F.col(fact_time), *[F.col(c) for c in fact_order]))
                    .alias("_best")))
    need = answered.filter(F.col("_in").isNull()).select(key, "_chunk").distinct()
    s = summary.select(key, "_chunk", F.lit(1).alias("_ord"), "_best")
    r = need.select(key, "_chunk", F.lit(0).alias("_ord"), F.lit(None).cast(s.schema["_best"].dataType)
                    .alias("_best"))
    ws = (Window.partitionBy(key).orderBy("_chunk", "_ord")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (s.unionByName(r).withColumn("_prev", F.last("_best", ignorenulls=True).over(ws))
               .filter(F.col("_ord") == 0).select(key, "_chunk", "_prev"))
    out = answered.join(earlier, [key, "_chunk"], "left")
    best = F.coalesce("_in", "_prev")
    return out.select(*[F.col("_ev")[c].alias(c) for c in ev_cols],
                      *[best[c].alias(c) for c in payload])


def next_row(rows: DataFrame, key: str, time: str, tiebreak: str, carry: list[str] | None = None,
             chunk: int = 86400, name: str = "next") -> DataFrame:
    """Adds ``name``: a struct of the time (field ``time``) and the ``carry`` columns of the
    key's next row in (time, tiebreak) order, NULL for the last row. A lead inside
    (key, chunk) partitions, and for a chunk's last row the first row of the key's next
    chunk, from one summary row per (key, chunk)."""
    carry = carry or []
    ev = _with_chunk(rows, time, chunk)
    value = F.struct(F.col(time).alias("time"), *[F.col(c) for c in carry])
    w = Window.partitionBy(key, "_chunk").orderBy(time, tiebreak)
    ev = ev.withColumn("_lead", F.lead(value).over(w))
    firsts = ev.groupBy(key, "_chunk").agg(F.min_by(value, F.struct(time, tiebreak)).alias("_first"))
    firsts = firsts.withColumn("_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_chunk")))
    ev = ev.join(firsts.select(key, "_chunk", "_next_first"), [key, "_chunk"])
    return ev.withColumn(name, F.coalesce("_lead", "_next_first")).drop("_chunk", "_lead", "_next_first")


def next_time(rows: DataFrame, key: str, time: str, tiebreak: str, chunk: int = 86400,
              name: str = "next_time") -> DataFrame:
    """Adds the time of the key's next row in (time, tiebreak) order (NULL for the last)."""
    out = next_row(rows, key, time, tiebreak, None, chunk, "_next_row")
    return out.withColumn(name, F.col("_next_row.time")).drop("_next_row")


def running_counts(facts: DataFrame, key: str, time: str, tiebreak: str, counts: dict,
                   chunk: int = 86400, parts: int | None = None) -> DataFrame:
    """Adds cumulative counts per key in (time, tiebreak) order: for each name in
    ``counts`` (a boolean column), how many rows of the key up to and including this one
    satisfy it. Running sums are taken inside (key, chunk) partitions and offset by the
    totals of earlier chunks (one summary row per key and chunk)."""
    ev = dealt(_with_chunk(facts, time, chunk), parts, key, "_chunk")
    w = (Window.partitionBy(key, "_chunk").orderBy(time, tiebreak)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, cond in counts.items():
        ev = ev.withColumn("_l_" + name, F.sum(cond.cast("long")).over(w))
    totals = ev.groupBy(key, "_chunk").agg(*[F.max("_l_" + n).alias("_t_" + n) for n in counts])
    wc = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    for name in counts:
        totals = totals.withColumn("_b_" + name, F.coalesce(F.sum("_t_" + name).over(wc), F.lit(0)))
    ev = ev.join(totals.select(key, "_chunk", *["_b_" + n for n in counts]), [key, "_chunk"])
    for name in counts:
        ev = ev.withColumn(name, F.col("_b_" + name) + F.col("_l_" + name))
    return ev.drop("_chunk", *["_b_" + n for n in counts], *["_l_" + n for n in counts])


def global_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Adds a 1-based rank under ``order`` (which must be a total order) without moving
    all rows into one task.

    The rows are range-sorted and written once with their range's number. Both the ranges'
    running counts and the row numbers within a range come from those written rows.
    """
    runs = materialized(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ranked")
    counts = runs.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_pid").orderBy(*order)
    return (runs.join(offsets, "_pid").withColumn(name, F.row_number().over(w) + F.col("_off"))
            .drop("_pid", "_off"))


def ordered_slice(df: DataFrame, order: list, offset: int = 0, count: int | None = None,
                  name: str = "rank") -> DataFrame:
    """Rows ``offset + 1`` .. ``offset + count`` of ``df`` under ``order`` (a total order),
    with their 1-based rank; ``count`` None means to the end."""
    ranked = global_rank(df, order, name)
    last = F.lit(True) if count is None else F.col(name) <= offset + count
    return ranked.filter((F.col(name) > offset) & last)
