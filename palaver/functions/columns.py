"""Reusable column expressions: buckets, exact rounding, null-safe text tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket(t, interval: int = DAY) -> Column:
    """Start of the statistics bucket holding time ``t``: t - (t mod I), epoch aligned."""
    t = col(t)
    return t - F.pmod(t, F.lit(interval).cast("long"))


def int_div(a: Column, b: Column) -> Column:
    """Integer division (SQL ``div``), truncating toward zero."""
    return F.call_function("div", a, b)


def mean_tenths(total, count) -> Column:
    """Exact mean ``total / count`` rounded half away from zero, in integer tenths.

    For s >= 0 and n > 0 the rounded tenths are (20*s + n) div (2*n); the sign
    is applied separately so negative means round away from zero too. NULL when
    ``count`` is 0 or NULL.
    """
    s, n = col(total).cast("long"), col(count).cast("long")
    mag = int_div(F.abs(s) * 20 + n, n * 2)
    return F.when(n > 0, F.when(s < 0, -mag).otherwise(mag))


def rounded_mean(total, count) -> Column:
    """``mean_tenths`` as a double with one decimal."""
    return mean_tenths(total, count) / F.lit(10.0)


def rounded_ratio_tenths(total_tenths, count) -> Column:
    """Weighted mean of values already in tenths, rounded half away from zero to one decimal.

    ``total_tenths`` is sum(tenths_i * w_i) and ``count`` is sum(w_i).
    """
    s, n = col(total_tenths).cast("long"), col(count).cast("long")
    mag = int_div(F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, F.when(s < 0, -mag).otherwise(mag) / F.lit(10.0))


def tenths(value) -> Column:
    """A one-decimal double as exact integer tenths."""
    return F.round(col(value) * 10).cast("long")


def non_empty(c) -> Column:
    """True when the text is neither NULL nor empty."""
    c = col(c)
    return c.isNotNull() & (c != "")


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(c != "", c)


def utc_date(t) -> Column:
    """UTC calendar date of Unix seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(col(t) / DAY).cast("int"))


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def sum_where(cond: Column, value) -> Column:
    return F.sum(F.when(cond, col(value)))


def zero(c) -> Column:
    return F.coalesce(col(c), F.lit(0))
