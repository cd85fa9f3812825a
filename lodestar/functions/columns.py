"""Small column expressions; all stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_trade_date(col: str | Column) -> Column:
    """Date from ``YYYYMMDD`` or ``YYYY-MM-DD``; null when neither parses."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.trim(c)
    return F.coalesce(F.try_to_date(c, "yyyyMMdd"), F.try_to_date(c, "yyyy-MM-dd"))


def yyyymmdd_to_date(col: str | Column) -> Column:
    """Date columns kept as ``YYYYMMDD`` strings (factors, metrics, weights)."""
    return parse_trade_date(col)


def simple_return(close: str | Column = "close", pre_close: str | Column = "pre_close") -> Column:
    """close / pre_close - 1, null when pre_close is null or zero."""
    c = F.col(close) if isinstance(close, str) else close
    p = F.col(pre_close) if isinstance(pre_close, str) else pre_close
    return F.try_divide(c, p) - F.lit(1.0)


def day_of(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def minute_start(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to the minute, without passing through a time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.lit(0))
