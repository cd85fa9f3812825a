"""Trading-calendar operators.

The calendar has one row per exchange and calendar day, so its size is bound
by the span of days, never by the data volume; it is the one input every job
may broadcast without a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFERENCE_EXCHANGE = "SSE"


def open_days(calendar: DataFrame) -> DataFrame:
    """``cal_date`` of open days of the reference exchange (all exchanges share them)."""
    return (calendar.where((F.col("exchange") == REFERENCE_EXCHANGE) & (F.col("is_open") == 1))
            .select("cal_date").distinct())


def calendar_status(calendar: DataFrame) -> DataFrame:
    """One row per calendar date: ``is_open_day`` when any exchange is open that day."""
    return (calendar.groupBy("cal_date")
            .agg((F.max("is_open") == 1).alias("is_open_day")))


def numbered_open_days(calendar: DataFrame) -> DataFrame:
    """Open days with their 1-based trading-day number ``day_no``.

    The window has no partition key on purpose: it runs over the calendar
    only (a few thousand rows), never over data rows.
    """
    w = Window.orderBy("cal_date")
    return open_days(calendar).withColumn("day_no", F.row_number().over(w).cast("int"))


def trading_day_index(calendar: DataFrame) -> DataFrame:
    """Every reference-exchange calendar day with its trading-day number and neighbours."""
    days = (calendar.where(F.col("exchange") == REFERENCE_EXCHANGE)
            .groupBy("cal_date").agg(F.max("is_open").alias("is_open")))
    w = Window.orderBy("cal_date")
    open_date = F.when(F.col("is_open") == 1, F.col("cal_date"))
    return days.select(
        "cal_date",
        F.col("is_open").cast("int").alias("is_open"),
        F.sum(F.when(F.col("is_open") == 1, 1).otherwise(0))
         .over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int").alias("day_no"),
        F.max(open_date).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_open"),
        F.min(open_date).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("next_open"),
    )
