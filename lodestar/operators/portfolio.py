"""Backtests and portfolio statistics.

Daily portfolio series (one row per open day) are tiny next to the inputs:
their running products and maxima use a window over dates alone, bound by
the length of the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return
from lodestar.operators.calendar import numbered_open_days


def _by_date() -> Window:
    # One row per open day: bounded by the calendar, so no partition key is needed.
    return Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)


def top_k_holdings(scores: DataFrame, calendar: DataFrame, score: str, k: int = 20,
                   ascending: bool = False) -> DataFrame:
    """Securities held on each open day: the top ``k`` by ``score`` of the previous open day."""
    order = F.asc(score) if ascending else F.desc(score)
    w = Window.partitionBy("trade_date").orderBy(order, F.asc("sec_code"))
    ranked = (scores.where(F.col(score).isNotNull())
              .withColumn("slot", F.row_number().over(w)).where(F.col("slot") <= k))
    days = F.broadcast(numbered_open_days(calendar))
    prev = ranked.join(days, ranked.trade_date == days.cal_date).select(
        "sec_code", "slot", (F.col("day_no") + 1).alias("day_no"))
    return (prev.join(days, "day_no")
            .select(F.col("cal_date").alias("trade_date"), "day_no", "sec_code", "slot"))


def equal_weight_backtest(holdings: DataFrame, clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily mean return of the held securities (0 for a holding without a quote) and NAV."""
    r = clean.select("sec_code", "trade_date", simple_return().alias("r"))
    daily = (holdings.join(r, ["sec_code", "trade_date"], "left")
             .groupBy("trade_date")
             .agg(F.count(F.lit(1)).cast("int").alias("n_held"),
                  F.avg(F.coalesce("r", F.lit(0.0))).alias("ret")))
    days = numbered_open_days(calendar).where(F.col("day_no") > 1) \
        .select(F.col("cal_date").alias("trade_date"))
    out = (days.join(daily, "trade_date", "left")
           .select("trade_date", F.coalesce("n_held", F.lit(0)).alias("n_held"),
                   F.coalesce("ret", F.lit(0.0)).alias("ret")))
    return out.withColumn("nav", F.product(F.lit(1.0) + F.col("ret")).over(_by_date()))


def performance_summary(backtest: DataFrame, periods_per_year: int = 242) -> DataFrame:
    """Return, risk and drawdown statistics of a daily return series with NAV."""
    peak = F.greatest(F.lit(1.0), F.max("nav").over(_by_date()))
    dd = backtest.withColumn("dd", F.lit(1.0) - F.col("nav") / peak)
    agg = dd.agg(F.count(F.lit(1)).alias("n_days"),
                 F.max_by("nav", "trade_date").alias("last_nav"),
                 F.stddev_samp("ret").alias("sd"),
                 F.max("dd").alias("max_dd"),
                 F.avg(F.when(F.col("ret") > 0, 1.0).otherwise(0.0)).alias("win_rate"))
    ann_ret = F.pow(F.col("last_nav"), F.lit(float(periods_per_year)) / F.col("n_days")) - 1
    ann_vol = F.col("sd") * math.sqrt(periods_per_year)
    return agg.select("n_days", (F.col("last_nav") - 1).alias("total_ret"),
                      ann_ret.alias("ann_ret"), ann_vol.alias("ann_vol"),
                      F.when(ann_vol != 0, ann_ret / ann_vol).alias("sharpe"),
                      "max_dd", "win_rate")


def holdings_turnover(holdings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily share of holdings that were not held on the previous open day."""
    cur = holdings.select("day_no", "sec_code", F.lit(1).alias("now"))
    prev = holdings.select((F.col("day_no") + 1).alias("day_no"), "sec_code", F.lit(1).alias("before"))
    moves = (cur.join(prev, ["day_no", "sec_code"], "full_outer")
             .groupBy("day_no")
             .agg(F.count("now").cast("int").alias("n_held"),
                  F.count(F.when(F.col("now").isNotNull() & F.col("before").isNull(), 1))
                  .cast("int").alias("n_in"),
                  F.count(F.when(F.col("now").isNull() & F.col("before").isNotNull(), 1))
                  .cast("int").alias("n_out")))
    first = holdings.agg(F.min("day_no").alias("first_no"))
    days = (numbered_open_days(calendar).join(F.broadcast(first),
                                              F.col("day_no") > F.col("first_no")))
    out = days.join(moves, "day_no", "left")
    return out.select(F.col("cal_date").alias("trade_date"),
                      F.coalesce("n_held", F.lit(0)).alias("n_held"),
                      F.coalesce("n_in", F.lit(0)).alias("n_in"),
                      F.coalesce("n_out", F.lit(0)).alias("n_out"),
                      F.when(F.col("n_held") > 0, F.col("n_in") / F.col("n_held")).alias("turnover"))
