"""Index constituents: membership changes and index returns rebuilt from weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return, yyyymmdd_to_date
from lodestar.operators.calendar import numbered_open_days, trading_day_index


def snapshots(weights: DataFrame) -> DataFrame:
    """Index weights with a parsed snapshot date."""
    return weights.select("index_code", "con_code",
                          yyyymmdd_to_date("trade_date").alias("trade_date"), "weight")


def snapshot_dates(snaps: DataFrame) -> DataFrame:
    """One row per (index, snapshot date) with the previous and next snapshot dates.

    The window runs over distinct snapshot dates of one index: a few per month.
    """
    w = Window.partitionBy("index_code").orderBy("trade_date")
    return (snaps.select("index_code", "trade_date").distinct()
            .withColumns({"prev_date": F.lag("trade_date").over(w),
                          "next_date": F.lead("trade_date").over(w)}))


def membership_changes(weights: DataFrame) -> DataFrame:
    """Codes added to or dropped from each snapshot relative to the previous one."""
    snaps = snapshots(weights).select("index_code", "trade_date", "con_code")
    dates = snapshot_dates(snaps).where(F.col("prev_date").isNotNull())
    cur = snaps.join(dates, ["index_code", "trade_date"])
    prev = snaps.select("index_code", F.col("trade_date").alias("prev_date"), "con_code")
    adds = (cur.join(prev, ["index_code", "prev_date", "con_code"], "left_anti")
            .select("index_code", "trade_date", "con_code", F.lit("add").alias("change")))
    dropped = (prev.join(dates.select("index_code", "trade_date", "prev_date"),
                         ["index_code", "prev_date"])
               .join(snaps, ["index_code", "trade_date", "con_code"], "left_anti")
               .select("index_code", "trade_date", "con_code", F.lit("drop").alias("change")))
    return adds.unionByName(dropped)


def index_returns(weights: DataFrame, clean: DataFrame, calendar: DataFrame,
                  base_level: float = 1000.0) -> DataFrame:
    """Daily weighted return and level of each index from its latest earlier snapshot.

    A snapshot taken on day s governs the open days in (s, s'] where s' is the
    next snapshot; day numbers turn that range into a ``sequence`` so member
    rows are expanded only over the days they govern.
    """
    snaps = snapshots(weights)
    dates = snapshot_dates(snaps)
    idx = F.broadcast(trading_day_index(calendar).select("cal_date", "day_no"))
    # Number of open days in the calendar: a scalar of the calendar, not of the data.
    last_no = numbered_open_days(calendar).count()
    spans = (dates.join(idx.alias("a"), F.col("trade_date") == F.col("a.cal_date"))
             .join(idx.alias("b"), F.col("next_date") == F.col("b.cal_date"), "left")
             .select("index_code", F.col("trade_date").alias("snap_date"),
                     (F.col("a.day_no") + 1).alias("lo"),
                     F.coalesce(F.col("b.day_no"), F.lit(last_no)).alias("hi")))
    days = F.broadcast(numbered_open_days(calendar))
    index_days = (spans.where(F.col("lo") <= F.col("hi"))
                  .select("index_code", "snap_date",
                          F.explode(F.sequence("lo", "hi")).alias("day_no"))
                  .join(days, "day_no"))
    members = snaps.select("index_code", F.col("trade_date").alias("snap_date"), "con_code", "weight")
    r = clean.select(F.col("sec_code").alias("con_code"), F.col("trade_date").alias("cal_date"),
                     simple_return().alias("r"))
    contrib = (index_days.join(members, ["index_code", "snap_date"])
               .join(r, ["con_code", "cal_date"])
               .groupBy("index_code", "cal_date")
               .agg((F.sum(F.col("weight") * F.col("r")) / F.sum("weight")).alias("ret"),
                    F.count(F.lit(1)).cast("int").alias("n_used")))
    daily = (index_days.select("index_code", "cal_date")
             .join(contrib, ["index_code", "cal_date"], "left")
             .select("index_code", F.col("cal_date").alias("trade_date"),
                     F.coalesce("ret", F.lit(0.0)).alias("ret"),
                     F.coalesce("n_used", F.lit(0)).alias("n_used")))
    w = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return daily.withColumn("level", F.lit(base_level) * F.product(F.lit(1.0) + F.col("ret")).over(w))
