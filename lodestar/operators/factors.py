"""Return factors and what they explain, event studies, drawdowns and index value at risk."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return
from lodestar.operators.calendar import numbered_open_days, open_days, trading_day_index
from lodestar.operators.features import FEATURES, metrics_by_day
from lodestar.operators.fundamentals import version_order
from lodestar.operators.indices import snapshot_dates, snapshots

FACTORS = ["mkt", "smb", "hml"]


def drawdown_episodes(series: DataFrame) -> DataFrame:
    """Every run of closes below an earlier peak.  An episode and the peak before it form one group."""
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    below = F.col("qfq_close") < F.col("peak")
    groups = (series.select("sec_code", "trade_date", "qfq_close", F.max("qfq_close").over(so_far).alias("peak"))
              .withColumn("peak_no", F.count(F.when(~below, 1)).over(so_far))
              .groupBy("sec_code", "peak_no")
              .agg(F.min("trade_date").alias("peak_date"), F.max("peak").alias("peak"),
                   F.min(F.when(below, F.struct("qfq_close", "trade_date"))).alias("trough"),
                   F.count(F.when(below, 1)).cast("int").alias("n_rows")))
    recovered = F.lead("peak_date").over(Window.partitionBy("sec_code").orderBy("peak_no"))
    return (groups.withColumn("recovery_date", recovered).where(F.col("n_rows") > 0)
            .select("sec_code", "peak_date", F.col("trough.trade_date").alias("trough_date"), "recovery_date",
                    (1 - F.col("trough.qfq_close") / F.col("peak")).alias("depth"), "n_rows"))


def size_value_factors(clean: DataFrame, metrics: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily market, size and value factor returns of portfolios sorted on each month's last open day.

    Only the calendar is broadcast.  The rankings run within one formation date, so
    a partition holds one row per security.
    """
    formed = open_days(calendar).groupBy(F.trunc("cal_date", "month").alias("month")).agg(F.max("cal_date").alias("formed"))
    # Each open day with the latest formation date before it; these windows run over the calendar only.
    days = open_days(calendar).join(formed, F.col("cal_date") == F.col("formed"), "left").select(
        "cal_date", F.last("formed", ignorenulls=True).over(
            Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, -1)).alias("formed")
    ).where(F.col("formed").isNotNull())
    on_day = Window.partitionBy("formed")
    by_size = F.row_number().over(on_day.orderBy("circ_mv", "sec_code"))
    by_value = F.row_number().over(on_day.orderBy(F.desc("pb"), "sec_code"))
    n = F.count(F.lit(1)).over(on_day)
    third = F.floor(n * 3 / 10)
    members = (metrics_by_day(metrics).where((F.col("circ_mv") > 0) & (F.col("pb") > 0))
               .join(F.broadcast(formed), F.col("trade_date") == F.col("formed"))
               .join(clean.select("sec_code", "trade_date"), ["sec_code", "trade_date"], "left_semi")
               .select("sec_code", "formed", F.col("circ_mv").alias("weight"),
                       F.when(by_size <= F.floor(n / 2), "small").otherwise("big").alias("size"),
                       F.when(by_value <= third, "growth").when(by_value > n - third, "value")
                       .otherwise("neutral").alias("style")))
    held = (clean.select("sec_code", F.col("trade_date").alias("cal_date"), simple_return().alias("r"))
            .join(F.broadcast(days), "cal_date").join(members, ["sec_code", "formed"]))

    def portfolio(inside: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.when(inside, F.col("weight") * F.col("r"))), F.sum(F.when(inside, F.col("weight"))))

    cells = {f"{size}_{style}": portfolio((F.col("size") == size) & (F.col("style") == style))
             for size in ("small", "big") for style in ("growth", "neutral", "value")}
    returns = held.groupBy("cal_date").agg(portfolio(F.lit(True)).alias("mkt"), *(c.alias(k) for k, c in cells.items()))
    smb = F.expr("(small_growth + small_neutral + small_value) / 3 - (big_growth + big_neutral + big_value) / 3")
    hml = F.expr("(small_value + big_value) / 2 - (small_growth + big_growth) / 2")
    return days.join(returns, "cal_date", "left").select(
        F.col("cal_date").alias("trade_date"), "mkt", smb.alias("smb"), hml.alias("hml"))


def _least_squares(days: pd.DataFrame) -> tuple:
    """alpha, the three betas and r2 of one security; None where they are not unique."""
    r, x = days["r"].to_numpy(), days[FACTORS].to_numpy()
    centred, spread = x - x.mean(axis=0), r - r.mean()
    betas, _, rank, _ = np.linalg.lstsq(centred, spread, rcond=None)
    if rank < len(FACTORS):
        return (None,) * 5
    r2 = None if np.ptp(r) == 0 else 1 - float(((spread - centred @ betas) ** 2).sum() / (spread ** 2).sum())
    return (float(r.mean() - x.mean(axis=0) @ betas), *map(float, betas), r2)


def factor_exposures(clean: DataFrame, factors: DataFrame, min_days: int = 60) -> DataFrame:
    """Least-squares exposure of each security to the factors.  A group is one security's daily history."""
    schema = "sec_code string, n bigint, alpha double, beta_mkt double, beta_smb double, beta_hml double, r2 double"

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        rows = [(days["sec_code"].iloc[0], len(days), *_least_squares(days))] if len(days) >= min_days else []
        return pd.DataFrame(rows, columns=["sec_code", "n", "alpha", "beta_mkt", "beta_smb", "beta_hml", "r2"])

    # One row of factors per open day: bounded by the calendar.
    return (clean.select("sec_code", "trade_date", simple_return().alias("r"))
            .join(F.broadcast(factors.dropna(subset=FACTORS)), "trade_date")
            .groupBy("sec_code").applyInPandas(fit, schema))


def sector_zscores(feats: DataFrame, securities: DataFrame, clip: float = 3.0) -> DataFrame:
    """Features standardised within industry and day, clipped to +/- ``clip``; 0 where they do not differ."""
    industries = (securities.select("sec_code", F.regexp_replace("industry", r"(?U)^\s+|\s+$", "").alias("industry"))
                  .where(F.col("industry") != ""))
    group = Window.partitionBy("trade_date", "industry")

    def z(c: str) -> F.Column:
        score = (F.col(c) - F.avg(c).over(group)) / F.stddev_pop(c).over(group)
        return (F.when(F.col(c).isNull(), None).when(F.min(c).over(group) == F.max(c).over(group), 0.0)
                .otherwise(F.greatest(F.lit(-clip), F.least(F.lit(clip), score))).alias(f"z_{c}"))

    return feats.join(industries, "sec_code").select("sec_code", "trade_date", "industry", *map(z, FEATURES))


def earnings_events(versions: DataFrame) -> DataFrame:
    """First announcement of each report, and whether profit rose on what was then known of the year before."""
    first = F.min("ann_date").over(Window.partitionBy("sec_code", "end_date"))
    events = (versions.withColumn("first_ann", first).where(F.col("ann_date") == F.col("first_ann"))
              .groupBy("sec_code", "end_date", "ann_date").agg(F.max_by("net_profit", version_order()).alias("profit_now")))
    known = versions.withColumn("order", version_order()).select(
        "sec_code", F.add_months("end_date", 12).alias("end_date"),
        F.col("ann_date").alias("known_from"), F.col("net_profit").alias("profit_before"), "order")
    before = (events.join(known, ["sec_code", "end_date"]).where(F.col("known_from") <= F.col("ann_date"))
              .groupBy("sec_code", "end_date").agg(F.max_by("profit_before", "order").alias("profit_before")))
    direction = (F.when(F.col("profit_now") > F.col("profit_before"), "up")
                 .when(F.col("profit_now") < F.col("profit_before"), "down").otherwise("other"))
    return (events.join(before, ["sec_code", "end_date"], "left")
            .select("sec_code", "ann_date", direction.alias("profit")))


def event_study(events: DataFrame, clean: DataFrame, before: int = 5, after: int = 10) -> DataFrame:
    """Mean abnormal return on each of the days around an event; day 0 is the first quote after it.

    Each quote carries the returns around it; an event takes those of the next quote,
    found by reading a union of both backwards in time.
    """
    r = clean.select("sec_code", F.col("trade_date").alias("day"), simple_return().alias("r"))
    # One mean per trading day: bounded by the calendar.
    market = F.broadcast(r.groupBy("day").agg(F.avg("r").alias("mean_r")))
    around = Window.partitionBy("sec_code").orderBy("day").rowsBetween(-before, after)
    quotes = r.join(market, "day").select(
        "sec_code", "day", F.collect_list(F.col("r") - F.col("mean_r")).over(around).alias("returns"))
    both = quotes.unionByName(events.select("sec_code", F.col("ann_date").alias("day"), "profit"), allowMissingColumns=True)
    # Backwards, an announcement comes before the quote of its own day, which it must not take.
    back = Window.partitionBy("sec_code").orderBy(F.desc("day"), F.col("profit").isNull())
    per_day = (both.withColumn("next", F.last("returns", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
               .where(F.col("profit").isNotNull() & (F.size("next") == before + after + 1))
               .select("profit", F.posexplode("next").alias("pos", "ar"))
               .groupBy("profit", (F.col("pos") - before).alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.avg("ar").alias("mean_ar")))
    so_far = Window.partitionBy("profit").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cum_ar", F.sum("mean_ar").over(so_far))


def index_value_at_risk(weights: DataFrame, clean: DataFrame, calendar: DataFrame, index_returns: DataFrame,
                        history: int = 250, worst: int = 3) -> DataFrame:
    """Loss that the ``worst``-th of the last ``history`` days would bring at an index's current weights.

    Members are joined to quotes once per snapshot and summed to one return per
    snapshot and day; the windows then run over those few rows.
    """
    snaps = snapshots(weights)
    numbered = F.broadcast(numbered_open_days(calendar))
    index = F.broadcast(trading_day_index(calendar).select("cal_date", (F.col("day_no") + 1 - F.col("is_open")).alias("no")))
    last_no = numbered_open_days(calendar).count()
    spans = (snapshot_dates(snaps).join(index, F.col("trade_date") == F.col("cal_date"))
             .select("index_code", "trade_date", F.col("no").alias("lo")))
    following = F.lead("lo").over(Window.partitionBy("index_code").orderBy("trade_date"))
    spans = spans.withColumn("hi", F.coalesce(following - 1, F.lit(last_no))).where("lo <= hi")
    scenarios = (spans.select("*", F.explode(F.sequence(F.greatest(F.lit(1), F.col("lo") - history + 1), "hi")).alias("day_no"))
                 .join(numbered, "day_no"))
    r = clean.select(F.col("sec_code").alias("con_code"), F.col("trade_date").alias("cal_date"), simple_return().alias("r"))
    sums = (scenarios.join(snaps, ["index_code", "trade_date"]).join(r, ["con_code", "cal_date"])
            .groupBy("index_code", "trade_date", "day_no")
            .agg(F.try_divide(F.sum(F.col("weight") * F.col("r")), F.sum("weight")).alias("ret")))
    recent = Window.partitionBy("index_code", "trade_date").orderBy("day_no").rowsBetween(1 - history, 0)
    lowest = F.slice(F.sort_array(F.collect_list(F.coalesce("ret", F.lit(0.0))).over(recent)), 1, worst)
    mean_lowest = F.aggregate("lowest", F.lit(0.0), lambda total, x: total + x) / worst
    risk = (scenarios.join(sums, ["index_code", "trade_date", "day_no"], "left").withColumn("lowest", lowest)
            .where((F.col("day_no") >= F.col("lo")) & (F.col("day_no") >= history))
            .select("index_code", F.col("cal_date").alias("trade_date"), (F.col("day_no") + 1).alias("next_no"),
                    (-F.element_at("lowest", worst)).alias("var_99"), (-mean_lowest).alias("es_99")))
    following_day = (index_returns.join(numbered, F.col("trade_date") == F.col("cal_date"))
                     .select("index_code", F.col("day_no").alias("next_no"), F.col("ret").alias("next_ret")))
    return (risk.join(following_day, ["index_code", "next_no"], "left")
            .select("index_code", "trade_date", "var_99", "es_99", "next_ret",
                    (F.col("next_ret") < -F.col("var_99")).alias("breach")))
