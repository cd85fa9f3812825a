"""Model features, forward labels and the time split.

Features look only backwards and labels only forwards over the same
per-security ordering, so both come from one sort of the clean quotes by
(sec_code, trade_date): a single shuffle feeds every column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return, yyyymmdd_to_date

FEATURES = ["ret_1d", "ret_5d", "ret_20d", "vol_20d", "vol_ratio_5d", "range_1d",
            "turnover_rate", "ep_ttm", "bp", "log_circ_mv"]
LABEL_COLUMNS = ["fwd_ret_5d", "label_up", "label_date"]
DEFAULT_CUTOFF = dt.date(2024, 7, 1)
HORIZON = 5


def metrics_by_day(metrics: DataFrame) -> DataFrame:
    """Daily metrics with a date key; the export holds one row per (sec_code, trade_date)."""
    return metrics.withColumn("trade_date", yyyymmdd_to_date("trade_date"))


def _window(lo: int, hi: int) -> Window:
    return Window.partitionBy("sec_code").orderBy("trade_date").rowsBetween(lo, hi)


def _compound(lo: int, hi: int) -> F.Column:
    """product(1 + r) - 1 over the frame, null unless the frame is full."""
    w = _window(lo, hi)
    return F.when(F.count("r").over(w) == hi - lo + 1,
                  F.product(F.lit(1.0) + F.col("r")).over(w) - 1)


def daily_panel(clean: DataFrame, metrics: DataFrame, with_labels: bool = True) -> DataFrame:
    """Per clean quote: the ten backward-looking features and, optionally, forward labels."""
    m = metrics_by_day(metrics).select("sec_code", "trade_date", "turnover_rate", "pe_ttm", "pb",
                                       "circ_mv")
    base = (clean.select("sec_code", "trade_date", "high", "low", "pre_close", "vol",
                         simple_return().alias("r"))
            .join(m, ["sec_code", "trade_date"], "left"))
    w20, prior5 = _window(-19, 0), _window(-5, -1)
    mean_prior_vol = F.avg("vol").over(prior5)
    cols = {
        "ret_1d": F.col("r"),
        "ret_5d": _compound(-4, 0),
        "ret_20d": _compound(-19, 0),
        "vol_20d": F.when(F.count("r").over(w20) == 20, F.stddev_samp("r").over(w20)),
        "vol_ratio_5d": F.when((F.count("vol").over(prior5) == 5) & (mean_prior_vol != 0),
                               F.col("vol") / mean_prior_vol),
        "range_1d": (F.col("high") - F.col("low")) / F.col("pre_close"),
        "turnover_rate": F.col("turnover_rate"),
        "ep_ttm": F.when(F.col("pe_ttm") > 0, 1.0 / F.col("pe_ttm")).otherwise(0.0),
        "bp": F.when(F.col("pb") > 0, 1.0 / F.col("pb")),
        "log_circ_mv": F.when(F.col("circ_mv") > 0, F.log(F.col("circ_mv"))),
    }
    out = [F.col("sec_code"), F.col("trade_date")] + [c.alias(n) for n, c in cols.items()]
    if with_labels:
        out += _labels()
    return base.select(*out)


def _labels() -> list[F.Column]:
    fwd = _compound(1, HORIZON)
    by_sec = Window.partitionBy("sec_code").orderBy("trade_date")
    return [fwd.alias("fwd_ret_5d"),
            F.when(fwd > 0, 1).when(fwd <= 0, 0).alias("label_up"),
            F.lead("trade_date", HORIZON).over(by_sec).alias("label_date")]


def features(panel: DataFrame) -> DataFrame:
    return panel.select("sec_code", "trade_date", *FEATURES)


def labels(clean: DataFrame) -> DataFrame:
    """Forward labels, which need nothing but the clean quotes."""
    return clean.select("sec_code", "trade_date", simple_return().alias("r")).select("sec_code", "trade_date", *_labels())


def split_rows(panel: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Feature rows with complete features and label, tagged 'train' or 'test'.

    Train rows have their label fully observed before ``cutoff``; test rows
    start on or after it.  Rows in neither set are dropped.
    """
    complete = F.col("label_up").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    c = F.lit(cutoff)
    split = (F.when(F.col("label_date") < c, F.lit("train"))
             .when(F.col("trade_date") >= c, F.lit("test")))
    return (panel.where(complete).withColumn("split", split)
            .where(F.col("split").isNotNull()))


def leakage_free_split(panel: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return split_rows(panel, cutoff).select("sec_code", "trade_date", "split", "label_up",
                                            "fwd_ret_5d")


def first_barrier_labels(bars: DataFrame, features: DataFrame, factor: float = 2.0, horizon: int = 10) -> DataFrame:
    """What comes first after each row: a profit, a loss (both ``factor`` times its volatility) or the ``horizon``-th row.

    Rows are those with a positive ``qfq_close``, so suspended days do not count.  A row
    without a volatility has no label, nor has one whose outcome lies ahead of the data.
    """
    following = Window.partitionBy("sec_code").orderBy("trade_date").rowsBetween(1, horizon)
    rows = (bars.where("qfq_close > 0").select("sec_code", "trade_date", "qfq_close")
            .withColumn("ahead", F.collect_list(F.struct("trade_date", "qfq_close")).over(following))
            .join(features.select("sec_code", "trade_date", (F.lit(factor) * F.col("vol_20d")).alias("width")),
                  ["sec_code", "trade_date"]).where("width > 0"))
    rets = F.transform("ahead", lambda x: x["qfq_close"] / F.col("qfq_close") - 1)
    hit = F.array_position(F.transform("rets", lambda r: F.abs(r) >= F.col("width")), True)
    n_rows = F.when(hit > 0, hit).when(F.size("ahead") == horizon, horizon)
    ended = rows.withColumn("rets", rets).withColumn("n_rows", n_rows.cast("int")).where("n_rows is not null")
    ret = F.element_at("rets", F.col("n_rows"))
    return ended.select(
        "sec_code", "trade_date", "width",
        F.when(ret >= F.col("width"), "profit").when(ret <= -F.col("width"), "loss").otherwise("time").alias("label"),
        F.element_at("ahead", F.col("n_rows"))["trade_date"].alias("exit_date"), ret.alias("ret"), "n_rows")
