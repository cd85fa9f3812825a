"""Cross-sectional operators: one trade date across the market.

Windows here are partitioned by ``trade_date``.  A date holds at most one
row per security, so partitions are bound by the size of the market and
never by the length of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return, yyyymmdd_to_date

ZSCORE_FEATURES = ["ret_5d", "ret_20d", "vol_20d", "turnover_rate", "log_circ_mv"]


def pct_rank(feats: DataFrame, col: str = "ret_20d") -> DataFrame:
    """Share of the date's other rows with a strictly smaller value."""
    rows = feats.where(F.col(col).isNotNull()).select("sec_code", "trade_date", col)
    w = Window.partitionBy("trade_date").orderBy(col)
    n = F.count(F.lit(1)).over(Window.partitionBy("trade_date"))
    return rows.withColumn("pct_rank", F.when(n == 1, F.lit(0.0))
                           .otherwise((F.rank().over(w) - 1) / (n - 1)))


def zscores(feats: DataFrame, cols=ZSCORE_FEATURES, clip: float = 3.0) -> DataFrame:
    """Per-date standardised features clipped to +/- ``clip``; 0 when the date has no spread."""
    day = Window.partitionBy("trade_date")
    out = []
    for c in cols:
        mean, sd = F.avg(c).over(day), F.stddev_pop(c).over(day)
        z = F.when(F.col(c).isNull(), None).when(sd == 0, F.lit(0.0)).otherwise(
            F.least(F.lit(clip), F.greatest(F.lit(-clip), (F.col(c) - mean) / sd)))
        out.append(z.alias(f"z_{c}"))
    return feats.select("sec_code", "trade_date", *out)


def turnover_topk(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest turnover rates of each date (per-date top-k, no global sort)."""
    m = (metrics.where(F.col("turnover_rate").isNotNull())
         .select("sec_code", yyyymmdd_to_date("trade_date").alias("trade_date"), "turnover_rate"))
    w = Window.partitionBy("trade_date").orderBy(F.desc("turnover_rate"), F.asc("sec_code"))
    return (m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("trade_date", "rank", "sec_code", "turnover_rate"))


def industry_returns(clean: DataFrame, securities: DataFrame, metrics_day: DataFrame) -> DataFrame:
    """Equal- and cap-weighted daily return per industry."""
    ind = (securities.select("sec_code", F.trim("industry").alias("industry"))
           .where(F.col("industry").isNotNull() & (F.col("industry") != "")))
    rows = (clean.select("sec_code", "trade_date", simple_return().alias("r"))
            .join(ind, "sec_code")
            .join(metrics_day.select("sec_code", "trade_date", "circ_mv"),
                  ["sec_code", "trade_date"], "left"))
    w = F.when(F.col("circ_mv") > 0, F.col("circ_mv") / (F.lit(1.0) + F.col("r")))
    return (rows.withColumn("w", w)
            .groupBy("industry", "trade_date")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("r").alias("ew_ret"),
                 (F.sum(F.col("r") * F.col("w")) / F.sum("w")).alias("cw_ret")))


def rank_ic(rows: DataFrame, signal: str = "ret_20d", target: str = "fwd_ret_5d",
            min_n: int = 10) -> DataFrame:
    """Per-date Spearman correlation (average ranks for ties) of signal and target."""
    rows = rows.where(F.col(signal).isNotNull() & F.col(target).isNotNull())
    day = Window.partitionBy("trade_date")

    def avg_rank(c):
        tied = Window.partitionBy("trade_date", c)
        return F.rank().over(day.orderBy(c)) + (F.count(F.lit(1)).over(tied) - 1) / 2.0

    ranked = rows.select("trade_date", avg_rank(signal).alias("rs"), avg_rank(target).alias("rt"))
    agg = (ranked.groupBy("trade_date")
           .agg(F.count(F.lit(1)).alias("n"), F.corr("rs", "rt").alias("c"),
                F.stddev_pop("rs").alias("ss"), F.stddev_pop("rt").alias("st")))
    return (agg.where(F.col("n") >= min_n)
            .select("trade_date", "n",
                    F.when((F.col("ss") > 0) & (F.col("st") > 0), F.col("c")).alias("ic")))


def market_returns(clean: DataFrame) -> DataFrame:
    """Equal-weighted market return per date (one row per date)."""
    return (clean.select("trade_date", simple_return().alias("r"))
            .groupBy("trade_date").agg(F.avg("r").alias("m")))


def beta_vs_market(clean: DataFrame, min_n: int = 60) -> DataFrame:
    """Beta and correlation of each security's returns against the equal-weighted market."""
    r = clean.select("sec_code", "trade_date", simple_return().alias("r"))
    j = r.join(market_returns(clean), "trade_date")
    agg = (j.groupBy("sec_code")
           .agg(F.count(F.lit(1)).alias("n"), F.covar_samp("r", "m").alias("cov"),
                F.var_samp("m").alias("vm"), F.var_samp("r").alias("vr"),
                F.corr("r", "m").alias("c")))
    ok = (F.col("vm") > 0) & (F.col("vr") > 0)
    return (agg.where(F.col("n") >= min_n)
            .select("sec_code", "n", F.when(ok, F.col("cov") / F.col("vm")).alias("beta"),
                    F.when(ok, F.col("c")).alias("corr")))


def momentum_deciles(series: DataFrame, calendar_open_days: DataFrame, skip: int = 21,
                     lookback: int = 241, min_rows: int = 242) -> DataFrame:
    """Monthly momentum deciles and their mean next-month return."""
    by_sec = Window.partitionBy("sec_code").orderBy("trade_date")
    s = series.select(
        "sec_code", "trade_date", "qfq_close",
        F.row_number().over(by_sec).alias("rn"),
        (F.lag("qfq_close", skip).over(by_sec) / F.lag("qfq_close", lookback).over(by_sec) - 1)
        .alias("mom"),
        F.trunc("trade_date", "month").alias("month"))
    formation = (calendar_open_days.groupBy(F.trunc("cal_date", "month").alias("month"))
                 .agg(F.max("cal_date").alias("formation_date")))
    q = (s.join(F.broadcast(formation), s.trade_date == formation.formation_date)
         .where(F.col("rn") >= min_rows)
         .select("sec_code", "formation_date", "mom", F.col("qfq_close").alias("f_close"),
                 F.add_months(s.month, 1).alias("next_month")))
    month_end = (s.groupBy("sec_code", "month")
                 .agg(F.max_by("qfq_close", "trade_date").alias("next_close")))
    j = q.join(month_end.withColumnRenamed("month", "next_month"), ["sec_code", "next_month"], "left")
    dec = F.ntile(10).over(Window.partitionBy("formation_date").orderBy("mom", "sec_code"))
    return (j.withColumns({"decile": dec.cast("int"),
                           "next_ret": F.col("next_close") / F.col("f_close") - 1})
            .groupBy("formation_date", "decile")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("next_ret").alias("mean_next_ret")))
