"""Technical indicators over per-security daily series.

Every indicator here runs on rows of one security ordered by trade date, so
each is a window partitioned by ``sec_code``.  A partition holds one row per
trading day of one security: its size is bound by the length of the
calendar, not by the data volume, and no key can grow hot.  Sliding frames
with fixed bounds keep the work linear; the two recursive smoothers (MACD and
KDJ) use a grouped pandas function because an exponential recursion over an
unbounded history cannot be written as a bounded window.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import simple_return


def by_security() -> Window:
    """Rows of one security in trade-date order."""
    return Window.partitionBy("sec_code").orderBy("trade_date")


def trailing(n: int) -> Window:
    """The current row and the ``n - 1`` rows before it."""
    return by_security().rowsBetween(-(n - 1), 0)


def full_window_mean(col: str, n: int) -> F.Column:
    """Mean over the last ``n`` rows, null until ``n`` rows exist."""
    w = trailing(n)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def moving_averages(series: DataFrame, windows=(5, 10, 20, 60)) -> DataFrame:
    """Simple moving averages of ``qfq_close``; null while the window is short."""
    return series.select("sec_code", "trade_date", "qfq_close",
                         *[full_window_mean("qfq_close", n).alias(f"ma{n}") for n in windows])


def ma_cross_signals(averages: DataFrame, fast: str = "ma5", slow: str = "ma20") -> DataFrame:
    """Golden (upward) and death (downward) crosses of the fast over the slow average."""
    pf, ps = F.lag(fast).over(by_security()), F.lag(slow).over(by_security())
    sig = (F.when(F.col(fast).isNull() | F.col(slow).isNull() | pf.isNull() | ps.isNull(), None)
           .when((pf <= ps) & (F.col(fast) > F.col(slow)), F.lit("golden"))
           .when((pf >= ps) & (F.col(fast) < F.col(slow)), F.lit("death")))
    return (averages.withColumn("signal", sig).where(F.col("signal").isNotNull())
            .select("sec_code", "trade_date", "signal",
                    F.col(fast).alias("ma5"), F.col(slow).alias("ma20")))


def rsi(series: DataFrame, n: int = 14) -> DataFrame:
    """Simple-sum relative strength index over the last ``n`` close changes."""
    d = series.withColumn("d", F.col("qfq_close") - F.lag("qfq_close").over(by_security()))
    w = trailing(n)
    gain = F.sum(F.when(F.col("d") > 0, F.col("d")).otherwise(0.0)).over(w)
    loss = F.sum(F.when(F.col("d") < 0, -F.col("d")).otherwise(0.0)).over(w)
    full = F.count("d").over(w) == n
    return d.select("sec_code", "trade_date",
                    F.when(full & ((gain + loss) != 0),
                           F.lit(100.0) * gain / (gain + loss)).alias("rsi"))


def bollinger_bands(series: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Mean +/- k population standard deviations of the close, and %B."""
    w = trailing(n)
    full = F.count("qfq_close").over(w) == n
    mid = F.avg("qfq_close").over(w)
    sd = F.stddev_pop("qfq_close").over(w)
    b = series.select("sec_code", "trade_date", "qfq_close",
                      F.when(full, mid).alias("mid"), F.when(full, sd).alias("sd"))
    b = b.withColumns({"upper": F.col("mid") + k * F.col("sd"),
                       "lower": F.col("mid") - k * F.col("sd")})
    return b.select("sec_code", "trade_date", "mid", "upper", "lower",
                    F.when(F.col("upper") != F.col("lower"),
                           (F.col("qfq_close") - F.col("lower"))
                           / (F.col("upper") - F.col("lower"))).alias("pct_b"))


def average_true_range(series: DataFrame, n: int = 14) -> DataFrame:
    """True range, its n-row mean and the mean as a percent of the close."""
    pc = F.lag("qfq_close").over(by_security())
    hl = F.col("qfq_high") - F.col("qfq_low")
    tr = F.when(pc.isNull(), hl).otherwise(
        F.greatest(hl, F.abs(F.col("qfq_high") - pc), F.abs(F.col("qfq_low") - pc)))
    t = series.withColumn("tr", tr)
    atr = full_window_mean("tr", n)
    return t.select("sec_code", "trade_date", "tr", atr.alias("atr"),
                    (F.lit(100.0) * atr / F.col("qfq_close")).alias("natr"))


def on_balance_volume(series: DataFrame) -> DataFrame:
    """Running sum of volume signed by the direction of the close."""
    prev = F.lag("qfq_close").over(by_security())
    signed = (F.when(prev.isNull(), 0.0)
              .when(F.col("qfq_close") > prev, F.col("vol"))
              .when(F.col("qfq_close") < prev, -F.col("vol"))
              .otherwise(0.0))
    t = series.withColumn("signed", signed)
    return t.select("sec_code", "trade_date",
                    F.sum("signed").over(by_security().rowsBetween(Window.unboundedPreceding, 0))
                    .alias("obv"))


def new_highs(series: DataFrame, lookback: int = 250) -> DataFrame:
    """Rows whose close beats the highest close of the previous ``lookback`` rows."""
    w = by_security().rowsBetween(-lookback, -1)
    t = series.select("sec_code", "trade_date", "qfq_close",
                      F.max("qfq_close").over(w).alias("prior_high"),
                      F.count("qfq_close").over(w).alias("n_prior"))
    return (t.where((F.col("n_prior") == lookback) & (F.col("qfq_close") > F.col("prior_high")))
            .select("sec_code", "trade_date", "qfq_close", "prior_high"))


def rolling_volatility(clean: DataFrame, windows=(20, 60), periods_per_year: int = 242) -> DataFrame:
    """Annualised sample standard deviation of daily returns over trailing windows."""
    r = clean.select("sec_code", "trade_date", simple_return().alias("r"))
    cols = []
    for n in windows:
        w = trailing(n)
        cols.append(F.when(F.count(F.lit(1)).over(w) == n,
                           F.stddev_samp("r").over(w) * math.sqrt(periods_per_year))
                    .alias(f"vol_{n}"))
    return r.select("sec_code", "trade_date", *cols)


def max_drawdown(series: DataFrame) -> DataFrame:
    """Largest fall from a running peak, with the peak and trough dates."""
    upto = by_security().rowsBetween(Window.unboundedPreceding, 0)
    day = F.datediff("trade_date", F.lit("1970-01-01"))
    t = series.select(
        "sec_code", "trade_date",
        (F.lit(1.0) - F.col("qfq_close") / F.max("qfq_close").over(upto)).alias("dd"),
        # Date of the running peak; ties go to the earliest such date.
        F.max_by("trade_date", F.struct(F.col("qfq_close"), -day)).over(upto).alias("peak_date"))
    worst = F.min_by(F.struct("dd", "trade_date", "peak_date"),
                     F.struct(-F.col("dd"), F.col("trade_date")))
    return (t.groupBy("sec_code").agg(worst.alias("w"))
            .select("sec_code", F.col("w.dd").alias("max_dd"),
                    F.col("w.peak_date").alias("peak_date"),
                    F.col("w.trade_date").alias("trough_date")))


def up_streaks(clean: DataFrame) -> DataFrame:
    """Longest run of consecutive rows closing above the previous close."""
    up = F.col("close") > F.col("pre_close")
    t = clean.select("sec_code", "trade_date", up.alias("up"),
                     F.row_number().over(by_security()).alias("rn"))
    # Rows of one run share rn minus their rank among up rows.
    ups = t.where("up").withColumn(
        "run", F.col("rn") - F.row_number().over(by_security()))
    runs = (ups.groupBy("sec_code", "run")
            .agg(F.count(F.lit(1)).alias("len"), F.min("trade_date").alias("start_date"),
                 F.max("trade_date").alias("end_date")))
    best = F.min_by(F.struct("len", "start_date", "end_date"),
                    F.struct(-F.col("len"), F.col("start_date")))
    return (runs.groupBy("sec_code")
            .agg(best.alias("b"), F.count(F.lit(1)).cast("int").alias("n_runs"))
            .select("sec_code", F.col("b.len").cast("int").alias("longest"),
                    F.col("b.start_date").alias("start_date"),
                    F.col("b.end_date").alias("end_date"), "n_runs"))


# --- recursive smoothers --------------------------------------------------------

MACD_SCHEMA = "sec_code string, trade_date date, dif double, dea double, hist double"
KDJ_SCHEMA = "sec_code string, trade_date date, k double, d double, j double"


def _macd_group(pdf: pd.DataFrame, fast: int, slow: int, signal: int) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    close = pdf["qfq_close"].astype("float64")
    ema_fast = close.ewm(alpha=2.0 / (fast + 1), adjust=False).mean()
    ema_slow = close.ewm(alpha=2.0 / (slow + 1), adjust=False).mean()
    dif = ema_fast - ema_slow
    dea = dif.ewm(alpha=2.0 / (signal + 1), adjust=False).mean()
    return pd.DataFrame({"sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
                         "dif": dif, "dea": dea, "hist": 2.0 * (dif - dea)})


def macd(series: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD line (dif), its signal line (dea) and twice their gap (hist)."""
    return (series.select("sec_code", "trade_date", "qfq_close")
            .groupBy("sec_code")
            .applyInPandas(lambda pdf: _macd_group(pdf, fast, slow, signal), MACD_SCHEMA))


def _smooth_from(start: float, values: np.ndarray, keep: float) -> np.ndarray:
    """y_t = keep * y_{t-1} + (1 - keep) * x_t with y_{-1} = start."""
    seeded = pd.Series(np.concatenate([[start], values]))
    return seeded.ewm(alpha=1.0 - keep, adjust=False).mean().to_numpy()[1:]


def _kdj_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date")
    rsv = pdf["rsv"].to_numpy(dtype="float64")
    k = _smooth_from(50.0, rsv, 2.0 / 3.0)
    d = _smooth_from(50.0, k, 2.0 / 3.0)
    return pd.DataFrame({"sec_code": pdf["sec_code"], "trade_date": pdf["trade_date"],
                         "k": k, "d": d, "j": 3.0 * k - 2.0 * d})


def kdj(series: DataFrame, n: int = 9) -> DataFrame:
    """Stochastic K, D and J; the raw stochastic value is a bounded window."""
    w = trailing(n)
    h, lo = F.max("qfq_high").over(w), F.min("qfq_low").over(w)
    rsv = F.when(h == lo, F.lit(50.0)).otherwise(F.lit(100.0) * (F.col("qfq_close") - lo) / (h - lo))
    return (series.select("sec_code", "trade_date", rsv.alias("rsv"))
            .groupBy("sec_code").applyInPandas(_kdj_group, KDJ_SCHEMA))


def weekly_bars(series: DataFrame) -> DataFrame:
    """ISO-week bars of forward-adjusted prices with summed volume and amount."""
    order = F.col("trade_date")
    # Monday of the ISO week, by date arithmetic (dayofweek: Sunday 1 .. Saturday 7).
    monday = F.date_sub("trade_date", (F.dayofweek("trade_date") + 5) % 7)
    return (series.withColumn("week_start", monday)
            .groupBy("sec_code", "week_start")
            .agg(F.min_by("qfq_open", order).alias("open"),
                 F.max("qfq_high").alias("high"), F.min("qfq_low").alias("low"),
                 F.max_by("qfq_close", order).alias("close"),
                 F.sum("vol").alias("vol"), F.sum("amount").alias("amount"),
                 F.count(F.lit(1)).cast("int").alias("n_days"),
                 F.max("trade_date").alias("last_date")))
