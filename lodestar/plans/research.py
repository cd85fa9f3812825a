"""Jobs on model features, cross-sectional factors and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import cross_section as xs
from lodestar.operators import features as ft
from lodestar.operators import portfolio as pf
from lodestar.operators.calendar import open_days
from lodestar.plans.daily import ADJUSTED_BARS_SQL, CLEAN_QUOTES_SQL, PARSE_DATE_SQL, SERIES_SQL
from lodestar.plans.market import MarketData
from lodestar.session import run_folder
from lodestar.plans.universe import NUMBERED_OPEN_DAYS_SQL, OPEN_DAYS_SQL

# --- reference statements ---------------------------------------------------------

PANEL_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}),
m AS (SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, turnover_rate,
             pe_ttm, pb, circ_mv FROM daily_metrics),
b AS (SELECT cq.sec_code, cq.trade_date, cq.high, cq.low, cq.pre_close, cq.vol,
             cq.close / cq.pre_close - 1 AS r, m.turnover_rate, m.pe_ttm, m.pb, m.circ_mv
      FROM cq LEFT JOIN m USING (sec_code, trade_date))
SELECT sec_code, trade_date, r AS ret_1d,
  CASE WHEN count(r) OVER w5 = 5 THEN product(1 + r) OVER w5 - 1 END AS ret_5d,
  CASE WHEN count(r) OVER w20 = 20 THEN product(1 + r) OVER w20 - 1 END AS ret_20d,
  CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS vol_20d,
  CASE WHEN count(vol) OVER p5 = 5 AND avg(vol) OVER p5 <> 0 THEN vol / avg(vol) OVER p5 END
    AS vol_ratio_5d,
  (high - low) / pre_close AS range_1d, turnover_rate,
  CASE WHEN pe_ttm > 0 THEN 1 / pe_ttm ELSE 0 END AS ep_ttm,
  CASE WHEN pb > 0 THEN 1 / pb END AS bp,
  CASE WHEN circ_mv > 0 THEN ln(circ_mv) END AS log_circ_mv,
  CASE WHEN count(r) OVER f5 = 5 THEN product(1 + r) OVER f5 - 1 END AS fwd_ret_5d,
  lead(trade_date, 5) OVER w AS label_date
FROM b
WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date),
       w5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 4 PRECEDING),
       w20 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 19 PRECEDING),
       p5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       f5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
"""

BUILD_DAILY_FEATURES_SQL = f"""
SELECT sec_code, trade_date, ret_1d, ret_5d, ret_20d, vol_20d, vol_ratio_5d, range_1d,
       turnover_rate, ep_ttm, bp, log_circ_mv
FROM ({PANEL_SQL})
"""

FORWARD_RETURN_LABELS_SQL = f"""
SELECT sec_code, trade_date, fwd_ret_5d,
       CASE WHEN fwd_ret_5d > 0 THEN 1 WHEN fwd_ret_5d <= 0 THEN 0 END AS label_up,
       CASE WHEN fwd_ret_5d IS NOT NULL OR label_date IS NOT NULL THEN label_date END AS label_date
FROM ({PANEL_SQL})
"""

FIRST_BARRIER_LABELS_SQL = f"""
WITH b AS (SELECT sec_code, trade_date, qfq_close, row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS i
           FROM ({ADJUSTED_BARS_SQL}) WHERE qfq_close > 0),
x AS (SELECT b.*, 2 * vol_20d AS width FROM b JOIN ({BUILD_DAILY_FEATURES_SQL}) USING (sec_code, trade_date) WHERE vol_20d > 0),
p AS (SELECT x.sec_code, x.trade_date, width, n.trade_date AS exit_date, n.qfq_close / x.qfq_close - 1 AS ret,
             CAST(n.i - x.i AS INTEGER) AS n_rows
      FROM x JOIN b n ON n.sec_code = x.sec_code AND n.i BETWEEN x.i + 1 AND x.i + 10)
SELECT sec_code, trade_date, width, CASE WHEN ret >= width THEN 'profit' WHEN ret <= -width THEN 'loss' ELSE 'time' END AS label,
       exit_date, ret, n_rows
FROM p WHERE abs(ret) >= width OR n_rows = 10
QUALIFY row_number() OVER (PARTITION BY sec_code, trade_date ORDER BY n_rows) = 1
"""

SPLIT_SQL = f"""
WITH p AS (SELECT *, CASE WHEN fwd_ret_5d > 0 THEN 1 WHEN fwd_ret_5d <= 0 THEN 0 END AS label_up
           FROM ({PANEL_SQL})),
s AS (SELECT *, CASE WHEN label_date < DATE '2024-07-01' THEN 'train'
                     WHEN trade_date >= DATE '2024-07-01' THEN 'test' END AS split
      FROM p
      WHERE label_up IS NOT NULL AND ret_1d IS NOT NULL AND ret_5d IS NOT NULL
        AND ret_20d IS NOT NULL AND vol_20d IS NOT NULL AND vol_ratio_5d IS NOT NULL
        AND range_1d IS NOT NULL AND turnover_rate IS NOT NULL AND ep_ttm IS NOT NULL
        AND bp IS NOT NULL AND log_circ_mv IS NOT NULL)
SELECT * FROM s WHERE split IS NOT NULL
"""

LEAKAGE_FREE_SPLIT_SQL = f"""
SELECT sec_code, trade_date, split, label_up, fwd_ret_5d FROM ({SPLIT_SQL})
"""

CROSS_SECTIONAL_RANK_SQL = f"""
WITH f AS (SELECT sec_code, trade_date, ret_20d FROM ({PANEL_SQL}) WHERE ret_20d IS NOT NULL)
SELECT sec_code, trade_date, ret_20d,
       CASE WHEN count(*) OVER (PARTITION BY trade_date) = 1 THEN 0.0
            ELSE (rank() OVER (PARTITION BY trade_date ORDER BY ret_20d) - 1)
                 / (count(*) OVER (PARTITION BY trade_date) - 1) END AS pct_rank
FROM f
"""

FEATURE_ZSCORE_SQL = f"""
WITH f AS ({PANEL_SQL})
SELECT sec_code, trade_date,
""" + ",\n".join(
    f"""  CASE WHEN {c} IS NULL THEN NULL
       WHEN stddev_pop({c}) OVER d = 0 THEN 0.0
       ELSE least(3.0, greatest(-3.0, ({c} - avg({c}) OVER d) / stddev_pop({c}) OVER d)) END
       AS z_{c}""" for c in xs.ZSCORE_FEATURES) + """
FROM f WINDOW d AS (PARTITION BY trade_date)
"""

TURNOVER_TOPK_SQL = f"""
WITH m AS (SELECT {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, sec_code, turnover_rate
           FROM daily_metrics WHERE turnover_rate IS NOT NULL)
SELECT trade_date, CAST(row_number() OVER (PARTITION BY trade_date
                        ORDER BY turnover_rate DESC, sec_code) AS INTEGER) AS rank,
       sec_code, turnover_rate
FROM m QUALIFY rank <= 10
"""

INDUSTRY_RETURNS_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}),
m AS (SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, circ_mv
      FROM daily_metrics),
s AS (SELECT sec_code, trim(industry) AS industry FROM securities
      WHERE industry IS NOT NULL AND trim(industry) <> ''),
r AS (SELECT s.industry, cq.trade_date, cq.close / cq.pre_close - 1 AS r, m.circ_mv
      FROM cq JOIN s USING (sec_code) LEFT JOIN m USING (sec_code, trade_date)),
w AS (SELECT *, CASE WHEN circ_mv > 0 THEN circ_mv / (1 + r) END AS w FROM r)
SELECT industry, trade_date, count(*) AS n, avg(r) AS ew_ret, sum(r * w) / sum(w) AS cw_ret
FROM w GROUP BY 1, 2
"""

FACTOR_IC_BY_DATE_SQL = f"""
WITH f AS (SELECT trade_date, ret_20d, fwd_ret_5d FROM ({PANEL_SQL})
           WHERE ret_20d IS NOT NULL AND fwd_ret_5d IS NOT NULL),
r AS (SELECT trade_date,
             rank() OVER (PARTITION BY trade_date ORDER BY ret_20d)
               + (count(*) OVER (PARTITION BY trade_date, ret_20d) - 1) / 2.0 AS rs,
             rank() OVER (PARTITION BY trade_date ORDER BY fwd_ret_5d)
               + (count(*) OVER (PARTITION BY trade_date, fwd_ret_5d) - 1) / 2.0 AS rt
      FROM f),
a AS (SELECT trade_date, count(*) AS n, corr(rs, rt) AS c, stddev_pop(rs) AS ss,
             stddev_pop(rt) AS st FROM r GROUP BY 1)
SELECT trade_date, n, CASE WHEN ss > 0 AND st > 0 THEN c END AS ic FROM a WHERE n >= 10
"""

BETA_VS_MARKET_SQL = f"""
WITH r AS (SELECT sec_code, trade_date, close / pre_close - 1 AS r FROM ({CLEAN_QUOTES_SQL})),
m AS (SELECT trade_date, avg(r) AS m FROM r GROUP BY 1),
a AS (SELECT sec_code, count(*) AS n, covar_samp(r, m) AS cv, var_samp(m) AS vm,
             var_samp(r) AS vr, corr(r, m) AS c
      FROM r JOIN m USING (trade_date) GROUP BY 1)
SELECT sec_code, n, CASE WHEN vm > 0 AND vr > 0 THEN cv / vm END AS beta,
       CASE WHEN vm > 0 AND vr > 0 THEN c END AS corr
FROM a WHERE n >= 60
"""

MOMENTUM_DECILES_SQL = f"""
WITH s AS (SELECT sec_code, trade_date, qfq_close,
                  row_number() OVER w AS rn,
                  lag(qfq_close, 21) OVER w / lag(qfq_close, 241) OVER w - 1 AS mom,
                  date_trunc('month', trade_date) AS month
           FROM ({SERIES_SQL}) WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)),
f AS (SELECT date_trunc('month', cal_date) AS month, max(cal_date) AS formation_date
      FROM ({OPEN_DAYS_SQL}) GROUP BY 1),
q AS (SELECT s.sec_code, f.formation_date, s.mom, s.qfq_close AS f_close,
             s.month + INTERVAL 1 MONTH AS next_month
      FROM s JOIN f ON s.trade_date = f.formation_date WHERE s.rn >= 242),
me AS (SELECT sec_code, month, arg_max(qfq_close, trade_date) AS next_close FROM s GROUP BY 1, 2),
j AS (SELECT q.*, me.next_close / q.f_close - 1 AS next_ret,
             CAST(ntile(10) OVER (PARTITION BY formation_date ORDER BY mom, q.sec_code) AS INTEGER)
               AS decile
      FROM q LEFT JOIN me ON me.sec_code = q.sec_code AND me.month = q.next_month)
SELECT formation_date, decile, count(*) AS n, avg(next_ret) AS mean_next_ret FROM j GROUP BY 1, 2
"""

NAIVE_DIRECTION_METRICS_SQL = f"""
WITH s AS (SELECT split, label_up, CASE WHEN ret_5d > 0 THEN 1 ELSE 0 END AS pred FROM ({SPLIT_SQL}))
SELECT split, count(*) AS n_rows, count(CASE WHEN label_up = 1 THEN 1 END) AS n_up,
       avg(CASE WHEN pred = label_up THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN pred = 1 THEN CASE WHEN label_up = 1 THEN 1.0 ELSE 0.0 END END) AS precision,
       avg(CASE WHEN label_up = 1 THEN CASE WHEN pred = 1 THEN 1.0 ELSE 0.0 END END) AS recall
FROM s GROUP BY split
"""

NAIVE_FORECAST_METRICS_SQL = f"""
WITH q AS (SELECT sec_code, trade_date, close,
                  lead(close) OVER w AS nc, lead(pre_close) OVER w AS npc
           FROM ({CLEAN_QUOTES_SQL}) WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)),
e AS (SELECT year(trade_date) AS year, close - nc * close / npc AS err, nc * close / npc AS actual
      FROM q WHERE nc IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) AS rmse, avg(abs(err) / actual) AS mape
FROM e GROUP BY 1
"""

_HOLDINGS_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}),
f AS (SELECT sec_code, trade_date, ret_20d FROM ({PANEL_SQL}) WHERE ret_20d IS NOT NULL),
top AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY trade_date
                                                   ORDER BY ret_20d DESC, sec_code) <= 20)
SELECT d.cal_date AS trade_date, d.day_no, top.sec_code
FROM top JOIN od p ON top.trade_date = p.cal_date JOIN od d ON d.day_no = p.day_no + 1
"""

MOMENTUM_HOLDINGS_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}),
f AS (SELECT sec_code, trade_date, ret_20d FROM ({PANEL_SQL}) WHERE ret_20d IS NOT NULL),
top AS (SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY ret_20d DESC, sec_code) AS slot
        FROM f QUALIFY slot <= 20)
SELECT d.cal_date AS trade_date, CAST(d.day_no AS INTEGER) AS day_no, top.sec_code,
       CAST(top.slot AS INTEGER) AS slot
FROM top JOIN od p ON top.trade_date = p.cal_date JOIN od d ON d.day_no = p.day_no + 1
"""

BACKTEST_MOMENTUM_TOPK_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}), h AS ({_HOLDINGS_SQL}),
r AS (SELECT sec_code, trade_date, close / pre_close - 1 AS r FROM ({CLEAN_QUOTES_SQL})),
d AS (SELECT h.trade_date, CAST(count(*) AS INTEGER) AS n_held, avg(coalesce(r.r, 0.0)) AS ret
      FROM h LEFT JOIN r USING (sec_code, trade_date) GROUP BY 1),
a AS (SELECT od.cal_date AS trade_date, coalesce(d.n_held, 0) AS n_held,
             coalesce(d.ret, 0.0) AS ret
      FROM od LEFT JOIN d ON d.trade_date = od.cal_date WHERE od.day_no > 1)
SELECT trade_date, n_held, ret,
       product(1 + ret) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS nav
FROM a
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH b AS ({BACKTEST_MOMENTUM_TOPK_SQL}),
d AS (SELECT *, 1 - nav / greatest(1.0, max(nav) OVER (ORDER BY trade_date
                                                       ROWS UNBOUNDED PRECEDING)) AS dd FROM b),
a AS (SELECT count(*) AS n_days, arg_max(nav, trade_date) AS last_nav, stddev_samp(ret) AS sd,
             max(dd) AS max_dd, avg(CASE WHEN ret > 0 THEN 1.0 ELSE 0.0 END) AS win_rate FROM d)
SELECT n_days, last_nav - 1 AS total_ret, pow(last_nav, 242.0 / n_days) - 1 AS ann_ret,
       sd * sqrt(242) AS ann_vol,
       CASE WHEN sd * sqrt(242) <> 0 THEN (pow(last_nav, 242.0 / n_days) - 1) / (sd * sqrt(242)) END
         AS sharpe,
       max_dd, win_rate
FROM a
"""

PORTFOLIO_TURNOVER_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}), h AS ({_HOLDINGS_SQL}),
c AS (SELECT day_no, sec_code FROM h), p AS (SELECT day_no + 1 AS day_no, sec_code FROM h),
mv AS (SELECT coalesce(c.day_no, p.day_no) AS day_no,
              count(c.sec_code) AS n_held,
              count(CASE WHEN c.sec_code IS NOT NULL AND p.sec_code IS NULL THEN 1 END) AS n_in,
              count(CASE WHEN c.sec_code IS NULL AND p.sec_code IS NOT NULL THEN 1 END) AS n_out
       FROM c FULL OUTER JOIN p ON c.day_no = p.day_no AND c.sec_code = p.sec_code GROUP BY 1)
SELECT od.cal_date AS trade_date, CAST(coalesce(n_held, 0) AS INTEGER) AS n_held,
       CAST(coalesce(n_in, 0) AS INTEGER) AS n_in, CAST(coalesce(n_out, 0) AS INTEGER) AS n_out,
       CASE WHEN n_held > 0 THEN n_in / n_held END AS turnover
FROM od LEFT JOIN mv USING (day_no)
WHERE od.day_no > (SELECT min(day_no) FROM h)
"""


# --- jobs -------------------------------------------------------------------------

def daily_panel(spark: SparkSession, base_dir: str, with_labels: bool = True) -> DataFrame:
    md = MarketData(spark, base_dir)
    return ft.daily_panel(md.clean_quotes, md.table("daily_metrics"), with_labels)


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the daily features as a table and read it back."""
    path = run_folder(spark, "build_daily_features") + "/features"
    build_daily_features(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def build_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.features(daily_panel(spark, base_dir, with_labels=False))


def forward_return_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return ft.labels(MarketData(spark, base_dir).clean_quotes)


def first_barrier_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a profit, a loss or the time limit of ten rows comes first, as a learning target."""
    return ft.first_barrier_labels(MarketData(spark, base_dir).adjusted_bars, build_daily_features(spark, base_dir))


def leakage_free_split(spark: SparkSession, base_dir: str,
                       cutoff: dt.date = ft.DEFAULT_CUTOFF) -> DataFrame:
    return ft.leakage_free_split(daily_panel(spark, base_dir), cutoff)


def cross_sectional_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return xs.pct_rank(build_daily_features(spark, base_dir), "ret_20d")


def feature_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    return xs.zscores(build_daily_features(spark, base_dir))


def turnover_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return xs.turnover_topk(MarketData(spark, base_dir).table("daily_metrics"))


def industry_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return xs.industry_returns(md.clean_quotes, md.table("securities"),
                               ft.metrics_by_day(md.table("daily_metrics")))


def factor_ic_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return xs.rank_ic(daily_panel(spark, base_dir), "ret_20d", "fwd_ret_5d")


def beta_vs_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return xs.beta_vs_market(MarketData(spark, base_dir).clean_quotes)


def momentum_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return xs.momentum_deciles(md.adjusted_series(), open_days(md.calendar))


def naive_direction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = ft.split_rows(daily_panel(spark, base_dir))
    pred = F.when(F.col("ret_5d") > 0, 1).otherwise(0)
    hit = F.when(pred == F.col("label_up"), 1.0).otherwise(0.0)
    return (rows.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("label_up") == 1, 1)).alias("n_up"),
                 F.avg(hit).alias("accuracy"),
                 F.avg(F.when(pred == 1, F.when(F.col("label_up") == 1, 1.0).otherwise(0.0)))
                 .alias("precision"),
                 F.avg(F.when(F.col("label_up") == 1, F.when(pred == 1, 1.0).otherwise(0.0)))
                 .alias("recall")))


def naive_forecast_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    q = MarketData(spark, base_dir).clean_quotes
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    nxt = q.select("trade_date", "close", F.lead("close").over(w).alias("nc"),
                   F.lead("pre_close").over(w).alias("npc")).where(F.col("nc").isNotNull())
    actual = F.col("nc") * F.col("close") / F.col("npc")
    e = nxt.select(F.year("trade_date").alias("year"), (F.col("close") - actual).alias("err"),
                   actual.alias("actual"))
    return (e.groupBy("year")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"),
                 F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                 F.avg(F.abs("err") / F.col("actual")).alias("mape")))


def momentum_holdings(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Daily holdings of the momentum backtest (its side table)."""
    md = MarketData(spark, base_dir)
    feats = ft.features(ft.daily_panel(md.clean_quotes, md.table("daily_metrics"), False))
    return pf.top_k_holdings(feats, md.calendar, "ret_20d", k)


def run_momentum_backtest(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the daily holdings side table and the daily return series; return the series."""
    md = MarketData(spark, base_dir)
    momentum_holdings(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/holdings")
    holdings = spark.read.parquet(f"{out_dir}/holdings")
    pf.equal_weight_backtest(holdings, md.clean_quotes, md.calendar) \
        .write.mode("overwrite").parquet(f"{out_dir}/daily")
    return spark.read.parquet(f"{out_dir}/daily")


def backtest_momentum_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_momentum_backtest(spark, base_dir, run_folder(spark, "backtest_momentum_topk"))


def performance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    daily = pf.equal_weight_backtest(momentum_holdings(spark, base_dir), md.clean_quotes, md.calendar)
    return pf.performance_summary(daily)


def portfolio_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return pf.holdings_turnover(momentum_holdings(spark, base_dir), md.calendar)
