"""Batch jobs over the tick feed (the streaming jobs live in ``lodestar.streaming``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import simple_return
from lodestar.operators import ticks as tk
from lodestar.plans.daily import CLEAN_QUOTES_SQL
from lodestar.plans.market import MarketData
from lodestar.session import run_folder

# --- reference statements ---------------------------------------------------------

GOOD_TICKS_SQL = """
SELECT tick_id, sec_code, trade_time, price, volume, side, recv_time
FROM ticks WHERE price > 0 AND volume > 0
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY recv_time) = 1
"""

TICK_DAILY_BARS_SQL = f"""
SELECT sec_code, CAST(trade_time AS DATE) AS trade_date,
       arg_min(price, (trade_time, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       sum(price * volume) AS turnover, sum(price * volume) / sum(volume) AS vwap,
       count(*) AS n_ticks
FROM ({GOOD_TICKS_SQL}) GROUP BY 1, 2
"""

MINUTE_BARS_SQL = f"""
SELECT sec_code, date_trunc('minute', trade_time) AS bar_start,
       arg_min(price, (trade_time, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, tick_id)) AS close, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_ticks
FROM ({GOOD_TICKS_SQL}) GROUP BY 1, 2
"""

ORDER_FLOW_IMBALANCE_SQL = f"""
WITH f AS (SELECT sec_code, CAST(trade_time AS DATE) AS trade_date,
                  CAST(coalesce(sum(CASE WHEN side = 'B' THEN volume END), 0) AS BIGINT) AS buy_volume,
                  CAST(coalesce(sum(CASE WHEN side = 'S' THEN volume END), 0) AS BIGINT) AS sell_volume,
                  CAST(coalesce(sum(CASE WHEN side IS NULL OR side NOT IN ('B', 'S') THEN volume END), 0)
                       AS BIGINT) AS other_volume
           FROM ({GOOD_TICKS_SQL}) GROUP BY 1, 2)
SELECT *, CASE WHEN buy_volume + sell_volume <> 0
               THEN (buy_volume - sell_volume) / (buy_volume + sell_volume) END AS imbalance
FROM f
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH g AS (SELECT *, hour(trade_time) * 60 + minute(trade_time) AS m FROM ({GOOD_TICKS_SQL})),
b AS (SELECT sec_code, volume,
             CASE WHEN m < 570 THEN 'auction'
                  ELSE printf('%02d:%02d', s // 60, s % 60) END AS bucket
      FROM (SELECT *, CASE WHEN m >= 870 THEN 870 WHEN m >= 660 AND m < 780 THEN 660
                           ELSE (m // 30) * 30 END AS s FROM g)),
v AS (SELECT sec_code, bucket, CAST(sum(volume) AS BIGINT) AS volume FROM b GROUP BY 1, 2)
SELECT sec_code, bucket, volume, volume / sum(volume) OVER (PARTITION BY sec_code) AS share FROM v
"""

LATE_TICK_REPORT_SQL = """
SELECT CAST(trade_time AS DATE) AS trade_date, count(*) AS n_rows, count(DISTINCT tick_id) AS n_ticks,
       count(*) - count(DISTINCT tick_id) AS n_redelivered,
       count(CASE WHEN epoch_us(recv_time) - epoch_us(trade_time) > 60000000 THEN 1 END) AS n_late_1m,
       count(CASE WHEN CAST(recv_time AS DATE) > CAST(trade_time AS DATE) THEN 1 END)
         AS n_late_next_day,
       max((epoch_us(recv_time) - epoch_us(trade_time)) / 1e6) AS max_lateness_s,
       count(CASE WHEN price IS NULL OR price <= 0 OR volume IS NULL OR volume <= 0 THEN 1 END) AS n_bad
FROM ticks GROUP BY 1
"""

LARGE_ORDER_FLOW_SQL = f"""
WITH f AS (SELECT sec_code, CAST(trade_time AS DATE) AS trade_date,
                  coalesce(sum(CASE WHEN price * volume >= 1000000 AND side = 'B'
                                    THEN price * volume END), 0.0) AS large_buy_amount,
                  coalesce(sum(CASE WHEN price * volume >= 1000000 AND side = 'S'
                                    THEN price * volume END), 0.0) AS large_sell_amount,
                  sum(price * volume) AS total_amount
           FROM ({GOOD_TICKS_SQL}) GROUP BY 1, 2)
SELECT sec_code, trade_date, large_buy_amount, large_sell_amount,
       large_buy_amount - large_sell_amount AS net_large,
       (large_buy_amount + large_sell_amount) / total_amount AS large_share
FROM f
"""

TICK_QUOTE_RECONCILE_SQL = f"""
WITH t AS ({TICK_DAILY_BARS_SQL}), q AS ({CLEAN_QUOTES_SQL}),
j AS (SELECT coalesce(t.sec_code, q.sec_code) AS sec_code,
             coalesce(t.trade_date, q.trade_date) AS trade_date,
             t.sec_code IS NOT NULL AS has_t, q.sec_code IS NOT NULL AS has_q,
             t.close AS tick_close, q.close AS quote_close, t.high AS th, q.high AS qh,
             t.low AS tl, q.low AS ql, t.volume AS tick_volume, q.vol * 100 AS quote_volume
      FROM t FULL OUTER JOIN q ON t.sec_code = q.sec_code AND t.trade_date = q.trade_date),
r AS (SELECT *, CASE WHEN NOT has_t THEN 'missing_ticks' WHEN NOT has_q THEN 'missing_quote'
                     WHEN abs(tick_close - quote_close) > 0.005 THEN 'close'
                     WHEN abs(th - qh) > 0.005 THEN 'high'
                     WHEN abs(tl - ql) > 0.005 THEN 'low'
                     WHEN abs(tick_volume - quote_volume) > 0.01 * quote_volume THEN 'volume'
                END AS reason FROM j)
SELECT sec_code, trade_date, reason, tick_close, quote_close, tick_volume, quote_volume
FROM r WHERE reason IS NOT NULL
"""

CLOSE_LAG_FEATURES_SQL = f"""
SELECT sec_code, trade_date, close,
       lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2,
       lag(close, 3) OVER w AS close_lag_3,
       CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w - 1 END AS ret_1,
       CASE WHEN count(*) OVER w5 = 5 THEN avg(close) OVER w5 END AS mean_5,
       CASE WHEN count(*) OVER w5 = 5 THEN stddev_samp(close) OVER w5 END AS std_5
FROM ({TICK_DAILY_BARS_SQL})
WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date),
       w5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 4 PRECEDING)
"""

PRICE_JUMPS_SQL = f"""
WITH p AS (SELECT *, lag(price) OVER (PARTITION BY sec_code, CAST(trade_time AS DATE)
                                      ORDER BY trade_time, tick_id) AS prev_price
           FROM ({GOOD_TICKS_SQL}))
SELECT tick_id, sec_code, trade_time, price, prev_price, price / prev_price - 1 AS change
FROM p WHERE prev_price IS NOT NULL AND abs(price / prev_price - 1) >= 0.02
"""

TRADING_HALTS_SQL = f"""
WITH g AS (SELECT sec_code, trade_time AS t, date_trunc('day', trade_time) AS d FROM ({GOOD_TICKS_SQL})),
m AS (SELECT sec_code, d, t FROM g WHERE t BETWEEN d + INTERVAL 570 MINUTE AND d + INTERVAL 690 MINUTE
                                      OR t BETWEEN d + INTERVAL 780 MINUTE AND d + INTERVAL 900 MINUTE
      UNION SELECT sec_code, d, d + INTERVAL 570 MINUTE FROM g
      UNION SELECT sec_code, d, d + INTERVAL 900 MINUTE FROM g),
h AS (SELECT sec_code, d, lag(t) OVER (PARTITION BY sec_code, d ORDER BY t) AS halt_start, t AS halt_end FROM m),
o AS (SELECT sec_code, halt_start, halt_end, (epoch_us(halt_end) - epoch_us(halt_start)) / 1e6
             - CASE WHEN halt_start <= d + INTERVAL 690 MINUTE AND halt_end >= d + INTERVAL 780 MINUTE THEN 5400 ELSE 0 END
             AS open_seconds FROM h)
SELECT * FROM o WHERE open_seconds >= 600
"""

JUMP_CONTAGION_SQL = f"""
WITH g AS ({GOOD_TICKS_SQL}),
s AS (SELECT DISTINCT sec_code, trim(industry) AS industry FROM securities WHERE trim(industry) <> ''),
p AS (SELECT *, price / lag(price) OVER (PARTITION BY sec_code, CAST(trade_time AS DATE)
                                         ORDER BY trade_time, tick_id) - 1 AS change FROM g),
j AS (SELECT tick_id, sec_code, trade_time, change FROM p WHERE abs(change) >= 0.01),
x AS (SELECT j.tick_id, g.sec_code,
             arg_max(g.price, (g.trade_time, g.tick_id)) FILTER (g.trade_time > j.trade_time)
             / arg_max(g.price, (g.trade_time, g.tick_id)) FILTER (g.trade_time <= j.trade_time) - 1 AS ret,
             sum(g.volume) FILTER (g.trade_time > j.trade_time) AS after,
             sum(g.volume) FILTER (g.trade_time <= j.trade_time
                                   AND g.trade_time > j.trade_time - INTERVAL 5 MINUTE) AS before
      FROM j JOIN s a ON a.sec_code = j.sec_code
             JOIN s b ON b.industry = a.industry AND b.sec_code <> j.sec_code
             JOIN g ON g.sec_code = b.sec_code AND CAST(g.trade_time AS DATE) = CAST(j.trade_time AS DATE)
                   AND g.trade_time <= j.trade_time + INTERVAL 5 MINUTE
      GROUP BY 1, 2)
SELECT j.tick_id, j.sec_code, j.trade_time, j.change, count(x.ret) AS n_peers, avg(x.ret) AS mean_ret,
       CAST(coalesce(sum(x.before), 0) AS BIGINT) AS volume_before,
       CAST(coalesce(sum(x.after), 0) AS BIGINT) AS volume_after
FROM j LEFT JOIN x ON x.tick_id = j.tick_id GROUP BY ALL
"""

VOLUME_SPIKES_SQL = f"""
WITH w AS (SELECT sec_code, CAST(trade_time AS DATE) AS d,
                  time_bucket(INTERVAL 5 MINUTE, trade_time) AS window_start, sum(volume) AS volume
           FROM ({GOOD_TICKS_SQL}) GROUP BY 1, 2, 3),
h AS (SELECT *, avg(volume) OVER (PARTITION BY sec_code, d ORDER BY window_start
                                  ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS baseline,
             count(*) OVER (PARTITION BY sec_code, d ORDER BY window_start
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before
      FROM w)
SELECT sec_code, window_start, CAST(volume AS BIGINT) AS volume, baseline
FROM h WHERE n_before >= 3 AND volume > 5 * baseline
"""

TOP_TRADED_SQL = f"""
WITH c AS (SELECT sec_code, count(*) AS est_count FROM ({GOOD_TICKS_SQL}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY est_count DESC, sec_code) AS INTEGER) AS rank,
       sec_code, est_count
FROM c QUALIFY rank <= 20
"""


# --- jobs -------------------------------------------------------------------------

def _good(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.good_ticks(MarketData(spark, base_dir).table("ticks"))


def good_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated good ticks computed in one batch (same rows as the stream's table)."""
    return _good(spark, base_dir)


MONTH_FILES = 16


def write_daily_bar_table(bars: DataFrame, path: str) -> DataFrame:
    """Daily bars keyed by (sec_code, trade_date), partitioned by trade month."""
    (bars.withColumn("month", F.date_format("trade_date", "yyyy-MM"))
     .repartition("month", F.pmod(F.xxhash64("sec_code"), F.lit(MONTH_FILES)))  # several tasks a month
     .sortWithinPartitions("sec_code", "trade_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(path))
    return bars.sparkSession.read.parquet(path).drop("month")


def write_minute_bar_table(bars: DataFrame, path: str) -> DataFrame:
    """Minute bars partitioned by trade date (a rerun replaces only the days it wrote)."""
    (bars.withColumn("trade_date", F.to_date("bar_start"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trade_date").parquet(path))
    return bars.sparkSession.read.parquet(path).drop("trade_date")


def tick_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily bars from good ticks, written as a table and read back."""
    out = run_folder(spark, "tick_daily_bars")
    return write_daily_bar_table(tk.daily_bars(_good(spark, base_dir)), f"{out}/daily_bars")


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minute bars from good ticks, written as a table partitioned by trade date and read back."""
    out = run_folder(spark, "minute_bars")
    return write_minute_bar_table(tk.minute_bars(_good(spark, base_dir)), f"{out}/minute_bars")


def order_flow_imbalance(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.order_flow_imbalance(_good(spark, base_dir))


def intraday_volume_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.intraday_volume_profile(_good(spark, base_dir))


def late_tick_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.late_tick_report(MarketData(spark, base_dir).table("ticks"))


def large_order_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.large_order_flow(_good(spark, base_dir))


def tick_quote_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return tk.tick_quote_reconcile(tk.daily_bars(tk.good_ticks(md.table("ticks"))), md.clean_quotes)


def close_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.close_lag_features(tk.daily_bars(_good(spark, base_dir)))


def price_jump_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-jump alerts over the whole feed in one batch."""
    return tk.price_jumps(_good(spark, base_dir))


def volume_spike_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-spike windows over the whole feed in one batch."""
    return tk.volume_spikes(_good(spark, base_dir))


def approx_trade_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.trade_size_quantiles(_good(spark, base_dir))


def trading_halts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.trading_halts(good_ticks(spark, base_dir))


def jump_contagion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peers' returns and volumes around every price jump of one percent or more."""
    return tk.jump_contagion(good_ticks(spark, base_dir), MarketData(spark, base_dir).table("securities"))


def approx_top_traded(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.top_traded(_good(spark, base_dir))


def approx_active_securities_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    return tk.active_securities_per_minute(_good(spark, base_dir))


def approx_return_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate cross-sectional return quantiles of each day's clean quotes."""
    probs = [0.01, 0.05, 0.5, 0.95, 0.99]
    r = MarketData(spark, base_dir).clean_quotes.select("trade_date", simple_return().alias("r"))
    q = (r.groupBy("trade_date")
         .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("r", probs, accuracy).alias("q")))
    return q.select("trade_date", "n", *[F.col("q")[i].alias(name) for i, name in
                                         enumerate(["q01", "q05", "q50", "q95", "q99"])])
