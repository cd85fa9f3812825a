"""Daily bar jobs: curated quotes, adjusted prices and technical indicators.

Each job has a DuckDB statement beside it (``*_SQL``) stating the same result
over the raw tables registered as views under their own names; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import indicators as ind
from lodestar.operators import quotes
from lodestar.plans.market import MarketData

# --- reference statements ---------------------------------------------------------

PARSE_DATE_SQL = ("coalesce(try_strptime(trim({c}), '%Y%m%d'), "
                  "try_strptime(trim({c}), '%Y-%m-%d'))::DATE")

CLEAN_QUOTES_SQL = f"""
WITH parsed AS (
  SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date,
         open, high, low, close, pre_close, change, pct_chg, vol, amount, fetched_at
  FROM daily_quotes),
kept AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY sec_code, trade_date ORDER BY fetched_at DESC) = 1),
open_day AS (SELECT cal_date FROM trade_calendar GROUP BY cal_date HAVING max(is_open) = 1)
SELECT * FROM kept
WHERE trade_date IN (SELECT cal_date FROM open_day)
  AND open > 0 AND high > 0 AND low > 0 AND close > 0 AND pre_close > 0
  AND low <= least(open, close) AND high >= greatest(open, close)
  AND vol >= 0 AND amount >= 0
"""

# First validation rule a kept quote breaks (columns of the quote, ``is_open_day`` of its date).
INVALID_REASON_SQL = """
CASE WHEN trade_date IS NULL THEN 'bad_date'
     WHEN NOT coalesce(is_open_day, false) THEN 'closed_day'
     WHEN NOT (coalesce(open > 0, false) AND coalesce(high > 0, false) AND coalesce(low > 0, false)
               AND coalesce(close > 0, false) AND coalesce(pre_close > 0, false)) THEN 'bad_price'
     WHEN low > least(open, close) OR high < greatest(open, close) THEN 'high_low'
     WHEN NOT coalesce(vol >= 0 AND amount >= 0, false) THEN 'bad_volume' END"""

_KEPT_WITH_REASON_SQL = f"""
WITH parsed AS (
  SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date,
         open, high, low, close, pre_close, change, pct_chg, vol, amount, fetched_at
  FROM daily_quotes),
kept AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY sec_code, trade_date ORDER BY fetched_at DESC) = 1),
cs AS (SELECT cal_date, max(is_open) = 1 AS is_open_day FROM trade_calendar GROUP BY cal_date)
SELECT kept.*, cs.cal_date IS NOT NULL AND NOT cs.is_open_day AS closed,
       {INVALID_REASON_SQL} AS invalid_reason
FROM kept LEFT JOIN cs ON kept.trade_date = cs.cal_date
"""

QUOTE_QUARANTINE_SQL = f"""
SELECT sec_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount,
       fetched_at, invalid_reason
FROM ({_KEPT_WITH_REASON_SQL}) WHERE invalid_reason IS NOT NULL
"""

QUOTE_QUALITY_REPORT_SQL = f"""
WITH parsed AS (
  SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date,
         open, high, low, close, pre_close, change, pct_chg, vol, amount, fetched_at
  FROM daily_quotes),
d AS (SELECT *, count(*) AS copies FROM parsed GROUP BY ALL),
k AS (SELECT sec_code, trade_date, sum(copies) AS n_rows, count(*) AS n_distinct,
             sum(CASE WHEN CAST(fetched_at AS DATE) > trade_date + 1 THEN copies ELSE 0 END) AS n_late
      FROM d GROUP BY sec_code, trade_date),
kv AS ({_KEPT_WITH_REASON_SQL})
SELECT k.trade_date, CAST(sum(k.n_rows) AS BIGINT) AS n_rows, count(DISTINCT k.sec_code) AS n_keys,
       CAST(sum(k.n_rows) - sum(k.n_distinct) AS BIGINT) AS n_repeats,
       count(CASE WHEN k.n_distinct > 1 THEN 1 END) AS n_corrected,
       CAST(sum(k.n_late) AS BIGINT) AS n_late,
       count(CASE WHEN kv.invalid_reason IS NOT NULL THEN 1 END) AS n_invalid,
       count(CASE WHEN kv.closed THEN 1 END) AS n_closed_day
FROM k JOIN kv ON k.sec_code = kv.sec_code AND k.trade_date IS NOT DISTINCT FROM kv.trade_date
GROUP BY k.trade_date
"""

ADJUSTED_WITH_VOLUME_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}),
af AS (SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, adj_factor
       FROM adj_factors),
lastf AS (SELECT sec_code, arg_max(adj_factor, trade_date) AS last_factor FROM af GROUP BY sec_code),
j AS (SELECT cq.*, af.adj_factor FROM cq ASOF LEFT JOIN af
      ON cq.sec_code = af.sec_code AND cq.trade_date >= af.trade_date)
SELECT j.sec_code, j.trade_date, j.close, j.adj_factor,
       j.open * (j.adj_factor / l.last_factor) AS qfq_open,
       j.high * (j.adj_factor / l.last_factor) AS qfq_high,
       j.low * (j.adj_factor / l.last_factor) AS qfq_low,
       j.close * (j.adj_factor / l.last_factor) AS qfq_close,
       j.close * j.adj_factor AS hfq_close,
       j.vol, j.amount
FROM j LEFT JOIN lastf l USING (sec_code)
"""

ADJUSTED_BARS_SQL = f"""
SELECT sec_code, trade_date, close, adj_factor, qfq_open, qfq_high, qfq_low, qfq_close, hfq_close
FROM ({ADJUSTED_WITH_VOLUME_SQL})
"""

SERIES_SQL = f"SELECT * FROM ({ADJUSTED_WITH_VOLUME_SQL}) WHERE qfq_close IS NOT NULL"

MOVING_AVERAGES_SQL = f"""
SELECT sec_code, trade_date, qfq_close,
  CASE WHEN count(*) OVER w5 = 5 THEN avg(qfq_close) OVER w5 END AS ma5,
  CASE WHEN count(*) OVER w10 = 10 THEN avg(qfq_close) OVER w10 END AS ma10,
  CASE WHEN count(*) OVER w20 = 20 THEN avg(qfq_close) OVER w20 END AS ma20,
  CASE WHEN count(*) OVER w60 = 60 THEN avg(qfq_close) OVER w60 END AS ma60
FROM ({SERIES_SQL})
WINDOW w5 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 4 PRECEDING),
       w10 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 9 PRECEDING),
       w20 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 19 PRECEDING),
       w60 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 59 PRECEDING)
"""

MA_CROSS_SIGNALS_SQL = f"""
WITH m AS (SELECT *, lag(ma5) OVER w AS p5, lag(ma20) OVER w AS p20
           FROM ({MOVING_AVERAGES_SQL}) WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)),
s AS (SELECT *, CASE WHEN ma5 IS NULL OR ma20 IS NULL OR p5 IS NULL OR p20 IS NULL THEN NULL
                     WHEN p5 <= p20 AND ma5 > ma20 THEN 'golden'
                     WHEN p5 >= p20 AND ma5 < ma20 THEN 'death' END AS signal FROM m)
SELECT sec_code, trade_date, signal, ma5, ma20 FROM s WHERE signal IS NOT NULL
"""

RSI_14_SQL = f"""
WITH d AS (SELECT sec_code, trade_date,
                  qfq_close - lag(qfq_close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS d
           FROM ({SERIES_SQL})),
g AS (SELECT sec_code, trade_date, count(d) OVER w AS n,
             sum(CASE WHEN d > 0 THEN d ELSE 0 END) OVER w AS gain,
             sum(CASE WHEN d < 0 THEN -d ELSE 0 END) OVER w AS loss
      FROM d WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date ROWS 13 PRECEDING))
SELECT sec_code, trade_date,
       CASE WHEN n = 14 AND gain + loss <> 0 THEN 100 * gain / (gain + loss) END AS rsi
FROM g
"""

BOLLINGER_BANDS_SQL = f"""
WITH b AS (SELECT sec_code, trade_date, qfq_close,
                  CASE WHEN count(*) OVER w = 20 THEN avg(qfq_close) OVER w END AS mid,
                  CASE WHEN count(*) OVER w = 20 THEN stddev_pop(qfq_close) OVER w END AS sd
           FROM ({SERIES_SQL})
           WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date ROWS 19 PRECEDING)),
u AS (SELECT *, mid + 2 * sd AS upper, mid - 2 * sd AS lower FROM b)
SELECT sec_code, trade_date, mid, upper, lower,
       CASE WHEN upper <> lower THEN (qfq_close - lower) / (upper - lower) END AS pct_b
FROM u
"""

AVERAGE_TRUE_RANGE_SQL = f"""
WITH p AS (SELECT *, lag(qfq_close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS pc
           FROM ({SERIES_SQL})),
t AS (SELECT *, CASE WHEN pc IS NULL THEN qfq_high - qfq_low
                     ELSE greatest(qfq_high - qfq_low, abs(qfq_high - pc), abs(qfq_low - pc))
                END AS tr FROM p),
a AS (SELECT *, CASE WHEN count(*) OVER w = 14 THEN avg(tr) OVER w END AS atr
      FROM t WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date ROWS 13 PRECEDING))
SELECT sec_code, trade_date, tr, atr, 100 * atr / qfq_close AS natr FROM a
"""

ON_BALANCE_VOLUME_SQL = f"""
WITH p AS (SELECT *, lag(qfq_close) OVER (PARTITION BY sec_code ORDER BY trade_date) AS pc
           FROM ({SERIES_SQL}))
SELECT sec_code, trade_date,
       sum(CASE WHEN pc IS NULL THEN 0 WHEN qfq_close > pc THEN vol
                WHEN qfq_close < pc THEN -vol ELSE 0 END)
         OVER (PARTITION BY sec_code ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS obv
FROM p
"""

NEW_52W_HIGH_SQL = f"""
WITH h AS (SELECT sec_code, trade_date, qfq_close,
                  max(qfq_close) OVER w AS prior_high, count(*) OVER w AS n_prior
           FROM ({SERIES_SQL})
           WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date
                        ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
SELECT sec_code, trade_date, qfq_close, prior_high FROM h
WHERE n_prior = 250 AND qfq_close > prior_high
"""

ROLLING_VOLATILITY_SQL = f"""
WITH r AS (SELECT sec_code, trade_date, close / pre_close - 1 AS r FROM ({CLEAN_QUOTES_SQL}))
SELECT sec_code, trade_date,
       CASE WHEN count(*) OVER w20 = 20 THEN stddev_samp(r) OVER w20 * sqrt(242) END AS vol_20,
       CASE WHEN count(*) OVER w60 = 60 THEN stddev_samp(r) OVER w60 * sqrt(242) END AS vol_60
FROM r
WINDOW w20 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 19 PRECEDING),
       w60 AS (PARTITION BY sec_code ORDER BY trade_date ROWS 59 PRECEDING)
"""

MACD_SQL = f"""
WITH RECURSIVE s AS (
  SELECT sec_code, trade_date, qfq_close,
         row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS rn
  FROM ({SERIES_SQL})),
r AS (
  SELECT sec_code, rn, trade_date, qfq_close AS e12, qfq_close AS e26, CAST(0 AS DOUBLE) AS dea
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.sec_code, s.rn, s.trade_date,
         (2.0 / 13) * s.qfq_close + (1 - 2.0 / 13) * r.e12,
         (2.0 / 27) * s.qfq_close + (1 - 2.0 / 27) * r.e26,
         0.2 * (((2.0 / 13) * s.qfq_close + (1 - 2.0 / 13) * r.e12)
                - ((2.0 / 27) * s.qfq_close + (1 - 2.0 / 27) * r.e26)) + 0.8 * r.dea
  FROM r JOIN s ON s.sec_code = r.sec_code AND s.rn = r.rn + 1)
SELECT sec_code, trade_date, e12 - e26 AS dif, dea, 2 * ((e12 - e26) - dea) AS hist FROM r
"""

KDJ_INDICATOR_SQL = f"""
WITH RECURSIVE w AS (
  SELECT sec_code, trade_date, qfq_close,
         max(qfq_high) OVER v AS h, min(qfq_low) OVER v AS l,
         row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS rn
  FROM ({SERIES_SQL})
  WINDOW v AS (PARTITION BY sec_code ORDER BY trade_date ROWS 8 PRECEDING)),
s AS (SELECT *, CASE WHEN h = l THEN 50.0 ELSE 100 * (qfq_close - l) / (h - l) END AS rsv FROM w),
r AS (
  SELECT sec_code, rn, trade_date, 2.0 / 3 * 50 + 1.0 / 3 * rsv AS k,
         2.0 / 3 * 50 + 1.0 / 3 * (2.0 / 3 * 50 + 1.0 / 3 * rsv) AS d
  FROM s WHERE rn = 1
  UNION ALL
  SELECT s.sec_code, s.rn, s.trade_date, 2.0 / 3 * r.k + 1.0 / 3 * s.rsv,
         2.0 / 3 * r.d + 1.0 / 3 * (2.0 / 3 * r.k + 1.0 / 3 * s.rsv)
  FROM r JOIN s ON s.sec_code = r.sec_code AND s.rn = r.rn + 1)
SELECT sec_code, trade_date, k, d, 3 * k - 2 * d AS j FROM r
"""

MAX_DRAWDOWN_SQL = f"""
WITH s AS (SELECT sec_code, trade_date, qfq_close,
                  max(qfq_close) OVER (PARTITION BY sec_code ORDER BY trade_date
                                       ROWS UNBOUNDED PRECEDING) AS peak
           FROM ({SERIES_SQL})),
d AS (SELECT *, 1 - qfq_close / peak AS dd FROM s),
t AS (SELECT sec_code, max(dd) AS max_dd, arg_min(trade_date, (-dd, trade_date)) AS trough_date,
             arg_min(peak, (-dd, trade_date)) AS peak_close
      FROM d GROUP BY sec_code)
SELECT t.sec_code, t.max_dd,
       (SELECT min(s.trade_date) FROM s WHERE s.sec_code = t.sec_code
          AND s.trade_date <= t.trough_date AND s.qfq_close = t.peak_close) AS peak_date,
       t.trough_date
FROM t
"""

UP_STREAKS_SQL = f"""
WITH t AS (SELECT sec_code, trade_date, close > pre_close AS up,
                  row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS rn
           FROM ({CLEAN_QUOTES_SQL})),
u AS (SELECT *, rn - row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS run
      FROM t WHERE up),
runs AS (SELECT sec_code, run, count(*) AS len, min(trade_date) AS start_date,
                max(trade_date) AS end_date FROM u GROUP BY sec_code, run)
SELECT sec_code, CAST(arg_min(len, (-len, start_date)) AS INTEGER) AS longest,
       arg_min(start_date, (-len, start_date)) AS start_date,
       arg_min(end_date, (-len, start_date)) AS end_date,
       CAST(count(*) AS INTEGER) AS n_runs
FROM runs GROUP BY sec_code
"""

WEEKLY_BARS_SQL = f"""
SELECT sec_code, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min(qfq_open, trade_date) AS open, max(qfq_high) AS high, min(qfq_low) AS low,
       arg_max(qfq_close, trade_date) AS close, sum(vol) AS vol, sum(amount) AS amount,
       CAST(count(*) AS INTEGER) AS n_days, max(trade_date) AS last_date
FROM ({SERIES_SQL}) GROUP BY 1, 2
"""


# --- jobs -------------------------------------------------------------------------

def ingest_daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated daily bars: one valid latest version per security and day."""
    return MarketData(spark, base_dir).clean_quotes


def quarantined_daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest versions that failed validation, with the first rule they broke."""
    md = MarketData(spark, base_dir)
    return quotes.quarantined_quotes(md.table("daily_quotes"), md.calendar)


def quote_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return quotes.quote_quality_report(md.table("daily_quotes"), md.calendar)


def build_adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return MarketData(spark, base_dir).adjusted_bars


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.moving_averages(MarketData(spark, base_dir).adjusted_series())


def ma_cross_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.ma_cross_signals(moving_averages(spark, base_dir))


def rsi_14(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.rsi(MarketData(spark, base_dir).adjusted_series(), 14)


def macd(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.macd(MarketData(spark, base_dir).adjusted_series())


def kdj_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.kdj(MarketData(spark, base_dir).adjusted_series())


def bollinger_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.bollinger_bands(MarketData(spark, base_dir).adjusted_series())


def average_true_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.average_true_range(MarketData(spark, base_dir).adjusted_series())


def on_balance_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.on_balance_volume(MarketData(spark, base_dir).adjusted_series(keep=("vol",)))


def new_52w_high(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.new_highs(MarketData(spark, base_dir).adjusted_series(), 250)


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.rolling_volatility(MarketData(spark, base_dir).clean_quotes)


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.max_drawdown(MarketData(spark, base_dir).adjusted_series())


def up_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.up_streaks(MarketData(spark, base_dir).clean_quotes)


def weekly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return ind.weekly_bars(MarketData(spark, base_dir).adjusted_series(keep=("vol", "amount")))
