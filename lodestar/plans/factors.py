"""Jobs on return factors, event studies, drawdowns and index value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import factors
from lodestar.operators import fundamentals as fund
from lodestar.operators.features import FEATURES
from lodestar.plans.daily import CLEAN_QUOTES_SQL, PARSE_DATE_SQL, SERIES_SQL
from lodestar.plans.market import MarketData
from lodestar.plans.research import BUILD_DAILY_FEATURES_SQL, build_daily_features
from lodestar.plans.universe import (INDEX_RETURN_FROM_WEIGHTS_SQL, NUMBERED_OPEN_DAYS_SQL, OPEN_DAYS_SQL,
                                     index_return_from_weights)

# --- reference statements ---------------------------------------------------------

DRAWDOWN_EPISODES_SQL = f"""
WITH s AS (SELECT sec_code, trade_date, qfq_close, max(qfq_close) OVER (w ROWS UNBOUNDED PRECEDING) AS peak,
                  lag(trade_date) OVER w AS before, lead(trade_date) OVER w AS after, row_number() OVER w AS i
           FROM ({SERIES_SQL}) WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)),
b AS (SELECT *, i - row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS run FROM s WHERE qfq_close < peak)
SELECT sec_code, min(before) AS peak_date, arg_min(trade_date, (qfq_close, trade_date)) AS trough_date,
       last(after ORDER BY trade_date) AS recovery_date, 1 - min(qfq_close) / min(peak) AS depth, CAST(count(*) AS INTEGER) AS n_rows
FROM b GROUP BY sec_code, run
"""

SIZE_VALUE_FACTOR_RETURNS_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), od AS ({OPEN_DAYS_SQL}),
f AS (SELECT max(cal_date) AS formed FROM od GROUP BY date_trunc('month', cal_date)),
q AS (SELECT f.formed, m.sec_code, m.circ_mv AS w, count(*) OVER (PARTITION BY formed) AS n,
             row_number() OVER (PARTITION BY formed ORDER BY m.circ_mv, m.sec_code) AS i,
             row_number() OVER (PARTITION BY formed ORDER BY m.pb DESC, m.sec_code) AS j
      FROM daily_metrics m JOIN f ON {PARSE_DATE_SQL.format(c='m.trade_date')} = formed
      JOIN cq ON cq.sec_code = m.sec_code AND cq.trade_date = formed WHERE m.circ_mv > 0 AND m.pb > 0),
d AS (SELECT cal_date, (SELECT max(formed) FROM f WHERE formed < cal_date) AS formed FROM od),
h AS (SELECT d.cal_date, w, close / pre_close - 1 AS r, i <= n // 2 AS small,
             CASE WHEN j <= 3 * n // 10 THEN 'g' WHEN j > n - 3 * n // 10 THEN 'v' ELSE 'n' END AS style
      FROM d JOIN q USING (formed) JOIN cq ON cq.sec_code = q.sec_code AND cq.trade_date = d.cal_date),
p AS (SELECT cal_date, sum(w * r) / sum(w) AS mkt,
             {", ".join(f"sum(w * r) FILTER ({no} small AND style = '{k}') / sum(w) FILTER ({no} small AND style = '{k}') AS {size}{k}"
                        for size, no in (("s", ""), ("b", "NOT")) for k in "gnv")}
      FROM h GROUP BY cal_date)
SELECT d.cal_date AS trade_date, mkt, (sg + sn + sv) / 3 - (bg + bn + bv) / 3 AS smb, (sv + bv) / 2 - (sg + bg) / 2 AS hml
FROM d LEFT JOIN p USING (cal_date) WHERE d.formed IS NOT NULL
"""

SECTOR_NEUTRAL_ZSCORE_SQL = f"""
WITH s AS (SELECT sec_code, regexp_replace(industry, '^\\s+|\\s+$', '', 'g') AS industry FROM securities)
SELECT sec_code, trade_date, industry,
       {", ".join(f'''CASE WHEN {c} IS NULL THEN NULL WHEN min({c}) OVER g = max({c}) OVER g THEN 0
         ELSE greatest(-3, least(3, ({c} - avg({c}) OVER g) / stddev_pop({c}) OVER g)) END AS z_{c}''' for c in FEATURES)}
FROM ({BUILD_DAILY_FEATURES_SQL}) JOIN s USING (sec_code) WHERE industry <> ''
WINDOW g AS (PARTITION BY industry, trade_date)
"""

_PREFERRED = ("(update_flag = 1) DESC, net_profit DESC NULLS LAST, revenue DESC NULLS LAST, total_assets DESC NULLS LAST, "
              "total_equity DESC NULLS LAST, basic_eps DESC NULLS LAST")

EARNINGS_EVENT_STUDY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM financials), cq AS ({CLEAN_QUOTES_SQL}),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY sec_code, end_date ORDER BY ann_date, {_PREFERRED}) = 1),
p AS (SELECT e.sec_code, e.end_date, v.* EXCLUDE (sec_code, end_date) FROM e JOIN v ON v.sec_code = e.sec_code
        AND v.end_date = e.end_date - INTERVAL 1 YEAR AND v.ann_date <= e.ann_date),
b AS (SELECT sec_code, end_date, net_profit AS earlier FROM p
      QUALIFY row_number() OVER (PARTITION BY sec_code, end_date ORDER BY ann_date DESC, {_PREFERRED}) = 1),
r AS (SELECT sec_code, trade_date, row_number() OVER (PARTITION BY sec_code ORDER BY trade_date) AS i,
             close / pre_close - 1 - avg(close / pre_close - 1) OVER (PARTITION BY trade_date) AS ar FROM cq),
z AS (SELECT e.sec_code, e.end_date, CASE WHEN e.net_profit > earlier THEN 'up' WHEN e.net_profit < earlier THEN 'down'
                                          ELSE 'other' END AS profit,
             (SELECT min(i) FROM r WHERE r.sec_code = e.sec_code AND r.trade_date > e.ann_date) AS i
      FROM e LEFT JOIN b USING (sec_code, end_date)),
w AS (SELECT profit, CAST(r.i - z.i AS INTEGER) AS day, ar FROM z JOIN r ON r.sec_code = z.sec_code AND r.i BETWEEN z.i - 5 AND z.i + 10
      QUALIFY count(*) OVER (PARTITION BY z.sec_code, z.end_date) = 16),
m AS (SELECT profit, day, count(*) AS n, avg(ar) AS mean_ar FROM w GROUP BY profit, day)
SELECT *, sum(mean_ar) OVER (PARTITION BY profit ORDER BY day) AS cum_ar FROM m
"""

INDEX_VALUE_AT_RISK_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), od AS ({NUMBERED_OPEN_DAYS_SQL}),
s AS (SELECT index_code, con_code, {PARSE_DATE_SQL.format(c='trade_date')} AS snap, weight FROM index_weights),
d AS (SELECT i.index_code, od.cal_date, od.day_no,
             (SELECT max(snap) FROM s WHERE s.index_code = i.index_code AND snap <= od.cal_date) AS snap
      FROM (SELECT DISTINCT index_code FROM s) i, od),
c AS (SELECT s.index_code, s.snap, od.day_no, sum(weight * (close / pre_close - 1)) / sum(weight) AS ret
      FROM s JOIN cq ON cq.sec_code = s.con_code JOIN od ON od.cal_date = cq.trade_date GROUP BY ALL),
h AS (SELECT d.index_code, d.cal_date, d.day_no, list_sort(list(coalesce(c.ret, 0))) AS lowest
      FROM d JOIN od ON od.day_no BETWEEN d.day_no - 249 AND d.day_no
      LEFT JOIN c ON c.index_code = d.index_code AND c.snap = d.snap AND c.day_no = od.day_no
      WHERE d.snap IS NOT NULL AND d.day_no >= 250 GROUP BY ALL),
n AS (SELECT index_code, day_no - 1 AS day_no, ret AS next_ret FROM ({INDEX_RETURN_FROM_WEIGHTS_SQL}) JOIN od ON cal_date = trade_date)
SELECT index_code, cal_date AS trade_date, -lowest[3] AS var_99, -(lowest[1] + lowest[2] + lowest[3]) / 3 AS es_99, next_ret,
       next_ret < lowest[3] AS breach
FROM h LEFT JOIN n USING (index_code, day_no)
"""


# --- jobs -------------------------------------------------------------------------

def drawdown_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth, length and recovery of every fall below an earlier peak."""
    return factors.drawdown_episodes(MarketData(spark, base_dir).adjusted_series())


def size_value_factor_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily market, size and value factor returns."""
    md = MarketData(spark, base_dir)
    return factors.size_value_factors(md.clean_quotes, md.table("daily_metrics"), md.calendar)


def factor_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the market, size and value factors explain of each security's returns."""
    return factors.factor_exposures(MarketData(spark, base_dir).clean_quotes, size_value_factor_returns(spark, base_dir))


def sector_neutral_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features standardised within industry and day."""
    return factors.sector_zscores(build_daily_features(spark, base_dir), MarketData(spark, base_dir).table("securities"))


def earnings_event_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the market reacts when a company reports a higher or lower profit than a year before."""
    md = MarketData(spark, base_dir)
    events = factors.earnings_events(fund.report_versions(md.table("financials")))
    return factors.event_study(events, md.clean_quotes)


def index_value_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-day value at risk and expected shortfall of each index, held against the next day's return."""
    md = MarketData(spark, base_dir)
    return factors.index_value_at_risk(md.table("index_weights"), md.clean_quotes, md.calendar,
                                       index_return_from_weights(spark, base_dir))
