"""Jobs that check stored market data: quote versions, price adjustments, index weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import audit
from lodestar.operators import fundamentals as fund
from lodestar.plans.daily import ADJUSTED_BARS_SQL, INVALID_REASON_SQL, PARSE_DATE_SQL
from lodestar.plans.fundamentals import DIVIDEND_EVENTS_SQL
from lodestar.plans.market import MarketData
from lodestar.plans.universe import INDEX_RETURN_FROM_WEIGHTS_SQL, index_return_from_weights

# --- reference statements ---------------------------------------------------------

_VALUES = "open, high, low, close, pre_close, change, pct_chg, vol, amount"

QUOTE_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, {_VALUES}, fetched_at
           FROM daily_quotes),
p AS (SELECT *, row({_VALUES}) IS NOT DISTINCT FROM lag(row({_VALUES})) OVER w AS same
      FROM d WHERE trade_date IS NOT NULL WINDOW w AS (PARTITION BY sec_code, trade_date ORDER BY fetched_at)),
v AS (SELECT * EXCLUDE (same), row_number() OVER w AS version_no, lead(fetched_at) OVER w AS valid_to
      FROM p WHERE NOT same WINDOW w AS (PARTITION BY sec_code, trade_date ORDER BY fetched_at)),
cs AS (SELECT cal_date, max(is_open) = 1 AS is_open_day FROM trade_calendar GROUP BY cal_date)
SELECT sec_code, trade_date, CAST(version_no AS INTEGER) AS version_no, {_VALUES}, fetched_at AS valid_from, valid_to,
       ({INVALID_REASON_SQL}) IS NULL AS is_valid
FROM v LEFT JOIN cs ON trade_date = cal_date
"""

# What n dividends leave of a price p is (p - sum of cash_i * shares before i) / shares after n.
CORPORATE_ACTION_AUDIT_SQL = f"""
WITH b AS (SELECT sec_code, trade_date, adj_factor, lag(trade_date) OVER w AS p_date, lag(close) OVER w AS p,
                  lag(adj_factor) OVER w AS p_factor
           FROM ({ADJUSTED_BARS_SQL}) WINDOW w AS (PARTITION BY sec_code ORDER BY trade_date)),
e AS (SELECT b.sec_code, b.trade_date, cash_div_tax AS cash, 1 + stk_div AS grow,
             product(1 + stk_div) OVER (PARTITION BY b.sec_code, b.trade_date ORDER BY ex_date) AS shares
      FROM b JOIN ({DIVIDEND_EVENTS_SQL}) d ON d.sec_code = b.sec_code AND ex_date > p_date AND ex_date <= trade_date),
s AS (SELECT sec_code, trade_date, count(*) AS n, sum(cash * shares / grow) AS cash, max(shares) AS shares FROM e GROUP BY ALL),
r AS (SELECT b.sec_code, b.trade_date, CAST(coalesce(n, 0) AS INTEGER) AS n_events,
             CASE WHEN n IS NULL THEN 1.0::DOUBLE WHEN p > cash THEN p / ((p - cash) / shares) END AS expected_ratio,
             CASE WHEN adj_factor > 0 AND p_factor > 0 THEN adj_factor / p_factor END AS factor_ratio
      FROM b LEFT JOIN s USING (sec_code, trade_date) WHERE p_date IS NOT NULL)
SELECT *, CASE WHEN abs(factor_ratio / expected_ratio - 1) <= 0.005 THEN 'ok'
               WHEN factor_ratio IS NULL OR factor_ratio = 1 THEN 'missing_factor'
               WHEN n_events = 0 THEN 'missing_dividend' ELSE 'mismatch' END AS status
FROM r WHERE n_events > 0 OR factor_ratio <> 1
"""

INDEX_TRACKING_ERROR_SQL = f"""
WITH p AS (SELECT DISTINCT index_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, level AS published
           FROM index_levels WHERE level > 0),
r AS (SELECT index_code, trade_date, lag(trade_date) OVER w AS prev_date, published / lag(published) OVER w - 1 AS published_ret,
             level / lag(level) OVER w - 1 AS rebuilt_ret
      FROM p JOIN ({INDEX_RETURN_FROM_WEIGHTS_SQL}) USING (index_code, trade_date)
      WINDOW w AS (PARTITION BY index_code ORDER BY trade_date))
SELECT *, rebuilt_ret - published_ret AS diff FROM r WHERE prev_date IS NOT NULL
"""


# --- jobs -------------------------------------------------------------------------

def quote_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quotes as they were known at any past moment."""
    md = MarketData(spark, base_dir)
    return audit.quote_versions(md.table("daily_quotes"), md.calendar)


def corporate_action_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each change of an adjustment factor agrees with the dividends behind it."""
    md = MarketData(spark, base_dir)
    return audit.corporate_actions(md.adjusted_bars, fund.dividend_events(md.table("dividends")))


def index_tracking_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far index returns rebuilt from weights are from the published ones."""
    return audit.tracking_error(MarketData(spark, base_dir).table("index_levels"), index_return_from_weights(spark, base_dir))
