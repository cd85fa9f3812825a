"""Jobs on financial reports, dividends and valuation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import yyyymmdd_to_date
from lodestar.operators import fundamentals as fund
from lodestar.plans.daily import CLEAN_QUOTES_SQL, PARSE_DATE_SQL
from lodestar.plans.market import MarketData

# --- reference statements ---------------------------------------------------------

LATEST_REPORTS_SQL = """
WITH v AS (SELECT DISTINCT * FROM financials),
r AS (SELECT *, row_number() OVER (PARTITION BY sec_code, end_date
                ORDER BY ann_date DESC, (update_flag = 1) DESC, net_profit DESC NULLS LAST,
                         revenue DESC NULLS LAST, total_assets DESC NULLS LAST,
                         total_equity DESC NULLS LAST, basic_eps DESC NULLS LAST) AS rn,
             min(ann_date) OVER (PARTITION BY sec_code, end_date) AS first_ann_date,
             count(*) OVER (PARTITION BY sec_code, end_date) AS n_versions
      FROM v)
SELECT sec_code, end_date, ann_date, first_ann_date, revenue, net_profit, total_assets,
       total_equity, basic_eps, update_flag, CAST(n_versions AS INTEGER) AS n_versions
FROM r WHERE rn = 1
"""

QUARTERLY_FROM_YTD_SQL = f"""
WITH q AS (SELECT * FROM ({LATEST_REPORTS_SQL})
           WHERE month(end_date) IN (3, 6, 9, 12) AND end_date = last_day(end_date))
SELECT q.sec_code, q.end_date,
       CASE WHEN month(q.end_date) = 3 THEN q.revenue ELSE q.revenue - p.revenue END AS q_revenue,
       CASE WHEN month(q.end_date) = 3 THEN q.net_profit ELSE q.net_profit - p.net_profit END
         AS q_net_profit
FROM q LEFT JOIN q p ON p.sec_code = q.sec_code
  AND p.end_date = last_day(CAST(q.end_date - INTERVAL 3 MONTH AS DATE))
"""

PROFIT_GROWTH_YOY_SQL = f"""
WITH l AS ({LATEST_REPORTS_SQL})
SELECT c.sec_code, c.end_date,
       CASE WHEN p.revenue <> 0 THEN (c.revenue - p.revenue) / abs(p.revenue) END AS revenue_yoy,
       CASE WHEN p.net_profit <> 0 THEN (c.net_profit - p.net_profit) / abs(p.net_profit) END
         AS profit_yoy
FROM l c JOIN l p ON p.sec_code = c.sec_code
  AND p.end_date = CAST(c.end_date - INTERVAL 1 YEAR AS DATE)
"""

FUNDAMENTALS_ASOF_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), v AS (SELECT DISTINCT * FROM financials),
c AS (SELECT cq.sec_code, cq.trade_date, v.end_date, v.ann_date, v.revenue, v.net_profit,
             v.total_equity, v.basic_eps,
             row_number() OVER (PARTITION BY cq.sec_code, cq.trade_date
                                ORDER BY v.end_date DESC, v.ann_date DESC, (v.update_flag = 1) DESC,
                                         v.net_profit DESC NULLS LAST) AS rn
      FROM cq LEFT JOIN v ON v.sec_code = cq.sec_code AND v.ann_date < cq.trade_date)
SELECT sec_code, trade_date, end_date, ann_date, revenue, net_profit, total_equity, basic_eps
FROM c WHERE rn = 1
"""

DIVIDEND_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM dividends WHERE div_proc = '实施' AND ex_date IS NOT NULL)
SELECT sec_code, ex_date, end_date, ann_date, record_date, pay_date, cash_div_tax, stk_div FROM d
QUALIFY row_number() OVER (PARTITION BY sec_code, ex_date
                           ORDER BY ann_date DESC, cash_div_tax DESC, stk_div DESC) = 1
"""

DIVIDEND_YIELD_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), e AS ({DIVIDEND_EVENTS_SQL})
SELECT cq.sec_code, cq.trade_date, coalesce(sum(e.cash_div_tax), 0) AS ttm_cash,
       100 * coalesce(sum(e.cash_div_tax), 0) / cq.close AS dy
FROM cq LEFT JOIN e ON e.sec_code = cq.sec_code
  AND e.ex_date > CAST(cq.trade_date - INTERVAL 365 DAY AS DATE) AND e.ex_date <= cq.trade_date
GROUP BY cq.sec_code, cq.trade_date, cq.close
"""

VALUATION_PERCENTILE_SQL = f"""
WITH m AS (SELECT sec_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, pe_ttm
           FROM daily_metrics),
w AS (SELECT sec_code, trade_date, pe_ttm,
             list_filter(list(pe_ttm) OVER (PARTITION BY sec_code ORDER BY trade_date
                                            ROWS 241 PRECEDING), lambda x: x IS NOT NULL) AS hist
      FROM m)
SELECT sec_code, trade_date, pe_ttm,
       CASE WHEN pe_ttm IS NOT NULL AND len(hist) >= 60
            THEN len(list_filter(hist, lambda x: x <= pe_ttm)) / len(hist) END AS pe_pct
FROM w
"""


# --- jobs -------------------------------------------------------------------------

def ingest_financials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version per security and period (see ``lodestar.plans.ingest`` for the writer)."""
    return fund.latest_reports(fund.report_versions(MarketData(spark, base_dir).table("financials")))


def quarterly_from_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    return fund.quarterly_from_ytd(ingest_financials(spark, base_dir))


def profit_growth_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    return fund.profit_growth_yoy(ingest_financials(spark, base_dir))


def fundamentals_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return fund.fundamentals_asof(md.clean_quotes, fund.report_versions(md.table("financials")))


def dividend_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return fund.dividend_events(MarketData(spark, base_dir).table("dividends"))


def dividend_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return fund.dividend_yield(md.clean_quotes, fund.dividend_events(md.table("dividends")))


def valuation_percentile(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = MarketData(spark, base_dir).table("daily_metrics")
    parsed = metrics.withColumn("trade_date", yyyymmdd_to_date(F.col("trade_date")))
    return fund.valuation_percentile(parsed)
