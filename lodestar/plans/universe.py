"""Jobs on the security master, listing coverage, price limits and indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import calendar as cal
from lodestar.operators import indices, universe
from lodestar.plans.daily import CLEAN_QUOTES_SQL, PARSE_DATE_SQL
from lodestar.plans.market import MarketData

# --- reference statements ---------------------------------------------------------

OPEN_DAYS_SQL = ("SELECT DISTINCT cal_date FROM trade_calendar "
                 "WHERE exchange = 'SSE' AND is_open = 1")

NUMBERED_OPEN_DAYS_SQL = (f"SELECT cal_date, row_number() OVER (ORDER BY cal_date) AS day_no "
                          f"FROM ({OPEN_DAYS_SQL})")

TRADING_DAY_INDEX_SQL = """
WITH c AS (SELECT cal_date, max(is_open) AS is_open FROM trade_calendar
           WHERE exchange = 'SSE' GROUP BY cal_date)
SELECT cal_date, CAST(is_open AS INTEGER) AS is_open,
  CAST(sum(CASE WHEN is_open = 1 THEN 1 ELSE 0 END)
       OVER (ORDER BY cal_date ROWS UNBOUNDED PRECEDING) AS INTEGER) AS day_no,
  max(CASE WHEN is_open = 1 THEN cal_date END)
      OVER (ORDER BY cal_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_open,
  min(CASE WHEN is_open = 1 THEN cal_date END)
      OVER (ORDER BY cal_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_open
FROM c
"""

SUSPENSION_RUNS_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}),
q AS (SELECT c.sec_code, od.day_no FROM ({CLEAN_QUOTES_SQL}) c JOIN od ON c.trade_date = od.cal_date),
g AS (SELECT sec_code, day_no, lead(day_no) OVER (PARTITION BY sec_code ORDER BY day_no) AS nx FROM q)
SELECT g.sec_code, s.cal_date AS start_date, e.cal_date AS end_date,
       CAST(nx - g.day_no - 1 AS INTEGER) AS n_days
FROM g JOIN od s ON s.day_no = g.day_no + 1 JOIN od e ON e.day_no = g.nx - 1
WHERE nx - g.day_no > 1
"""

ACTIVE_UNIVERSE_SQL = f"""
WITH od AS ({OPEN_DAYS_SQL}), cq AS ({CLEAN_QUOTES_SQL}),
l AS (SELECT od.cal_date, count(s.sec_code) AS n_listed FROM od LEFT JOIN securities s
      ON s.list_date <= od.cal_date AND (s.delist_date IS NULL OR s.delist_date > od.cal_date)
      GROUP BY od.cal_date),
n AS (SELECT list_date AS cal_date, count(*) AS n_new FROM securities GROUP BY 1),
q AS (SELECT cq.trade_date AS cal_date, count(*) AS n_quoted FROM cq JOIN securities s USING (sec_code)
      WHERE s.list_date <= cq.trade_date AND (s.delist_date IS NULL OR s.delist_date > cq.trade_date)
      GROUP BY 1)
SELECT l.cal_date AS trade_date, CAST(l.n_listed AS BIGINT) AS n_listed,
       CAST(coalesce(q.n_quoted, 0) AS BIGINT) AS n_quoted,
       CAST(l.n_listed - coalesce(q.n_quoted, 0) AS BIGINT) AS n_silent,
       CAST(coalesce(n.n_new, 0) AS BIGINT) AS n_new
FROM l LEFT JOIN q USING (cal_date) LEFT JOIN n USING (cal_date)
"""

IPO_FIRST_DAYS_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}),
ipo AS (SELECT sec_code, list_date FROM securities WHERE list_date IN ({OPEN_DAYS_SQL})),
q AS (SELECT cq.sec_code, ipo.list_date, cq.trade_date, cq.close / cq.pre_close - 1 AS r,
             row_number() OVER (PARTITION BY cq.sec_code ORDER BY cq.trade_date) AS rn
      FROM cq JOIN ipo USING (sec_code) WHERE cq.trade_date >= ipo.list_date)
SELECT sec_code, list_date, max(CASE WHEN trade_date = list_date THEN r END) AS first_ret,
       CASE WHEN count(*) = 5 THEN product(1 + r) - 1 END AS ret_5
FROM q WHERE rn <= 5 GROUP BY sec_code, list_date
HAVING max(CASE WHEN trade_date = list_date THEN 1 END) = 1
"""

DATA_COMPLETENESS_SQL = f"""
WITH od AS ({OPEN_DAYS_SQL}), cq AS ({CLEAN_QUOTES_SQL}),
e AS (SELECT s.sec_code, count(od.cal_date) AS expected FROM securities s LEFT JOIN od
      ON od.cal_date >= s.list_date AND (s.delist_date IS NULL OR od.cal_date < s.delist_date)
      GROUP BY s.sec_code),
p AS (SELECT s.sec_code,
             count(CASE WHEN cq.trade_date >= s.list_date AND (s.delist_date IS NULL
                        OR cq.trade_date < s.delist_date) THEN 1 END) AS present,
             count(CASE WHEN NOT (cq.trade_date >= s.list_date AND (s.delist_date IS NULL
                        OR cq.trade_date < s.delist_date)) THEN 1 END) AS outside
      FROM securities s LEFT JOIN cq USING (sec_code) GROUP BY s.sec_code)
SELECT e.sec_code, CAST(e.expected AS INTEGER) AS expected, CAST(p.present AS INTEGER) AS present,
       CASE WHEN e.expected > 0 THEN p.present / e.expected END AS coverage,
       CAST(p.outside AS INTEGER) AS outside
FROM e JOIN p USING (sec_code)
"""

FILLED_DAILY_PANEL_SQL = f"""
WITH od AS ({NUMBERED_OPEN_DAYS_SQL}),
q AS (SELECT cq.sec_code, od.day_no, cq.close, cq.vol
      FROM ({CLEAN_QUOTES_SQL}) cq JOIN od ON cq.trade_date = od.cal_date),
sp AS (SELECT sec_code, min(day_no) AS lo, max(day_no) AS hi FROM q GROUP BY 1),
g AS (SELECT sp.sec_code, od.day_no, od.cal_date FROM sp JOIN od ON od.day_no BETWEEN sp.lo AND sp.hi),
j AS (SELECT g.sec_code, g.cal_date, g.day_no, q.close, q.vol FROM g LEFT JOIN q USING (sec_code, day_no))
SELECT sec_code, cal_date AS trade_date,
       last_value(close IGNORE NULLS) OVER w AS close,
       CASE WHEN close IS NULL THEN 0.0 ELSE vol END AS vol,
       close IS NULL AS is_filled,
       CAST(day_no - last_value(CASE WHEN close IS NOT NULL THEN day_no END IGNORE NULLS) OVER w
            AS INTEGER) AS days_since_quote
FROM j WINDOW w AS (PARTITION BY sec_code ORDER BY day_no ROWS UNBOUNDED PRECEDING)
"""

# The reference statement cannot call NFKC normalisation, so it recognises the
# special-treatment prefix in both half-width and full-width letters.
LIMIT_HIT_DAYS_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}),
m AS (SELECT sec_code, list_date,
             regexp_matches(sec_name, '^[\\s　]*[*＊]?[SＳ][TＴ]') AS is_st FROM securities),
q AS (SELECT cq.*, CAST(CASE WHEN m.is_st THEN 0.05 WHEN cq.sec_code LIKE '%.BJ' THEN 0.30
                        WHEN cq.sec_code LIKE '3%' THEN 0.20 ELSE 0.10 END AS DECIMAL(4,2)) AS rate
      FROM cq JOIN m USING (sec_code) WHERE cq.trade_date <> m.list_date),
p AS (SELECT *, round(CAST(pre_close AS DECIMAL(18,2)) * (1 + rate), 2) AS up_price,
             round(CAST(pre_close AS DECIMAL(18,2)) * (1 - rate), 2) AS down_price,
             CAST(close AS DECIMAL(18,2)) AS c2 FROM q)
SELECT sec_code, trade_date, CASE WHEN c2 >= up_price THEN 'up' ELSE 'down' END AS direction, close,
       CAST(CASE WHEN c2 >= up_price THEN up_price ELSE down_price END AS DOUBLE) AS limit_price
FROM p WHERE c2 >= up_price OR c2 <= down_price
"""

MARKET_BREADTH_SQL = f"""
WITH cq AS ({CLEAN_QUOTES_SQL}), lh AS ({LIMIT_HIT_DAYS_SQL})
SELECT cq.trade_date, count(*) AS n,
       count(CASE WHEN cq.close > cq.pre_close THEN 1 END) AS n_up,
       count(CASE WHEN cq.close < cq.pre_close THEN 1 END) AS n_down,
       count(CASE WHEN cq.close = cq.pre_close THEN 1 END) AS n_flat,
       count(CASE WHEN lh.direction = 'up' THEN 1 END) AS n_limit_up,
       count(CASE WHEN lh.direction = 'down' THEN 1 END) AS n_limit_down,
       count(CASE WHEN cq.close > cq.pre_close THEN 1 END) / count(*) AS up_ratio
FROM cq LEFT JOIN lh USING (sec_code, trade_date) GROUP BY cq.trade_date
"""

TURNOVER_BY_LEVEL_SQL = f"""
WITH q AS (SELECT trade_date, amount, coalesce(nullif(upper(trim(exchange)), ''), 'unknown') AS exchange,
                  coalesce(nullif(trim(market), ''), 'unknown') AS market,
                  coalesce(nullif(trim(industry), ''), 'unknown') AS industry
           FROM ({CLEAN_QUOTES_SQL}) LEFT JOIN securities USING (sec_code)),
s AS (SELECT trade_date, CASE WHEN grouping(exchange) = 0 THEN 'exchange' WHEN grouping(market) = 0 THEN 'market'
                              WHEN grouping(industry) = 0 THEN 'industry' ELSE 'total' END AS level,
             coalesce(exchange, market, industry, 'all') AS name, count(*) AS n, sum(amount) AS amount
      FROM q GROUP BY GROUPING SETS ((trade_date), (trade_date, exchange), (trade_date, market), (trade_date, industry)))
SELECT *, amount / nullif(max(CASE WHEN level = 'total' THEN amount END) OVER (PARTITION BY trade_date), 0) AS share FROM s
"""

INDEX_MEMBERSHIP_CHANGES_SQL = f"""
WITH s AS (SELECT index_code, {PARSE_DATE_SQL.format(c='trade_date')} AS trade_date, con_code
           FROM index_weights),
d AS (SELECT index_code, trade_date,
             lag(trade_date) OVER (PARTITION BY index_code ORDER BY trade_date) AS prev_date
      FROM (SELECT DISTINCT index_code, trade_date FROM s))
SELECT c.index_code, c.trade_date, c.con_code, 'add' AS change
FROM s c JOIN d USING (index_code, trade_date)
WHERE d.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s p WHERE p.index_code = c.index_code
      AND p.trade_date = d.prev_date AND p.con_code = c.con_code)
UNION ALL
SELECT d.index_code, d.trade_date, p.con_code, 'drop' AS change
FROM d JOIN s p ON p.index_code = d.index_code AND p.trade_date = d.prev_date
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.index_code = d.index_code
      AND c.trade_date = d.trade_date AND c.con_code = p.con_code)
"""

INDEX_RETURN_FROM_WEIGHTS_SQL = f"""
WITH od AS ({OPEN_DAYS_SQL}), cq AS ({CLEAN_QUOTES_SQL}),
s AS (SELECT index_code, {PARSE_DATE_SQL.format(c='trade_date')} AS snap_date, con_code, weight
      FROM index_weights),
firsts AS (SELECT index_code, min(snap_date) AS first_date FROM s GROUP BY 1),
days AS (SELECT f.index_code, od.cal_date AS d,
                (SELECT max(snap_date) FROM s WHERE s.index_code = f.index_code
                   AND s.snap_date < od.cal_date) AS snap_date
         FROM firsts f JOIN od ON od.cal_date > f.first_date),
c AS (SELECT days.index_code, days.d, sum(s.weight * (cq.close / cq.pre_close - 1)) / sum(s.weight) AS ret,
             count(*) AS n_used
      FROM days JOIN s USING (index_code, snap_date)
      JOIN cq ON cq.sec_code = s.con_code AND cq.trade_date = days.d
      GROUP BY 1, 2),
r AS (SELECT days.index_code, days.d AS trade_date, coalesce(c.ret, 0.0) AS ret,
             CAST(coalesce(c.n_used, 0) AS INTEGER) AS n_used
      FROM days LEFT JOIN c USING (index_code, d))
SELECT index_code, trade_date, ret, n_used,
       1000 * product(1 + ret) OVER (PARTITION BY index_code ORDER BY trade_date
                                     ROWS UNBOUNDED PRECEDING) AS level
FROM r
"""


# --- jobs -------------------------------------------------------------------------

def trading_day_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.trading_day_index(MarketData(spark, base_dir).calendar)


def ingest_security_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned master (see ``lodestar.plans.ingest`` for the upserting writer)."""
    return universe.clean_master(MarketData(spark, base_dir).table("securities"))


def suspension_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.suspension_runs(md.clean_quotes, md.calendar)


def filled_daily_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.filled_panel(md.clean_quotes, md.calendar)


def data_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.data_completeness(md.table("securities"), md.clean_quotes, md.calendar)


def active_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.active_universe(md.table("securities"), md.clean_quotes, md.calendar)


def ipo_first_days(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.ipo_first_days(md.table("securities"), md.clean_quotes, md.calendar)


def limit_hit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.limit_hits(md.clean_quotes, universe.clean_master(md.table("securities")))


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.market_breadth(md.clean_quotes, universe.clean_master(md.table("securities")))


def turnover_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return universe.turnover_by_level(md.clean_quotes, universe.clean_master(md.table("securities")))


def index_membership_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return indices.membership_changes(MarketData(spark, base_dir).table("index_weights"))


def index_return_from_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return indices.index_returns(md.table("index_weights"), md.clean_quotes, md.calendar)
