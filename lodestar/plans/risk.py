"""Risk jobs: correlation peers, minimum-variance weights and return clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions import simple_return
from lodestar.operators import risk
from lodestar.operators.calendar import numbered_open_days
from lodestar.operators.indices import snapshots
from lodestar.plans.daily import CLEAN_QUOTES_SQL
from lodestar.plans.market import MarketData
from lodestar.session import run_folder

RETURN_CORRELATION_PAIRS_SQL = f"""
WITH r AS (SELECT sec_code, trade_date, close / pre_close - 1 AS r FROM ({CLEAN_QUOTES_SQL})),
p AS (SELECT a.sec_code, b.sec_code AS peer_code, corr(a.r, b.r) AS corr, count(*) AS n_common,
             var_pop(a.r) AS va, var_pop(b.r) AS vb
      FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.sec_code <> b.sec_code
      GROUP BY 1, 2)
SELECT sec_code, peer_code,
       CAST(row_number() OVER (PARTITION BY sec_code ORDER BY corr DESC, peer_code) AS INTEGER)
         AS rank, corr, n_common
FROM p WHERE n_common >= 120 AND va > 0 AND vb > 0
QUALIFY rank <= 5
"""

MIN_VARIANCE_INDEX = "930001.IX"


def _returns(md: MarketData) -> DataFrame:
    return md.clean_quotes.select("sec_code", "trade_date", simple_return().alias("r"))


def return_correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.top_correlated_peers(_returns(MarketData(spark, base_dir)))


def index_member_returns(md: MarketData, index_code: str, n_days: int = 120) -> DataFrame:
    """Returns of an index's latest constituents quoted on each of the last ``n_days`` open days."""
    snaps = snapshots(md.table("index_weights")).where(F.col("index_code") == index_code)
    latest = snaps.groupBy("index_code").agg(F.max("trade_date").alias("trade_date"))
    members = snaps.join(latest, ["index_code", "trade_date"]).select("index_code", "con_code")
    days = numbered_open_days(md.calendar)
    total = days.count()
    window = F.broadcast(days.where(F.col("day_no") > total - n_days).select("cal_date"))
    r = (_returns(md).join(window, F.col("trade_date") == window.cal_date, "left_semi")
         .join(members, F.col("sec_code") == members.con_code))
    complete = (r.groupBy("sec_code").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") == n_days).select("sec_code"))
    return (r.join(complete, "sec_code")
            .select(F.col("index_code").alias("group"), "sec_code", "trade_date", "r"))


def min_variance_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    return risk.min_variance_portfolio(index_member_returns(md, MIN_VARIANCE_INDEX))


def return_clustering(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """K-means groups of securities by standardised daily return series."""
    md = MarketData(spark, base_dir)
    days = numbered_open_days(md.calendar)
    n_days = days.count()
    vectors = risk.return_vectors(_returns(md), days, n_days)
    return risk.cluster_returns(vectors, k=k, seed=seed)


def volatility_regimes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each security's history divided into periods of steady volatility."""
    return risk.volatility_regimes(_returns(MarketData(spark, base_dir)))


def write_return_components(md: MarketData, values_path: str) -> DataFrame:
    """Loadings of the common movements; writes each component's daily values to ``values_path``."""
    loadings, values = risk.return_components(_returns(md))
    values.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(values_path)
    return loadings


def return_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five strongest common movements behind all returns and how each security follows them."""
    return write_return_components(MarketData(spark, base_dir), run_folder(spark, "return_components") + "/daily_values")
