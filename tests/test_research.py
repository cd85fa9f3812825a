"""Feature, factor and backtest jobs against their reference statements."""

import pytest

from lodestar.plans import research as rp
from tests.conftest import compare_with_sql

CASES = [
    (rp.build_daily_features, rp.BUILD_DAILY_FEATURES_SQL, ["sec_code", "trade_date"]),
    (rp.forward_return_labels, rp.FORWARD_RETURN_LABELS_SQL, ["sec_code", "trade_date"]),
    (rp.first_barrier_labels, rp.FIRST_BARRIER_LABELS_SQL, ["sec_code", "trade_date"]),
    (rp.leakage_free_split, rp.LEAKAGE_FREE_SPLIT_SQL, ["sec_code", "trade_date"]),
    (rp.cross_sectional_rank, rp.CROSS_SECTIONAL_RANK_SQL, ["sec_code", "trade_date"]),
    (rp.feature_zscore, rp.FEATURE_ZSCORE_SQL, ["sec_code", "trade_date"]),
    (rp.turnover_topk, rp.TURNOVER_TOPK_SQL, ["trade_date", "rank"]),
    (rp.industry_returns, rp.INDUSTRY_RETURNS_SQL, ["industry", "trade_date"]),
    (rp.factor_ic_by_date, rp.FACTOR_IC_BY_DATE_SQL, ["trade_date"]),
    (rp.beta_vs_market, rp.BETA_VS_MARKET_SQL, ["sec_code"]),
    (rp.momentum_deciles, rp.MOMENTUM_DECILES_SQL, ["formation_date", "decile"]),
    (rp.naive_direction_metrics, rp.NAIVE_DIRECTION_METRICS_SQL, ["split"]),
    (rp.naive_forecast_metrics, rp.NAIVE_FORECAST_METRICS_SQL, ["year"]),
    (rp.momentum_holdings, rp.MOMENTUM_HOLDINGS_SQL, ["trade_date", "sec_code"]),
    (rp.backtest_momentum_topk, rp.BACKTEST_MOMENTUM_TOPK_SQL, ["trade_date"]),
    (rp.performance_summary, rp.PERFORMANCE_SUMMARY_SQL, ["n_days"]),
    (rp.portfolio_turnover, rp.PORTFOLIO_TURNOVER_SQL, ["trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-6, abs_=1e-9)
