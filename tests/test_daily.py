"""Daily bar jobs against their reference statements, on a regular and an odd table set."""

import pytest

from lodestar.plans import daily
from tests.conftest import compare_with_sql

CASES = [
    (daily.ingest_daily_quotes, daily.CLEAN_QUOTES_SQL, ["sec_code", "trade_date"]),
    (daily.quarantined_daily_quotes, daily.QUOTE_QUARANTINE_SQL, ["sec_code", "trade_date"]),
    (daily.quote_quality_report, daily.QUOTE_QUALITY_REPORT_SQL, ["trade_date"]),
    (daily.build_adjusted_bars, daily.ADJUSTED_BARS_SQL, ["sec_code", "trade_date"]),
    (daily.moving_averages, daily.MOVING_AVERAGES_SQL, ["sec_code", "trade_date"]),
    (daily.ma_cross_signals, daily.MA_CROSS_SIGNALS_SQL, ["sec_code", "trade_date"]),
    (daily.rsi_14, daily.RSI_14_SQL, ["sec_code", "trade_date"]),
    (daily.macd, daily.MACD_SQL, ["sec_code", "trade_date"]),
    (daily.kdj_indicator, daily.KDJ_INDICATOR_SQL, ["sec_code", "trade_date"]),
    (daily.bollinger_bands, daily.BOLLINGER_BANDS_SQL, ["sec_code", "trade_date"]),
    (daily.average_true_range, daily.AVERAGE_TRUE_RANGE_SQL, ["sec_code", "trade_date"]),
    (daily.on_balance_volume, daily.ON_BALANCE_VOLUME_SQL, ["sec_code", "trade_date"]),
    (daily.new_52w_high, daily.NEW_52W_HIGH_SQL, ["sec_code", "trade_date"]),
    (daily.rolling_volatility, daily.ROLLING_VOLATILITY_SQL, ["sec_code", "trade_date"]),
    (daily.max_drawdown, daily.MAX_DRAWDOWN_SQL, ["sec_code"]),
    (daily.up_streaks, daily.UP_STREAKS_SQL, ["sec_code"]),
    (daily.weekly_bars, daily.WEEKLY_BARS_SQL, ["sec_code", "week_start"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-7, abs_=1e-9)
