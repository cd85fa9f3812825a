"""Report, dividend and valuation jobs against their reference statements."""

import pytest

from lodestar.plans import fundamentals as fp
from tests.conftest import compare_with_sql

CASES = [
    (fp.ingest_financials, fp.LATEST_REPORTS_SQL, ["sec_code", "end_date"]),
    (fp.quarterly_from_ytd, fp.QUARTERLY_FROM_YTD_SQL, ["sec_code", "end_date"]),
    (fp.profit_growth_yoy, fp.PROFIT_GROWTH_YOY_SQL, ["sec_code", "end_date"]),
    (fp.fundamentals_asof, fp.FUNDAMENTALS_ASOF_SQL, ["sec_code", "trade_date"]),
    (fp.dividend_events, fp.DIVIDEND_EVENTS_SQL, ["sec_code", "ex_date"]),
    (fp.dividend_yield, fp.DIVIDEND_YIELD_SQL, ["sec_code", "trade_date"]),
    (fp.valuation_percentile, fp.VALUATION_PERCENTILE_SQL, ["sec_code", "trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-7, abs_=1e-9)
