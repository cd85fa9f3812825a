"""Data checks, return factors, event studies and index risk against their reference statements."""

import numpy as np
import pytest

from lodestar.plans import audit, factors
from tests.conftest import compare_with_sql, data_dir, duck

CASES = [
    (audit.quote_version_history, audit.QUOTE_VERSION_HISTORY_SQL, ["sec_code", "trade_date", "version_no"]),
    (audit.corporate_action_audit, audit.CORPORATE_ACTION_AUDIT_SQL, ["sec_code", "trade_date"]),
    (audit.index_tracking_error, audit.INDEX_TRACKING_ERROR_SQL, ["index_code", "trade_date"]),
    (factors.drawdown_episodes, factors.DRAWDOWN_EPISODES_SQL, ["sec_code", "peak_date"]),
    (factors.size_value_factor_returns, factors.SIZE_VALUE_FACTOR_RETURNS_SQL, ["trade_date"]),
    (factors.sector_neutral_zscore, factors.SECTOR_NEUTRAL_ZSCORE_SQL, ["sec_code", "trade_date"]),
    (factors.earnings_event_study, factors.EARNINGS_EVENT_STUDY_SQL, ["profit", "day"]),
    (factors.index_value_at_risk, factors.INDEX_VALUE_AT_RISK_SQL, ["index_code", "trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-6, abs_=1e-9)


def test_residuals_of_exposures_are_orthogonal_to_the_factors(spark):
    out = factors.factor_exposures(spark, data_dir("sf0.1")).toPandas().set_index("sec_code")
    days = duck("sf0.1").execute(f"""
        SELECT sec_code, close / pre_close - 1 AS r, mkt, smb, hml FROM ({factors.CLEAN_QUOTES_SQL})
        JOIN ({factors.SIZE_VALUE_FACTOR_RETURNS_SQL}) USING (trade_date)
        WHERE mkt IS NOT NULL AND smb IS NOT NULL AND hml IS NOT NULL""").fetchdf()
    sizes = days.groupby("sec_code").size()
    assert out["n"].to_dict() == sizes[sizes >= 60].to_dict() and len(out) > 10
    for code, rows in days[days.sec_code.isin(out.index)].groupby("sec_code"):
        fit, x = out.loc[code], rows[["mkt", "smb", "hml"]].to_numpy()
        rest = rows.r - fit.alpha - x @ fit[["beta_mkt", "beta_smb", "beta_hml"]].to_numpy(dtype=float)
        assert abs(rest.sum()) < 1e-9 and np.abs(x.T @ rest).max() < 1e-9
        assert fit.r2 == pytest.approx(1 - (rest ** 2).sum() / ((rows.r - rows.r.mean()) ** 2).sum())
