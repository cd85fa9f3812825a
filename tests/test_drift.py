"""Feature drift against its reference statement and on planted shifts."""

import datetime as dt

import pytest

from lodestar.operators.drift import monthly_drift
from lodestar.plans import drift
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    report = compare_with_sql(spark, drift.feature_drift_report, drift.FEATURE_DRIFT_SQL, ["month", "feature"], scale,
                              rel=1e-6, abs_=1e-9)
    assert (report["psi"].dropna() >= -1e-12).all()


def test_tells_shifted_from_unchanged_features(spark):
    schema = "trade_date date, same double, moved double, missing double"
    day = dt.date(2024, 7, 3)
    known = spark.createDataFrame([(day, float(i), float(i), float(i)) for i in range(1000)], schema)
    later = spark.createDataFrame([(day, float(i), i + 500.0, None) for i in range(1000)], schema)
    rows = {r["feature"]: r for r in monthly_drift(known, later, ["same", "moved", "missing"]).collect()}
    assert rows["same"]["psi"] == pytest.approx(0, abs=1e-12)
    assert rows["moved"]["psi"] > 1
    assert (rows["missing"]["n"], rows["missing"]["null_share"], rows["missing"]["psi"]) == (0, 1.0, None)
    assert all(r["psi"] is None for r in monthly_drift(known.limit(0), later, ["same"]).collect())
