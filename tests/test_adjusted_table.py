"""The incrementally maintained adjusted table always equals a full rebuild."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lodestar.functions import yyyymmdd_to_date
from lodestar.operators import adjust
from lodestar.plans.adjusted_table import read_adjusted_table, refresh_adjusted_table
from lodestar.plans.market import MarketData
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.select(*adjust.ADJUSTED_COLUMNS).collect()),
                  key=lambda t: [(v is None, str(v)) for v in t])


def test_refresh_after_new_days_and_factors_equals_full_rebuild(spark):
    md = MarketData(spark, data_dir("sf0.01"))
    clean, factors = md.clean_quotes, md.table("adj_factors")
    cut = dt.date(2024, 6, 1)
    path = tempfile.mkdtemp(prefix="adjusted-") + "/table"
    # Earlier state: only what was known before the cut.
    early_clean = clean.where(F.col("trade_date") < F.lit(cut))
    early_factors = factors.where(yyyymmdd_to_date("trade_date") < F.lit(cut))
    refresh_adjusted_table(spark, early_clean, early_factors, path, n_buckets=4)
    assert _rows(read_adjusted_table(spark, path)) == _rows(adjust.adjusted_bars(early_clean, early_factors))
    stats = refresh_adjusted_table(spark, clean, factors, path, n_buckets=4)
    assert stats["rewritten_buckets"] >= 1  # dividends after the cut change some histories
    assert _rows(read_adjusted_table(spark, path)) == _rows(adjust.adjusted_bars(clean, factors))
    again = refresh_adjusted_table(spark, clean, factors, path, n_buckets=4)
    assert again == {"rewritten_buckets": 0, "appended_rows": 0}
    assert _rows(read_adjusted_table(spark, path)) == _rows(adjust.adjusted_bars(clean, factors))


def test_refresh_drops_securities_that_vanished(spark):
    md = MarketData(spark, data_dir("sf0.001"))
    clean, factors = md.clean_quotes, md.table("adj_factors")
    path = tempfile.mkdtemp(prefix="adjusted-") + "/table"
    refresh_adjusted_table(spark, clean, factors, path)
    left = clean.where(F.col("sec_code") != clean.agg(F.min("sec_code")).first()[0])
    refresh_adjusted_table(spark, left, factors, path)
    assert _rows(read_adjusted_table(spark, path)) == _rows(adjust.adjusted_bars(left, factors))
