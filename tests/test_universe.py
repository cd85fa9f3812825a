"""Calendar, coverage, price-limit and index jobs against their reference statements."""

import unicodedata

import pytest

from lodestar.plans import universe
from tests.conftest import compare_with_sql, data_dir, duck

CASES = [
    (universe.trading_day_index, universe.TRADING_DAY_INDEX_SQL, ["cal_date"]),
    (universe.suspension_runs, universe.SUSPENSION_RUNS_SQL, ["sec_code", "start_date"]),
    (universe.active_universe, universe.ACTIVE_UNIVERSE_SQL, ["trade_date"]),
    (universe.ipo_first_days, universe.IPO_FIRST_DAYS_SQL, ["sec_code"]),
    (universe.data_completeness, universe.DATA_COMPLETENESS_SQL, ["sec_code"]),
    (universe.filled_daily_panel, universe.FILLED_DAILY_PANEL_SQL, ["sec_code", "trade_date"]),
    (universe.limit_hit_days, universe.LIMIT_HIT_DAYS_SQL, ["sec_code", "trade_date"]),
    (universe.market_breadth, universe.MARKET_BREADTH_SQL, ["trade_date"]),
    (universe.turnover_by_level, universe.TURNOVER_BY_LEVEL_SQL, ["trade_date", "level", "name"]),
    (universe.index_membership_changes, universe.INDEX_MEMBERSHIP_CHANGES_SQL,
     ["index_code", "trade_date", "con_code"]),
    (universe.index_return_from_weights, universe.INDEX_RETURN_FROM_WEIGHTS_SQL,
     ["index_code", "trade_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_security_master_cleaning(spark, scale):
    out = universe.ingest_security_master(spark, data_dir(scale)).toPandas()
    raw = duck(scale).execute("SELECT * FROM securities").fetchdf()
    assert len(out) == len(raw) and out.sec_code.is_unique
    by_code = raw.set_index("sec_code")
    for row in out.itertuples():
        name = unicodedata.normalize("NFKC", by_code.loc[row.sec_code, "sec_name"]).strip()
        assert row.sec_name == name
        assert row.is_st == (name.startswith("ST") or name.startswith("*ST"))
        assert row.exchange == by_code.loc[row.sec_code, "exchange"].strip().upper()


def test_security_master_cleaning_is_idempotent_on_made_up_names(spark):
    from lodestar.operators.universe import clean_master
    # Made-up names exercising full-width letters, outer spaces and the ST prefix.
    rows = [("000001.SZ", "000001", "　ＳＴ测试 ", None, None, "主板", " szse ", None, None, "L", None),
            ("000002.SZ", "000002", "*ST样例", "a", "b", "主板", "SZSE", None, None, "L", None),
            ("000003.SZ", "000003", " ｓｔ小写", "a", "b", "主板", "SZSE", None, None, "L", None)]
    schema = ("sec_code string, symbol string, sec_name string, area string, industry string, "
              "market string, exchange string, list_date date, delist_date date, "
              "list_status string, business_scope string")
    df = spark.createDataFrame(rows, schema)
    once = clean_master(df)
    twice = clean_master(once.drop("is_st"))
    a = sorted(map(tuple, once.collect()))
    b = sorted(map(tuple, twice.collect()))
    assert a == b
    flags = {r.sec_code: (r.sec_name, r.is_st, r.exchange) for r in once.collect()}
    assert flags["000001.SZ"] == ("ST测试", True, "SZSE")
    assert flags["000002.SZ"][1] is True
    assert flags["000003.SZ"] == ("st小写", False, "SZSE")
