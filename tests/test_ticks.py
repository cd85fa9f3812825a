"""Tick jobs against reference statements, plus bound checks of the approximate ones."""

import re
import tempfile

import numpy as np
import pytest

from lodestar.operators import ticks as tk
from lodestar.plans import ticks as tp
from tests.conftest import compare_with_sql, data_dir, duck

CASES = [
    (tp.good_ticks, tp.GOOD_TICKS_SQL, ["tick_id"]),
    (tp.tick_daily_bars, tp.TICK_DAILY_BARS_SQL, ["sec_code", "trade_date"]),
    (tp.minute_bars, tp.MINUTE_BARS_SQL, ["sec_code", "bar_start"]),
    (tp.order_flow_imbalance, tp.ORDER_FLOW_IMBALANCE_SQL, ["sec_code", "trade_date"]),
    (tp.intraday_volume_profile, tp.INTRADAY_VOLUME_PROFILE_SQL, ["sec_code", "bucket"]),
    (tp.late_tick_report, tp.LATE_TICK_REPORT_SQL, ["trade_date"]),
    (tp.large_order_flow, tp.LARGE_ORDER_FLOW_SQL, ["sec_code", "trade_date"]),
    (tp.tick_quote_reconcile, tp.TICK_QUOTE_RECONCILE_SQL, ["sec_code", "trade_date"]),
    (tp.close_lag_features, tp.CLOSE_LAG_FEATURES_SQL, ["sec_code", "trade_date"]),
    (tp.price_jump_ticks, tp.PRICE_JUMPS_SQL, ["tick_id"]),
    (tp.volume_spike_windows, tp.VOLUME_SPIKES_SQL, ["sec_code", "window_start"]),
    (tp.trading_halts, tp.TRADING_HALTS_SQL, ["sec_code", "halt_start"]),
    (tp.jump_contagion, tp.JUMP_CONTAGION_SQL, ["tick_id"]),
    (tp.approx_top_traded, tp.TOP_TRADED_SQL, ["rank"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, keys, scale):
    compare_with_sql(spark, job, sql, keys, scale, rel=1e-7, abs_=1e-9)


def _rank_ok(values, v, q, slack=0.01):
    values = np.asarray(values)
    return (values < v).mean() <= q + slack and (values <= v).mean() >= q - slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_size_quantiles_rank_error(spark, scale):
    out = tp.approx_trade_size_quantiles(spark, data_dir(scale)).toPandas()
    good = duck(scale).execute(tp.GOOD_TICKS_SQL).fetchdf()
    for row in out.itertuples():
        vols = good.loc[good.sec_code == row.sec_code, "volume"].to_numpy()
        assert row.n_ticks == len(vols)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(vols, v, q), (row.sec_code, q, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_return_quantiles_rank_error(spark, scale):
    from lodestar.plans.daily import CLEAN_QUOTES_SQL
    out = tp.approx_return_quantiles(spark, data_dir(scale)).toPandas()
    cq = duck(scale).execute(f"SELECT trade_date, close / pre_close - 1 AS r FROM ({CLEAN_QUOTES_SQL})").fetchdf()
    groups = {d.date(): g.r.to_numpy() for d, g in cq.groupby("trade_date")}
    assert len(out) == len(groups)
    for row in out.itertuples():
        r = groups[row.trade_date]
        assert row.n == len(r)
        vals = [row.q01, row.q05, row.q50, row.q95, row.q99]
        assert vals == sorted(vals)
        for q, v in zip((0.01, 0.05, 0.5, 0.95, 0.99), vals):
            assert _rank_ok(r, v, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_active_securities_per_minute(spark, scale):
    out = tp.approx_active_securities_per_minute(spark, data_dir(scale)).toPandas()
    exact = duck(scale).execute(
        f"SELECT date_trunc('minute', trade_time) AS minute, count(*) AS n, count(DISTINCT sec_code) AS d "
        f"FROM ({tp.GOOD_TICKS_SQL}) GROUP BY 1").fetchdf().set_index("minute")
    assert len(out) == len(exact)
    within = 0
    for row in out.itertuples():
        e = exact.loc[row.minute]
        assert row.n_ticks == e.n and row.est_securities <= row.n_ticks
        within += abs(row.est_securities - e.d) <= 0.02 * e.d
    assert within >= 0.95 * len(out)


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_results_do_not_depend_on_session_time_zone(spark, zone):
    from lodestar.plans import daily
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        compare_with_sql(spark, tp.minute_bars, tp.MINUTE_BARS_SQL, ["sec_code", "bar_start"], "sf0.01")
        compare_with_sql(spark, tp.late_tick_report, tp.LATE_TICK_REPORT_SQL, ["trade_date"], "sf0.01")
        compare_with_sql(spark, tp.volume_spike_windows, tp.VOLUME_SPIKES_SQL,
                         ["sec_code", "window_start"], "sf0.01")
        compare_with_sql(spark, daily.weekly_bars, daily.WEEKLY_BARS_SQL, ["sec_code", "week_start"],
                         "sf0.01", rel=1e-7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_jumps_are_not_paired_with_every_peer(spark, capsys):
    """Made-up trades: 60 companies of one industry, each with a jump among its 10 trades."""
    good = spark.range(600).selectExpr(
        "id AS tick_id", "format_string('S%02d', id % 60) AS sec_code",
        "timestamp_ntz'2024-12-20 10:00:00' + make_dt_interval(0, 0, 0, id) AS trade_time",
        "IF(id >= 300, 11.0D, 10.0D) AS price", "100L AS volume", "'B' AS side", "timestamp_ntz'2024-12-20 16:00:00' AS recv_time")
    securities = spark.range(60).selectExpr("format_string('S%02d', id) AS sec_code", "IF(id < 60, 'steel', 'port') AS industry")
    out = tk.jump_contagion(good, securities)
    out.explain()
    assert not re.search(r"Join \[industry#\d+\],", capsys.readouterr().out)
    rows = out.toPandas().sort_values("tick_id")
    assert rows.tick_id.tolist() == list(range(300, 360)) and (rows.n_peers == 59).all()
    assert np.allclose(rows.mean_ret, 0.1 * np.arange(59, -1, -1) / 59)
    assert (rows.volume_after == 100 * (599 - rows.tick_id - (599 - rows.tick_id) // 60)).all()


def test_price_jumps_read_the_ticks_once(spark):
    """Made-up trades; a price is compared with the trade before it, be it in the same hour or hours earlier."""
    rows = [(1, "A", "20 09:30:00", 10.0), (2, "A", "20 09:30:00", 10.3), (3, "A", "20 09:59:59", 10.3), (4, "A", "20 13:00:00", 11.0),
            (5, "A", "20 14:10:00", 11.0), (6, "A", "23 09:30:00", 20.0), (7, "B", "20 13:30:00", 5.0)]
    good = spark.createDataFrame(rows, "tick_id long, sec_code string, trade_time string, price double").selectExpr(
        "tick_id", "sec_code", "to_timestamp_ntz('2024-12-' || trade_time) trade_time", "price")
    path = tempfile.mkdtemp(prefix="ticks-") + "/ticks"
    good.write.parquet(path)
    jumps = tk.price_jumps(spark.read.parquet(path))
    assert sorted((j.tick_id, j.prev_price) for j in jumps.collect()) == [(2, 10.0), (4, 10.3)]
    assert jumps._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
