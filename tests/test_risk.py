"""Correlation peers against SQL; minimum variance by its optimality conditions;
clustering on planted groups."""

import datetime as dt
import itertools

import numpy as np
import pytest

from lodestar.operators import risk
from lodestar.plans import daily
from lodestar.plans import risk as rk
from lodestar.plans.market import MarketData
from tests.conftest import compare_with_sql, data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_correlation_pairs_match_sql(spark, scale):
    compare_with_sql(spark, rk.return_correlation_pairs, rk.RETURN_CORRELATION_PAIRS_SQL,
                     ["sec_code", "rank"], scale, rel=1e-8, abs_=1e-10)


def test_correlation_pairs_small_blocks_match_sql(spark):
    """Many blocks (block size 2) must give the same answer as one block."""
    from lodestar.plans.market import MarketData
    from lodestar.functions import simple_return
    md = MarketData(spark, data_dir("sf0.01"))
    r = md.clean_quotes.select("sec_code", "trade_date", simple_return().alias("r"))
    one = risk.top_correlated_peers(r, block_size=1000).toPandas()
    many = risk.top_correlated_peers(r, block_size=2).toPandas()
    cols = ["sec_code", "rank"]
    one, many = one.sort_values(cols).reset_index(drop=True), many.sort_values(cols).reset_index(drop=True)
    assert (one.peer_code == many.peer_code).all()
    assert np.allclose(one["corr"], many["corr"], rtol=1e-10)


def _kkt_ok(cov, w, tol=1e-7):
    g = 2 * cov @ w
    lam = g[w > 1e-9].mean()
    scale = max(abs(g).max(), 1e-18)
    on = np.abs(g[w > 1e-9] - lam) <= tol * scale
    off = g[w <= 1e-9] >= lam - tol * scale
    return on.all() and off.all()


def test_min_variance_weights_meet_optimality_conditions():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 12, 40):
        x = rng.normal(size=(120, n)) * rng.uniform(0.5, 2, size=n) + rng.normal(size=(120, 1))
        cov = np.atleast_2d(np.cov(x, rowvar=False))
        w = risk.min_variance_weights(cov)
        assert w.min() >= -1e-12 and abs(w.sum() - 1) < 1e-9
        if n > 1:
            assert _kkt_ok(cov, w)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_min_variance_portfolio_job(spark, scale):
    out = rk.min_variance_portfolio(spark, data_dir(scale)).toPandas()
    members = rk.index_member_returns(rk.MarketData(spark, data_dir(scale)), rk.MIN_VARIANCE_INDEX).toPandas()
    wide = members.pivot(index="trade_date", columns="sec_code", values="r").sort_index(axis=1)
    assert sorted(out.sec_code) == list(wide.columns)
    cov = np.atleast_2d(np.cov(wide.to_numpy(), rowvar=False))
    w = out.set_index("sec_code").loc[list(wide.columns), "weight"].to_numpy()
    assert w.min() >= -1e-6 and abs(w.sum() - 1) < 1e-6
    if len(w) > 1:
        assert _kkt_ok(cov, w, tol=1e-6)


def test_clusters_recover_planted_groups(spark):
    # Made-up returns: three groups of securities driven by three independent factors.
    rng = np.random.default_rng(3)
    import datetime as dt
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(200)]
    factors = rng.normal(size=(3, len(days)))
    rows = []
    for g in range(3):
        for s in range(6):
            noise = rng.normal(scale=0.2, size=len(days))
            for t, d in enumerate(days):
                rows.append((f"G{g}S{s}", d, float(factors[g, t] + noise[t])))
    returns = spark.createDataFrame(rows, "sec_code string, trade_date date, r double")
    day_numbers = spark.createDataFrame([(d, i + 1) for i, d in enumerate(days)],
                                        "cal_date date, day_no int")
    vectors = risk.return_vectors(returns, day_numbers, len(days))
    out = risk.cluster_returns(vectors, k=3, seed=1).toPandas()
    groups = out.assign(g=out.sec_code.str[:2]).groupby("g").cluster.nunique()
    assert (groups == 1).all()
    assert out.cluster.nunique() == 3


def _division_cost(r, starts, penalty=3.0):
    parts = np.split(r, starts[1:])
    return sum(len(p) * np.log(max(np.mean(p * p), 1e-8)) + penalty * np.log(len(r)) for p in parts)


@pytest.mark.parametrize("seed", range(8))
def test_steady_periods_are_the_cheapest_division(seed):
    rng = np.random.default_rng(seed)
    r = rng.normal(size=13) * np.repeat([0.001, 0.1, 0.0], [5, 4, 4])[rng.permutation(13) if seed % 2 else slice(None)]
    divisions = [[0, *cuts] for k in range(5) for cuts in itertools.combinations(range(3, 11), k)
                 if all(b - a >= 3 for a, b in itertools.pairwise([0, *cuts, 13]))]
    best = min(_division_cost(r, d) for d in divisions)
    found = risk.steady_periods(r, min_rows=3)
    assert found in divisions
    assert np.isclose(_division_cost(r, found), best)
    assert np.isclose(_division_cost(r[::-1], risk.steady_periods(r[::-1], min_rows=3)), best)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_volatility_regimes_cover_every_quote_once(spark, scale):
    out = rk.volatility_regimes(spark, data_dir(scale)).toPandas()
    clean = daily.ingest_daily_quotes(spark, data_dir(scale)).select("sec_code", "trade_date").toPandas()
    assert out.n_rows.sum() == len(clean)
    rows = clean.merge(out, on="sec_code")
    inside = rows[(rows.trade_date >= rows.start_date) & (rows.trade_date <= rows.end_date)]
    assert len(inside) == len(clean)
    assert (inside.groupby(["sec_code", "regime_no"]).size() == out.set_index(["sec_code", "regime_no"]).n_rows).all()
    several = out.groupby("sec_code").filter(lambda g: len(g) > 1)
    assert (several.n_rows >= 20).all()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_return_components_are_the_leading_eigenvectors(spark, scale, tmp_path):
    md = MarketData(spark, data_dir(scale))
    out = rk.write_return_components(md, str(tmp_path / "values")).toPandas()
    quotes = md.clean_quotes.toPandas()
    r = (quotes.close / quotes.pre_close - 1).groupby([quotes.trade_date, quotes.sec_code]).first().unstack()
    r = r.loc[:, (r.count() >= 120) & (r.max() > r.min())]
    z = ((r - r.mean()) / r.std()).fillna(0.0)
    if z.shape[1] == 0:
        assert len(out) == 0
        return
    values, vectors = np.linalg.eigh(z.to_numpy().T @ z.to_numpy())
    k = min(5, len(values))
    values, vectors = values[::-1], vectors[:, ::-1][:, :k]
    vectors = vectors * np.sign(vectors[0])
    found = out.pivot(index="sec_code", columns="component", values="loading")
    assert found.index.tolist() == sorted(r.columns)
    assert np.allclose(found.to_numpy(), vectors, atol=1e-6)
    assert np.allclose(out.groupby("component").share.first(), values[:k] / values.sum())
    daily_values = (spark.read.parquet(str(tmp_path / "values")).toPandas()
                    .pivot(index="trade_date", columns="component", values="value"))
    assert np.allclose(daily_values.to_numpy(), z.to_numpy() @ vectors, atol=1e-6)


def test_return_components_reach_one_place_by_date_not_by_security(spark, monkeypatch):
    """Made-up returns of many securities over few dates: the matrix in one place has a row per date."""
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1 + t) for t in range(20)]
    r = rng.normal(size=(20, 2)) @ rng.normal(size=(2, 300)) + rng.normal(scale=0.1, size=(20, 300))
    rows = [(f"S{s:03d}", days[t], float(r[t, s])) for s in range(300) for t in range(20)]
    returns = spark.createDataFrame(rows, "sec_code string, trade_date date, r double")
    sizes, solve = [], np.linalg.eigh
    monkeypatch.setattr(np.linalg, "eigh", lambda m: sizes.append(m.shape) or solve(m))
    loadings, _ = risk.return_components(returns, n_components=2, min_quotes=20)
    assert sizes == [(20, 20)]
    z = (r - r.mean(axis=0)) / r.std(axis=0, ddof=1)
    _, strengths, vectors = np.linalg.svd(z, full_matrices=False)
    found = loadings.toPandas().pivot(index="sec_code", columns="component", values="loading").to_numpy()
    assert np.allclose(found, (vectors[:2] * np.sign(vectors[:2, :1])).T, atol=1e-6)
