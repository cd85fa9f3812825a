"""Laws the outputs must obey whatever the data: adjusted prices, tick bars, indicators."""

import numpy as np
import pytest

from lodestar.plans import daily, fundamentals, research, ticks, universe
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_bar_laws(spark, scale):
    bars = daily.build_adjusted_bars(spark, data_dir(scale)).toPandas().dropna(subset=["qfq_close"])
    factors = spark.read.parquet(f"{data_dir(scale)}/adj_factors.parquet").toPandas()
    last_date = factors.groupby("sec_code").trade_date.max()
    for sec, g in bars.groupby("sec_code"):
        ratio = g.qfq_close / g.hfq_close
        assert np.allclose(ratio, ratio.iloc[0], rtol=1e-12)
        on_last = g[g.trade_date.astype(str).str.replace("-", "") == last_date[sec]]
        assert (on_last.qfq_close == on_last.close).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tick_bar_laws(spark, scale):
    day = ticks.tick_daily_bars(spark, data_dir(scale)).toPandas()
    assert (day.low <= day[["open", "close"]].min(axis=1)).all()
    assert (day.high >= day[["open", "close"]].max(axis=1)).all()
    assert ((day.low <= day.vwap + 1e-9) & (day.vwap <= day.high + 1e-9)).all()
    minute = ticks.minute_bars(spark, data_dir(scale)).toPandas()
    minute["trade_date"] = minute.bar_start.dt.date
    summed = minute.groupby(["sec_code", "trade_date"]).volume.sum()
    assert (summed.sort_index().values == day.set_index(["sec_code", "trade_date"]).volume.sort_index().values).all()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_indicator_and_rank_ranges(spark, scale):
    rsi = daily.rsi_14(spark, data_dir(scale)).toPandas().rsi.dropna()
    assert ((rsi >= 0) & (rsi <= 100)).all()
    pe = fundamentals.valuation_percentile(spark, data_dir(scale)).toPandas().pe_pct.dropna()
    assert ((pe > 0) & (pe <= 1)).all()
    ranks = research.cross_sectional_rank(spark, data_dir(scale)).toPandas()
    assert ranks.pct_rank.between(0, 1).all()
    assert (ranks.groupby("trade_date").pct_rank.min() == 0).all()
    breadth = universe.market_breadth(spark, data_dir(scale)).toPandas()
    assert (breadth.n_up + breadth.n_down + breadth.n_flat == breadth.n).all()


def test_fundamentals_never_look_ahead(spark):
    out = fundamentals.fundamentals_asof(spark, data_dir("odd")).toPandas().dropna(subset=["ann_date"])
    assert (out.ann_date < out.trade_date).all()
