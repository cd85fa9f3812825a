"""Models on planted signals, leakage laws of the split, and the tree-prefix scorer."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lodestar.operators import boosting
from lodestar.operators import features as ft
from lodestar.operators import models as ml
from lodestar.plans import research
from lodestar.plans import models as mp
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up feature rows: the label is up exactly when ret_1d > 0, the rest is noise.
    rng = np.random.default_rng(11)
    n = 3000
    x = rng.normal(size=(n, len(ft.FEATURES)))
    start = dt.date(2024, 1, 1)
    rows = []
    for i in range(n):
        label = int(x[i, 0] > 0)
        rows.append((f"S{i % 50}", start + dt.timedelta(days=i // 50), *map(float, x[i]),
                     label, float(x[i, 0] * 0.05 + rng.normal(scale=0.01)),
                     "train" if i < 2400 else "test"))
    schema = ("sec_code string, trade_date date, " + ", ".join(f"{f} double" for f in ft.FEATURES)
              + ", label_up int, fwd_ret_5d double, split string")
    return spark.createDataFrame(rows, schema).cache()


def _accuracy(scored):
    return scored.agg(F.avg((F.col("pred_up") == F.col("label_up")).cast("double"))).first()[0]


def test_gbt_learns_planted_step(planted):
    model = ml.fit_direction_gbt(planted.where("split = 'train'"), max_depth=3, n_rounds=10)
    scored = ml.score_direction(model, planted.where("split = 'test'"),
                                keep=("sec_code", "trade_date", "label_up"))
    assert _accuracy(scored) > 0.9
    m = ml.direction_metrics(scored)
    assert m["auc"] > 0.9 and m["n"] == 600
    again = ml.score_direction(ml.fit_direction_gbt(planted.where("split = 'train'"), 3, 10),
                               planted.where("split = 'test'"), keep=("sec_code", "trade_date"))
    a = sorted(scored.select("sec_code", "trade_date", "prob_up").collect())
    b = sorted(again.select("sec_code", "trade_date", "prob_up").collect())
    assert a == b  # a fixed seed gives the same rows


def test_mlp_learns_planted_step(planted):
    model = ml.fit_direction_mlp(planted.where("split = 'train'"), hidden=(8,), max_iter=100)
    scored = ml.score_direction(model, planted.where("split = 'test'"),
                                keep=("sec_code", "trade_date", "label_up"))
    assert _accuracy(scored) > 0.85
    probs = [r.prob_up for r in scored.collect()]
    assert min(probs) >= 0 and max(probs) <= 1


def test_return_regressor_beats_constant(planted):
    train = planted.where("split = 'train'")
    model = ml.fit_return_gbt(train, max_depth=3, n_rounds=20)
    scored = ml.score_return(model, planted.where("split = 'test'"),
                             keep=("sec_code", "trade_date", "fwd_ret_5d"))
    mean = train.agg(F.avg("fwd_ret_5d")).first()[0]
    m = ml.regression_metrics(scored, mean)
    assert m["rmse"] < 0.5 * m["const_rmse"] and m["corr"] > 0.8


def test_tree_prefix_margins_match_full_model(planted):
    train = planted.where("split = 'train'")
    model = ml.fit_direction_gbt(train, max_depth=2, n_rounds=12)
    test = planted.where("split = 'test'")
    margins = ml.tree_margins(model, test, [5, 12], keep=("sec_code", "trade_date")).toPandas()
    raw = (model.transform(test)
           .select("sec_code", "trade_date", vector_to_array("rawPrediction")[1].alias("m"))
           .toPandas())
    merged = margins.merge(raw, on=["sec_code", "trade_date"])
    assert np.allclose(merged["margin_12"], merged["m"], rtol=1e-9, atol=1e-12)
    short = ml.fit_direction_gbt(train, max_depth=2, n_rounds=5)
    raw5 = (short.transform(test)
            .select("sec_code", "trade_date", vector_to_array("rawPrediction")[1].alias("m5"))
            .toPandas())
    merged = merged.merge(raw5, on=["sec_code", "trade_date"])
    assert np.allclose(merged["margin_5"], merged["m5"], rtol=1e-9, atol=1e-12)


def test_models_fitted_side_by_side_are_those_fitted_alone(planted, tmp_path):
    train, test = planted.where("split = 'train'"), planted.where("split = 'test'")
    for depth, model in zip((2, 5), ml.fit_direction_gbts(train, [2, 5], 6)):
        model.save(f"{tmp_path}/{depth}")
        kept = PipelineModel.load(f"{tmp_path}/{depth}")
        alone = ml.fit_direction_gbt(train, max_depth=depth, n_rounds=6)
        found, expected = (ml.score_direction(m, test).orderBy("sec_code", "trade_date").toPandas() for m in (kept, alone))
        assert np.allclose(found.prob_up, expected.prob_up, rtol=1e-12)
        assert np.allclose(kept.stages[-1].featureImportances.toArray(), alone.stages[-1].featureImportances.toArray())
        assert kept.stages[-1].treeWeights == alone.stages[-1].treeWeights


def test_models_of_several_depths_share_the_passes_over_the_rows(spark, planted):
    sc = spark.sparkContext
    sc.setJobGroup("side-by-side", "fit three models")
    boosting.fit_trees(planted.where("split = 'train'"), ft.FEATURES, "label_up", [2, 3, 4], 5, ml.SEED)
    sc.setJobGroup("other", "")
    assert len(sc.statusTracker().getJobIdsForGroup("side-by-side")) <= 5 * 4 + 5  # a job a level, and the thresholds


def test_thresholds_from_a_sample_are_those_of_the_model_fitted_alone(spark):
    # Made-up rows, more than the thresholds are taken from; half of one feature is zero, one is constant.
    rows = spark.range(0, 25_000, 1, 3).select(
        F.rand(1).alias("a"), F.greatest(F.randn(2), F.lit(0.0)).alias("b"), F.lit(2.0).alias("c"), F.rand(4).alias("noise"))
    rows = rows.withColumn("label_up", (F.col("a") + F.col("b") + F.col("noise") > 1.4).cast("int")).cache()
    found, = ml.fit_direction_gbts(rows, [4], 3, features=["a", "b", "c"])
    alone = ml.fit_direction_gbt(rows, 4, 3, features=["a", "b", "c"])
    a, b = ([r[0] for r in m.transform(rows).select(vector_to_array("probability")[1]).collect()] for m in (found, alone))
    assert np.allclose(a, b, rtol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_laws(spark, scale):
    panel = research.daily_panel(spark, data_dir(scale)).cache()
    cut1, cut2 = dt.date(2024, 7, 1), dt.date(2024, 9, 2)
    s1 = ft.split_rows(panel, cut1).toPandas()
    s2 = ft.split_rows(panel, cut2).toPandas()
    train1 = s1[s1.split == "train"]
    assert (train1.label_date < cut1).all()
    assert (s1[s1.split == "test"].trade_date >= cut1).all()
    assert not s1.duplicated(["sec_code", "trade_date"]).any()
    keys2 = set(map(tuple, s2[s2.split == "train"][["sec_code", "trade_date"]].values))
    assert set(map(tuple, train1[["sec_code", "trade_date"]].values)) <= keys2
    assert s1[ft.FEATURES + ["label_up"]].notna().all().all()


def test_date_ranges_are_consecutive_and_balanced(spark):
    from lodestar.plans.models import date_ranges
    # Made-up train rows: 40 dates with an uneven number of rows per date.
    rows = []
    start = dt.date(2023, 1, 2)
    for d in range(40):
        for s in range(1 + d % 3):
            rows.append((f"S{s}", start + dt.timedelta(days=d)))
    df = spark.createDataFrame(rows, "sec_code string, trade_date date")
    out = date_ranges(df, 4).toPandas()
    assert len(out) == len(rows)
    spans = out.groupby("date_range").trade_date.agg(["min", "max", "count"]).sort_index()
    assert list(spans.index) == [1, 2, 3, 4]
    assert all(spans["max"].iloc[i] < spans["min"].iloc[i + 1] for i in range(3))
    assert spans["count"].max() - spans["count"].min() <= 3


def test_walk_forward_never_predicts_with_a_model_that_saw_the_label(spark):
    import tempfile

    from lodestar.plans import models as pm
    from lodestar.plans.market import MarketData
    out = tempfile.mkdtemp(prefix="walk-forward-")
    preds = spark.read.parquet(pm.walk_forward_artifacts(spark, data_dir("sf0.01"), out)).toPandas()
    panel = research.daily_panel(spark, data_dir("sf0.01")).toPandas()
    complete = panel.dropna(subset=ft.FEATURES + ["label_up"])
    in_2024 = complete[(complete.trade_date >= dt.date(2024, 1, 1)) & (complete.trade_date < dt.date(2025, 1, 1))]
    assert len(preds) == len(in_2024)
    assert not preds.duplicated(["sec_code", "trade_date"]).any()
    assert all(c == dt.date(d.year, d.month, 1) for c, d in zip(preds.train_cutoff, preds.trade_date))
    assert preds.prob_up.between(0, 1).all()
    # What each month's model was trained on, as the job recorded it: every earlier label and none past the cutoff.
    for cutoff in preds.train_cutoff.unique():
        trained = pm.read_json(spark, f"{out}/trained_on/{cutoff:%Y%m}")
        assert str(trained["last_label"]) < str(cutoff)
        assert trained["rows"] == (complete.label_date < cutoff).sum() > 0
    # The model backtest holds at most 20 names, from the first day with holdings on.
    bt = pm.model_backtest(MarketData(spark, data_dir("sf0.01")),
                           spark.read.parquet(f"{out}/predictions").drop("month")).toPandas()
    bt = bt.sort_values("trade_date")
    assert bt.n_held.between(0, 20).all() and bt.n_held.iloc[0] > 0
    assert np.allclose(bt.nav, np.cumprod(1 + bt.ret))


def test_feature_importance_ranks_every_feature(spark):
    from lodestar.plans import models as pm
    out = pm.feature_importance(spark, data_dir("sf0.01")).toPandas()
    assert sorted(out.feature) == sorted(ft.FEATURES)
    assert list(out["rank"]) == list(range(1, len(ft.FEATURES) + 1))
    assert abs(out.importance.sum() - 1) < 1e-9 and (out.importance.diff().dropna() <= 0).all()


def test_hyperparameter_search_scores_each_round_count(spark, monkeypatch):
    import tempfile

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from lodestar.operators import models as ml
    from lodestar.plans import models as pm
    monkeypatch.setattr(pm, "GRID_DEPTHS", (2,))
    monkeypatch.setattr(pm, "GRID_ROUNDS", (1, 4))
    out = pm.hyperparameter_search_table(spark, data_dir("sf0.01"), tempfile.mkdtemp(prefix="search-")).toPandas()
    train = pm.date_ranges(pm.split_table(spark, data_dir("sf0.01")).where("split = 'train'")).cache()
    starts = dict(train.groupBy("date_range").agg(F.min("trade_date")).collect())
    for rounds, found in zip(out.n_rounds, out.mean_auc):
        scores = []
        for k in (1, 2, 3):
            model = ml.fit_direction_gbt(pm.known_before(train.where(F.col("date_range") <= k), starts[k + 1]), max_depth=2, n_rounds=4)
            valid = ml.tree_margins(model, train.where(F.col("date_range") == k + 1), [rounds]).withColumn(
                "label", F.col("label_up").cast("double"))
            scores.append(BinaryClassificationEvaluator(rawPredictionCol=f"margin_{rounds}", labelCol="label").evaluate(valid))
        assert abs(found - sum(scores) / 3) < 1e-9


def test_scoring_uses_the_saved_model_and_replaces_the_day(spark, monkeypatch):
    base = data_dir("sf0.001")
    mp.train_gbt_direction_model(spark, base)
    saved = mp.saved_direction_model(spark, base)
    monkeypatch.setattr(mp, "train_direction_artifacts", None)  # no further training
    first = sorted(map(tuple, mp.score_daily_predictions(spark, base).collect()))
    assert first and sorted(map(tuple, mp.score_daily_predictions(spark, base).collect())) == first
    assert mp.saved_direction_model(spark, base) == saved


@pytest.mark.parametrize("job", ["train_mlp_direction_model", "gbt_return_regressor"])
def test_written_predictions_and_metrics(spark, planted, monkeypatch, job):
    """Each test row is predicted once, and the metrics are those of the written predictions."""
    out = tempfile.mkdtemp(prefix="model-run-")
    monkeypatch.setattr(mp, "split_table", lambda *_: planted)
    monkeypatch.setattr(mp, "run_folder", lambda *_: out)
    returned = getattr(mp, job)(spark, "unused").toPandas()
    written = spark.read.parquet(f"{out}/predictions").toPandas()
    metrics = mp.read_json(spark, f"{out}/metrics")
    keys = ["sec_code", "trade_date"]
    test = planted.where("split = 'test'").toPandas()
    assert returned.sort_values(keys).values.tolist() == written.sort_values(keys).values.tolist()
    found = written.merge(test, on=keys, suffixes=("", "_true"))
    assert len(found) == len(written) == len(test) == metrics["n"]
    if job == "gbt_return_regressor":
        error = found.pred_ret - found.fwd_ret_5d_true
        constant = planted.where("split = 'train'").agg(F.avg("fwd_ret_5d")).first()[0]
        assert metrics["rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
        assert metrics["rmse"] < np.sqrt(((found.fwd_ret_5d_true - constant) ** 2).mean())
    else:
        assert metrics["accuracy"] == pytest.approx((found.pred_up == found.label_up_true).mean()) and metrics["accuracy"] > 0.85
