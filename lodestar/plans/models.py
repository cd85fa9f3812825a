"""Model jobs: train, score, evaluate, retrain walk-forward and tune.

Each job writes its artifacts (models, predictions, metrics) under a run
folder and returns the predictions read back from the written table, so the
returned frame no longer depends on the training lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import features as ft
from lodestar.operators import models as ml
from lodestar.operators import portfolio as pf
from lodestar.plans import research
from lodestar.plans.market import MarketData
from lodestar.session import checkpoint_root, cut_lineage, run_folder

DIRECTION_COLUMNS = ["sec_code", "trade_date", "prob_up", "pred_up", "label_up"]


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write a small record as one JSON line through Spark (works on any shared file system)."""
    spark.createDataFrame([(json.dumps(record, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


def split_table(spark: SparkSession, base_dir: str, cutoff: dt.date = ft.DEFAULT_CUTOFF) -> DataFrame:
    """Train and test rows with features, materialised once for repeated fits."""
    return cut_lineage(ft.split_rows(research.daily_panel(spark, base_dir), cutoff))


def train_direction_artifacts(spark: SparkSession, base_dir: str, out_dir: str,
                              cutoff: dt.date = ft.DEFAULT_CUTOFF) -> dict:
    """Fit the boosted-tree direction model; save it, its test predictions and metrics."""
    rows = split_table(spark, base_dir, cutoff)
    model = ml.fit_direction_gbt(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out_dir}/model")
    write_json(spark, f"{out_dir}/model_info", {"features": ft.FEATURES, "cutoff": cutoff,
                                                "kind": "gbt_direction", "seed": ml.SEED})
    test = rows.where(F.col("split") == "test")
    ml.score_direction(model, test, keep=("sec_code", "trade_date", "label_up")) \
        .select(*DIRECTION_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    write_json(spark, f"{out_dir}/metrics", ml.direction_metrics(preds))
    return {"model": f"{out_dir}/model", "predictions": f"{out_dir}/predictions",
            "metrics": f"{out_dir}/metrics"}


def direction_model_home(spark: SparkSession, base_dir: str) -> str:
    """Folder of the direction models trained on ``base_dir``, one subfolder per training run."""
    return f"{checkpoint_root(spark)}/lodestar/direction_models/{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}"


def saved_direction_model(spark: SparkSession, base_dir: str) -> str | None:
    """Path of the newest complete direction model for ``base_dir``; the record beside a model is written after it."""
    home = direction_model_home(spark, base_dir)
    try:
        newest = spark.read.text(f"{home}/run-*/model_info").agg(F.max("_metadata.file_path")).first()[0]
    except AnalysisException:
        return None
    return newest and f"{home}/{newest.split('/')[-3]}/model"


def train_gbt_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train and save the direction model that ``score_daily_predictions`` uses; returns its test predictions."""
    run = f"run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    paths = train_direction_artifacts(spark, base_dir, f"{direction_model_home(spark, base_dir)}/{run}")
    return spark.read.parquet(paths["predictions"])


def train_mlp_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "train_mlp_direction_model")
    rows = split_table(spark, base_dir)
    model = ml.fit_direction_mlp(rows.where(F.col("split") == "train"))
    model.write().overwrite().save(f"{out}/model")  # includes the train-split scaler
    ml.score_direction(model, rows.where(F.col("split") == "test"),
                       keep=("sec_code", "trade_date", "label_up")) \
        .select(*DIRECTION_COLUMNS).write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    write_json(spark, f"{out}/metrics", ml.direction_metrics(preds))
    return preds


def gbt_return_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_folder(spark, "gbt_return_regressor")
    rows = split_table(spark, base_dir)
    train = rows.where(F.col("split") == "train")
    model = ml.fit_return_gbt(train)
    model.write().overwrite().save(f"{out}/model")
    ml.score_return(model, rows.where(F.col("split") == "test"),
                    keep=("sec_code", "trade_date", "fwd_ret_5d")) \
        .select("sec_code", "trade_date", "pred_ret", "fwd_ret_5d") \
        .write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    mean_train = train.agg(F.avg("fwd_ret_5d")).first()[0]
    write_json(spark, f"{out}/metrics", ml.regression_metrics(preds, mean_train))
    return preds


def latest_day_features(feats: DataFrame) -> DataFrame:
    """Complete feature rows of the latest trade date (feature rows are clean quotes)."""
    latest = feats.agg(F.max("trade_date").alias("trade_date"))
    complete = F.lit(True)
    for f in ft.FEATURES:
        complete = complete & F.col(f).isNotNull()
    return feats.join(F.broadcast(latest), "trade_date").where(complete)


def score_latest_day(spark: SparkSession, feats: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Rank the latest day's securities by the saved model's up probability."""
    model = PipelineModel.load(model_path)
    scored = ml.score_direction(model, latest_day_features(feats))
    w = Window.partitionBy("trade_date").orderBy(F.desc("prob_up"), F.asc("sec_code"))
    ranked = scored.select("sec_code", "trade_date", "prob_up",
                           F.row_number().over(w).cast("int").alias("rank"))
    # Partitioned by day with dynamic overwrite: a rerun replaces only that day.
    ranked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trade_date").parquet(f"{out_dir}/daily_predictions")
    day = ranked.select("trade_date").distinct()
    return (spark.read.parquet(f"{out_dir}/daily_predictions")
            .join(day, "trade_date").select("sec_code", "trade_date", "prob_up", "rank"))


def score_daily_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank the latest day by the saved direction model, which is trained first if there is none."""
    if saved_direction_model(spark, base_dir) is None:
        train_gbt_direction_model(spark, base_dir)
    return score_latest_day(spark, research.build_daily_features(spark, base_dir),
                            saved_direction_model(spark, base_dir), direction_model_home(spark, base_dir))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by their split-gain importance in the boosted direction model."""
    out = run_folder(spark, "feature_importance")
    paths = train_direction_artifacts(spark, base_dir, out)
    gbt = PipelineModel.load(paths["model"]).stages[-1]
    imp = gbt.featureImportances.toArray().tolist()
    rows = sorted(zip(ft.FEATURES, imp), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def _complete_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    panel = research.daily_panel(spark, base_dir)
    complete = F.col("label_up").isNotNull()
    for f in ft.FEATURES:
        complete = complete & F.col(f).isNotNull()
    return cut_lineage(panel.where(complete))


def known_before(rows: DataFrame, start: dt.date) -> DataFrame:
    """Rows whose label was fully observed before ``start``: all that a model of that day may learn from."""
    return rows.where(F.col("label_date") < F.lit(start))


def walk_forward_artifacts(spark: SparkSession, base_dir: str, out_dir: str, year: int = 2024,
                           parallelism: int = 4) -> str:
    """Monthly retraining: month M is predicted by a model trained on labels seen before M."""
    rows = _complete_labeled(spark, base_dir)

    def one_month(month: int):
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
        target = rows.where((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))
        train = known_before(rows, start)
        if train.limit(1).count() == 0 or target.limit(1).count() == 0:
            return
        model = ml.fit_direction_gbt(train)
        model.write().overwrite().save(f"{out_dir}/models/{start:%Y%m}")
        write_json(spark, f"{out_dir}/trained_on/{start:%Y%m}",
                   train.agg(F.count(F.lit(1)).alias("rows"), F.max("label_date").alias("last_label")).first().asDict())
        (ml.score_direction(model, target, keep=("sec_code", "trade_date", "label_up"))
         .select("sec_code", "trade_date", "prob_up", F.lit(start).alias("train_cutoff"), "label_up")
         .write.mode("overwrite").parquet(f"{out_dir}/predictions/month={start:%Y%m}"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(one_month, range(1, 13)))
    preds = spark.read.parquet(f"{out_dir}/predictions").drop("month")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prob_up", labelCol="label",
                                              metricName="areaUnderROC")
    per_month = []
    for cutoff in sorted(r[0] for r in preds.select("train_cutoff").distinct().collect()):
        m = preds.where(F.col("train_cutoff") == F.lit(cutoff)).withColumn(
            "label", F.col("label_up").cast("double"))
        per_month.append({"train_cutoff": cutoff, "auc": evaluator.evaluate(m)})
    write_json(spark, f"{out_dir}/monthly_auc", {"months": per_month})
    return f"{out_dir}/predictions"


def walk_forward_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    path = walk_forward_artifacts(spark, base_dir, run_folder(spark, "walk_forward_retrain"))
    return (spark.read.parquet(path)
            .select("sec_code", "trade_date", "prob_up", "train_cutoff", "label_up"))


def backtest_model_topk(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Hold the ``k`` best-scored securities of the previous day from the walk-forward model."""
    return model_backtest(MarketData(spark, base_dir), walk_forward_retrain(spark, base_dir), k)


def model_backtest(md: MarketData, preds: DataFrame, k: int = 20) -> DataFrame:
    """Equal-weight daily backtest of the top ``k`` predictions of the previous open day,
    from the first day that has holdings."""
    holdings = pf.top_k_holdings(preds, md.calendar, "prob_up", k)
    first = holdings.agg(F.min("trade_date").alias("first_day"))
    bt = pf.equal_weight_backtest(holdings, md.clean_quotes, md.calendar)
    bt = bt.join(F.broadcast(first), F.col("trade_date") >= F.col("first_day")).drop("first_day", "nav")
    w = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return bt.withColumn("nav", F.product(F.lit(1.0) + F.col("ret")).over(w))


# --- hyperparameter search ----------------------------------------------------------

GRID_DEPTHS = (3, 5, 7)
GRID_ROUNDS = (50, 100, 200)
N_RANGES = 4


def date_ranges(train: DataFrame, n_ranges: int = N_RANGES) -> DataFrame:
    """Assign each train row's date to one of ``n_ranges`` consecutive ranges of similar size.

    The cut points come from per-date row counts: one row per date, so the
    ordered window here is bound by the calendar.
    """
    per_day = train.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("trade_date")
    before = F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("n").over(Window.partitionBy())
    ranged = per_day.withColumn(
        "date_range", F.least(F.lit(n_ranges), F.floor(before * n_ranges / total).cast("int") + 1))
    return train.join(F.broadcast(ranged.select("trade_date", "date_range")), "trade_date")


def hyperparameter_search_table(spark: SparkSession, base_dir: str, out_dir: str,
                                parallelism: int = N_RANGES - 1) -> DataFrame:
    rows = split_table(spark, base_dir)
    train = cut_lineage(date_ranges(rows.where(F.col("split") == "train")))
    starts = dict(train.groupBy("date_range").agg(F.min("trade_date")).collect())
    max_rounds = max(GRID_ROUNDS)

    def fold_scores(k):
        start = starts[k + 1]
        fit_rows = train.where((F.col("date_range") <= k) & (F.col("label_date") < F.lit(start)))
        valid = train.where(F.col("date_range") == k + 1)
        out = {}
        for depth, model in zip(GRID_DEPTHS, ml.fit_direction_gbts(fit_rows, list(GRID_DEPTHS), max_rounds)):
            margins = ml.tree_margins(model, valid, list(GRID_ROUNDS)).withColumn(
                "label", F.col("label_up").cast("double")).cache()
            # An evaluator of its own for each score: folds run at the same time.
            for r in GRID_ROUNDS:
                out[(depth, r, k)] = BinaryClassificationEvaluator(
                    rawPredictionCol=f"margin_{r}", labelCol="label", metricName="areaUnderROC").evaluate(margins)
            margins.unpersist()
        return out

    scores: dict = {}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for part in pool.map(fold_scores, range(1, N_RANGES)):
            scores.update(part)
    grid = [(d, r, sum(scores[(d, r, k)] for k in range(1, N_RANGES)) / (N_RANGES - 1))
            for d in GRID_DEPTHS for r in GRID_ROUNDS]
    best = max(grid, key=lambda g: (g[2], -g[0], -g[1]))
    table = [(d, r, a, (d, r) == best[:2]) for d, r, a in grid]
    result = spark.createDataFrame(table, "max_depth int, n_rounds int, mean_auc double, chosen boolean")
    result.write.mode("overwrite").parquet(f"{out_dir}/grid")
    final, = ml.fit_direction_gbts(rows.where(F.col("split") == "train"), [best[0]], best[1])
    final.write().overwrite().save(f"{out_dir}/model")
    return spark.read.parquet(f"{out_dir}/grid")


def hyperparameter_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return hyperparameter_search_table(spark, base_dir, run_folder(spark, "hyperparameter_search"))
