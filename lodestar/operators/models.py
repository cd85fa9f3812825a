"""Direction and return models on the daily features (Spark MLlib).

Training runs as distributed MLlib jobs over the train split; scoring is a
per-row projection with no shuffle.  Every fit takes a seed so a rerun gives
the same rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators import boosting
from lodestar.operators.features import FEATURES

SEED = 42


def _assembler(features=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _with_label(rows: DataFrame, col: str) -> DataFrame:
    return rows.withColumn("label", F.col(col).cast("double"))


def fit_direction_gbt(train: DataFrame, max_depth: int = 4, n_rounds: int = 50,
                      seed: int = SEED, features=FEATURES) -> PipelineModel:
    """Boosted trees for ``label_up``."""
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                        maxIter=n_rounds, stepSize=0.1, seed=seed)
    return Pipeline(stages=[_assembler(features), gbt]).fit(_with_label(train, "label_up"))


def fit_direction_gbts(train: DataFrame, depths: list[int], n_rounds: int,
                       seed: int = SEED, features=FEATURES) -> list[PipelineModel]:
    """The models of ``fit_direction_gbt`` for several depths, fitted side by side; made for many rounds and rows."""
    return [PipelineModel([_assembler(features), gbt])
            for gbt in boosting.classifiers(train, list(features), "label_up", depths, n_rounds, seed)]


def fit_direction_mlp(train: DataFrame, hidden=(16, 8), max_iter: int = 200,
                      seed: int = SEED, features=FEATURES) -> PipelineModel:
    """Feed-forward network; features scaled with train-split mean and deviation only."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label",
                                         layers=[len(features), *hidden, 2], maxIter=max_iter,
                                         seed=seed, blockSize=256)
    return Pipeline(stages=[_assembler(features), scaler, mlp]).fit(_with_label(train, "label_up"))


def fit_return_gbt(train: DataFrame, max_depth: int = 4, n_rounds: int = 50,
                   seed: int = SEED, features=FEATURES) -> PipelineModel:
    """Boosted regression trees for ``fwd_ret_5d``."""
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth,
                       maxIter=n_rounds, stepSize=0.1, seed=seed)
    return Pipeline(stages=[_assembler(features), gbt]).fit(_with_label(train, "fwd_ret_5d"))


def score_direction(model: PipelineModel, rows: DataFrame, keep=("sec_code", "trade_date")) -> DataFrame:
    """Probability of an up move and the 0/1 call at 0.5, appended to ``keep`` columns."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("prob_up"),
                         F.when(prob >= 0.5, 1).otherwise(0).alias("pred_up"))


def score_return(model: PipelineModel, rows: DataFrame, keep=("sec_code", "trade_date")) -> DataFrame:
    return model.transform(rows).select(*keep, F.col("prediction").alias("pred_ret"))


def direction_metrics(scored: DataFrame) -> dict:
    """Accuracy, area under the ROC curve and the majority-class share of scored rows."""
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(F.when(F.col("pred_up") == F.col("label_up"), 1.0).otherwise(0.0)).alias("acc"),
                     F.avg(F.col("label_up").cast("double")).alias("up_share")).first()
    auc = None
    if agg["n"] and 0 < agg["up_share"] < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="prob_up", labelCol="label",
                                            metricName="areaUnderROC") \
            .evaluate(scored.withColumn("label", F.col("label_up").cast("double")))
    share = agg["up_share"] or 0.0
    return {"n": agg["n"], "accuracy": agg["acc"], "auc": auc,
            "majority_share": max(share, 1 - share)}


def regression_metrics(scored: DataFrame, constant: float) -> dict:
    """RMSE and MAE of ``pred_ret`` and RMSE of predicting ``constant`` for every row."""
    err = F.col("pred_ret") - F.col("fwd_ret_5d")
    cerr = F.lit(constant) - F.col("fwd_ret_5d")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                     F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(cerr * cerr)).alias("const_rmse"),
                     F.corr("pred_ret", "fwd_ret_5d").alias("corr")).first()
    return row.asDict()


def tree_margins(model: PipelineModel, rows: DataFrame, prefixes: list[int],
                 keep=("label_up",)) -> DataFrame:
    """Boosting margins after the first ``m`` trees for each ``m`` in ``prefixes``.

    A boosted model with N rounds contains the models with fewer rounds as its
    first trees (no subsampling), so one fit scores every round count.
    """
    return boosting.margins(model.stages[-1], rows, model.stages[0].getInputCols(), prefixes, keep)
