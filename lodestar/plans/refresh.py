"""The daily end-to-end run.

1. apply the quote downloads not yet applied to the curated quote store,
   rewriting only the months they touch;
2. bring the adjusted-bar table up to date: securities whose latest factor
   (or any stored row) changed get their history rewritten, the others gain
   their new days;
3. rebuild the daily feature table;
4. load the current direction model, training and saving one if none exists;
5. score the latest day and write its ranked predictions (a rerun replaces
   that day only).
Every step reads what the previous one wrote, so a failed run restarts from
the last completed table and lineage never reaches back to the raw files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import features as ft
from lodestar.plans.adjusted_table import refresh_adjusted_table
from lodestar.plans.ingest import QuoteStore, publish_curated, upsert_quotes_incrementally
from lodestar.plans.market import MarketData
from lodestar.plans.models import read_json, score_latest_day, train_direction_artifacts
from lodestar.session import run_folder


def _model_exists(spark: SparkSession, model_dir: str) -> bool:
    try:
        read_json(spark, f"{model_dir}/model_info")
        return True
    except AnalysisException:
        return False


def run_daily_refresh(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    md = MarketData(spark, base_dir)
    store = QuoteStore(f"{root}/quotes")
    upsert_quotes_incrementally(spark, base_dir, store)
    clean = publish_curated(spark, store, md.calendar)
    refresh_adjusted_table(spark, clean, md.table("adj_factors"), f"{root}/adjusted_bars")
    ft.features(ft.daily_panel(clean, md.table("daily_metrics"), with_labels=False)) \
        .write.mode("overwrite").parquet(f"{root}/features")
    model_dir = f"{root}/direction_model"
    if not _model_exists(spark, model_dir):
        train_direction_artifacts(spark, base_dir, model_dir)
    feats = spark.read.parquet(f"{root}/features")
    return score_latest_day(spark, feats, f"{model_dir}/model", root)


def daily_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_daily_refresh(spark, base_dir, run_folder(spark, "daily_refresh_run"))
