"""Ingestion jobs that maintain curated tables: quotes, security master, reports.

Quotes.  A batch is the downloads of one fetch date.  Applying batches writes
the newest version of each key in a batch, with its validation outcome, to the
batch's own folder and notes the batch in the progress table.  A backlog of
dates is applied in one pass that keeps the dates apart: later dates only ever
replace earlier ones, so this equals applying them one after the other.  The
new versions are then merged into the current table, which holds the newest
version of every key by trade month; only months that a batch touched are
rewritten.  A key whose newest version is invalid stays there with the reason,
so it has no curated row and an older version never returns.

After a stop the next run goes on behind the last noted batch and merges
whatever is noted as applied but not as merged.  Applying or merging a batch
again changes nothing, because the greatest ``fetched_at`` wins either way.  A
fetch date whose number of downloaded rows has changed since is applied again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import fundamentals as fund
from lodestar.operators import quotes
from lodestar.operators.universe import clean_master
from lodestar.plans.market import MarketData
from lodestar.session import run_folder
from lodestar.streaming.tables import (finish_replacement, overwrite_partitions, read_optional,
                                       replace_from_staging)

APPLIED, MERGED = "applied", "merged"


class QuoteStore:
    def __init__(self, root: str):
        self.batches = f"{root}/batches"
        self.progress = f"{root}/progress"
        self.current = f"{root}/current"
        self.staging = f"{root}/current_staging"


def note_progress(spark: SparkSession, store: QuoteStore, batches: dict[str, int], step: str) -> None:
    """Record that the batches, given with their number of downloaded rows, went through ``step``."""
    rows = [(label, n, step) for label, n in batches.items()]
    (spark.createDataFrame(rows, "label string, n_rows bigint, step string").coalesce(1)
     .write.mode("append").parquet(store.progress))


def noted_batches(spark: SparkSession, store: QuoteStore, step: str) -> dict[str, int]:
    """Downloaded rows of each batch that went through ``step``, by label in date order."""
    progress = read_optional(spark, store.progress)
    if progress is None:
        return {}
    last = progress.where(F.col("step") == step).groupBy("label").agg(F.max("n_rows").alias("n_rows"))
    return {r.label: r.n_rows for r in last.orderBy("label").collect()}


def fetch_batches(raw: DataFrame) -> DataFrame:
    """Raw quotes tagged with their batch: the calendar date of ``fetched_at``."""
    return raw.withColumn("batch", F.to_date("fetched_at").cast("string"))


def downloaded_batches(raw: DataFrame) -> dict[str, int]:
    """Number of downloaded rows by fetch date, in date order."""
    counts = fetch_batches(raw).where(F.col("batch").isNotNull()).groupBy("batch").count()
    return {r.batch: r["count"] for r in counts.orderBy("batch").collect()}


def batch_rows(raw: DataFrame, labels: list[str]) -> DataFrame:
    """Rows fetched on the given dates; the scan can push down their span as a range on ``fetched_at``."""
    first, last = F.to_timestamp_ntz(F.lit(min(labels))), F.to_timestamp_ntz(F.lit(max(labels)))
    return (raw.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < last + F.expr("INTERVAL 1 DAY")))
            .where(F.to_date("fetched_at").isin([date.fromisoformat(label) for label in labels])))


def apply_quote_batches(raw: DataFrame, store: QuoteStore, calendar: DataFrame, batches: dict[str, int]) -> None:
    """Write the newest version of each key in each of the batches, validated, and note the batches in date order."""
    versions = quotes.latest_versions(quotes.parse_quote_dates(batch_rows(raw, list(batches))), F.to_date("fetched_at"))
    overwrite_partitions(fetch_batches(quotes.with_validation(versions, calendar)).hint("rebalance", "batch"),
                         store.batches, "batch")
    note_progress(raw.sparkSession, store, batches, APPLIED)


def batch_quarantine(spark: SparkSession, store: QuoteStore) -> DataFrame:
    """Versions that validation rejected, with the reason and the batch (a date) that brought them."""
    return (spark.read.parquet(store.batches).where(F.col("invalid_reason").isNotNull())
            .select("batch", *quotes.QUOTE_COLUMNS, "invalid_reason"))


def merge_versions(spark: SparkSession, store: QuoteStore, versions: DataFrame, calendar: DataFrame) -> None:
    """Merge quote versions into the current table, rewriting only the months they touch."""
    month = F.coalesce(F.trunc("trade_date", "month"), F.lit("1900-01-01").cast("date"))  # unreadable dates share one
    finish_replacement(spark, store.current, store.staging, "month")
    stored = read_optional(spark, store.current)
    if stored is not None:
        touched = [r.month for r in versions.select(month.alias("month")).distinct().collect()]
        versions = versions.unionByName(stored.where(F.col("month").isin(touched)).select(*quotes.QUOTE_COLUMNS))
    merged = (quotes.with_validation(quotes.latest_versions(versions), calendar)
              .withColumn("month", month).hint("rebalance", "month"))
    if stored is None:  # nothing to read while writing; a stopped first load is merged again like any other
        overwrite_partitions(merged, store.current, "month")
    else:
        replace_from_staging(merged, store.current, store.staging, "month")


def curated_quotes(spark: SparkSession, store: QuoteStore) -> DataFrame:
    """The curated daily bars: keys whose newest version is valid."""
    return spark.read.parquet(store.current).where(F.col("invalid_reason").isNull()).select(*quotes.QUOTE_COLUMNS)


def quarantined(spark: SparkSession, store: QuoteStore) -> DataFrame:
    """Keys whose newest version failed validation, with the reason."""
    return (spark.read.parquet(store.current).where(F.col("invalid_reason").isNotNull())
            .select(*quotes.QUOTE_COLUMNS, "invalid_reason"))


def publish_curated(spark: SparkSession, store: QuoteStore, calendar: DataFrame) -> DataFrame:
    """Merge the applied batches that the current table lacks; returns the curated rows."""
    merged = noted_batches(spark, store, MERGED)
    waiting = {label: n for label, n in noted_batches(spark, store, APPLIED).items() if merged.get(label) != n}
    if waiting:
        dates = [date.fromisoformat(label) for label in waiting]
        versions = spark.read.parquet(store.batches).where(F.col("batch").isin(dates)).select(*quotes.QUOTE_COLUMNS)
        merge_versions(spark, store, versions, calendar)
        note_progress(spark, store, waiting, MERGED)
    return curated_quotes(spark, store)


def upsert_quotes_incrementally(spark: SparkSession, base_dir: str, store: QuoteStore) -> int:
    """Apply the fetch dates that the store lacks or has only in part; returns how many there were."""
    md = MarketData(spark, base_dir)
    raw = md.table("daily_quotes")
    done = noted_batches(spark, store, APPLIED)
    pending = {label: n for label, n in downloaded_batches(raw).items() if done.get(label) != n}
    if pending:
        apply_quote_batches(raw, store, md.calendar, pending)
    return len(pending)


def incremental_quote_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated quotes after applying every fetch-date batch."""
    store = QuoteStore(run_folder(spark, "incremental_quote_upsert"))
    upsert_quotes_incrementally(spark, base_dir, store)
    return publish_curated(spark, store, MarketData(spark, base_dir).calendar)


def ingest_daily_quotes_table(spark: SparkSession, base_dir: str, store_root: str) -> DataFrame:
    """Upsert a whole download into the curated store at once."""
    md = MarketData(spark, base_dir)
    store = QuoteStore(store_root)
    merge_versions(spark, store, quotes.parse_quote_dates(md.table("daily_quotes")), md.calendar)
    return curated_quotes(spark, store)


def ingest_daily_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the whole download into a curated table and a quarantine table; returns the curated rows."""
    return ingest_daily_quotes_table(spark, base_dir, run_folder(spark, "ingest_daily_quotes"))


# --- security master ------------------------------------------------------------------

def upsert_master(spark: SparkSession, securities: DataFrame, master_path: str) -> DataFrame:
    """Upsert cleaned securities into the master table keyed by sec_code.

    The master holds one row per security (thousands of rows), so the merged
    table is staged and rewritten whole.
    """
    staging = f"{master_path}_staging"
    finish_replacement(spark, master_path, staging, None)
    fresh = clean_master(securities)
    existing = read_optional(spark, master_path)
    merged = fresh if existing is None else fresh.unionByName(
        existing.join(fresh.select("sec_code"), "sec_code", "left_anti"))
    replace_from_staging(merged, master_path, staging, None)
    return spark.read.parquet(master_path)


def ingest_security_master_table(spark: SparkSession, base_dir: str, master_path: str) -> DataFrame:
    return upsert_master(spark, MarketData(spark, base_dir).table("securities"), master_path)


def ingest_security_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the download into a master table and return it."""
    return ingest_security_master_table(spark, base_dir, run_folder(spark, "ingest_security_master") + "/master")


# --- financial reports ----------------------------------------------------------------

def ingest_financials_tables(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Append new distinct report versions to the point-in-time history, rebuild the latest table."""
    history_path, latest_path = f"{root}/versions", f"{root}/latest"
    fresh = fund.report_versions(MarketData(spark, base_dir).table("financials"))
    existing = read_optional(spark, history_path)
    new = fresh if existing is None else fresh.exceptAll(existing.select(*fresh.columns))
    new.write.mode("append").partitionBy("end_date").parquet(history_path)
    versions = spark.read.parquet(history_path).select(*fresh.columns)
    fund.latest_reports(versions).write.mode("overwrite").parquet(latest_path)
    return spark.read.parquet(latest_path)


def ingest_financials_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_financials_tables(spark, base_dir, run_folder(spark, "ingest_financials"))
