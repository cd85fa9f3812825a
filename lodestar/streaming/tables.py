"""Partitioned Parquet tables updated from micro-batches.

Parquet has no MERGE, so updates follow two rules:
  * appends are idempotent because a batch writes only keys not yet present,
    so a replayed batch finds its rows already there and writes nothing;
  * derived tables are recomputed for the keys a batch touched, written to a
    staging folder, then swapped in with dynamic partition overwrite (a job
    may not overwrite the partitions it is reading).  A note beside the staging
    folder says when its copy is complete, so a swap that was stopped half-way
    is repeated from that copy before anything reads the table.  A touched date always
    gets a marker row (null key) so that a partition whose last row vanished
    is still rewritten; readers drop marker rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "trade_date") -> None:
    """Replace exactly the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _note(spark: SparkSession, staging: str, state: str) -> None:
    spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode("overwrite").text(f"{staging}_state")


def replace_from_staging(df: DataFrame, path: str, staging: str, partition_col: str | None = "trade_date") -> None:
    """Replace the partitions present in ``df`` (all of the table without a partition column), even if stopped half-way.

    ``df`` may read the table itself.  After a stop, ``finish_replacement`` completes the swap.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(staging)
    _note(spark, staging, "ready")
    finish_replacement(spark, path, staging, partition_col)


def finish_replacement(spark: SparkSession, path: str, staging: str, partition_col: str | None = "trade_date") -> None:
    """Swap in a complete staged copy that has not been swapped in yet, if there is one."""
    try:
        state = spark.read.text(f"{staging}_state").first()
    except AnalysisException:
        return
    if state is None or state["value"] != "ready":
        return
    staged = spark.read.parquet(staging)
    if partition_col:
        overwrite_partitions(staged, path, partition_col)
    else:
        staged.write.mode("overwrite").parquet(path)
    _note(spark, staging, "done")


def refresh_keys(spark: SparkSession, target: str, staging: str, affected: DataFrame,
                 fresh: DataFrame, key_col: str, dates: list) -> None:
    """Replace the rows of ``affected`` (trade_date, sec_code) pairs in ``target`` by ``fresh``.

    ``fresh`` holds the recomputed rows of the affected pairs with a
    ``trade_date`` column; rows of other securities on the same dates are kept.
    """
    parts = [fresh]
    existing = read_optional(spark, target)
    if existing is not None:
        kept = (existing.where(F.col("trade_date").isin(dates) & F.col(key_col).isNotNull())
                .join(affected, ["trade_date", "sec_code"], "left_anti"))
        parts.append(kept)
    markers = affected.select("trade_date").distinct()
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    merged = merged.unionByName(markers, allowMissingColumns=True)
    replace_from_staging(merged, target, staging)


def read_current(spark: SparkSession, path: str, key_col: str, columns: list[str]) -> DataFrame:
    """Rows of a refreshed table without marker rows."""
    return spark.read.parquet(path).where(F.col(key_col).isNotNull()).select(*columns)


def compact_partitions(spark: SparkSession, path: str, dates: list, staging: str,
                       files_per_partition: int = 1, sort_cols: tuple[str, ...] = ()) -> None:
    """Rewrite the given trade-date partitions of ``path`` into fewer, sorted files.

    Micro-batch appends leave many small files per day; compacting closed days
    keeps scans cheap.  Rows are unchanged; the rewrite goes through a staging
    copy because a job may not overwrite the partitions it reads.
    """
    finish_replacement(spark, path, staging)
    part = spark.read.parquet(path).where(F.col("trade_date").isin(dates))
    # Rows of a date go to files by content, so a day of any size is rewritten by several tasks.
    file_no = F.pmod(F.xxhash64(*part.columns), F.lit(files_per_partition))
    out = part.repartition(files_per_partition * max(1, len(dates)), "trade_date", file_no)
    if sort_cols:
        out = out.sortWithinPartitions("trade_date", *sort_cols)
    replace_from_staging(out, path, staging)
