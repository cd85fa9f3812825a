"""The adjusted daily table, maintained incrementally.

Forward-adjusted prices are relative to a security's latest factor, so a new
factor (an ex-dividend day) changes that security's whole history while other
securities only gain new days.  The table is partitioned by a hash bucket of
``sec_code``.  Each refresh compares the freshly computed bars with the stored
ones (a join on the key), rewrites the buckets of securities whose stored rows
changed or vanished, and appends the new days of all other securities.  The
result always equals a full rebuild; a rerun with the same inputs appends and
rewrites nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import adjust
from lodestar.plans.market import MarketData
from lodestar.session import run_folder
from lodestar.streaming.tables import read_optional

VALUE_COLUMNS = [c for c in adjust.ADJUSTED_COLUMNS if c not in ("sec_code", "trade_date")]


def _bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("sec_code"), F.lit(n_buckets)).cast("int")


def refresh_adjusted_table(spark: SparkSession, clean: DataFrame, factors: DataFrame, path: str,
                           n_buckets: int = 64) -> dict:
    """Bring the table at ``path`` up to date; returns counts of rewritten and appended work."""
    bars = adjust.adjusted_bars(clean, factors).withColumn("sec_bucket", _bucket(n_buckets))
    existing = read_optional(spark, path)
    writer_opts = {"partitionOverwriteMode": "dynamic"}
    if existing is None:
        bars.write.mode("overwrite").options(**writer_opts).partitionBy("sec_bucket").parquet(path)
        return {"rewritten_buckets": n_buckets, "appended_rows": None}
    old = existing.select("sec_code", "trade_date", *[F.col(c).alias(f"old_{c}") for c in VALUE_COLUMNS],
                          F.lit(True).alias("in_old"))
    new = bars.select("sec_code", "trade_date", *VALUE_COLUMNS, F.lit(True).alias("in_new"))
    cmp = new.join(old, ["sec_code", "trade_date"], "full_outer")
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    changed_row = F.col("in_old") & (F.col("in_new").isNull() | ~same)
    changed = cmp.where(changed_row).select("sec_code").distinct().withColumn("b", _bucket(n_buckets))
    buckets = sorted(r[0] for r in changed.select("b").distinct().collect())
    # New days of untouched securities, staged before anything in the table changes.
    staging = f"{path}_staging"
    (cmp.where(F.col("in_old").isNull()).select("sec_code", "trade_date")
     .join(bars, ["sec_code", "trade_date"])
     .where(~F.col("sec_bucket").isin(buckets) if buckets else F.lit(True))
     .select(*bars.columns)
     .write.mode("overwrite").parquet(staging))
    appended = spark.read.parquet(staging)
    n_appended = appended.count()
    filled = {r[0] for r in bars.where(F.col("sec_bucket").isin(buckets)).select("sec_bucket").distinct().collect()} \
        if buckets else set()
    if filled != set(buckets):
        # A bucket has lost all its securities: only a full overwrite removes its rows.
        bars.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("sec_bucket").parquet(path)
        return {"rewritten_buckets": n_buckets, "appended_rows": n_appended}
    if buckets:
        # Recomputed from the sources, never from the table being overwritten.
        (bars.where(F.col("sec_bucket").isin(buckets)).write.mode("overwrite")
         .options(**writer_opts).partitionBy("sec_bucket").parquet(path))
    if n_appended:
        appended.write.mode("append").partitionBy("sec_bucket").parquet(path)
    return {"rewritten_buckets": len(buckets), "appended_rows": n_appended}


def build_adjusted_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the adjusted daily table from clean quotes and factors and read it back."""
    md = MarketData(spark, base_dir)
    path = run_folder(spark, "build_adjusted_bars") + "/adjusted_bars"
    refresh_adjusted_table(spark, md.clean_quotes, md.table("adj_factors"), path)
    return read_adjusted_table(spark, path)


def read_adjusted_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*adjust.ADJUSTED_COLUMNS)
