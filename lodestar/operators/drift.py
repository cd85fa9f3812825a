"""Population stability of model features: how far later months have moved from the training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 10
#: A share below this counts as this, so that an empty bin gives a finite index.
LEAST_SHARE = 1e-4
#: Slices that the reference values of a feature are cut into for ranking.
SLICES = 128


def _long(rows: DataFrame, features: Sequence[str], *keep: str) -> DataFrame:
    """One row per row and feature, with the feature's name and value."""
    cells = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features))
    return rows.select(*keep, F.explode(cells).alias("cell")).select(*keep, "cell.*")


def _below(limits: str) -> Column:
    """How many of the limits are strictly below ``value``."""
    return F.size(F.filter(limits, lambda limit: limit < F.col("value")))


def _decile_edges(counts: DataFrame) -> DataFrame:
    """One row per feature: ``edges``, the smallest values with at least 1, 2, ... 9 tenths at or below them.

    ``counts`` has ``n`` per distinct feature and value.  Approximate quantiles
    only cut the values into slices; ranks are exact, each slice being ranked by
    itself on top of the rows in the slices before it.
    """
    marks = counts.groupBy("feature").agg(
        F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 10 * SLICES).alias("marks"))
    # One row per feature, so it fits on every executor.
    sliced = counts.join(F.broadcast(marks), "feature").withColumn("slice", _below("marks")).drop("marks")
    by_slice = Window.partitionBy("feature").orderBy("slice")
    sizes = sliced.groupBy("feature", "slice").agg(F.sum("n").alias("size")).select(
        "feature", "slice", (F.sum("size").over(by_slice) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy("feature")).alias("total"))
    inside = Window.partitionBy("feature", "slice").orderBy("value")
    ranked = sliced.join(sizes, ["feature", "slice"]).withColumn("rank", F.col("before") + F.sum("n").over(inside))
    return ranked.groupBy("feature").agg(F.array(*(
        F.min(F.when(F.col("rank") * BINS >= F.col("total") * k, F.col("value"))) for k in range(1, BINS))).alias("edges"))


def _bin_counts(n: Column) -> Column:
    return F.array(*(F.sum(F.when(F.col("bin") == b, n).otherwise(0)) for b in range(BINS)))


def monthly_drift(reference: DataFrame, compared: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per month of ``compared`` and feature: non-null values, share of nulls and population stability index.

    Bins are the deciles of ``reference``.  The index is 0 for equal shares and
    grows with the difference; above 0.25 a feature is usually taken to have
    changed.  It is null without values on either side.
    """
    counts = (_long(reference, features).where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count("*").alias("n")))
    edges = _decile_edges(counts)
    expected = (counts.join(F.broadcast(edges), "feature").withColumn("bin", _below("edges"))
                .groupBy("feature").agg(F.first("edges").alias("edges"), _bin_counts(F.col("n")).alias("expected"),
                                        F.sum("n").alias("n_expected")))
    months = (_long(compared.withColumn("month", F.trunc("trade_date", "month")), features, "month")
              .join(F.broadcast(expected), "feature", "left")
              .withColumn("bin", F.when(F.col("value").isNotNull(), _below("edges")))
              .groupBy("month", "feature")
              .agg(F.count("value").alias("n"), F.count("*").alias("n_rows"), _bin_counts(F.lit(1)).alias("actual"),
                   F.first("expected").alias("expected"), F.first("n_expected").alias("n_expected")))

    def term(actual: Column, wanted: Column) -> Column:
        a = F.greatest(actual / F.col("n"), F.lit(LEAST_SHARE))
        e = F.greatest(wanted / F.col("n_expected"), F.lit(LEAST_SHARE))
        return (a - e) * F.log(a / e)

    psi = sum((term(F.col("actual")[b], F.col("expected")[b]) for b in range(BINS)), F.lit(0.0))
    return months.select("month", "feature", "n", (1 - F.col("n") / F.col("n_rows")).alias("null_share"),
                         F.when((F.col("n") > 0) & (F.col("n_expected") > 0), psi).alias("psi"))
