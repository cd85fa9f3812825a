"""Price adjustment for dividends and share changes.

``adj_factors`` holds a cumulative factor per security and trading day; a few
days are missing and then the previous day's factor holds.  A quote takes the
factor of its own day or, failing that, the security's latest earlier one.
That as-of lookup is a union of quotes and factors followed by one window per
security: a single shuffle by ``sec_code`` with no range join.  Per-security
partitions are bounded by the number of trading days in the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import yyyymmdd_to_date

ADJUSTED_COLUMNS = ["sec_code", "trade_date", "close", "adj_factor", "qfq_open", "qfq_high",
                    "qfq_low", "qfq_close", "hfq_close"]


def adjusted_bars(clean: DataFrame, factors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Forward (qfq) and backward (hfq) adjusted prices of every clean quote.

    ``keep`` names extra quote columns (for example ``vol``) to carry along.
    """
    quote_cols = ["open", "high", "low", "close", *keep]
    q = clean.select("sec_code", "trade_date", *quote_cols,
                     F.lit(None).cast("double").alias("f"), F.lit(1).alias("is_quote"))
    f = factors.select(
        "sec_code", yyyymmdd_to_date("trade_date").alias("trade_date"),
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c) for c in quote_cols],
        F.col("adj_factor").alias("f"), F.lit(0).alias("is_quote"))
    # Factor rows sort before a quote of the same day so the lookup sees them.
    w = Window.partitionBy("sec_code").orderBy("trade_date", "is_quote")
    both = q.unionByName(f).withColumns({
        "adj_factor": F.last("f", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)),
        "last_factor": F.last("f", ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    ratio = F.col("adj_factor") / F.col("last_factor")
    return (both.where(F.col("is_quote") == 1)
            .select("sec_code", "trade_date", "close", "adj_factor",
                    (F.col("open") * ratio).alias("qfq_open"),
                    (F.col("high") * ratio).alias("qfq_high"),
                    (F.col("low") * ratio).alias("qfq_low"),
                    (F.col("close") * ratio).alias("qfq_close"),
                    (F.col("close") * F.col("adj_factor")).alias("hfq_close"),
                    *keep))


def adjusted_series(clean: DataFrame, factors: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Adjusted bars with a forward-adjusted close: the rows every indicator uses."""
    return adjusted_bars(clean, factors, keep).where(F.col("qfq_close").isNotNull())
