"""Checks of stored market data against what it was derived from or should agree with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import yyyymmdd_to_date
from lodestar.operators import quotes


def quote_versions(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct state of a quote with the period in which it was the newest download.

    A download that repeats the values of the one before it does not start a version.
    """
    w = Window.partitionBy("sec_code", "trade_date").orderBy("fetched_at")
    columns = [c for c in quotes.VALUE_COLUMNS if c != "fetched_at"]
    values = F.struct(*columns)
    versions = (quotes.parse_quote_dates(raw).where(F.col("trade_date").isNotNull())
                .withColumn("before", F.lag(values).over(w))
                .where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
                .withColumns({"version_no": F.row_number().over(w), "valid_to": F.lead("fetched_at").over(w)}))
    return quotes.with_validation(versions, calendar).select(
        "sec_code", "trade_date", "version_no", *columns, F.col("fetched_at").alias("valid_from"),
        "valid_to", F.col("invalid_reason").isNull().alias("is_valid"))


def corporate_actions(bars: DataFrame, events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Price adjustments and dividends side by side, for the days that have either.

    A dividend takes effect on the security's first bar on or after its ex-date.
    That bar is found in a union of bars and dividends read backwards in time, so
    there is no range join.
    """
    bar_cols = bars.select("sec_code", F.col("trade_date").alias("day"), "close", "adj_factor", F.lit(1).alias("is_bar"))
    both = bar_cols.unionByName(events.select("sec_code", F.col("ex_date").alias("day"), "cash_div_tax", "stk_div",
                                              F.lit(0).alias("is_bar")), allowMissingColumns=True)
    # Backwards, a day's bar comes before its dividends.
    back = Window.partitionBy("sec_code").orderBy(F.desc("day"), F.desc("is_bar"))
    effective = F.last(F.when(F.col("is_bar") == 1, F.col("day")), ignorenulls=True).over(
        back.rowsBetween(Window.unboundedPreceding, 0))
    event = F.when(F.col("is_bar") == 0, F.struct("day", "cash_div_tax", "stk_div"))
    days = (both.withColumn("trade_date", effective).where(F.col("trade_date").isNotNull())
            .groupBy("sec_code", "trade_date")
            .agg(F.max("close").alias("close"), F.max("adj_factor").alias("adj_factor"),
                 F.sort_array(F.collect_list(event)).alias("events")))
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    days = days.withColumns({"first": F.row_number().over(w) == 1, "p": F.lag("close").over(w),
                             "p_factor": F.lag("adj_factor").over(w)}).where(~F.col("first"))
    after = F.aggregate("events", F.col("p"),
                        lambda x, e: (x - e["cash_div_tax"]) / (F.lit(1.0) + e["stk_div"]))
    factor_ratio = F.when((F.col("adj_factor") > 0) & (F.col("p_factor") > 0), F.col("adj_factor") / F.col("p_factor"))
    n = F.size("events")
    close_enough = F.abs(F.col("factor_ratio") / F.col("expected_ratio") - 1) <= tolerance
    return (days.withColumn("after", after)
            .select("sec_code", "trade_date", n.alias("n_events"),
                    F.when(n == 0, 1.0).when(F.col("after") > 0, F.col("p") / F.col("after")).alias("expected_ratio"),
                    factor_ratio.alias("factor_ratio"))
            .where((F.col("n_events") > 0) | (F.col("factor_ratio") != 1))
            .withColumn("status", F.when(close_enough, "ok")
                        .when(F.col("factor_ratio").isNull() | (F.col("factor_ratio") == 1), "missing_factor")
                        .when(F.col("n_events") == 0, "missing_dividend").otherwise("mismatch")))


def tracking_error(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return of each rebuilt index minus that of its published level, between days that have both."""
    levels = (published.where(F.col("level") > 0)
              .select("index_code", yyyymmdd_to_date("trade_date").alias("trade_date"), F.col("level").alias("published"))
              .distinct())
    w = Window.partitionBy("index_code").orderBy("trade_date")
    matched = levels.join(rebuilt.select("index_code", "trade_date", "level"), ["index_code", "trade_date"])
    return (matched.select("index_code", "trade_date", F.lag("trade_date").over(w).alias("prev_date"),
                           (F.col("published") / F.lag("published").over(w) - 1).alias("published_ret"),
                           (F.col("level") / F.lag("level").over(w) - 1).alias("rebuilt_ret"))
            .where(F.col("prev_date").isNotNull())
            .withColumn("diff", F.col("rebuilt_ret") - F.col("published_ret")))
