"""Curating raw daily quote downloads.

A download may repeat a row, correct an earlier one (later ``fetched_at``),
arrive late, or carry invalid values.  The curated table keeps, for each
security and day, the version with the greatest ``fetched_at``; when that
version fails validation the key is quarantined and never falls back to an
older version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import parse_trade_date
from lodestar.operators.calendar import calendar_status

QUOTE_COLUMNS = ["sec_code", "trade_date", "open", "high", "low", "close", "pre_close",
                 "change", "pct_chg", "vol", "amount", "fetched_at"]
VALUE_COLUMNS = QUOTE_COLUMNS[2:]
PRICE_COLUMNS = ["open", "high", "low", "close", "pre_close"]


def parse_quote_dates(raw: DataFrame) -> DataFrame:
    """Raw quotes with ``trade_date`` parsed to a date (null when unparseable)."""
    return raw.withColumn("trade_date", parse_trade_date("trade_date"))


def latest_versions(parsed: DataFrame, *within: F.Column) -> DataFrame:
    """One row per (sec_code, trade_date), and per value of ``within`` if given: the one with the greatest fetched_at.

    Rows tied on fetched_at are identical, so the pick is deterministic.  The
    rank-1 filter lets Spark drop superseded versions within each partition
    before the shuffle.
    """
    w = Window.partitionBy("sec_code", "trade_date", *within).orderBy(F.desc("fetched_at"))
    return (parsed.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select(*QUOTE_COLUMNS))


def invalid_reason(is_open_day: str = "is_open_day") -> F.Column:
    """First failed rule of a kept quote, or null when it is valid."""
    prices_ok = F.lit(True)
    for c in PRICE_COLUMNS:
        prices_ok = prices_ok & F.coalesce(F.col(c) > 0, F.lit(False))
    return (F.when(F.col("trade_date").isNull(), F.lit("bad_date"))
            .when(~F.coalesce(F.col(is_open_day), F.lit(False)), F.lit("closed_day"))
            .when(~prices_ok, F.lit("bad_price"))
            .when((F.col("low") > F.least("open", "close"))
                  | (F.col("high") < F.greatest("open", "close")), F.lit("high_low"))
            .when(~F.coalesce((F.col("vol") >= 0) & (F.col("amount") >= 0), F.lit(False)),
                  F.lit("bad_volume")))


def with_validation(rows: DataFrame, calendar: DataFrame | None = None,
                    status: DataFrame | None = None) -> DataFrame:
    """Rows with ``invalid_reason`` (null when valid); ``status`` may be precomputed."""
    status = F.broadcast(status if status is not None else calendar_status(calendar))
    return (rows.join(status, rows.trade_date == status.cal_date, "left")
            .withColumn("invalid_reason", invalid_reason())
            .drop("cal_date", "is_open_day"))


def validated_versions(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest version per key with its validation outcome."""
    return with_validation(latest_versions(parse_quote_dates(raw)), calendar)


def clean_quotes(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """The curated daily bars: valid latest versions, values unchanged."""
    return (validated_versions(raw, calendar)
            .where(F.col("invalid_reason").isNull())
            .select(*QUOTE_COLUMNS))


def quarantined_quotes(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Latest versions that failed validation, with the reason."""
    return (validated_versions(raw, calendar)
            .where(F.col("invalid_reason").isNotNull())
            .select(*QUOTE_COLUMNS, "invalid_reason"))


def quote_quality_report(raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily counts of repeats, corrections, late fetches and invalid keys."""
    parsed = parse_quote_dates(raw)
    status = F.broadcast(calendar_status(calendar))
    # One row per distinct download row, with its multiplicity.
    distinct_rows = parsed.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    late = F.to_date("fetched_at") > F.date_add("trade_date", 1)
    per_key = (distinct_rows.groupBy("sec_code", "trade_date")
               .agg(F.sum("copies").alias("n_rows"),
                    F.count(F.lit(1)).alias("n_distinct"),
                    F.sum(F.when(late, F.col("copies")).otherwise(0)).alias("n_late"),
                    F.max_by(F.struct(*VALUE_COLUMNS), "fetched_at").alias("v")))
    keyed = (per_key.select("sec_code", "trade_date", "n_rows", "n_distinct", "n_late", "v.*")
             .join(status, F.col("trade_date") == status.cal_date, "left")
             .withColumn("invalid_reason", invalid_reason())
             .withColumn("closed", F.col("cal_date").isNotNull() & ~F.col("is_open_day")))
    return (keyed.groupBy("trade_date")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                 F.count_distinct("sec_code").alias("n_keys"),
                 (F.sum("n_rows") - F.sum("n_distinct")).cast("bigint").alias("n_repeats"),
                 F.count(F.when(F.col("n_distinct") > 1, 1)).alias("n_corrected"),
                 F.sum("n_late").cast("bigint").alias("n_late"),
                 F.count(F.when(F.col("invalid_reason").isNotNull(), 1)).alias("n_invalid"),
                 F.count(F.when(F.col("closed"), 1)).alias("n_closed_day")))
