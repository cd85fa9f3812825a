"""Security master, listing status and calendar-driven coverage.

Jobs here relate securities to open days.  They never build a
security-by-day grid unless the result is that grid (``filled_panel``):
counts of open days inside a window come from trading-day numbers, so a
listing window of any length costs one lookup.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lodestar.functions import simple_return
from lodestar.operators.calendar import numbered_open_days, trading_day_index

MASTER_COLUMNS = ["sec_code", "symbol", "sec_name", "area", "industry", "market", "exchange",
                  "list_date", "delist_date", "list_status", "business_scope"]


@F.pandas_udf(StringType())
def nfkc_strip(names: pd.Series) -> pd.Series:
    """Unicode NFKC normalisation (full-width letters to ASCII) then outer trim."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip())


def clean_master(securities: DataFrame) -> DataFrame:
    """Normalised names, upper-case exchange and the special-treatment flag."""
    name = nfkc_strip(F.col("sec_name"))
    out = securities.withColumns({"sec_name": name,
                                  "exchange": F.upper(F.trim(F.col("exchange")))})
    is_st = F.coalesce(F.col("sec_name").startswith("ST") | F.col("sec_name").startswith("*ST"),
                       F.lit(False))
    return out.select(*MASTER_COLUMNS, is_st.alias("is_st"))


def quote_day_numbers(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Clean quotes with the trading-day number of their date (calendar broadcast)."""
    days = F.broadcast(numbered_open_days(calendar))
    return clean.join(days, clean.trade_date == days.cal_date).drop("cal_date")


def suspension_runs(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Gaps of open days without a clean quote between a security's first and last quote."""
    numbered = quote_day_numbers(clean.select("sec_code", "trade_date"), calendar)
    w = Window.partitionBy("sec_code").orderBy("day_no")
    gaps = (numbered.withColumn("next_no", F.lead("day_no").over(w))
            .where(F.col("next_no") - F.col("day_no") > 1)
            .select("sec_code", (F.col("day_no") + 1).alias("start_no"),
                    (F.col("next_no") - 1).alias("end_no")))
    days = F.broadcast(numbered_open_days(calendar))
    s, e = days.alias("s"), days.alias("e")
    return (gaps.join(s, F.col("start_no") == F.col("s.day_no"))
            .join(e, F.col("end_no") == F.col("e.day_no"))
            .select("sec_code", F.col("s.cal_date").alias("start_date"),
                    F.col("e.cal_date").alias("end_date"),
                    (F.col("end_no") - F.col("start_no") + 1).cast("int").alias("n_days")))


def filled_panel(clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every open day between a security's first and last clean quote, gaps carried forward."""
    numbered = quote_day_numbers(clean.select("sec_code", "trade_date", "close", "vol"), calendar)
    next_day = F.lead("day_no").over(Window.partitionBy("sec_code").orderBy("day_no"))
    gap = F.coalesce(next_day - F.col("day_no") - 1, F.lit(0)).cast("int")
    filled = (numbered.withColumn("gap", gap)
              .withColumn("days_since_quote", F.explode(F.sequence(F.lit(0), F.col("gap"))))
              .select("sec_code", (F.col("day_no") + F.col("days_since_quote")).cast("int").alias("day_no"), "close",
                      F.when(F.col("days_since_quote") == 0, F.col("vol")).otherwise(0.0).alias("vol"),
                      (F.col("days_since_quote") > 0).alias("is_filled"), "days_since_quote"))
    days = F.broadcast(numbered_open_days(calendar))
    return (filled.join(days, "day_no")
            .select("sec_code", F.col("cal_date").alias("trade_date"), "close", "vol",
                    "is_filled", "days_since_quote"))


def data_completeness(securities: DataFrame, clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expected open days while listed versus clean quotes present, per security."""
    index = trading_day_index(calendar)
    bounds = index.agg(F.min("cal_date").alias("first"), F.max("cal_date").alias("last"),
                       F.max("day_no").alias("total")).first()
    idx = F.broadcast(index.select("cal_date", "day_no"))

    def opens_through(col: str) -> F.Column:
        # Open days on or before the date in ``col``; dates outside the calendar clamp.
        return (F.when(F.col(col) < F.lit(bounds["first"]), F.lit(0))
                .when(F.col(col) > F.lit(bounds["last"]), F.lit(bounds["total"]))
                .otherwise(F.col(f"{col}_no")))

    sec = securities.select(
        "sec_code",
        F.date_sub("list_date", 1).alias("before_list"),
        F.coalesce(F.date_sub("delist_date", 1), F.lit(bounds["last"])).alias("before_delist"),
        "list_date", "delist_date")
    for col in ("before_list", "before_delist"):
        i = idx.alias(col)
        sec = (sec.join(i, F.col(col) == F.col(f"{col}.cal_date"), "left")
               .withColumn(f"{col}_no", F.col(f"{col}.day_no"))
               .drop("cal_date", "day_no"))
    sec = sec.withColumn("expected", F.greatest(
        opens_through("before_delist") - opens_through("before_list"), F.lit(0)).cast("int"))
    inside = ((F.col("trade_date") >= F.col("list_date"))
              & (F.col("delist_date").isNull() | (F.col("trade_date") < F.col("delist_date"))))
    counts = (clean.select("sec_code", "trade_date")
              .join(securities.select("sec_code", "list_date", "delist_date"), "sec_code")
              .groupBy("sec_code")
              .agg(F.count(F.when(inside, 1)).alias("present"),
                   F.count(F.when(~inside, 1)).alias("outside")))
    out = sec.join(counts, "sec_code", "left").fillna(0, ["present", "outside"])
    return out.select("sec_code", "expected", F.col("present").cast("int").alias("present"),
                      F.when(F.col("expected") > 0, F.col("present") / F.col("expected"))
                      .alias("coverage"),
                      F.col("outside").cast("int").alias("outside"))


def active_universe(securities: DataFrame, clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per open day: listed, quoted, silent and newly listed securities."""
    days = numbered_open_days(calendar).select(F.col("cal_date").alias("d"))
    # Listing and delisting events folded into per-date counts, then a running sum
    # over dates.  The frame holds one row per distinct date, not per security.
    events = (securities.select(F.col("list_date").alias("d"), F.lit(1).alias("delta"),
                                F.lit(1).alias("new"))
              .unionByName(securities.where(F.col("delist_date").isNotNull())
                           .select(F.col("delist_date").alias("d"), F.lit(-1).alias("delta"),
                                   F.lit(0).alias("new")))
              .groupBy("d").agg(F.sum("delta").alias("delta"), F.sum("new").alias("new"),
                                F.lit(0).alias("is_day")))
    timeline = events.unionByName(days.select("d", F.lit(0).alias("delta"),
                                              F.lit(0).alias("new"), F.lit(1).alias("is_day")))
    w = Window.orderBy("d", "is_day").rowsBetween(Window.unboundedPreceding, 0)
    listed = (timeline.withColumn("n_listed", F.sum("delta").over(w))
              .groupBy("d").agg(F.max(F.when(F.col("is_day") == 1, F.col("n_listed"))).alias("n_listed"),
                                F.sum("new").alias("n_new"),
                                F.max("is_day").alias("is_day"))
              .where(F.col("is_day") == 1))
    listed_q = (clean.select("sec_code", "trade_date")
                .join(securities.select("sec_code", "list_date", "delist_date"), "sec_code")
                .where((F.col("list_date") <= F.col("trade_date"))
                       & (F.col("delist_date").isNull() | (F.col("delist_date") > F.col("trade_date"))))
                .groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_quoted")))
    out = listed.join(listed_q, listed.d == listed_q.trade_date, "left")
    return out.select(F.col("d").alias("trade_date"),
                      F.col("n_listed").cast("bigint").alias("n_listed"),
                      F.coalesce("n_quoted", F.lit(0)).cast("bigint").alias("n_quoted"),
                      (F.col("n_listed") - F.coalesce("n_quoted", F.lit(0))).cast("bigint")
                      .alias("n_silent"),
                      F.col("n_new").cast("bigint").alias("n_new"))


def ipo_first_days(securities: DataFrame, clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """First-day and first-five-quote returns of securities listed on an open day."""
    days = F.broadcast(numbered_open_days(calendar))
    ipos = securities.join(days, securities.list_date == days.cal_date, "left_semi") \
        .select("sec_code", "list_date")
    q = (clean.select("sec_code", "trade_date", simple_return().alias("r"))
         .join(ipos, "sec_code")
         .where(F.col("trade_date") >= F.col("list_date")))
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    first5 = q.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= 5)
    agg = first5.groupBy("sec_code", "list_date").agg(
        F.max(F.when(F.col("trade_date") == F.col("list_date"), F.col("r"))).alias("first_ret"),
        F.max(F.when(F.col("trade_date") == F.col("list_date"), 1)).alias("has_day1"),
        F.count(F.lit(1)).alias("n"),
        F.product(F.lit(1.0) + F.col("r")).alias("growth"))
    return (agg.where(F.col("has_day1") == 1)
            .select("sec_code", "list_date", "first_ret",
                    F.when(F.col("n") == 5, F.col("growth") - 1).alias("ret_5")))


def with_limit_hits(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Clean quotes with ``direction``, the daily price limit that the close reached, and that limit's price.

    Both are null on other days, on the listing day and for securities without a master row.
    """
    rate = (F.when(F.col("is_st"), F.lit(0.05))
            .when(F.col("sec_code").endswith(".BJ"), F.lit(0.30))
            .when(F.col("sec_code").startswith("3"), F.lit(0.20))
            .otherwise(F.lit(0.10))).cast("decimal(4,2)")
    pre = F.col("pre_close").cast("decimal(18,2)")
    one = F.lit(1).cast("decimal(4,2)")
    up, down = F.round(pre * (one + rate), 2), F.round(pre * (one - rate), 2)
    close2 = F.col("close").cast("decimal(18,2)")
    limited = F.col("trade_date") != F.col("list_date")
    direction = F.when(limited & (close2 >= up), F.lit("up")).when(limited & (close2 <= down), F.lit("down"))
    return (clean.join(master.select("sec_code", "list_date", "is_st"), "sec_code", "left")
            .withColumn("direction", direction)
            .withColumn("limit_price", F.when(F.col("direction") == "up", up)
                        .when(F.col("direction") == "down", down).cast("double")))


def limit_hits(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Clean quotes that closed at the daily up or down price limit."""
    return (with_limit_hits(clean, master).where(F.col("direction").isNotNull())
            .select("sec_code", "trade_date", "direction", "close", "limit_price"))


def market_breadth(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Daily advancing, declining, unchanged and limit-hitting counts."""
    flagged = with_limit_hits(clean, master)
    return (flagged.groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("close") > F.col("pre_close"), 1)).alias("n_up"),
                 F.count(F.when(F.col("close") < F.col("pre_close"), 1)).alias("n_down"),
                 F.count(F.when(F.col("close") == F.col("pre_close"), 1)).alias("n_flat"),
                 F.count(F.when(F.col("direction") == "up", 1)).alias("n_limit_up"),
                 F.count(F.when(F.col("direction") == "down", 1)).alias("n_limit_down"))
            .withColumn("up_ratio", F.col("n_up") / F.col("n")))


def turnover_by_level(clean: DataFrame, master: DataFrame) -> DataFrame:
    """Money traded per day in total and by exchange, market segment and industry, with each one's share.

    Quotes are summed once by all three names together; the levels are sums over those few rows.
    """
    def name(column: str) -> F.Column:
        trimmed = F.trim(F.col(column))
        return F.when(trimmed != "", trimmed).otherwise("unknown").alias(column)

    levels = ["exchange", "market", "industry"]
    summed = (clean.select("sec_code", "trade_date", "amount").join(master.select("sec_code", *levels), "sec_code", "left")
              .groupBy("trade_date", *map(name, levels)).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    at_level = F.explode(F.array(F.struct(F.lit("total").alias("level"), F.lit("all").alias("name")),
                                 *(F.struct(F.lit(c).alias("level"), F.col(c).alias("name")) for c in levels)))
    rows = (summed.select("trade_date", at_level.alias("at"), "n", "amount").groupBy("trade_date", "at.level", "at.name")
            .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    total = F.max(F.when(F.col("level") == "total", F.col("amount"))).over(Window.partitionBy("trade_date"))
    return rows.withColumn("share", F.try_divide("amount", total))
