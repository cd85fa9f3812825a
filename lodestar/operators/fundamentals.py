"""Financial reports, dividends and valuation: point-in-time views.

A report is known only from its announcement date, and restatements arrive
as later versions of the same period.  Point-in-time lookups are written as a
union of daily rows and report rows followed by one running aggregate per
security, so no range join and no per-day re-scan of reports is needed; a
security's partition holds its trading days plus its reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_VALUES = ["revenue", "net_profit", "total_assets", "total_equity", "basic_eps"]
IMPLEMENTED = "实施"  # div_proc of a dividend that has been paid out


def report_versions(financials: DataFrame) -> DataFrame:
    """Distinct report rows: exact repeats of an announcement count once."""
    return financials.distinct()


def version_order() -> F.Column:
    """Preference among versions of one period: later announcement, restated, larger profit."""
    return F.struct(F.col("ann_date"), (F.col("update_flag") == 1),
                    F.col("net_profit").isNotNull(), F.col("net_profit"),
                    *[F.col(c) for c in ("revenue", "total_assets", "total_equity", "basic_eps")])


def latest_reports(versions: DataFrame) -> DataFrame:
    """One row per (sec_code, end_date) with the preferred version's values."""
    chosen = F.max_by(F.struct("ann_date", *REPORT_VALUES, "update_flag"), version_order())
    return (versions.groupBy("sec_code", "end_date")
            .agg(chosen.alias("v"), F.min("ann_date").alias("first_ann_date"),
                 F.count(F.lit(1)).cast("int").alias("n_versions"))
            .select("sec_code", "end_date", "v.ann_date", "first_ann_date",
                    *[f"v.{c}" for c in REPORT_VALUES], "v.update_flag", "n_versions"))


def quarterly_from_ytd(latest: DataFrame) -> DataFrame:
    """Single-quarter revenue and profit from year-to-date figures."""
    q = latest.where((F.month("end_date").isin(3, 6, 9, 12))
                     & (F.col("end_date") == F.last_day("end_date")))
    prev = q.select("sec_code", F.col("end_date").alias("prev_end"),
                    F.col("revenue").alias("prev_revenue"),
                    F.col("net_profit").alias("prev_profit"))
    j = (q.withColumn("prev_end", F.last_day(F.add_months("end_date", -3)))
         .join(prev, ["sec_code", "prev_end"], "left"))
    first_q = F.month("end_date") == 3
    return j.select("sec_code", "end_date",
                    F.when(first_q, F.col("revenue"))
                    .otherwise(F.col("revenue") - F.col("prev_revenue")).alias("q_revenue"),
                    F.when(first_q, F.col("net_profit"))
                    .otherwise(F.col("net_profit") - F.col("prev_profit")).alias("q_net_profit"))


def profit_growth_yoy(latest: DataFrame) -> DataFrame:
    """Growth of year-to-date revenue and profit over the same period a year before."""
    prior = latest.select("sec_code", F.col("end_date").alias("prior_end"),
                          F.col("revenue").alias("p_rev"), F.col("net_profit").alias("p_np"))
    j = (latest.withColumn("prior_end", F.add_months("end_date", -12))
         .join(prior, ["sec_code", "prior_end"]))

    def growth(cur: str, prev: str) -> F.Column:
        return F.when(F.col(prev) != 0, (F.col(cur) - F.col(prev)) / F.abs(F.col(prev)))

    return j.select("sec_code", "end_date", growth("revenue", "p_rev").alias("revenue_yoy"),
                    growth("net_profit", "p_np").alias("profit_yoy"))


def fundamentals_asof(clean: DataFrame, versions: DataFrame) -> DataFrame:
    """Each clean quote with the preferred report version announced strictly before it."""
    fields = ["end_date", "ann_date", "revenue", "net_profit", "total_equity", "basic_eps"]
    days = clean.select("sec_code", F.col("trade_date").alias("t"), F.lit(1).alias("kind"),
                        *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in fields],
                        F.lit(None).cast("int").alias("update_flag"))
    # A report announced on day t sorts after that day's quote: it is known from t + 1.
    reps = versions.select("sec_code", F.col("ann_date").alias("t"), F.lit(2).alias("kind"),
                           *fields, "update_flag")
    order = F.when(F.col("kind") == 2, F.struct(
        F.col("end_date"), F.col("ann_date"), (F.col("update_flag") == 1),
        F.col("net_profit").isNotNull(), F.col("net_profit")))
    w = (Window.partitionBy("sec_code").orderBy("t", "kind")
         .rowsBetween(Window.unboundedPreceding, 0))
    known = days.unionByName(reps).withColumn(
        "best", F.max_by(F.struct(*fields), order).over(w))
    return (known.where(F.col("kind") == 1)
            .select("sec_code", F.col("t").alias("trade_date"),
                    *[F.col(f"best.{c}").alias(c) for c in fields]))


def dividend_events(dividends: DataFrame) -> DataFrame:
    """One row per implemented dividend and ex-date."""
    impl = (dividends.where((F.col("div_proc") == IMPLEMENTED) & F.col("ex_date").isNotNull())
            .distinct())
    cols = ["end_date", "ann_date", "record_date", "pay_date", "cash_div_tax", "stk_div"]
    pick = F.max_by(F.struct(*cols), F.struct("ann_date", "cash_div_tax", "stk_div", "end_date",
                                              "record_date", "pay_date"))
    return (impl.groupBy("sec_code", "ex_date").agg(pick.alias("v"))
            .select("sec_code", "ex_date", *[f"v.{c}" for c in cols]))


def dividend_yield(clean: DataFrame, events: DataFrame, days: int = 365) -> DataFrame:
    """Trailing cash dividends (ex-date within the last ``days``) over the close, in percent."""
    q = clean.select("sec_code", F.col("trade_date").alias("d"), "close",
                     F.lit(0.0).alias("cash"), F.lit(1).alias("is_quote"))
    e = events.select("sec_code", F.col("ex_date").alias("d"), F.lit(None).cast("double").alias("close"),
                      F.col("cash_div_tax").alias("cash"), F.lit(0).alias("is_quote"))
    day_no = F.datediff("d", F.lit("1970-01-01"))
    w = (Window.partitionBy("sec_code").orderBy(day_no).rangeBetween(-(days - 1), 0))
    out = q.unionByName(e).withColumn("ttm_cash", F.sum("cash").over(w))
    return (out.where(F.col("is_quote") == 1)
            .select("sec_code", F.col("d").alias("trade_date"), "ttm_cash",
                    (F.lit(100.0) * F.col("ttm_cash") / F.col("close")).alias("dy")))


def valuation_percentile(metrics: DataFrame, window_rows: int = 242, min_values: int = 60) -> DataFrame:
    """Share of the trailing window's non-null PE values at or below today's PE."""
    m = metrics.select("sec_code", "trade_date", "pe_ttm")
    w = (Window.partitionBy("sec_code").orderBy("trade_date")
         .rowsBetween(-(window_rows - 1), 0))
    hist = F.collect_list("pe_ttm").over(w)  # nulls are skipped
    t = m.withColumn("hist", hist)
    le = F.size(F.filter("hist", lambda x: x <= F.col("pe_ttm")))
    n = F.size("hist")
    return t.select("sec_code", "trade_date", "pe_ttm",
                    F.when(F.col("pe_ttm").isNotNull() & (n >= min_values), le / n).alias("pe_pct"))
