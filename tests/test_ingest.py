"""Curated-table writers: incremental quote upserts equal a full load; master and reports upserts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lodestar.operators import quotes
from lodestar.plans import daily, fundamentals, ingest
from lodestar.plans.market import MarketData
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: [(v is None, str(v)) for v in t])


@pytest.mark.parametrize("scale", ["odd"])
def test_incremental_upsert_equals_full_load_with_stop_and_resume(spark, scale):
    store = ingest.QuoteStore(tempfile.mkdtemp(prefix="quote-store-"))
    md = MarketData(spark, data_dir(scale))
    raw = md.table("daily_quotes")
    downloaded = ingest.downloaded_batches(raw)
    # The earliest dates one after the other, the last of them not merged before the run stopped.
    for i, label in enumerate(list(downloaded)[:4]):
        if i:
            ingest.publish_curated(spark, store, md.calendar)
        ingest.apply_quote_batches(raw, store, md.calendar, {label: downloaded[label]})
    seen = raw.where(F.to_date("fetched_at") <= F.lit(label).cast("date"))
    before = _rows(quotes.clean_quotes(seen, md.calendar), quotes.QUOTE_COLUMNS)
    assert _rows(ingest.publish_curated(spark, store, md.calendar), quotes.QUOTE_COLUMNS) == before
    # Applying and merging the last batch again changes nothing.
    ingest.apply_quote_batches(raw, store, md.calendar, {label: downloaded[label]})
    ingest.merge_versions(spark, store, quotes.parse_quote_dates(ingest.batch_rows(raw, [label])), md.calendar)
    assert _rows(ingest.publish_curated(spark, store, md.calendar), quotes.QUOTE_COLUMNS) == before
    # Resume after the stop and finish.
    assert ingest.upsert_quotes_incrementally(spark, data_dir(scale), store) == len(downloaded) - 4
    final = ingest.publish_curated(spark, store, md.calendar)
    full = daily.ingest_daily_quotes(spark, data_dir(scale))
    assert _rows(final, quotes.QUOTE_COLUMNS) == _rows(full, quotes.QUOTE_COLUMNS)
    held = daily.quarantined_daily_quotes(spark, data_dir(scale))
    assert _rows(ingest.quarantined(spark, store), held.columns) == _rows(held, held.columns)
    # Each batch keeps the versions that it brought and that were rejected.
    parsed = quotes.with_validation(quotes.parse_quote_dates(raw), md.calendar).toPandas()
    parsed["batch"] = parsed.fetched_at.dt.date
    newest = parsed.sort_values("fetched_at").drop_duplicates(["sec_code", "trade_date", "batch"], keep="last")
    expected = newest[newest.invalid_reason.notna()]
    kept = ingest.batch_quarantine(spark, store).collect()
    assert len(kept) > 0
    assert (sorted((r.batch, r.sec_code, str(r.trade_date), r.invalid_reason) for r in kept)
            == sorted((r.batch, r.sec_code, str(r.trade_date), r.invalid_reason) for r in expected.itertuples()))


def test_a_batch_rewrites_only_the_months_it_touches(spark):
    md = MarketData(spark, data_dir("sf0.001"))
    raw = md.table("daily_quotes")
    store = ingest.QuoteStore(tempfile.mkdtemp(prefix="quote-store-"))
    downloaded = ingest.downloaded_batches(raw)
    *earlier, last = downloaded
    ingest.apply_quote_batches(raw, store, md.calendar, {label: downloaded[label] for label in earlier})
    ingest.publish_curated(spark, store, md.calendar)

    def files():
        return {f for f in spark.read.parquet(store.current).inputFiles()}

    before = files()
    assert ingest.upsert_quotes_incrementally(spark, data_dir("sf0.001"), store) == 1
    final = ingest.publish_curated(spark, store, md.calendar)
    touched = {str(r[0]) for r in quotes.parse_quote_dates(ingest.batch_rows(raw, [last]))
               .select(F.trunc("trade_date", "month")).distinct().collect()}
    rewritten = {f.split("month=")[1][:10] for f in before ^ files()}
    assert rewritten == touched
    assert _rows(final, quotes.QUOTE_COLUMNS) == _rows(md.clean_quotes, quotes.QUOTE_COLUMNS)


def test_full_load_writer_matches_query(spark):
    root = tempfile.mkdtemp(prefix="quote-full-")
    out = _rows(ingest.ingest_daily_quotes_table(spark, data_dir("odd"), root), quotes.QUOTE_COLUMNS)
    again = _rows(ingest.ingest_daily_quotes_table(spark, data_dir("odd"), root), quotes.QUOTE_COLUMNS)
    full = _rows(daily.ingest_daily_quotes(spark, data_dir("odd")), quotes.QUOTE_COLUMNS)
    assert out == full and again == full


def test_master_upsert_keeps_one_row_per_code(spark):
    path = tempfile.mkdtemp(prefix="master-") + "/master"
    a = {r.sec_code for r in ingest.ingest_security_master_table(spark, data_dir("sf0.001"), path).collect()}
    b = ingest.ingest_security_master_table(spark, data_dir("sf0.01"), path).collect()
    codes = {r.sec_code for r in b}
    assert len(b) == len(codes)
    assert a <= codes


def test_financials_history_and_latest(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    ingest.ingest_financials_tables(spark, data_dir("odd"), root)
    latest = ingest.ingest_financials_tables(spark, data_dir("odd"), root)
    expected = fundamentals.ingest_financials(spark, data_dir("odd"))
    cols = expected.columns
    assert _rows(latest.select(*cols), cols) == _rows(expected, cols)
    history = spark.read.parquet(f"{root}/versions")
    assert history.count() == MarketData(spark, data_dir("odd")).table("financials").distinct().count()


def test_daily_refresh_scores_latest_day_and_reruns(spark):
    from lodestar.plans import refresh
    root = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.run_daily_refresh(spark, data_dir("sf0.01"), root).toPandas()
    latest = daily.ingest_daily_quotes(spark, data_dir("sf0.01")).agg(F.max("trade_date")).first()[0]
    assert (first.trade_date == latest).all() and len(first) > 0
    assert sorted(first["rank"]) == list(range(1, len(first) + 1))
    again = refresh.run_daily_refresh(spark, data_dir("sf0.01"), root).toPandas()
    assert len(again) == len(first)
    cols = ["sec_code", "prob_up", "rank"]
    assert again.sort_values("sec_code")[cols].values.tolist() == first.sort_values("sec_code")[cols].values.tolist()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_a_month_without_valid_rows_leaves_the_curated_table(spark, mode):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        md = MarketData(spark, data_dir("sf0.001"))
        # Two rows made up from a valid one: its month's only row is corrected to an invalid price later.
        row = md.table("daily_quotes").where("close > 0 and trade_date = '20230601'").limit(1)
        store = ingest.QuoteStore(tempfile.mkdtemp(prefix="quote-store-"))
        ingest.apply_quote_batches(row, store, md.calendar, ingest.downloaded_batches(row))
        assert ingest.publish_curated(spark, store, md.calendar).count() == 1
        later = row.withColumn("close", F.lit(-1.0)).withColumn("fetched_at", F.expr("fetched_at + interval 90 days"))
        other = md.table("daily_quotes").where("close > 0 and trade_date = '20230703'").limit(1)
        corrected = later.union(other)
        ingest.apply_quote_batches(corrected, store, md.calendar, ingest.downloaded_batches(corrected))
        assert [r.trade_date.month for r in ingest.publish_curated(spark, store, md.calendar).collect()] == [7]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_rows_downloaded_later_on_an_applied_date_are_picked_up(spark):
    base = tempfile.mkdtemp(prefix="quotes-base-")
    raw = MarketData(spark, data_dir("sf0.001")).table("daily_quotes").where("fetched_at < timestamp_ntz'2023-01-10'")
    MarketData(spark, data_dir("sf0.001")).calendar.write.parquet(f"{base}/trade_calendar.parquet")
    noon = F.hour("fetched_at") * 3600 + F.minute("fetched_at") * 60 + F.second("fetched_at")
    cut = raw.agg(F.median(noon)).first()[0]
    raw.where(noon <= cut).write.parquet(f"{base}/daily_quotes.parquet")
    store = ingest.QuoteStore(tempfile.mkdtemp(prefix="quote-store-"))
    assert ingest.upsert_quotes_incrementally(spark, base, store) > 0
    raw.where(noon > cut).write.mode("append").parquet(f"{base}/daily_quotes.parquet")
    assert ingest.upsert_quotes_incrementally(spark, base, store) > 0
    assert ingest.upsert_quotes_incrementally(spark, base, store) == 0
    md = MarketData(spark, base)
    cols = quotes.QUOTE_COLUMNS
    assert _rows(ingest.publish_curated(spark, store, md.calendar), cols) == _rows(md.clean_quotes, cols)
