"""Streams over tick deliveries equal the batch results, across micro-batches and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.operators import ticks as tk
from lodestar.sources import read_table
from lodestar.streaming import ticks as st
from tests.conftest import data_dir


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: [(v is None, str(v)) for v in t])


def _deliveries(scale: str, parts: int) -> list[str]:
    """Cut the tick table into delivery files in arrival order (made up for the test)."""
    table = pq.read_table(os.path.join(data_dir(scale), "ticks.parquet"))
    folder = tempfile.mkdtemp(prefix="ticks-deliveries-")
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def deliveries():
    return _deliveries("odd", 4)


def _stream_in_two_runs(spark, files, derived):
    """First run sees half of the files, the restart sees the rest (same checkpoint)."""
    landing = tempfile.mkdtemp(prefix="ticks-landing-")
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    st.run_tick_stream(spark, st.tick_stream(spark, landing, max_files_per_trigger=1), store, derived)
    for f in files[half:]:
        os.link(f, os.path.join(landing, os.path.basename(f)))
    st.run_tick_stream(spark, st.tick_stream(spark, landing, max_files_per_trigger=1), store, derived)
    return store


def test_ingest_equals_batch_dedup_across_restarts(spark, deliveries):
    store = _stream_in_two_runs(spark, deliveries, ())
    raw = read_table(spark, data_dir("odd"), "ticks")
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == \
        _rows(tk.good_ticks(raw), tk.TICK_COLUMNS)
    quarantine = spark.read.parquet(store.quarantine)
    assert quarantine.count() == tk.bad_prints(raw).count()


def test_replaying_a_batch_changes_nothing(spark, deliveries):
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    batch = spark.read.parquet(deliveries[0])
    st.apply_tick_batch(batch, 0, store, (st.MINUTE_BARS,))
    once_ticks = _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS)
    once_bars = _rows(spark.read.parquet(store.table("minute_bars")), st.MINUTE_BAR_COLUMNS)
    st.apply_tick_batch(batch, 0, store, (st.MINUTE_BARS,))
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == once_ticks
    assert _rows(spark.read.parquet(store.table("minute_bars")), st.MINUTE_BAR_COLUMNS) == once_bars


def test_derived_tables_equal_batch_results(spark, deliveries):
    derived = (st.MINUTE_BARS, st.price_jump_table(), st.VOLUME_SPIKES)
    store = _stream_in_two_runs(spark, deliveries, derived)
    good = tk.good_ticks(read_table(spark, data_dir("odd"), "ticks"))
    bars = st.read_current(spark, store.table("minute_bars"), "sec_code", st.MINUTE_BAR_COLUMNS)
    assert _rows(bars, st.MINUTE_BAR_COLUMNS) == _rows(tk.minute_bars(good), st.MINUTE_BAR_COLUMNS)
    alerts = st.read_current(spark, store.table("price_jumps"), "tick_id", st.ALERT_COLUMNS)
    assert _rows(alerts, st.ALERT_COLUMNS) == _rows(tk.price_jumps(good), st.ALERT_COLUMNS)
    spikes = st.read_current(spark, store.table("volume_spikes"), "sec_code", st.SPIKE_COLUMNS)
    assert _rows(spikes, st.SPIKE_COLUMNS) == _rows(tk.volume_spikes(good), st.SPIKE_COLUMNS)


def test_registered_stream_job_runs_on_table_folder(spark):
    out = st.ingest_ticks_stream(spark, data_dir("sf0.001"))
    raw = read_table(spark, data_dir("sf0.001"), "ticks")
    assert out.count() == tk.good_ticks(raw).count()


def test_halts_follow_late_ticks(spark):
    """Made-up trades: A stops at 10:00, until a late one of 10:08 shows that it did not; B trades all morning, C in the auction only."""
    def trades(number, *rows):
        times = [(number * 100 + i, code, f"2024-12-20 {time}") for i, (code, time) in enumerate(rows)]
        return spark.createDataFrame(times, "tick_id long, sec_code string, trade_time string").selectExpr(
            "tick_id", "sec_code", "to_timestamp_ntz(trade_time) trade_time", "10.0D price", "100L volume", "'B' side",
            "to_timestamp_ntz(trade_time) recv_time")

    def lasting():
        return sorted((r.sec_code, f"{r.halt_start:%H:%M}", r.open_seconds) for r in st.lasting_halts(spark, store).collect())

    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    busy = [("B", f"{h:02d}:{m:02d}:00") for h in (9, 10) for m in range(0, 60, 5) if "09:25" < f"{h:02d}:{m:02d}" <= "10:15"]
    st.apply_tick_batch(trades(1, ("A", "09:31:00"), ("A", "10:00:00"), ("C", "09:25:00"), *busy), 0, store, (st.HALTS,))
    assert lasting() == [("A", "10:00", 900.0), ("C", "09:30", 2700.0)]
    st.apply_tick_batch(trades(2, ("A", "10:08:00"), ("A", "13:05:00")), 1, store, (st.HALTS,))
    assert lasting() == [("B", "10:15", 4800.0), ("C", "09:30", 7500.0)]
    final = st.read_current(spark, store.table("trading_halts"), "sec_code", st.HALT_COLUMNS)
    assert _rows(final, st.HALT_COLUMNS) == _rows(tk.trading_halts(st.read_ticks(spark, store)), st.HALT_COLUMNS)
    assert {(r.sec_code, f"{r.halt_start:%H:%M}", r.open_seconds) for r in final.collect()} == {
        ("A", "09:31", 1740.0), ("A", "10:08", 5220.0), ("A", "13:05", 6900.0), ("B", "10:15", 11700.0), ("C", "09:30", 14400.0)}


def test_compaction_keeps_rows_and_reduces_files(spark, deliveries):
    import glob

    from lodestar.streaming.tables import compact_partitions
    store = _stream_in_two_runs(spark, deliveries, ())
    before = _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS)
    dates = [r[0] for r in spark.read.parquet(store.ticks).select("trade_date").distinct().collect()]
    n_before = len(glob.glob(f"{store.ticks}/trade_date=*/*.parquet"))
    compact_partitions(spark, store.ticks, dates, store.staging("compact"), sort_cols=("sec_code", "trade_time"))
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == before
    assert len(glob.glob(f"{store.ticks}/trade_date=*/*.parquet")) <= min(n_before, len(dates))


def test_table_stream_reads_a_folder_in_several_batches(spark, deliveries):
    base = tempfile.mkdtemp(prefix="ticks-base-")
    os.mkdir(os.path.join(base, "ticks.parquet"))
    for f in deliveries:
        os.link(f, os.path.join(base, "ticks.parquet", os.path.basename(f)))
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    query = st.run_tick_stream(spark, st.table_stream(spark, base, files_per_batch=2), store)
    assert len([p for p in query.recentProgress if p.numInputRows]) == 2
    good = tk.good_ticks(read_table(spark, data_dir("odd"), "ticks"))
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == _rows(good, tk.TICK_COLUMNS)
    jobs = [(st.ingest_ticks_stream, good), (st.stream_minute_bars, tk.minute_bars(good)),
            (st.stream_price_jump_alerts, tk.price_jumps(good)), (st.stream_volume_spike, tk.volume_spikes(good))]
    for job, expected in jobs:
        out = job(spark, base)
        assert _rows(out, out.columns) == _rows(expected, out.columns)


def test_a_replacement_stopped_half_way_is_completed_by_the_next_batch(spark, deliveries, monkeypatch):
    import shutil

    from lodestar.streaming import tables
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    # The first file is delivered twice; made-up receive times make the second delivery the earlier one.
    batch = spark.read.parquet(deliveries[0])
    earlier = batch.withColumn("recv_time", F.expr("recv_time - interval 1 minute"))
    st.apply_tick_batch(batch, 0, store)

    def stop(df, path, partition_col="trade_date"):
        for folder in os.listdir(path):
            if folder.startswith("trade_date="):
                shutil.rmtree(os.path.join(path, folder))  # what a stopped overwrite may leave
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "overwrite_partitions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            st.apply_tick_batch(earlier, 1, store)
    st.apply_tick_batch(earlier, 1, store)
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == _rows(tk.good_ticks(earlier), tk.TICK_COLUMNS)


@pytest.mark.parametrize("order", ["one batch", "as received", "reversed"])
def test_a_tick_delivered_under_another_date_or_security_is_one_tick(spark, order):
    """Made-up deliveries: ticks 2 and 4 change date, 3 changes security, and 5 is alone on its date until corrected."""
    rows = [(i, code, f"2024-12-{day} 10:00:{i:02d}", price, 100, "B", f"2024-12-31 10:{received}:00") for i, code, day, price, received in [
        (1, "A", 20, 10.0, "01"), (2, "A", 20, 11.0, "02"), (3, "A", 20, 12.0, "03"), (4, "B", 23, 13.0, "04"), (5, "B", 19, 14.0, "05"),
        (2, "A", 23, 11.5, "12"), (3, "B", 20, 12.5, "00"), (4, "B", 20, 13.5, "02"), (5, "B", 23, 14.5, "01"), (6, "A", 19, 15.0, "16")]]
    raw = spark.createDataFrame(rows, "tick_id long, sec_code string, trade_time string, price double, volume long, side string, "
                                "recv_time string").withColumns({c: F.to_timestamp_ntz(c) for c in ("trade_time", "recv_time")})
    raw = raw.select(*tk.TICK_COLUMNS)
    halves = [raw.limit(5), raw.offset(5)]
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    derived = (st.MINUTE_BARS, st.price_jump_table(), st.VOLUME_SPIKES)
    for number, batch in enumerate([raw] if order == "one batch" else halves if order == "as received" else halves[::-1]):
        st.apply_tick_batch(batch, number, store, derived)
    good = tk.good_ticks(raw)
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == _rows(good, tk.TICK_COLUMNS)
    for table, key, columns, expected in [("minute_bars", "sec_code", st.MINUTE_BAR_COLUMNS, tk.minute_bars(good)),
                                          ("price_jumps", "tick_id", st.ALERT_COLUMNS, tk.price_jumps(good)),
                                          ("volume_spikes", "sec_code", st.SPIKE_COLUMNS, tk.volume_spikes(good))]:
        assert _rows(st.read_current(spark, store.table(table), key, columns), columns) == _rows(expected, columns)


def test_a_batch_stopped_after_a_tick_moved_still_revises_where_it_was(spark, monkeypatch):
    """Made-up deliveries; the run stops between the tick table and the bars."""
    def delivery(day, received):
        return spark.sql(f"""SELECT 1L AS tick_id, 'A' AS sec_code, timestamp_ntz'2024-12-{day} 10:00:00' AS trade_time, 10.0D AS price,
                             100L AS volume, 'B' AS side, timestamp_ntz'2024-12-31 {received}:00:00' AS recv_time""")

    def stop(*_):
        raise RuntimeError("stopped")

    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    st.apply_tick_batch(delivery(20, 12), 0, store, (st.MINUTE_BARS,))
    with monkeypatch.context() as patched:
        patched.setattr(st, "refresh_keys", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            st.apply_tick_batch(delivery(23, 11), 1, store, (st.MINUTE_BARS,))
    st.apply_tick_batch(delivery(23, 11), 1, store, (st.MINUTE_BARS,))
    bars = st.read_current(spark, store.table("minute_bars"), "sec_code", st.MINUTE_BAR_COLUMNS).collect()
    assert [b["bar_start"].day for b in bars] == [23]


def test_a_backlog_of_many_small_files_is_one_batch(spark):
    base = tempfile.mkdtemp(prefix="ticks-base-")
    os.mkdir(os.path.join(base, "ticks.parquet"))
    for f in _deliveries("sf0.001", 40):
        os.link(f, os.path.join(base, "ticks.parquet", os.path.basename(f)))
    store = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-"))
    query = st.run_tick_stream(spark, st.table_stream(spark, base), store)
    assert len([p for p in query.recentProgress if p.numInputRows]) == 1
    good = tk.good_ticks(read_table(spark, base, "ticks"))
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == _rows(good, tk.TICK_COLUMNS)


def test_a_first_batch_is_written_without_keeping_copies(spark, deliveries, monkeypatch):
    """A long backlog would not fit in memory.  The first run stops before the second derived table; the replay completes it."""
    def refuse(*_):
        raise AssertionError("kept a copy")

    def stop_at_spikes(spark, target, *rest):
        if target.endswith("volume_spikes"):
            raise RuntimeError("stopped")
        refresh(spark, target, *rest)

    store, derived = st.TickStore(tempfile.mkdtemp(prefix="ticks-store-")), (st.price_jump_table(), st.VOLUME_SPIKES)
    batch, refresh = spark.read.parquet(deliveries[0]), st.refresh_keys
    with monkeypatch.context() as patched:
        for keep in ("persist", "cache"):
            patched.setattr(type(batch), keep, refuse)
        patched.setattr(st, "refresh_keys", stop_at_spikes)
        with pytest.raises(RuntimeError, match="stopped"):
            st.apply_tick_batch(batch, 0, store, derived)
    st.apply_tick_batch(batch, 0, store, derived)
    good = tk.good_ticks(batch)
    assert _rows(st.read_ticks(spark, store), tk.TICK_COLUMNS) == _rows(good, tk.TICK_COLUMNS)
    for table, key, expected in [("price_jumps", "tick_id", tk.price_jumps(good)), ("volume_spikes", "sec_code", tk.volume_spikes(good))]:
        assert _rows(st.read_current(spark, store.table(table), key, expected.columns), expected.columns) == _rows(expected, expected.columns)
