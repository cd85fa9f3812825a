"""Streaming ingestion of the tick feed and the tables maintained from it.

The stream reads delivery files (Parquet) with a declared schema.  Each
micro-batch
  1. quarantines bad prints (written under the batch id, so a replay
     overwrites its own output),
  2. appends good ticks whose tick_id is not yet in the tick table and
     corrects stored ticks seen again with an earlier recv_time (the earliest
     delivery wins whatever the arrival order), also when the deliveries differ
     in trade date or security,
  3. optionally recomputes derived tables for the (trade_date, sec_code)
     pairs that gained or lost a tick, from the tick table itself, so late ticks
     revise bars and alerts exactly and replays change nothing.
Progress is tracked by the query checkpoint; a restart resumes after the last
committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import ticks as tk
from lodestar.session import run_folder
from lodestar.sources.tables import SCHEMAS, table_path
from lodestar.streaming.tables import (finish_replacement, read_current, read_optional, refresh_keys,
                                       replace_from_staging)

TICK_COLUMNS = tk.TICK_COLUMNS


def tick_stream(spark: SparkSession, source_dir: str, glob: str | None = "*.parquet",
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw tick deliveries from Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["ticks"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(source_dir)


@dataclass
class Derived:
    """A table recomputed per touched (trade_date, sec_code) from the tick table."""
    name: str
    key_col: str
    columns: list[str]
    compute: Callable[[DataFrame], DataFrame]


@dataclass
class TickStore:
    root: str

    @property
    def ticks(self) -> str:
        return f"{self.root}/ticks"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"


def _with_stored(good: DataFrame, existing: DataFrame) -> DataFrame:
    """The batch's good ticks beside the stored delivery of the same tick, whatever its trade date.

    Ids rise with time, so the ranges of ids per trade date let the scan skip most of the table.
    """
    ranges = good.groupBy("trade_date").agg(F.min("tick_id"), F.max("tick_id")).collect()
    near = F.lit(False)
    for _, low, high in ranges:
        near |= F.col("tick_id").between(low, high)
    stored = existing.where(near).select("tick_id", F.col("recv_time").alias("stored_recv"),
                                         F.col("trade_date").alias("stored_date"), F.col("sec_code").alias("stored_code"))
    return good.join(stored, "tick_id", "left")


def _store_good_ticks(spark: SparkSession, compared: DataFrame, existing: DataFrame, store: TickStore) -> None:
    """Add the batch's good ticks to the tick table, keeping the earliest delivery per tick_id.

    Ticks not yet stored are appended.  A stored tick seen again with an
    earlier ``recv_time`` (deliveries out of order across batches) is a
    correction: the few trade-date partitions that gain or lose one are rebuilt
    through a staging copy, each with a marker row so that one left without ticks
    is rewritten too.  Replaying a batch finds nothing new to do.
    """
    columns = [*TICK_COLUMNS, "trade_date"]
    new = compared.where(F.col("stored_recv").isNull()).select(*columns)
    corrected = compared.where(F.col("recv_time") < F.col("stored_recv"))
    fixed = corrected.select(F.explode(F.array("trade_date", "stored_date")).alias("trade_date")).distinct()
    fix_dates = [r[0] for r in fixed.collect()]
    if not fix_dates:
        new.write.mode("append").partitionBy("trade_date").parquet(store.ticks)
        return
    # Everything derived from the stored partitions is staged before any of them is replaced.
    in_fixed = F.col("trade_date").isin(fix_dates)
    new.where(~in_fixed).write.mode("overwrite").parquet(store.staging("ticks_new"))
    rebuilt = (existing.where(in_fixed & F.col("tick_id").isNotNull()).join(corrected.select("tick_id"), "tick_id", "left_anti")
               .unionByName(corrected.select(*columns)).unionByName(new.where(in_fixed))
               .unionByName(fixed, allowMissingColumns=True))
    replace_from_staging(rebuilt, store.ticks, store.staging("ticks"))
    spark.read.parquet(store.staging("ticks_new")).write.mode("append") \
        .partitionBy("trade_date").parquet(store.ticks)


def _touched(compared: DataFrame, store: TickStore, batch_id: int) -> DataFrame:
    """The (trade_date, sec_code) pairs that gain or lose a tick.

    They are noted before the tick table changes: a replay of a stopped batch no
    longer sees where a corrected tick was.
    """
    pairs = compared.select(F.explode(F.array(
        F.struct("trade_date", "sec_code"),
        F.when(F.col("recv_time") < F.col("stored_recv"), F.struct(
            F.col("stored_date").alias("trade_date"), F.col("stored_code").alias("sec_code"))))).alias("pair"))
    path = f"{store.staging('touched')}/{batch_id}"
    pairs.where("pair is not null").select("pair.*").distinct().write.mode("append").parquet(path)
    return compared.sparkSession.read.parquet(path).distinct()


def apply_tick_batch(batch: DataFrame, batch_id: int, store: TickStore,
                     derived: tuple[Derived, ...] = ()) -> None:
    """Apply one micro-batch of raw deliveries to the tick table and derived tables."""
    spark = batch.sparkSession
    for table in ("ticks", *(d.name for d in derived)):  # a run may have stopped while it replaced partitions
        finish_replacement(spark, store.table(table), store.staging(table))
    (tk.bad_prints(batch).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{store.quarantine}/batch_id={batch_id}"))
    good = tk.good_ticks(batch).withColumn("trade_date", F.to_date("trade_time"))
    existing = read_optional(spark, store.ticks)
    if existing is None:
        _start_tables(spark, good, store, derived)
        return
    good = good.persist()
    compared = _with_stored(good, existing).persist()
    if not compared.isEmpty():
        affected = _touched(compared, store, batch_id).persist() if derived else None
        _store_good_ticks(spark, compared, existing, store)
        if derived:
            # A micro-batch touches a handful of trade dates; the list prunes partitions.
            dates = [r[0] for r in affected.select("trade_date").distinct().collect()]
            ticks = _stored_ticks(spark, store, dates).join(affected, ["trade_date", "sec_code"], "left_semi").select(*TICK_COLUMNS)
            for d in derived:
                refresh_keys(spark, store.table(d.name), store.staging(d.name), affected, d.compute(ticks), d.key_col, dates)
            affected.unpersist()
    for df in (compared, good):
        df.unpersist()


def _stored_ticks(spark: SparkSession, store: TickStore, dates: list) -> DataFrame:
    return spark.read.parquet(store.ticks).where(F.col("trade_date").isin(dates) & F.col("tick_id").isNotNull())


def _start_tables(spark: SparkSession, good: DataFrame, store: TickStore, derived: tuple[Derived, ...]) -> None:
    """Fill a store without ticks, often with a long backlog: there is nothing to compare, and all securities are touched.

    Ticks are written as they are sorted out, and each derived table reads back only the columns it
    needs.  After a stop, the replayed batch is compared with what was written, like any later one.
    """
    good.write.mode("append").partitionBy("trade_date").parquet(store.ticks)
    stored = read_optional(spark, store.ticks) if derived else None
    if stored is None:  # also after a batch without good ticks
        return
    dates = [r[0] for r in stored.select("trade_date").distinct().collect()]
    for d in derived:
        refresh_keys(spark, store.table(d.name), store.staging(d.name), stored.select("trade_date", "sec_code"),
                     d.compute(_stored_ticks(spark, store, dates).select(*TICK_COLUMNS)), d.key_col, dates)


def run_tick_stream(spark: SparkSession, source: DataFrame, store: TickStore,
                    derived: tuple[Derived, ...] = (), available_now: bool = True):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: apply_tick_batch(df, bid, store, derived))
              .option("checkpointLocation", store.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ticks(spark: SparkSession, store: TickStore) -> DataFrame:
    return read_current(spark, store.ticks, "tick_id", TICK_COLUMNS)


# --- derived tables -----------------------------------------------------------------

MINUTE_BAR_COLUMNS = ["sec_code", "bar_start", "open", "high", "low", "close", "volume", "n_ticks"]
ALERT_COLUMNS = ["tick_id", "sec_code", "trade_time", "price", "prev_price", "change"]
SPIKE_COLUMNS = ["sec_code", "window_start", "volume", "baseline"]

MINUTE_BARS = Derived(
    "minute_bars", "sec_code", MINUTE_BAR_COLUMNS,
    lambda t: tk.minute_bars(t).withColumn("trade_date", F.to_date("bar_start")))


def price_jump_table(threshold: float = 0.02) -> Derived:
    return Derived("price_jumps", "tick_id", ALERT_COLUMNS,
                   lambda t: tk.price_jumps(t, threshold).withColumn("trade_date", F.to_date("trade_time")))


VOLUME_SPIKES = Derived(
    "volume_spikes", "sec_code", SPIKE_COLUMNS,
    lambda t: tk.volume_spikes(t).withColumn("trade_date", F.to_date("window_start")))

HALT_COLUMNS = ["sec_code", "halt_start", "halt_end", "open_seconds"]

HALTS = Derived("trading_halts", "sec_code", HALT_COLUMNS,
                lambda t: tk.trading_halts(t).withColumn("trade_date", F.to_date("halt_start")))


def lasting_halts(spark: SparkSession, store: TickStore, min_seconds: float = 600.0) -> DataFrame:
    """Halts that go on at the market's latest trade; ``open_seconds`` counts up to then.

    The table has a security's last trade of the day as the start of a halt up to the
    close.  It is one once the rest of the market has traded on for long enough.
    """
    # One moment for the whole market; the file statistics of the latest date give it.
    now = F.lit(read_ticks(spark, store).agg(F.max("trade_time")).first()[0]).cast("timestamp_ntz")
    lasting = read_current(spark, store.table("trading_halts"), "sec_code", HALT_COLUMNS).where(
        (F.to_date("halt_start") == F.to_date(now)) & (F.col("halt_start") < now) & (F.col("halt_end") > now))
    return (lasting.withColumn("open_seconds", tk.open_seconds(F.col("halt_start"), now))
            .where(F.col("open_seconds") >= min_seconds).drop("halt_end"))


# --- jobs -----------------------------------------------------------------------------

#: Bytes of files in a micro-batch, which bounds what one step of a backlog reads and persists.
#: Every batch may rewrite the trade dates that it touches, so a backlog of small files is not cut by their number.
BYTES_PER_BATCH = 8 * 1024 ** 3


def table_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the ``ticks`` table of a base folder, be it one file or a folder of files.

    A file stream must be given a folder or a pattern; the pattern matches the table's own name only.
    """
    return tick_stream(spark, table_path(base_dir, "ticks")[:-1] + "[t]", None, files_per_batch,
                       None if files_per_batch else BYTES_PER_BATCH)


def _run(spark: SparkSession, base_dir: str, job: str, derived: tuple[Derived, ...]) -> TickStore:
    store = TickStore(run_folder(spark, job))
    run_tick_stream(spark, table_stream(spark, base_dir), store, derived)
    return store


def ingest_ticks_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated good ticks maintained by the stream (quarantine beside it)."""
    return read_ticks(spark, _run(spark, base_dir, "ingest_ticks_stream", ()))


def stream_minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _run(spark, base_dir, "stream_minute_bars", (MINUTE_BARS,))
    return read_current(spark, store.table("minute_bars"), "sec_code", MINUTE_BAR_COLUMNS)


def stream_price_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _run(spark, base_dir, "stream_price_jump_alerts", (price_jump_table(),))
    return read_current(spark, store.table("price_jumps"), "tick_id", ALERT_COLUMNS)


def stream_volume_spike(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _run(spark, base_dir, "stream_volume_spike", (VOLUME_SPIKES,))
    return read_current(spark, store.table("volume_spikes"), "sec_code", SPIKE_COLUMNS)


def trading_halts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of ten minutes or more without a trade, maintained as ticks arrive."""
    store = _run(spark, base_dir, "trading_halts_stream", (HALTS,))
    return read_current(spark, store.table("trading_halts"), "sec_code", HALT_COLUMNS)
