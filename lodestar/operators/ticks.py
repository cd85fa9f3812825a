"""Intraday tick feed: deduplication, bars, order flow and delivery quality.

Ticks are the largest table and one security may hold a large share of it.
Everything here is therefore either
  * an aggregate (bars, flows, profiles), which Spark combines map-side so a
    hot security collapses to one partial row per task before the shuffle, or
  * an ordered scan split into hours (``price_jumps``), so no single task has
    to hold a whole security-day; only ``peers_at`` holds one.
Ordering within a security-day is (trade_time, tick_id) throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions import minute_start

TICK_COLUMNS = ["tick_id", "sec_code", "trade_time", "price", "volume", "side", "recv_time"]
TRADE_COLUMNS = ["sec_code", "trade_time", "price", "volume", "side"]


def is_bad_print() -> F.Column:
    """A print with no usable price or volume."""
    return (F.col("price").isNull() | (F.col("price") <= 0)
            | F.col("volume").isNull() | (F.col("volume") <= 0))


def bad_prints(raw: DataFrame) -> DataFrame:
    """The quarantine: every delivered row that is a bad print."""
    return raw.where(is_bad_print())


def good_ticks(raw: DataFrame) -> DataFrame:
    """One row per tick_id with a good print: its earliest delivery.

    Partitioning by ``tick_id`` spreads evenly (ids are unique per trade).
    The rank-1 filter lets Spark keep only each partition's earliest delivery
    per id before the shuffle; deliveries tied on (tick_id, recv_time) are
    copies, so the pick is deterministic.
    """
    w = Window.partitionBy("tick_id").orderBy("recv_time")
    return (raw.where(~is_bad_print())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select(*TICK_COLUMNS))


def _order() -> F.Column:
    return F.struct(F.col("trade_time"), F.col("tick_id"))


def ohlc_aggregates() -> list[F.Column]:
    return [F.min_by("price", _order()).alias("open"), F.max("price").alias("high"),
            F.min("price").alias("low"), F.max_by("price", _order()).alias("close")]


def daily_bars(good: DataFrame) -> DataFrame:
    """Daily OHLC, volume, turnover and VWAP per security."""
    bars = (good.groupBy("sec_code", F.to_date("trade_time").alias("trade_date"))
            .agg(*ohlc_aggregates(), F.sum("volume").alias("volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("turnover"),
                 F.count(F.lit(1)).alias("n_ticks")))
    return bars.select("sec_code", "trade_date", "open", "high", "low", "close", "volume",
                       "turnover", (F.col("turnover") / F.col("volume")).alias("vwap"), "n_ticks")


def minute_bars(good: DataFrame) -> DataFrame:
    """One-minute OHLC bars; minutes without ticks give no row."""
    return (good.groupBy("sec_code", minute_start("trade_time").alias("bar_start"))
            .agg(*ohlc_aggregates(), F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("n_ticks")))


def order_flow_imbalance(good: DataFrame) -> DataFrame:
    """Buyer- versus seller-initiated volume per security and day."""
    def vol_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("volume"))), F.lit(0)).cast("bigint")

    side = F.col("side")
    flows = (good.groupBy("sec_code", F.to_date("trade_time").alias("trade_date"))
             .agg(vol_where(side == "B").alias("buy_volume"),
                  vol_where(side == "S").alias("sell_volume"),
                  vol_where(side.isNull() | ~side.isin("B", "S")).alias("other_volume")))
    total = F.col("buy_volume") + F.col("sell_volume")
    return flows.withColumn("imbalance", F.when(total != 0, (F.col("buy_volume") - F.col("sell_volume")) / total))


def session_bucket() -> F.Column:
    """Half-hour bucket of the trading session a tick falls in."""
    minutes = F.hour("trade_time") * 60 + F.minute("trade_time")
    start = (F.when(minutes >= 14 * 60 + 30, F.lit(14 * 60 + 30))
             .when((minutes >= 11 * 60) & (minutes < 13 * 60), F.lit(11 * 60))
             .otherwise(F.floor(minutes / 30) * 30))
    return (F.when(minutes < 9 * 60 + 30, F.lit("auction"))
            .otherwise(F.format_string("%02d:%02d", (start / 60).cast("int"),
                                       (start % 60).cast("int"))))


def intraday_volume_profile(good: DataFrame) -> DataFrame:
    """Share of each security's volume per half-hour bucket over the whole span."""
    by_bucket = good.groupBy("sec_code", session_bucket().alias("bucket")).agg(
        F.sum("volume").alias("volume"))
    total = F.sum("volume").over(Window.partitionBy("sec_code"))
    return by_bucket.withColumn("share", F.col("volume") / total)


def large_order_flow(good: DataFrame, threshold: float = 1_000_000.0) -> DataFrame:
    """Money flow of large prints per security and day, by initiating side."""
    amount = F.col("price") * F.col("volume")
    large = amount >= threshold

    def amount_where(cond):
        return F.coalesce(F.sum(F.when(cond, amount)), F.lit(0.0))

    flows = (good.groupBy("sec_code", F.to_date("trade_time").alias("trade_date"))
             .agg(amount_where(large & (F.col("side") == "B")).alias("large_buy_amount"),
                  amount_where(large & (F.col("side") == "S")).alias("large_sell_amount"),
                  F.sum(amount).alias("total_amount")))
    return flows.select("sec_code", "trade_date", "large_buy_amount", "large_sell_amount",
                        (F.col("large_buy_amount") - F.col("large_sell_amount")).alias("net_large"),
                        ((F.col("large_buy_amount") + F.col("large_sell_amount"))
                         / F.col("total_amount")).alias("large_share"))


def late_tick_report(raw: DataFrame) -> DataFrame:
    """Daily lateness, redelivery and bad-print counts over the raw feed."""
    lateness = F.timestamp_diff("MICROSECOND", F.col("trade_time"), F.col("recv_time")) / 1e6
    return (raw.groupBy(F.to_date("trade_time").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("tick_id").alias("n_ticks"),
                 F.count(F.when(lateness > 60, 1)).alias("n_late_1m"),
                 F.count(F.when(F.to_date("recv_time") > F.to_date("trade_time"), 1))
                 .alias("n_late_next_day"),
                 F.max(lateness).cast("double").alias("max_lateness_s"),
                 F.count(F.when(is_bad_print(), 1)).alias("n_bad"))
            .select("trade_date", "n_rows", "n_ticks",
                    (F.col("n_rows") - F.col("n_ticks")).alias("n_redelivered"),
                    "n_late_1m", "n_late_next_day", "max_lateness_s", "n_bad"))


def price_jumps(good: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Ticks whose price moved at least ``threshold`` from the previous trade that day.

    The ordered scan is split into (security, day, hour) slices so a hot security
    is spread over many tasks.  Only jumps and the first and last tick of each hour
    go on to the scan of the whole day, where an hour's first tick follows the
    last one of the hour before.
    """
    t = (good.where("sec_code is not null and trade_time is not null")
         .select("tick_id", "sec_code", "trade_time", "price", F.to_date("trade_time").alias("trade_date"), F.hour("trade_time").alias("hour")))
    hour = Window.partitionBy("sec_code", "trade_date", "hour").orderBy("trade_time", "tick_id")
    day = Window.partitionBy("sec_code", "trade_date").orderBy("trade_time", "tick_id")
    change = F.col("price") / F.col("prev_price") - 1
    kept = (t.withColumns({"prev_price": F.lag("price").over(hour), "next_price": F.lead("price").over(hour)})
            .where(F.col("prev_price").isNull() | F.col("next_price").isNull() | (F.abs(change) >= threshold)))
    return (kept.withColumn("prev_price", F.coalesce("prev_price", F.lag("price").over(day)))
            .where(F.abs(change) >= threshold)
            .select("tick_id", "sec_code", "trade_time", "price", "prev_price", change.alias("change")))


FINE = 10 ** 15  # Parts of a return; whole numbers add up exactly, so a return leaves nothing behind when it ends.


def _figures_at(at: np.ndarray, trades: pa.Table, span: int) -> np.ndarray:
    """One security's figures at each moment: has a return, the return (whole, parts), volume before and after."""
    times, price = trades["at"].to_numpy(), trades["price"].to_numpy()
    volume = np.concatenate([[0], np.cumsum(trades["volume"].to_numpy())])
    earlier, now, later = (np.searchsorted(times, at + shift, side="right") for shift in (-span, 0, span))
    returns = (now > 0) & (later > now)
    ret = np.zeros(len(at))
    ret[returns] = price[later[returns] - 1] / price[now[returns] - 1] - 1
    whole = np.rint(ret)
    return np.array([returns, whole, np.rint((ret - whole) * FINE), volume[now] - volume[earlier], volume[later] - volume[now]],
                    dtype=np.int64)


def peers_at(good: DataFrame, members: DataFrame, points: DataFrame, minutes: int) -> DataFrame:
    """What the other securities of an industry do in the ``minutes`` around each point.

    ``members`` names the ``industry`` of each ``sec_code``; a point is a
    ``tick_id`` of a ``sec_code`` at a ``trade_time``.  A return runs from a
    security's last price at the point to its last price in the minutes after it.

    A security's return and volumes change only when one of its trades enters or
    leaves the minutes before or after.  These changes are added up over the
    industry between one point and the next, and the point's own security is taken
    off again.  The work grows with the ticks, not with points times peers.  A task
    holds one security's trades of one day at a time.
    """
    span, figures = minutes * 60_000_000, ["n", "whole", "parts", "before", "after"]
    day = F.to_date("trade_time")
    clock = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), F.col("trade_time")).alias("at")
    asked = points.join(F.broadcast(members), "sec_code").select("industry", "sec_code", day.alias("trade_date"), clock, "tick_id")
    trades = good.join(F.broadcast(members), "sec_code").select(
        "industry", "sec_code", day.alias("trade_date"), clock, "tick_id", "price", "volume")

    def changes(key: tuple, rows: pa.Table) -> pa.Table:
        is_trade = rows["price"].is_valid()
        own = rows.filter(is_trade).sort_by([("at", "ascending"), ("tick_id", "ascending")])
        asked_here = rows.filter(pc.invert(is_trade))
        times, asked_at = own["at"].to_numpy(), asked_here["at"].to_numpy()
        at = np.unique(np.concatenate([times - span, times, times + span]))
        values = np.concatenate([np.diff(_figures_at(at, own, span), prepend=0), _figures_at(asked_at, own, span)], axis=1)
        point = pa.concat_arrays([pa.nulls(len(at), pa.int64()), asked_here["tick_id"].combine_chunks()])
        return pa.table([pa.repeat(key[0], len(point)), pa.repeat(key[2], len(point)), np.concatenate([at, asked_at]), point, *values],
                        names=["industry", "trade_date", "at", "point", *figures])

    changed = (trades.unionByName(asked, allowMissingColumns=True).groupBy("industry", "sec_code", "trade_date")
               .applyInArrow(changes, "industry string, trade_date date, at long, point long, "
                                      + ", ".join(f"{c} long" for c in figures)))
    minute = F.floor(F.col("at") / 60_000_000).alias("minute")
    moments = asked.groupBy("industry", "trade_date", minute).agg(F.collect_set("at").alias("moments"))
    next_moment = F.array_min(F.filter("moments", lambda m: m >= F.col("at")))
    sums = (changed.withColumn("minute", minute).join(F.broadcast(moments), ["industry", "trade_date", "minute"], "left")
            .groupBy("industry", "trade_date", "point",
                     F.coalesce(next_moment, (F.col("minute") + 1) * 60_000_000).alias("until"))
            .agg(*[F.sum(c).alias(c) for c in figures]))
    # A row per minute and point of an industry's day.
    up_to = (Window.partitionBy("industry", "trade_date").orderBy("until")
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    others = sums.select("point", *[
        (F.sum(F.when(F.col("point").isNull(), F.col(c))).over(up_to) - F.col(c)).alias(c) for c in figures])
    total = F.col("whole") + F.col("parts") / FINE
    return (others.where("point is not null")
            .select(F.col("point").alias("tick_id"), F.col("n").alias("n_peers"), F.when(F.col("n") > 0, total / F.col("n")).alias("mean_ret"),
                    F.col("before").alias("volume_before"), F.col("after").alias("volume_after")))


def jump_contagion(good: DataFrame, securities: DataFrame, threshold: float = 0.01, minutes: int = 5) -> DataFrame:
    """How the industry peers of a security trade in the minutes after its price jumps.

    A jump without peers, or whose peers do not trade, keeps its row.
    """
    jumps = price_jumps(good, threshold).select("tick_id", "sec_code", "trade_time", "change").persist()
    members = (securities.select("sec_code", F.trim("industry").alias("industry"))
               .where("industry <> ''").distinct())
    counts = ["n_peers", "volume_before", "volume_after"]
    return (jumps.join(peers_at(good, members, jumps, minutes), "tick_id", "left").fillna(0, counts)
            .select(*jumps.columns, "n_peers", "mean_ret", "volume_before", "volume_after"))


def volume_spikes(good: DataFrame, factor: float = 5.0, lookback: int = 12,
                  min_history: int = 3) -> DataFrame:
    """Five-minute windows with volume above ``factor`` times the day's recent windows."""
    win = (good.groupBy("sec_code", F.to_date("trade_time").alias("trade_date"),
                        F.window("trade_time", "5 minutes").start.alias("window_start"))
           .agg(F.sum("volume").alias("volume")))
    w = (Window.partitionBy("sec_code", "trade_date").orderBy("window_start")
         .rowsBetween(-lookback, -1))
    hist = win.withColumns({"baseline": F.avg("volume").over(w),
                            "n_before": F.count(F.lit(1)).over(
                                Window.partitionBy("sec_code", "trade_date").orderBy("window_start")
                                .rowsBetween(Window.unboundedPreceding, -1))})
    return (hist.where((F.col("n_before") >= min_history)
                       & (F.col("volume") > factor * F.col("baseline")))
            .select("sec_code", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                    F.col("volume").cast("bigint").alias("volume"), "baseline"))


def open_seconds(start: F.Column, end: F.Column) -> F.Column:
    """Seconds of open market between two moments of one session, without the lunch break."""
    lunch = (start <= _at(start, 11.5)) & (end >= _at(end, 13))
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6 - F.when(lunch, 5400.0).otherwise(0.0)


def _at(moment: F.Column, hours: float) -> F.Column:
    return F.make_timestamp_ntz(F.year(moment), F.month(moment), F.dayofmonth(moment), F.lit(int(hours)),
                                F.lit(int(hours % 1 * 60)), F.lit(0))


def trading_halts(good: DataFrame, min_seconds: float = 600.0) -> DataFrame:
    """Stretches of at least ``min_seconds`` (a minute or more) of open market in which a security did not trade.

    The market's opening and close bound a day's first and last stretch.  Only the first
    and last trade of each minute can bound a halt, so a hot security shrinks to a row
    per minute before anything is sorted.
    """
    t = F.col("trade_time")
    in_session = t.between(_at(t, 9.5), _at(t, 11.5)) | t.between(_at(t, 13), _at(t, 15))
    traded = F.when(in_session, t)
    minutes = (good.groupBy("sec_code", F.to_date(t).alias("trade_date"), minute_start(t).alias("minute"))
               .agg(F.min(traded).alias("first"), F.max(traded).alias("last")))
    day = F.col("trade_date").cast("timestamp_ntz")
    bounds = (minutes.select("sec_code", "trade_date").distinct()
              .withColumn("first", F.explode(F.array(_at(day, 9.5), _at(day, 15)))).withColumn("last", F.col("first")))
    moments = minutes.drop("minute").where("first is not null").unionByName(bounds)
    w = Window.partitionBy("sec_code", "trade_date").orderBy("first", "last")
    return (moments.withColumns({"halt_start": F.lag("last").over(w), "halt_end": F.col("first")})
            .withColumn("open_seconds", open_seconds(F.col("halt_start"), F.col("halt_end")))
            .where(F.col("open_seconds") >= min_seconds)
            .select("sec_code", "halt_start", "halt_end", "open_seconds"))


def close_lag_features(bars: DataFrame) -> DataFrame:
    """Lagged closes, one-bar return and a five-bar mean and deviation of the close."""
    w = Window.partitionBy("sec_code").orderBy("trade_date")
    w5 = w.rowsBetween(-4, 0)
    full = F.count("close").over(w5) == 5
    lag1 = F.lag("close", 1).over(w)
    return bars.select(
        "sec_code", "trade_date", "close", lag1.alias("close_lag_1"),
        F.lag("close", 2).over(w).alias("close_lag_2"),
        F.lag("close", 3).over(w).alias("close_lag_3"),
        (F.try_divide(F.col("close"), lag1) - 1).alias("ret_1"),
        F.when(full, F.avg("close").over(w5)).alias("mean_5"),
        F.when(full, F.stddev_samp("close").over(w5)).alias("std_5"))


def tick_quote_reconcile(bars: DataFrame, clean: DataFrame, tol: float = 0.005,
                         vol_tol: float = 0.01) -> DataFrame:
    """Security-days where tick bars and downloaded quotes disagree or one side is missing."""
    t = bars.select("sec_code", "trade_date", F.col("close").alias("tick_close"),
                    F.col("high").alias("tick_high"), F.col("low").alias("tick_low"),
                    F.col("volume").alias("tick_volume"), F.lit(True).alias("has_t"))
    q = clean.select("sec_code", "trade_date", F.col("close").alias("quote_close"),
                     F.col("high").alias("quote_high"), F.col("low").alias("quote_low"),
                     (F.col("vol") * 100).alias("quote_volume"), F.lit(True).alias("has_q"))
    j = t.join(q, ["sec_code", "trade_date"], "full_outer")
    reason = (F.when(F.col("has_t").isNull(), F.lit("missing_ticks"))
              .when(F.col("has_q").isNull(), F.lit("missing_quote"))
              .when(F.abs(F.col("tick_close") - F.col("quote_close")) > tol, F.lit("close"))
              .when(F.abs(F.col("tick_high") - F.col("quote_high")) > tol, F.lit("high"))
              .when(F.abs(F.col("tick_low") - F.col("quote_low")) > tol, F.lit("low"))
              .when(F.abs(F.col("tick_volume") - F.col("quote_volume"))
                    > vol_tol * F.col("quote_volume"), F.lit("volume")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("sec_code", "trade_date", "reason", "tick_close", "quote_close",
                    "tick_volume", "quote_volume"))


# --- approximate summaries ----------------------------------------------------------

def trade_size_quantiles(good: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentile trade size per security (mergeable sketch)."""
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (good.groupBy("sec_code").agg(F.count(F.lit(1)).alias("n_ticks"), q.alias("q"))
            .select("sec_code", "n_ticks", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def top_traded(good: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` securities with the most good ticks.

    Counting per security is a partial aggregate: each task emits one row per
    security it saw, so the exact count costs no more than a sketch would and
    is within any error bound.  The final ranking runs over one row per
    security.
    """
    counts = good.groupBy("sec_code").agg(F.count(F.lit(1)).alias("est_count"))
    w = Window.orderBy(F.desc("est_count"), F.asc("sec_code"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("rank", "sec_code", "est_count"))


def active_securities_per_minute(good: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct securities trading in each minute."""
    return (good.groupBy(minute_start("trade_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_ticks"),
                 F.approx_count_distinct("sec_code", rsd).alias("est"))
            .select("minute", "n_ticks", F.least("est", "n_ticks").alias("est_securities")))
