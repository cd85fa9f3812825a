"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target in words.  The words of the mix are allotted in equal
blocks: the next block always goes to the source with the highest quotient
target / (2 * blocks so far + 1).  A source's blocks are spread over the shards of
the corpus by its words there, to the word, so that none are lost to rounding.
Each source then takes its quota from its documents in the shard, in an order drawn
from a seed; a quota beyond what is there goes through the same documents again.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.texts import WORD


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   repeats: int = 2) -> dict[str | None, float]:
    """Words that each source should have in the mix.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``repeats`` times its source's
    size; what is over goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets = dict.fromkeys(order, 0.0)
    rest, open_ = share * sum(sizes.values()), list(order)
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if rest * weight[s] / total > repeats * sizes[s]]
        if not full:
            return targets | {s: rest * weight[s] / total for s in open_}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        rest -= sum(repeats * sizes[s] for s in full)
        open_ = [s for s in open_ if s not in full]
    return targets


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague: each seat goes to the highest quotient votes / (2 * seats so far + 1), ties to the first.

    All quotients above a bound that leaves few seats over are granted at once,
    the last ones in turn.
    """
    if seats <= 0 or sum(votes) <= 0:
        return [0] * len(votes)
    scale, step = 0.0, seats / sum(votes)
    for _ in range(60):
        if sum(int(v * (scale + step) + 0.5) for v in votes) <= seats:
            scale += step
        else:
            step /= 2
    given = [int(v * scale + 0.5) for v in votes]
    waiting = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, given)) if v > 0]
    heapq.heapify(waiting)
    for _ in range(seats - sum(given)):
        _, i = waiting[0]
        given[i] += 1
        heapq.heapreplace(waiting, (-votes[i] / (2 * given[i] + 1), i))
    return given


def mix_sources(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, block_words: int = 64,
                shard_words: int = 1 << 23, seed: int = 1) -> DataFrame:
    """Append ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes) to every row.

    ``taken`` may be a part of a document, where a quota ends, and is at most
    ``repeats`` times its size.  The choice depends on the seed, keys and texts
    only, so reruns agree; repeated rows are documents of their own.  A null or
    empty text has size 0; null is a source like any other, the last.  Shards
    have about ``shard_words`` words, so a source of any size is spread over many
    tasks.  There is one number per source on Spark's driver.
    """
    added = ["size", "source_size", "target", "taken"]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("columns"), F.col(source).alias("source"),
                     word_count(text).alias("size"), F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"))
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, repeats)
    shards = max(1, -(-sum(sizes.values()) // shard_words))
    # Sources are compared as text with a mark before it, so that null is a value of its own.
    rows = (rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "draw"), F.lit(shards)))
            .withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    blocks = apportion(list(targets.values()), round(sum(targets.values()) / block_words))
    by_name = {"" if s is None else "=" + s: (sizes[s], targets[s], min(n * block_words, repeats * sizes[s]))
               for s, n in zip(targets, blocks)}

    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("shard")
        size, target, quota = by_name[cells["source"].iloc[0]]
        # Rounding what is due up to each shard carries the remainder to the next; whole numbers of any length keep it exact.
        due = [quota * words // max(size, 1) for words in accumulate(cells["words"].tolist())]
        return cells.assign(quota=[n - before for n, before in zip(due, [0, *due])], source_size=size, target=float(target))

    cells = (rows.groupBy("shard", "source").agg(F.sum("size").alias("words")).groupBy("source")
             .applyInPandas(quotas, "shard bigint, source string, words bigint, quota bigint, source_size bigint, target double"))
    drawn = Window.partitionBy("shard", "source").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("start", F.sum("size").over(drawn) - F.col("size")).join(cells, ["shard", "source"])
    zero = F.lit(0).cast("long")
    taken = sum((F.least(F.greatest(F.col("quota") - k * F.col("words") - F.col("start"), zero), F.col("size"))
                 for k in range(repeats)), zero)
    return placed.withColumn("taken", taken).select(
        *(F.col("columns").getField(c).alias(c) for c in df.columns if c.lower() not in added), *added)


def write_out(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of the mix: a row per time that ``taken`` goes through a text, the last with its first words only."""
    words = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    passes = F.sequence(F.lit(0).cast("long"), F.expr("div(taken - 1, size)"))
    left = F.col("taken") - F.col("nth pass") * F.col("size")
    rows = mixed.filter("taken > 0").withColumn("nth pass", F.explode(passes)).withColumn(
        text, F.when(left >= F.col("size"), F.col(text)).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")))
    return rows.drop("nth pass", "size", "source_size", "target", "taken")
