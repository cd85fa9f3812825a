"""SimHash fingerprints and groups of near-duplicate documents.

Fingerprints within ``radius`` differing bits are linked, whatever chain of
links connects them is one group, and no link is missed: cut into
``radius + 2`` bit blocks, two such fingerprints agree on at least two blocks,
so they meet in the bucket of that pair of blocks.  Inside a bucket distances
are taken bit-sliced: the fingerprints are stored as 64 vertical bit planes, so
one exclusive-or updates the distance of all of them at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.components import connected_components
from lodestar.llm.texts import append, struct_array, utf8
from lodestar.session import cut_lineage

#: Shingle hashes whose bits are counted at a time.
SLICE = 1 << 16


def fingerprint(text: bytes, width: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of the ``width``-word shingles, repeats included.

    Letters A-Z are lower-cased.  A text of fewer words is one shingle; without
    words the fingerprint is zero.  A bit is set if more than half the shingle
    hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - width + 1)
    first, last = (ends - lengths)[:n].tolist(), ends[min(width, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SLICE):
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first[at:at + SLICE], last[at:at + SLICE])],
                          dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", width: int = 4) -> DataFrame:
    """Append ``fingerprint`` (a long holding the 64 bits); a null text counts as empty."""

    @F.arrow_udf("struct<fingerprint:bigint>")
    def fingerprints(column: pa.Array) -> pa.Array:
        bits = np.array([fingerprint(t, width) for t in utf8(column)], dtype=np.uint64)
        return struct_array({"fingerprint": pa.array(bits.view(np.int64))})

    return append(df, fingerprints(F.col(text).cast("string")), ["fingerprint"])


class BitPlanes:
    """A block of fingerprints stored bit by bit: plane ``b`` holds bit ``b`` of each."""

    def __init__(self, fingerprints: np.ndarray):
        self.size = len(fingerprints)
        self.everyone = (1 << self.size) - 1
        bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        self.planes = [int.from_bytes(row.tobytes(), "little") for row in packed]

    def within(self, query: int, radius: int, among: int) -> int:
        """The members of ``among`` (a bit mask) at most ``radius`` bits from ``query``.

        Two planes at a time go into vertical counters through a carry-save
        adder.  Members beyond the radius leave; the block is abandoned once
        none is left.
        """
        counters = [0] * (radius.bit_length() + 1)
        for b in range(0, 64, 2):
            x = self.planes[b] ^ (self.everyone if query >> b & 1 else 0)
            y = self.planes[b + 1] ^ (self.everyone if query >> b + 1 & 1 else 0)
            half = counters[0] ^ x
            carry = counters[0] & x | half & y
            counters[0] = half ^ y
            for k in range(1, len(counters)):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
                if not carry:
                    break
            among &= ~(carry | self._over(counters, radius))
            if not among:
                return 0
        return among

    @staticmethod
    def _over(counters: list[int], radius: int) -> int:
        over, equal = 0, -1
        for k in reversed(range(len(counters))):
            if radius >> k & 1:
                equal &= counters[k]
            else:
                over |= equal & counters[k]
                equal &= ~counters[k]
        return over


def link_block(fingerprints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``radius``, one per member besides the first.

    Each fingerprint is compared with those that no earlier link has reached, so
    a large group of near copies gives as many links as members, not pairs.
    """
    planes, values = BitPlanes(fingerprints), fingerprints.tolist()
    left, links = planes.everyone, []
    while left:
        root = (left & -left).bit_length() - 1
        left &= left - 1
        waiting = [root]
        while waiting and left:
            found = planes.within(values[waiting.pop()], radius, left)
            left &= ~found
            while found:
                member = (found & -found).bit_length() - 1
                found &= found - 1
                waiting.append(member)
                links.append((root, member))
    return links


def _block_bounds(blocks: int) -> list[tuple[int, int]]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return list(zip(edges, edges[1:]))


def _bits(value: Column, low: int, high: int) -> Column:
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << high - low) - 1))


def _bucket_keys(value: Column, radius: int) -> Column:
    """One key per pair of blocks: the pair's number and the bits of both blocks."""
    keys = []
    for k, ((a, b), (c, d)) in enumerate(combinations(_block_bounds(radius + 2), 2)):
        keys.append(F.lit(k << 40).bitwiseOR(F.shiftleft(_bits(value, a, b), 20)).bitwiseOR(_bits(value, c, d)))
    return F.array(*keys)


def _split_keys(value: Column, radius: int) -> Column:
    """One key per block out of ``radius + 1`` smaller ones, for buckets that are split again."""
    return F.array(*(F.lit(1 + k << 40).bitwiseOR(_bits(value, a, b)) for k, (a, b) in
                     enumerate(_block_bounds(radius + 1))))


def near_links(fingerprints: DataFrame, radius: int = 4, bucket_limit: int = 20_000) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that connect all within ``radius`` bits.

    ``fingerprints`` has one distinct ``fingerprint`` per row.  A bucket of more
    than ``bucket_limit`` rows is split by one more block of bits, each row going
    to ``radius + 1`` parts: two close fingerprints agree on one of these blocks
    too, so the split loses no link and spreads a hot bucket over many tasks.
    """
    keyed = fingerprints.select("fingerprint", F.explode(_bucket_keys(F.col("fingerprint"), radius)).alias("bucket"))
    crowded = keyed.groupBy("bucket").count().filter(F.col("count") > bucket_limit).select("bucket", F.lit(True).alias("crowded"))
    parts = F.when(F.col("crowded"), _split_keys(F.col("fingerprint"), radius)).otherwise(F.array(F.lit(0).cast("long")))
    placed = (keyed.join(crowded, "bucket", "left")
              .select("bucket", F.explode(parts).alias("part"), "fingerprint"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[["bucket", "part"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            rest = batch.iloc[starts[-1]:]
            yield linked(batch["fingerprint"].to_numpy().view(np.uint64), starts)
        if rest is not None:
            yield linked(rest["fingerprint"].to_numpy().view(np.uint64), np.array([0, len(rest)]))

    def linked(values: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
        a, b = [], []
        for i in np.flatnonzero(np.diff(starts) > 1):
            block = values[starts[i]:starts[i + 1]]
            for x, y in link_block(block, radius):
                a.append(block[x])
                b.append(block[y])
        return pd.DataFrame({"a": np.array(a, np.uint64).view(np.int64), "b": np.array(b, np.uint64).view(np.int64)})

    return (placed.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
            .mapInPandas(link, "a bigint, b bigint"))


def _groups(marks: DataFrame, radius: int) -> DataFrame:
    """Append ``component``, one fingerprint that stands for the group, to rows with a ``fingerprint``."""
    links = near_links(marks.select("fingerprint").distinct(), radius)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    return marks.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(df: DataFrame, key: str = "doc_id", text: str = "text",
                          width: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` and ``component_id``, the smallest key of its group.

    Exact copies are one fingerprint, so a group of any number of copies is one
    row in the search.  Texts without words share fingerprint zero and are
    linked like any other.  A null key is no candidate for the smallest; a group
    of null keys only has a null ``component_id``.  Repeated rows each keep
    their row.  An empty table gives an empty table.
    """
    marks = cut_lineage(with_fingerprint(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", width)
                        .drop("text"))
    grouped = _groups(marks, radius)
    smallest = grouped.groupBy("component").agg(F.min("key").alias("component_id"))
    return grouped.join(smallest, "component").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                         width: int = 4, radius: int = 4) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest key (null last).

    Rows equal in key and text are one document, of which one row stays.  All
    columns are kept as they are.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    marks = cut_lineage(with_fingerprint(df.select(F.col(key).alias("key"), F.col(text).alias("text"), row.alias("row")),
                                         "text", width).drop("text"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "row"))
    kept = _groups(marks, radius).groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias("row key"))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("columns"), row.alias("row key"))
    return rows.join(kept, "row key", "left_semi").dropDuplicates(["row key"]).select("columns.*")
