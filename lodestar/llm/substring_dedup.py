"""Removal of passages that other documents already have.

Content-defined chunking cuts each text where a gear rolling hash says so, at
about every fourth word, so equal passages are cut alike wherever they stand and
whatever was inserted before them.  The unit that is compared is a variable run
of whole chunks of at least ``min_bytes`` bytes, long enough not to recur by
chance; one starts at every cut, so any shared passage of about twice that
length holds a whole unit.  Of equal units the one in the smallest document id
stays, the others are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.chunking import gear_hash
from lodestar.llm.texts import append, struct_array, utf8

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A word longer than this (as in scripts without spaces) is also cut inside.
LONG_WORD = 64


def cuts(data: np.ndarray) -> np.ndarray:
    """Where chunks start: about every fourth word start, and inside very long words."""
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    hashes = gear_hash(data)
    chosen = starts[hashes[starts - 1] & 3 == 0]
    edges = np.r_[0, starts, len(data)]
    long = np.flatnonzero(np.diff(edges) > LONG_WORD)
    if len(long):
        inside = [np.arange(edges[i] + 1, edges[i + 1]) for i in long]
        inside = np.concatenate(inside)
        inside = inside[(data[inside] & 0xC0 != 0x80) & (hashes[inside - 1] & 31 == 0)]
        chosen = np.union1d(chosen, inside)
    return np.unique(np.r_[0, chosen, len(data)])


def units(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Start, end and digest of the run of chunks from each cut on that has ``min_bytes`` bytes."""
    if len(text) < min_bytes:
        return np.empty(0, int), np.empty(0, int), []
    at = cuts(np.frombuffer(text, np.uint8))
    ends = np.searchsorted(at, at + min_bytes)
    whole = ends < len(at)
    first, last = at[whole], at[ends[whole]]
    digest = xxhash.xxh3_64_intdigest
    return first, last, [digest(text[a:b]) for a, b in zip(first.tolist(), last.tolist())]


def remove_units(text: bytes, min_bytes: int, elsewhere: np.ndarray) -> tuple[bytes, list[tuple[int, int]]]:
    """The text without the units in ``elsewhere`` and without its own repeats, and the spans cut out."""
    first, last, digests = units(text, min_bytes)
    own = np.array(digests, dtype=np.uint64)
    gone = np.isin(own, elsewhere)
    _, earliest, which = np.unique(own, return_index=True, return_inverse=True)
    # A repeat that overlaps its first occurrence (a long run of one sign) only goes as far as it is new.
    gone |= first >= last[earliest[which]]
    spans: list[tuple[int, int]] = []
    for a, b in zip(first[gone].tolist(), last[gone].tolist()):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def without_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = 100) -> DataFrame:
    """Cut passages out of ``text`` that stand in a document with a smaller ``key`` or earlier in the same text.

    Appends ``removed_spans`` (start and end in the old text's UTF-8 bytes) and
    ``removed_bytes``.  Every row stays, also one whose text becomes empty; a
    null text stays null.  Rows that share a key count as one document, and a
    null key comes after all others.  Texts under ``min_bytes`` have no unit and
    stay as they are.
    """

    @F.arrow_udf("array<bigint>")
    def digests(column: pa.Array) -> pa.Array:
        return pa.array([np.unique(np.array(units(t, min_bytes)[2], np.uint64)).view(np.int64) for t in utf8(column)],
                        pa.list_(pa.int64()))

    last = 2 ** 63 - 1
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("columns"),
                     F.coalesce(F.col(key).cast("long"), F.lit(last)).alias("document"), F.col(text).alias("input text"))
    found = rows.select("document", F.explode(digests("input text")).alias("digest"))
    owners = (found.groupBy("digest").agg(F.min("document").alias("owner"), F.max("document").alias("other"))
              .filter("owner <> other").select("digest", "owner"))
    repeated = (found.join(owners, "digest").filter("document <> owner")
                .groupBy("document").agg(F.collect_set("digest").alias("digests")))

    @F.arrow_udf("struct<cut:string,removed_spans:array<struct<start:bigint,end:bigint>>,removed_bytes:bigint>")
    def cut_out(texts: pa.Array, elsewhere: pa.Array) -> pa.Array:
        left, spans = [], []
        for t, own in zip(texts.cast(pa.binary()).to_pylist(), elsewhere):
            if t is None:
                left.append(None)
                spans.append([])
                continue
            known = own.values.to_numpy().view(np.uint64) if own.is_valid else np.empty(0, np.uint64)
            rest, gone = remove_units(t, min_bytes, known)
            left.append(rest.decode())
            spans.append([{"start": a, "end": b} for a, b in gone])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return struct_array({"cut": pa.array(left, pa.string()), "removed_spans": pa.array(spans, span),
                             "removed_bytes": pa.array([sum(s["end"] - s["start"] for s in x) for x in spans], pa.int64())})

    result = (rows.join(repeated, "document", "left")
              .select("columns", cut_out(F.col("input text"), F.col("digests")).alias("result")))
    old = [F.col("result.cut").alias(c) if c.lower() == text.lower() else F.col("columns").getField(c).alias(c)
           for c in df.columns if c.lower() not in ("removed_spans", "removed_bytes")]
    return result.select(*old, "result.removed_spans", "result.removed_bytes")
