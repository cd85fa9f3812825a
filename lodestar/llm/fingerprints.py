"""Document fingerprints that show how much of one text another contains.

A text is cut by content-defined chunking with normalised gear-hash boundaries:
a strict condition on the hash before the usual chunk length and a loose one
after it keep chunks near that length.  The fingerprint is the set of chunk
digests with their lengths.  An edit changes the chunks that it touches; the rest
keep their digests wherever they have moved.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.chunking import gear_hash

#: Bytes of a chunk: at least, usually, at most.
SHORTEST, USUAL, LONGEST = 8, 32, 128
#: Hex digits of a digest and of a length in a fingerprint; a column's text has less than 2 ** 31 bytes.
DIGEST, LENGTH = 8, 8


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks: hash condition 1 in 64 before the usual length, 1 in 8 after it."""
    n = len(text)
    hashes = gear_hash(np.frombuffer(text, np.uint8))
    loose = (np.flatnonzero(hashes & 7 == 0) + 1).tolist()
    strict = (np.flatnonzero(hashes & 63 == 0) + 1).tolist()
    loose.append(n)
    strict.append(n)
    ends, start = [], 0
    while start < n:
        end = strict[bisect_left(strict, min(n, start + SHORTEST))]
        if end > start + USUAL:
            end = loose[bisect_left(loose, min(n, start + USUAL))]
        start = min(end, start + LONGEST)
        ends.append(start)
    return ends


def fingerprint(text: bytes) -> dict[int, int]:
    """Chunk digests and the bytes that each stands for, repeats included."""
    weights: dict[int, int] = {}
    start, digest = 0, xxhash.xxh32_intdigest
    for end in chunk_ends(text):
        d = digest(text[start:end])
        weights[d] = weights.get(d, 0) + end - start
        start = end
    return weights


def to_string(weights: dict[int, int]) -> str:
    """Digests in ascending order, each followed by its length."""
    return "".join(f"{d:0{DIGEST}x}{w:0{LENGTH}x}" for d, w in sorted(weights.items()))


def from_string(packed: str) -> dict[int, int]:
    step = DIGEST + LENGTH
    return {int(packed[i:i + DIGEST], 16): int(packed[i + DIGEST:i + step], 16) for i in range(0, len(packed), step)}


def containment(a: dict[int, int], b: dict[int, int]) -> float:
    """Share of ``a``'s bytes in chunks that ``b`` has too; of an empty text: 1."""
    total = sum(a.values())
    if not total:
        return 1.0
    return sum(min(w, b[d]) for d, w in a.items() if d in b) / total


def likeness(a: dict[int, int], b: dict[int, int]) -> float:
    """The smaller of both containments: 1 for equal texts, about 0 for unrelated ones or a text and its small part."""
    return min(containment(a, b), containment(b, a))


def with_next_text(df: DataFrame, key: str = "doc_id", text: str = "text", range_bytes: int = 1 << 24) -> DataFrame:
    """``key``, ``text`` and ``next_text``, that of the next row by ascending key; the last row gets the first's.

    Keys are cut into ranges of equal counts, about ``range_bytes`` bytes of text each, and
    each range is sorted by itself; the first text of a range also goes to the end of the range before.
    So one shuffle moves each text once, whatever the number of rows.  A null
    text counts as empty, null keys come last and equal keys are ordered by text.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # A range is one task's work; of more than 20,000 ranges the bounds would be much for one machine, so they grow instead.
    parts = min(20_000, (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // range_bytes + 1)
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else F.array(F.lit(0.5))
    bounds = np.unique(np.array(rows.agg(F.percentile_approx("key", shares, F.lit(100 * parts))).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        known = keys.notna()
        place = np.full(len(keys), len(bounds))
        place[known] = np.searchsorted(bounds, keys[known].astype("int64"), side="left")
        return pd.Series(place)

    # The key goes to Python as whole numbers and never as floats: null becomes the largest number.
    placed = rows.withColumn("range", F.when(F.col("key").isNull(), F.lit(len(bounds))).otherwise(
        range_of(F.coalesce(F.col("key").cast("long"), F.lit(0)))))
    firsts = sorted((r["range"], r["none"], r["key"]) for r in placed.groupBy("range").agg(
        F.min("key").alias("key"), F.min("key").isNull().alias("none")).collect())
    if not firsts:
        return rows.select(F.col("key").alias(key), F.col("text").alias(text), F.lit("").alias("next_text"))
    # Each range's smallest key, with the range before it: as many rows as there are ranges.
    heads = spark.createDataFrame([(k, firsts[i - 1][0]) for i, (_, _, k) in enumerate(firsts)], "key long, before int")
    borrowed = (rows.join(F.broadcast(heads), rows["key"].eqNullSafe(heads["key"])).groupBy("before")
                .agg(F.min("text").alias("text")).select(F.lit(None).cast("long").alias("key"), "text",
                                                         F.col("before").alias("range"), F.lit(True).alias("borrowed")))
    order = Window.partitionBy("range").orderBy("borrowed", F.col("key").asc_nulls_last(), "text")
    return (placed.select(F.col("key").cast("long"), "text", "range", F.lit(False).alias("borrowed")).union(borrowed)
            .repartitionById(len(bounds) + 1, F.col("range")).withColumn("next_text", F.lead("text").over(order)).filter(~F.col("borrowed"))
            .select(F.col("key").alias(key), F.col("text").alias(text), "next_text"))


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, a copy whose last quarter is overwritten, and the next text, and compare them.

    The last quarter (of code points, rounded down) becomes the first as many of
    the next text.  Returns ``key``, ``n_chars``, ``edited`` (the edited text), both
    fingerprints, ``near_edited`` and ``near_next``.  See ``with_next_text`` for
    the order and for nulls.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple[str | None, dict[int, int]] = (None, {})

        def known(t: str) -> dict[int, int]:
            nonlocal last
            if last[0] != t:
                last = (t, fingerprint(t.encode()))
            return last[1]

        for batch in batches:
            out = []
            for k, t, after in zip(batch["key"], batch["text"], batch["next_text"]):
                quarter = len(t) // 4
                edited = t[:len(t) - quarter] + after[:quarter]
                own = known(t)
                changed, following = fingerprint(edited.encode()), known(after)
                out.append((k, len(t), edited, to_string(own), to_string(changed), likeness(own, changed), likeness(own, following)))
            columns = ["key", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
            yield pd.DataFrame(out, columns=columns).astype({"key": "Int64"})

    pairs = with_next_text(df, key, text).toDF("key", "text", "next_text")
    return pairs.mapInPandas(compare, "key bigint, n_chars bigint, edited string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double") \
        .withColumnRenamed("key", key)
