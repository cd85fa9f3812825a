"""Small helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space; ``bytes.split()`` cuts at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; a null counts as an empty text."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def struct_array(fields: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def append(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Add the fields ``names`` of a struct column; columns of those names are replaced."""
    taken = {n.lower() for n in names}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, result.alias("appended fields")).select(
        *(F.col(f"`{c}`") for c in df.columns if c.lower() not in taken),
        *(F.col("`appended fields`").getField(n).alias(n) for n in names))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
