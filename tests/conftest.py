"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

Test data lives under the folder named by the TEST_DATA_DIR environment
variable (holding sf0.001, sf0.01, sf0.1 and odd).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from lodestar.session import build_session

TABLES = ["securities", "trade_calendar", "daily_quotes", "adj_factors", "daily_metrics",
          "financials", "dividends", "index_weights", "index_levels", "ticks"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="lodestar-test-ckpt-")
    session = build_session("lodestar-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``scale`` registered as a view."""
    if scale not in _CONNECTIONS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet("
                        f"'{data_dir(scale)}/{t}.parquet')")
        _CONNECTIONS[scale] = con
    return _CONNECTIONS[scale]


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same keys and values equal within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected.sort_values(keys, na_position="first").reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (col, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_), \
                    (col, i, x, y, a.iloc[i].to_dict())
            else:
                if hasattr(x, "date") and not hasattr(y, "hour"):
                    x = x.date() if hasattr(x, "hour") else x
                if hasattr(y, "date") and hasattr(y, "hour") and not hasattr(x, "hour"):
                    y = y.date()
                assert x == y, (col, i, x, y, a.iloc[i].to_dict())


def compare_with_sql(spark, job, sql: str, keys: list[str], scale: str = "sf0.01", **tol):
    actual = job(spark, data_dir(scale)).toPandas()
    expected = duck(scale).execute(sql).fetchdf()
    assert_frames_match(actual, expected, keys, **tol)
    return actual
