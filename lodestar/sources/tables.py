"""Declared schemas of the raw tables as a market-data API exports them.

Reading with a declared schema means no inference pass over the files and a
job fails fast when an export changes shape.  Each table is one Parquet
dataset ``<base_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "securities": (
        "sec_code string, symbol string, sec_name string, area string, industry string, "
        "market string, exchange string, list_date date, delist_date date, "
        "list_status string, business_scope string"
    ),
    "trade_calendar": "exchange string, cal_date date, is_open int, pretrade_date date",
    "daily_quotes": (
        "sec_code string, trade_date string, open double, high double, low double, "
        "close double, pre_close double, change double, pct_chg double, vol double, "
        "amount double, fetched_at timestamp_ntz"
    ),
    "adj_factors": "sec_code string, trade_date string, adj_factor double",
    "daily_metrics": (
        "sec_code string, trade_date string, turnover_rate double, volume_ratio double, "
        "pe_ttm double, pb double, total_share double, float_share double, "
        "total_mv double, circ_mv double"
    ),
    "financials": (
        "sec_code string, ann_date date, end_date date, report_type string, revenue double, "
        "net_profit double, total_assets double, total_equity double, basic_eps double, "
        "update_flag int"
    ),
    "dividends": (
        "sec_code string, end_date date, ann_date date, div_proc string, stk_div double, "
        "cash_div_tax double, record_date date, ex_date date, pay_date date"
    ),
    "index_weights": "index_code string, con_code string, trade_date string, weight double",
    "index_levels": "index_code string, trade_date string, level double",
    "ticks": (
        "tick_id bigint, sec_code string, trade_time timestamp_ntz, price double, "
        "volume bigint, side string, recv_time timestamp_ntz"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
