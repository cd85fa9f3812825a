"""Column expressions shared across jobs."""

from lodestar.functions.columns import (
    day_of,
    minute_start,
    parse_trade_date,
    simple_return,
    yyyymmdd_to_date,
)

__all__ = ["day_of", "minute_start", "parse_trade_date", "simple_return", "yyyymmdd_to_date"]
