"""Shared inputs of the daily jobs, built lazily from one base folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import adjust, quotes
from lodestar.sources import read_table


class MarketData:
    """Raw tables and the curated frames most jobs start from.

    Nothing is computed until an attribute is used; each attribute is a lazy
    DataFrame, so Catalyst still prunes columns and pushes filters into the
    scans of whatever a job finally selects.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("trade_calendar")

    @cached_property
    def clean_quotes(self) -> DataFrame:
        return quotes.clean_quotes(self.table("daily_quotes"), self.calendar)

    @cached_property
    def adjusted_bars(self) -> DataFrame:
        return adjust.adjusted_bars(self.clean_quotes, self.table("adj_factors"))

    def adjusted_series(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Adjusted bars with a non-null forward-adjusted close."""
        return adjust.adjusted_series(self.clean_quotes, self.table("adj_factors"), keep)
