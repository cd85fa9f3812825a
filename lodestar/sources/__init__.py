"""Readers for the raw market-data tables, always with a declared schema."""

from lodestar.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
