"""lodestar: Spark jobs for equity market data.

The package turns raw market-data downloads (security master, trading
calendar, daily quotes, adjustment factors, valuation metrics, financial
reports, dividends, index weights and intraday ticks) into curated tables,
technical indicators, cross-sectional factors, backtests and models.

Layout:
    sources/    declared schemas and readers for the raw tables
    functions/  column expressions shared by many jobs (dates, returns, limits)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs of (spark, base_dir) that read tables and compose operators
    streaming/  Structured Streaming jobs over the tick feed
"""

__version__ = "0.1.0"
