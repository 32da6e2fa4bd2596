"""Market-wide queries across all symbols in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.market import cross_section, index
from quotemill.sources.inputs import read_input


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every month's ten biggest gainers and ten biggest losers."""
    return cross_section.rank_top_movers(read_input(spark, data_dir, "monthly_bars"))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise monthly advancers, decliners and mean and median change, by sector and for the whole market."""
    bars, symbols = (
        read_input(spark, data_dir, name) for name in ("monthly_bars", "symbols")
    )
    return cross_section.sector_summary(bars, symbols)


def change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each month's changes as a baseline for identifying extreme moves."""
    return cross_section.compute_change_quantiles(
        read_input(spark, data_dir, "monthly_bars")
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum by ranking symbols into quintiles of trailing 12-month change each month."""
    return cross_section.backtest_momentum(read_input(spark, data_dir, "monthly_bars"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound all symbols' monthly changes into an equal-weighted index with a base of 100."""
    return index.index_levels(read_input(spark, data_dir, "monthly_bars"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market beta of each symbol with at least 24 monthly changes."""
    return index.compute_betas(read_input(spark, data_dir, "monthly_bars"))
