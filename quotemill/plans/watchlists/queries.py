"""Queries on the watchlists in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.watchlists import co_movement, entries, upkeep
from quotemill.sources.inputs import read_input


def run_status_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per watchlist and process date whether all symbols have a usable payload, and the first that does not."""
    watchlists, payloads = (
        read_input(spark, data_dir, name) for name in ("watchlists", "payloads")
    )
    return entries.run_status(watchlists, payloads)


def stale_watched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched symbols whose report line would be missing or stale, with their listing status."""
    tables = (
        read_input(spark, data_dir, name)
        for name in ("watchlists", "price_history", "symbols")
    )
    return upkeep.find_stale_symbols(*tables)


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change of each symbol on each watchlist since the date it was added."""
    watchlists, bars = (
        read_input(spark, data_dir, name) for name in ("watchlists", "monthly_bars")
    )
    return entries.performance_since_added(watchlists, bars)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the monthly changes of symbols that share a watchlist."""
    watchlists, bars = (
        read_input(spark, data_dir, name) for name in ("watchlists", "monthly_bars")
    )
    return co_movement.compute_correlations(watchlists, bars)


def co_movement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watched symbols that are directly or transitively correlated, so each group represents one exposure."""
    watchlists, bars = (
        read_input(spark, data_dir, name) for name in ("watchlists", "monthly_bars")
    )
    return co_movement.find_correlated_groups(watchlists, bars)


def watchlist_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's monthly returns as an equal-weighted portfolio, for comparison with the index."""
    watchlists, bars = (
        read_input(spark, data_dir, name) for name in ("watchlists", "monthly_bars")
    )
    return entries.list_returns(watchlists, bars)


def fetch_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the symbols missing on the latest process date as retryable or likely mistyped."""
    watchlists, payloads = (
        read_input(spark, data_dir, name) for name in ("watchlists", "payloads")
    )
    return upkeep.build_retry_plan(watchlists, payloads)


def watchlist_symbol_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the registered symbol for watchlist entries with the wrong case, extra spaces or a suffix."""
    watchlists, symbols = (
        read_input(spark, data_dir, name) for name in ("watchlists", "symbols")
    )
    return upkeep.suggest_symbol_fixes(watchlists, symbols)
