"""Pairwise correlations between symbols on the same watchlist, and groups of correlated symbols."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, struct

from quotemill.operators.components import connected_components
from quotemill.operators.correlation import correlation_edges, pair_correlations
from quotemill.operators.skew import salted_join
from quotemill.plans.bars.months import monthly_changes
from quotemill.plans.watchlists.entries import distinct_entries, watched_symbols

MIN_COMMON_MONTHS = 24


def _group_members(watchlists: DataFrame) -> DataFrame:
    return distinct_entries(watchlists).toDF("group", "item")


def _build_change_series(bars: DataFrame, min_months: int) -> DataFrame:
    """Collect each symbol's monthly changes into arrays, whose size is bounded by the number of months."""
    return (
        monthly_changes(bars)
        .groupBy("symbol")
        .agg(collect_list(struct("month_number", "change")).alias("changes"))
        .filter(size("changes") >= min_months)
        .selectExpr(
            "symbol AS item",
            "changes.month_number AS times",
            "changes.change AS values",
        )
    )


def compute_correlations(
    watchlists: DataFrame, bars: DataFrame, min_months: int = MIN_COMMON_MONTHS
) -> DataFrame:
    """Correlate each pair of symbols that share a watchlist and at least ``min_months`` of monthly changes."""
    return (
        pair_correlations(
            _group_members(watchlists),
            _build_change_series(bars, min_months),
            min_months,
        )
        .groupBy(col("item_a").alias("symbol_a"), col("item_b").alias("symbol_b"))
        .agg(
            count("*").alias("list_count"),
            F.max("overlap").alias("months"),
            F.max("correlation").alias("correlation"),
        )
    )


def find_correlated_groups(
    watchlists: DataFrame,
    bars: DataFrame,
    threshold: float = 0.6,
    min_months: int = MIN_COMMON_MONTHS,
) -> DataFrame:
    """Assign each watched symbol to its connected component in the graph of correlations of at least ``threshold``.

    An edge requires a shared watchlist and ``min_months`` overlapping months. Each group is labeled by its minimum symbol.
    """
    edges = correlation_edges(
        _group_members(watchlists),
        _build_change_series(bars, min_months),
        min_months,
        threshold,
    )
    labels = connected_components(edges).withColumnRenamed("vertex", "symbol")
    groups = labels.groupBy("label").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return (
        watched_symbols(watchlists)
        .join(salted_join(labels, groups, ["label"]), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(group_symbol, symbol) AS group_symbol",
            "coalesce(group_size, 1) AS group_size",
        )
    )
