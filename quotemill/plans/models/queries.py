"""Queries that run statistical and machine learning models on the bars in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.models import likeness, ranges, sectors, splits, suspicion
from quotemill.sources.inputs import read_input


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated symbols, based on the last three years of monthly changes."""
    return likeness.find_most_similar(read_input(spark, data_dir, "monthly_bars"))


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the symbols into five clusters by mean change and volatility."""
    return likeness.cluster_by_risk(read_input(spark, data_dir, "monthly_bars"))


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's monthly high-low range and return forecasts and actuals for the last year."""
    return ranges.backtest(read_input(spark, data_dir, "monthly_bars"))


def sector_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors from price changes for unlabelled symbols and a 20% holdout set."""
    bars, symbols = (
        read_input(spark, data_dir, name) for name in ("monthly_bars", "symbols")
    )
    return sectors.infer_sectors(bars, symbols)


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and back-adjust prices and volumes so that changes reflect actual price returns."""
    return splits.adjust_for_splits(read_input(spark, data_dir, "monthly_bars"))


def suspect_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each bar from the symbol's history and the market in the same month."""
    return suspicion.score(read_input(spark, data_dir, "monthly_bars"))
