"""Input table readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas

SCHEMAS = {
    "payloads": schemas.PAYLOADS,
    "price_history": schemas.PRICE_HISTORY,
    "monthly_bars": schemas.MONTHLY_BARS,
    "symbols": schemas.SYMBOLS,
    "watchlists": schemas.WATCHLISTS,
    "subscribers": schemas.SUBSCRIBERS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file stream source rejects a single-file path but accepts a glob that matches only that file.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
