"""Jobs that read tables from a data directory, write new output and return the result.

Each job writes under ``output``, which defaults to a new scratch directory in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.jobs import clustered, current_bars, maintenance, sketches
from quotemill.sources.inputs import read_input
from quotemill.sources.stores import snapshot_table
from quotemill.workspace import new_scratch_path


def bar_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split bars into valid and invalid, and return the invalid ones with the first rule they violate."""
    output = output or new_scratch_path(spark, "validation")
    bars = read_input(spark, data_dir, "monthly_bars")
    return maintenance.split_valid_and_invalid_bars(
        bars, f"{output}/clean", f"{output}/quarantine"
    )


def bar_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Collapse daily snapshots into one row per bar version with its validity interval (SCD Type 2)."""
    history = read_input(spark, data_dir, "price_history")
    return maintenance.write_versions(
        history, output or new_scratch_path(spark, "versions")
    )


def migrate_history_to_typed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the text history to a typed table with monthly variation, quarantining rows with invalid keys."""
    output = output or new_scratch_path(spark, "migration")
    table = snapshot_table(spark, f"{output}/table")
    maintenance.migrate_to_typed(
        read_input(spark, data_dir, "price_history"), table, f"{output}/quarantine"
    )
    return table.read()


def clustered_history_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the history by symbol and date for efficient per-symbol reads, and return each date's row position."""
    output = output or new_scratch_path(spark, "clustered")
    clustered.write_clustered(read_input(spark, data_dir, "price_history"), output)
    return clustered.read_row_positions(spark, output)


def merge_current_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the current bars table, upsert the latest quotes, and return the merge action for each bar."""
    table = current_bars.current_bar_table(
        spark, output or new_scratch_path(spark, "current-bars")
    )
    current_bars.initialise_current_bars(
        table, read_input(spark, data_dir, "monthly_bars")
    )
    return current_bars.merge_quotes(table, read_input(spark, data_dir, "payloads"))


def history_distinct_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct symbols and bars per snapshot, and the cumulative count of distinct bars."""
    table = sketches.sketch_table(spark, output or new_scratch_path(spark, "sketches"))
    sketches.update_sketches(table, read_input(spark, data_dir, "price_history"))
    return sketches.estimate_distinct_counts(table)
