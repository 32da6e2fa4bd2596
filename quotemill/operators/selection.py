"""Top-N selection per group. These operators all prune non-qualifying rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, desc, row_number

from quotemill.operators.ordering import in_runs


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top row per key by ``order_by`` descending, with nulls last. Ties are broken arbitrarily."""
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def prune_to_top_values(
    df: DataFrame, keys: Sequence[str], column: str, values: int
) -> DataFrame:
    """Return a small superset of the rows with each key's top ``values`` distinct ``column`` values, including ties.

    Each sorted run of an input partition is pruned independently, so large numbers of ties spread evenly across tasks.
    """
    window = Window.partitionBy(*keys, "_run").orderBy(desc(column))
    ranked_df = in_runs(df, [*keys, column]).withColumn(
        "_place", dense_rank().over(window)
    )
    return ranked_df.filter(col("_place") <= values).drop("_run", "_place")
