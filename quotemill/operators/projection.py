"""Projections that evaluate an expensive column expression exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating its expression.

    Catalyst pushes a predicate below a projection by inlining the column's expression at every reference.
    It cannot push the predicate below a generator, so the value is produced by a single-row generator.
    """
    return df.withColumn(col_name, explode(array(expr)))
