"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from quotemill.workspace import create_local_dataframe

_HASH_RANGE = 1 << 40


def bounded_sample(
    df: DataFrame, key: str, limit: int, by: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key``. ``weight`` is the number of input rows each one represents.

    If ``by`` is given, the sample is stratified: each class gets an equal share of the limit, and a class with fewer
    rows is included in full. Raises ``ValueError`` if there are more than ``limit`` classes. Rows are filtered during
    the scan, so tasks emit little more than the sample itself.
    """
    if by is None:
        weighted_df = df.withColumn("weight", lit(max(1.0, df.count() / limit)))
    else:
        class_col = by.cast("string")
        class_counts = (
            df.filter(class_col.isNotNull()).groupBy(class_col).count().head(limit + 1)
        )
        if len(class_counts) > limit:
            raise ValueError(
                f"A sample of {limit} rows cannot show more than {limit} classes; allow a larger one."
            )
        class_limit = limit // max(1, len(class_counts))
        weights = [
            {"_class": value, "weight": max(1.0, count / class_limit)}
            for value, count in class_counts
        ]
        weights_df = broadcast(
            create_local_dataframe(
                df.sparkSession, weights, "_class string, weight double"
            )
        )
        weighted_df = (
            df.drop("weight")
            .join(weights_df, class_col == col("_class"))
            .drop("_class")
        )
    # Oversample by 2x and then apply the limit, so that sampling variance does not leave too few rows.
    priority = pmod(xxhash64(key), lit(_HASH_RANGE)) * col("weight")
    return (
        weighted_df.filter(priority < 2 * _HASH_RANGE)
        .orderBy(priority, key)
        .limit(limit)
    )
