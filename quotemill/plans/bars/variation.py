"""Row-to-row percent change in the close, and the latest value of each series.

"Previous" means the preceding row as is: gaps are not filled, null closes are not skipped, and a duplicate
row has a change of 0. Any number of rows may share a series, a date or all column values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, desc, lag

from quotemill.functions.changes import percent_change
from quotemill.functions.text import cast_text_columns
from quotemill.operators.ordering import with_lag_across_ranges, with_lag
from quotemill.operators.selection import prune_to_top_values
from quotemill.operators.sizing import bounded_tasks
from quotemill.operators.skew import find_hot_keys
from quotemill.plans.bars.months import drop_null_keys
from quotemill.schemas import BAR_ORDER
from quotemill.workspace import checkpoint

_CLOSE_ORDER = ["date_from", "close"]


def with_variation(
    bars_df: DataFrame, series_keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add ``previous_close`` and ``monthly_variation`` to every row, partitioned by ``series_keys``."""
    lagged_df = with_lag(bars_df, series_keys, BAR_ORDER, "close", "previous_close")
    return lagged_df.withColumn(
        "monthly_variation", percent_change("close", "previous_close")
    )


def last_dates(bars_df: DataFrame) -> DataFrame:
    """Return each symbol's latest ``date_from`` as ``last_date``."""
    return bars_df.groupBy("symbol").agg(F.max("date_from").alias("last_date"))


def _with_last_date_and_previous_close(
    closes_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Add the per-symbol ``last_date`` and the per-series ``previous_close``, using one shuffle by symbol."""
    df = closes_df.withColumn(
        "last_date", F.max("date_from").over(Window.partitionBy("symbol"))
    )
    return df.withColumn(
        "previous_close",
        lag("close").over(Window.partitionBy(*series_keys).orderBy(*_CLOSE_ORDER)),
    )


def latest_values(
    bars_df: DataFrame,
    series_keys: Sequence[str] = ("symbol",),
    read: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return all rows on each symbol's latest date, including ties, with the percent change within their series.

    ``series_keys`` is the symbol, or the symbol and process date for a snapshot history. Only the last two dates
    of a series affect the result, so older rows are pruned before any shuffle and before string closes are cast.
    If the dates are still strings, pass a ``read`` function to parse them, so that tasks can be sized without
    parsing any rows.
    """
    with bounded_tasks(bars_df, series_keys) as partitioned_df:
        closes_df = drop_null_keys(
            read(partitioned_df) if read else partitioned_df
        ).select(*series_keys, *_CLOSE_ORDER)
        candidates_df = checkpoint(
            cast_text_columns(
                prune_to_top_values(closes_df, series_keys, "date_from", 2)
            )
        )
    hot_keys = find_hot_keys(candidates_df, ["symbol"])
    if hot_keys is None:
        recent_df = _with_last_date_and_previous_close(candidates_df, series_keys)
    else:
        regular_df, hot_df = hot_keys.split(candidates_df)
        lagged_df = with_lag_across_ranges(
            hot_df,
            series_keys,
            _CLOSE_ORDER,
            "close",
            "previous_close",
            hot_keys.pieces,
        )
        # Safe to broadcast: one row per hot symbol, and there are no more hot symbols than shuffle partitions.
        recent_hot_df = lagged_df.join(broadcast(last_dates(hot_df)), "symbol")
        recent_df = _with_last_date_and_previous_close(
            regular_df, series_keys
        ).unionByName(recent_hot_df)
    return _select_latest_values(recent_df, series_keys)


def _select_latest_values(
    recent_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    return recent_df.filter("date_from = last_date").select(
        *series_keys,
        col("date_from").alias("last_date_from"),
        col("close").alias("last_close"),
        percent_change("close", "previous_close").alias("last_monthly_variation"),
    )


def colocated_variation(bars_df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute :func:`with_variation` without a shuffle, for input that is bucketed by symbol and has no hot keys."""
    lagged_df = bars_df.withColumn(
        "previous_close",
        lag("close").over(Window.partitionBy(*series_keys).orderBy(*BAR_ORDER)),
    )
    return lagged_df.withColumn(
        "monthly_variation", percent_change("close", "previous_close")
    )


def colocated_latest_values(
    bars_df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`latest_values` without a shuffle, for input that is bucketed by symbol and has no hot keys."""
    date_rank = dense_rank().over(
        Window.partitionBy(*series_keys).orderBy(desc("date_from"))
    )
    candidates_df = (
        drop_null_keys(bars_df)
        .select(*series_keys, *_CLOSE_ORDER)
        .withColumn("_place", date_rank)
        .filter("_place <= 2")
    )
    return _select_latest_values(
        _with_last_date_and_previous_close(
            cast_text_columns(candidates_df), series_keys
        ),
        series_keys,
    )
