"""Column expressions for percent changes and calendar months."""

from pyspark.sql import Column
from pyspark.sql.functions import col, month, trunc, try_divide, year


def percent_change(value: Column | str, previous: Column | str) -> Column:
    """Return the unrounded percent change from ``previous``, or null if either input is null or ``previous`` is 0."""
    value, previous = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (value, previous)
    )
    return try_divide(value - previous, previous) * 100


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)
