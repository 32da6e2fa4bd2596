"""Parse the quote API's strings into dates, prices and volumes.

Spark's casts are too lenient here: they accept ``NaN`` or ``1d`` as a number, and a timestamp as a date.
Each parser therefore validates the format first. Invalid input returns null and never raises.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from quotemill.schemas import PRICE_COLUMNS

# Accepted formats. Year 0000 is rejected because it is not a valid calendar year.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PRICE_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
VOLUME_PATTERN = r"\A *[+-]?[0-9]+ *\z"

# Fast path that covers nearly all prices: it is cheaper to match, and matching values cannot overflow.
_PLAIN_PRICE_PATTERN = r"\A[0-9]{1,30}\.[0-9]+\z"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(pattern), text.try_cast(data_type))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < float("inf"), value)


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def read_price(text: Column | str) -> Column:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    return _cast_if_matches(text, _PLAIN_PRICE_PATTERN, "double").otherwise(
        finite_or_null(_cast_if_matches(text, PRICE_PATTERN, "double"))
    )


def read_volume(text: Column | str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return _cast_if_matches(text, VOLUME_PATTERN, "bigint")


COLUMN_PARSERS = {
    "date_from": read_date,
    **dict.fromkeys(PRICE_COLUMNS, read_price),
    "volume": read_volume,
    "process_date": read_date,
}


def cast_text_columns(df: DataFrame) -> DataFrame:
    """Cast any date, price and volume columns that are still strings to their target types."""
    return df.withColumns(
        {
            name: COLUMN_PARSERS[name](name)
            for name, dtype in df.dtypes
            if name in COLUMN_PARSERS and dtype == "string"
        }
    )
