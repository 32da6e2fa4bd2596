"""Parse the string-typed history into typed rows and report its latest values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from quotemill.functions.changes import percent_change
from quotemill.functions.text import read_date, read_price, cast_text_columns
from quotemill.functions.wording import report_line
from quotemill.operators.ordering import with_lag
from quotemill.operators.projection import with_column_no_pushdown
from quotemill.plans.bars.variation import latest_values, with_variation
from quotemill.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS

SERIES = ["symbol", "process_date"]
COLUMNS = [*BAR_COLUMNS, "process_date", "symbol"]


def _with_parsed_dates(history: DataFrame) -> DataFrame:
    dates = struct(
        read_date("process_date").alias("process_date"),
        read_date("date_from").alias("date_from"),
    )
    return with_column_no_pushdown(history, "dates", dates)


def dated_rows(history: DataFrame) -> DataFrame:
    """Return the rows with a symbol and two valid dates. Dates are parsed; value columns remain strings."""
    parsed = _with_parsed_dates(history.filter("symbol IS NOT NULL"))
    rows = parsed.select(
        "dates.process_date", "symbol", "dates.date_from", *BAR_VALUE_COLUMNS
    )
    return rows.filter("process_date IS NOT NULL AND date_from IS NOT NULL")


def parse_valid_rows(history: DataFrame) -> DataFrame:
    """Return :func:`dated_rows` with the value columns cast to their types. Unparseable values become null."""
    return cast_text_columns(dated_rows(history))


def parse_with_rejections(history: DataFrame) -> DataFrame:
    """Parse every row. For rows :func:`parse_valid_rows` drops, ``unplaced`` holds the raw values and a ``reason``."""
    reason = (
        when(isnull("symbol"), "missing_symbol")
        .when(isnull("dates.date_from"), "unreadable_date_from")
        .when(isnull("dates.process_date"), "unreadable_process_date")
    )
    rejection = when(
        reason.isNotNull(), struct(*COLUMNS, reason.alias("reason"))
    ).alias("unplaced")
    return cast_text_columns(
        _with_parsed_dates(history).select(
            "dates.process_date",
            "symbol",
            "dates.date_from",
            *BAR_VALUE_COLUMNS,
            rejection
        )
    )


def typed_history(history: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates, with ``monthly_variation`` computed within each snapshot."""
    return with_variation(parse_valid_rows(history), SERIES).drop("previous_close")


def with_text_variation(history: DataFrame) -> DataFrame:
    """Add ``monthly_variation`` to the raw string rows, as in :func:`typed_history`. Invalid rows get null."""
    is_valid = (
        col("symbol").isNotNull()
        & read_date("date_from").isNotNull()
        & read_date("process_date").isNotNull()
    )
    rows = history.select(*COLUMNS)
    # Valid date strings sort chronologically.
    valid_rows = rows.filter(is_valid).withColumn("price", read_price("close"))
    lagged = with_lag(valid_rows, SERIES, ["date_from", "price"], "price", "previous")
    variations = lagged.select(
        *COLUMNS, percent_change("price", "previous").alias("monthly_variation")
    )
    return variations.unionByName(rows.filter(~is_valid), allowMissingColumns=True)


def format_stored_report(latest_rows: DataFrame) -> DataFrame:
    """Format each of the already selected latest rows as a report ``line``, using its stored ``monthly_variation``."""
    values = latest_rows.select(
        "symbol",
        read_date("process_date").alias("process_date"),
        read_date("date_from").alias("last_date_from"),
        read_price("close").alias("last_close"),
        col("monthly_variation").alias("last_monthly_variation"),
    )
    return values.withColumn("line", report_line())


def latest_report(history: DataFrame) -> DataFrame:
    """Return the rows for each symbol's latest date, from every snapshot containing it, with a report ``line``."""
    return latest_values(history, SERIES, read=dated_rows).withColumn(
        "line", report_line()
    )
