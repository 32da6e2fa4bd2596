"""Parse the quote API's JSON responses with an explicit schema.

``from_json`` stops after the first value and ignores trailing content. To verify that a body is exactly one
object, it is parsed as the first element of an array whose second element is a sentinel. The field names of
the array and the sentinel are randomized on every run, so a response body cannot spoof them.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotemill.functions.text import read_date
from quotemill.schemas import BAR_VALUE_COLUMNS

# The response field that maps each date to its bar.
SERIES_KEY = "Monthly Time Series"

# Matches the rate limit message in a response that has no series.
RATE_LIMIT_PATTERN = r"(?i)quota|rate limit|call frequency"

# Parsing a bar as a map preserves the order of its values. Parsing it as an empty struct skips them.
BAR_WITH_VALUES = "map<string, string>"
BAR_WITHOUT_VALUES = "struct<>"

_ITEMS, _END_MARK = (f"{name}_{secrets.token_hex(12)}" for name in ("items", "end"))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _parse_json(body: Column, *fields: str) -> Column:
    item_schema = ", ".join([*fields, f"{_END_MARK}: boolean"])
    wrapped = concat(lit(f'{{"{_ITEMS}":['), body, lit(f',{{"{_END_MARK}":true}}]}}'))
    return from_json(
        wrapped,
        f"{_ITEMS} array<struct<{item_schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_object(answer: Column) -> Column:
    items = answer[_ITEMS]
    return (
        answer["corrupt"].isNull()
        & (size(items) == 2)
        & get(items, 0).isNotNull()
        & get(items, 1)[_END_MARK]
    )


def parse_response(body: Column, bar_type: str = BAR_WITH_VALUES) -> Column:
    """Parse a response body into a struct for :func:`extract_series`."""
    return _parse_json(body, f"`{SERIES_KEY}`: map<string, {bar_type}>")


def extract_series(answer: Column) -> Column:
    """Return the map of date string to bar, or null unless the body is a single valid JSON object with a series."""
    return when(_is_single_json_object(answer), get(answer[_ITEMS], 0)[SERIES_KEY])


def parse_valid_series(body: Column) -> Column:
    """Parse the map of date string to bar from a body that has already been validated."""
    return from_json(body, f"`{SERIES_KEY}` map<string, {BAR_WITH_VALUES}>")[SERIES_KEY]


def rejection_reason(error: Column, body: Column, series: Column) -> Column:
    """Return the reason a request produced no bars, or null if its response is usable.

    Only bodies without a series are reparsed, to distinguish malformed JSON from a well-formed API message.
    """
    # Bind the parsed body to a higher-order function argument so it is parsed once, not once per reference.
    is_object = exists(array(_parse_json(body)), _is_single_json_object)
    return (
        when(error.isNotNull() | body.isNull(), "request_failed")
        .when(
            series.isNull(),
            when(is_object, "missing_series").otherwise("malformed_json"),
        )
        .when(size(series) == 0, "empty_series")
    )


def extract_bar_values(bar: Column) -> list[Column]:
    """Extract a bar's first five values by position as open, high, low, close and volume, ignoring their keys."""
    values = map_values(bar)
    return [
        get(values, index).alias(name) for index, name in enumerate(BAR_VALUE_COLUMNS)
    ]


def to_sorted_bars(series: Column, by_text: bool = False) -> Column:
    """Convert a series to an array of string-valued bars sorted by date.

    Bars with an unparseable date sort first and have ``placed`` set to false. With ``by_text``, all bars are
    marked ``placed`` and sorted lexicographically by date string, as in a warehouse with string columns.
    """

    def to_bar_struct(entry: Column) -> Column:
        is_sortable = lit(True) if by_text else read_date(entry["key"]).isNotNull()
        return struct(
            is_sortable.alias("placed"),
            entry["key"].alias("date_from"),
            *extract_bar_values(entry["value"]),
        )

    return sort_array(transform(map_entries(series), to_bar_struct))


def get_previous_close(bars: Column, index: Column) -> Column:
    """Return the close string of the bar before ``index`` in a :func:`to_sorted_bars` array, if it is ``placed``."""
    previous_bar = get(bars, index - 1)
    return when(previous_bar["placed"], previous_bar["close"])
