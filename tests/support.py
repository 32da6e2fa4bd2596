"""Helpers for building test data and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING

# Force small datasets through the large-scale code paths: hot keys, many partitions, and no automatic broadcast.
CLUSTER_LIKE_CONF = {
    HOT_KEY_SETTING: "1",
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def create_df(spark, rows, columns):
    """Create a DataFrame from tuples, using the DDL schema string ``columns``."""
    schema = StructType.fromDDL(columns)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def day(text):
    return date.fromisoformat(text)


def make_api_response(closes):
    """Build a quote API response body from a mapping of date strings to close prices."""
    series = {
        date_str: {"o": "1", "h": "900", "l": "0.5", "c": close, "v": "7"}
        for date_str, close in closes.items()
    }
    return json.dumps({"Monthly Time Series": series})


def payload(payload_id, process_date, symbol, body, minute=0, error=None):
    return (
        payload_id,
        day(process_date),
        symbol,
        datetime(2024, 3, 1, 6, minute),
        body,
        error,
    )


def payloads(spark, *rows):
    return create_df(spark, rows, schemas.PAYLOADS)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def list_data_files(folder):
    return {path.relative_to(folder) for path in Path(folder).rglob("part-*")}


def database(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return (
            [value is None for value in row],
            non_floats,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not all(map(_values_match, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same column names, types and rows as the result of ``query`` in DuckDB."""
    actual = df.toArrow()
    expected = database(data_dir).sql(query).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (actual, expected)
        )
    )
