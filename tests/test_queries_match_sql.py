"""Test that each query matches its reference SQL, where one exists, and that every query handles empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.catalog import get_all_queries
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql

QUERIES = get_all_queries()


def get_reference_sql(name):
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
CASES = [
    (name, data) for data in ("sample", "awkward") for name in QUERIES_WITH_SQL
] + [(name, "empty") for name in QUERIES]


def check(session, data_dir, name):
    result_df = QUERIES[name](session, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, because one query on tables this small leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (cluster_like_session, awkward_dir),
        "empty": (spark, empty_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, *inputs[case["data"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_returns_expected_rows(outcomes, name, data):
    outcomes[name, data].result()
