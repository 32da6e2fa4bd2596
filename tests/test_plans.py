"""Check physical plans for the optimisations that keep the queries fast on a cluster."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from quotemill.catalog import get_all_queries

QUERIES = get_all_queries()
READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]
ARROW_QUERIES = {"watchlist_correlations", "co_movement_groups", "similar_symbols"}


@pytest.fixture
def plan_of(spark, empty_dir, monkeypatch):
    """Return a function that gives a query's physical plan as text, including the plans of its checkpoints."""
    checkpoint_plans = []
    original_checkpoint = DataFrame.checkpoint

    def explain(df):
        return spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )

    def checkpoint_spy(df):
        checkpoint_plans.append(explain(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
    return lambda name: explain(QUERIES[name](spark, empty_dir)) + "".join(
        checkpoint_plans
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_joins_or_python_udfs_except_arrow_matrix_operations(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert "InArrow" not in plan or name in ARROW_QUERIES


def test_monthly_closes_prune_columns_and_deduplicate_before_shuffle(plan_of):
    plan = plan_of("trailing_changes")
    assert "ReadSchema: struct<symbol:string,date_from:date,close:double>" in plan
    assert "GreaterThan(close,0.0)" in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2


def test_top_movers_apply_partial_limit_before_shuffle_by_month(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_movers"))


def test_as_of_date_filter_is_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(process_date,2024-02-28)" in plan_of("history_as_of")


def test_union_feeds_parses_json_once_without_shuffle(plan_of):
    plan = plan_of("union_feeds")
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
