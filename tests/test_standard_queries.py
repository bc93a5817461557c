"""Check the standard queries and their reference SQL on generated, edge-case and empty tables."""

import math
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tallymark.plans.catalog import standard_queries
from tests.comparison import assert_same_rows, run_sql, get_reference_sql
from tests.helpers import COALESCE_PARTITIONS_KEY, get_physical_plan, spark_setting

QUERIES = standard_queries()
EXACT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def submit_selected_queries(request, spark, data_dir):
    """Run the queries whose tests use the requesting fixture and return their futures by name.

    Stage scheduling dominates the runtime on tables this small, so queries run concurrently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def with_plan_check(action):
    """Wrap a DataFrame action to fail if the plan has a cross join or row-at-a-time Python UDF."""

    def wrapper(df):
        assert not UNSCALABLE_OPERATORS.findall(get_physical_plan(df))
        return action(df)

    return wrapper


@pytest.fixture(scope="module")
def on_generated(request, spark, small_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        patch.setattr(DataFrame, "toArrow", with_plan_check(DataFrame.toArrow))
        return submit_selected_queries(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with spark_setting(spark, COALESCE_PARTITIONS_KEY, "false"):
        return submit_selected_queries(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return submit_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_plans_have_no_cross_join_or_row_at_a_time_udf(on_generated, name):
    assert on_generated[name].exception() is None


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_reference_sql_on_generated_tables(on_generated, small_dir, name):
    assert_same_rows(
        on_generated[name].result(),
        run_sql(get_reference_sql(QUERIES[name]), small_dir),
    )


@pytest.mark.parametrize("name", EXACT_QUERY_NAMES)
def test_matches_reference_sql_on_edge_case_tables(on_odd, odd_dir, name):
    assert_same_rows(
        on_odd[name].result(), run_sql(get_reference_sql(QUERIES[name]), odd_dir)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERY_NAMES]
)
def test_approximate_queries_and_models_handle_edge_case_tables(on_odd, name):
    rows = [tuple(row.values()) for row in on_odd[name].result().to_pylist()]
    assert len(set(rows)) == len(rows) > 0
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows_except_fixed_size_results(on_empty, name):
    fixed_row_counts = {"run_all_reports": 6, "jaccard_threshold_profile": 8}
    assert on_empty[name].result().num_rows == fixed_row_counts.get(name, 0)
