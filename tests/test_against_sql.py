"""Every query with a `.sql` file matches the result of running that file in DuckDB."""

import re

import pytest

from tallyloom.plans.catalog import discover_queries, load_sql_statements
from tests.helpers import (
    assert_rows_equal,
    query_duckdb,
    get_query_plan,
    run_named_concurrently,
    get_selected_names,
)

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in load_sql_statements()
}
# Absolute tolerances for results that are far smaller than 1, or are differences of large amounts.
TOLERANCES = {
    "net_asset_density": 1e-18,
    "weekly_sales_features": 1e-7,
    "allocation_control_totals": 1e-6,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return df, df.toArrow()

    return run_named_concurrently(run_query, get_selected_names(request))


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb(results, data_dir, name):
    (df, actual), expected = results[name].result(), query_duckdb(data_dir, name)
    assert actual.column_names == expected.column_names
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
    )
    assert_rows_equal(actual, expected, tolerance=TOLERANCES.get(name, 1e-9))
