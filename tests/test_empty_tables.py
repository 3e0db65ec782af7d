"""Test that every query handles empty input tables."""

import pytest

from tallyloom.plans.catalog import discover_queries
from tallyloom.sources.schemas import TABLE_SCHEMAS
from tests.helpers import run_named_concurrently, get_selected_names, write_tables

# Queries that return a fixed number of rows regardless of the input data.
EXPECTED_ROW_COUNTS = {
    "allocation_control_totals": 1,
    "bank_correlation_matrix": 561,
    "bank_feature_selection": 32,
    "bank_missing_values": 42,
    "bank_recursive_elimination": 32,
    "conversion_ab_test": 1,
    "listing_permutation_importance": 13,
    "network_architecture_sweep": 21,
    "rental_market_report": 1,
    "sentiment_confusion_report": 9,
    "sentiment_threshold_sweep": 1588,
    "table_query_copy": 7,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )
    queries = discover_queries()
    return run_named_concurrently(
        lambda name: queries[name](spark, data_dir).collect(),
        get_selected_names(request),
    )


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == EXPECTED_ROW_COUNTS.get(name, 0)
