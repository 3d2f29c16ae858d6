"""Tests that queries on empty tables succeed and return no rows, except for reports with a fixed row count."""

import pytest

from hourgrid.queries.definitions import get_all_queries

FIXED_ROW_COUNTS = {
    "factor_rank_correlation": 9,
    "long_short_cost_sweep": 18,
    "panel_column_profile": 12,
    "strategy_performance": 3,
    "vwap_deviation_summary": 2,
}


@pytest.mark.parametrize("data", ["no_data"])
@pytest.mark.parametrize("name", sorted(get_all_queries()))
def test_query_on_empty_tables(query_result, name, data):
    assert query_result(name, data).num_rows == FIXED_ROW_COUNTS.get(name, 0)
