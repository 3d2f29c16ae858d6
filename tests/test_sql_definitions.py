"""Tests that each query with a reference SQL definition matches the result of running that SQL in DuckDB."""

import pytest

from hourgrid.queries.definitions import get_all_queries, find_sql_files
from tests.support import assert_same_rows, run_sql_file


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize(
    "name", sorted(get_all_queries().keys() & find_sql_files().keys())
)
def test_query_matches_reference_sql(request, query_result, name, data):
    expected = run_sql_file(name, request.getfixturevalue(data))
    assert expected.num_rows > 0
    assert_same_rows(query_result(name, data), expected, tolerance=1e-9)
