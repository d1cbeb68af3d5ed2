"""Parity tests between the Spark queries and their reference SQL statements."""

import pytest

from rostra import sql
from rostra.catalog import all_queries
from tests.support import to_multiset, expected, submit_concurrently

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return submit_concurrently(
        lambda name: QUERIES[name](spark, data_dir).toArrow(), QUERIES_WITH_SQL
    )


@pytest.fixture(scope="module")
def results_without_data(spark, empty):
    return submit_concurrently(
        lambda name: QUERIES[name](spark, empty).toArrow(), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    result = results[name].result()
    expected_rows = expected(data_dir, name)
    assert to_multiset(result.to_pylist()) == to_multiset(expected_rows)
    assert all(list(row) == result.column_names for row in expected_rows)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_result_is_not_empty(crowded, name):
    assert expected(crowded, name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(results_without_data, empty, name):
    expected_rows = expected(empty, name) if name in QUERIES_WITH_SQL else []
    if name == "maintain_titles_and_periods":
        expected_rows = [
            ("study_period", f"P{quarter}", True, quarter, 0, 0)
            for quarter in (1, 2, 3, 4)
        ]
    assert to_multiset(results_without_data[name].result().to_pylist()) == to_multiset(
        expected_rows
    )
