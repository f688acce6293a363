"""Check that every query with reference SQL exactly matches DuckDB's result for that SQL."""

import pytest

from tests.support import assert_same_table, run_sql, run_checks_concurrently
from tillwater.catalog import discover_queries, load_reference_sql
from tillwater.operators.ordered import SLICE_ROWS_SETTING
from tillwater.session import settings

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if load_reference_sql(query)
}

parametrize_queries = pytest.mark.parametrize("name", QUERIES_WITH_SQL)


def compare_all(request, spark, data_dir):
    def compare_to_reference(name):
        expected = run_sql(data_dir, load_reference_sql(QUERIES_WITH_SQL[name]))
        assert_same_table(QUERIES_WITH_SQL[name](spark, data_dir), expected)
        return expected.num_rows

    return run_checks_concurrently(request, compare_to_reference)


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample_dir):
    return compare_all(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with settings(spark, {SLICE_ROWS_SETTING: "4"}):
        return compare_all(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return compare_all(request, spark, empty_dir)


@parametrize_queries
def test_matches_reference_on_sample_data(on_the_sample, name):
    assert on_the_sample[name].result() > 0


@parametrize_queries
def test_matches_reference_on_edge_cases_with_skewed_groups_sliced(
    on_awkward_rows, name
):
    assert on_awkward_rows[name].result() > 0


@parametrize_queries
def test_matches_reference_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
