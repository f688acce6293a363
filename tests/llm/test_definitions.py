"""Tests that text queries with a reference SQL definition exactly match its results in DuckDB."""

import duckdb
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, table, write_tables
from tests.llm.test_warc import PAGES
from tests.support import assert_same_table
from tillwater.catalog import load_reference_sql
from tillwater.llm.queries import archived_pages, benchmark_overlap
from tillwater.sources.dataset import export_path


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    items = [(9, "WORDS"), (10, "two words"), (11, "東京"), (12, None)]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents=documents(spark, EDGE_CASE_TEXTS),
        pages=table(spark, PAGES, "page_id long, url string, html string"),
        benchmark=table(spark, items, "item_id long, text string"),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", [archived_pages, benchmark_overlap])
def test_query_matches_reference_sql(request, spark, query, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(export_path(data_dir, table_name)).create_view(
                table_name
            )
        assert_same_table(
            query(spark, data_dir),
            connection.sql(load_reference_sql(query)).to_arrow_table(),
        )
