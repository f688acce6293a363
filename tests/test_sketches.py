"""Test that sketch estimates stay within their stated error bounds of the exact results."""

import math

import pytest

from tests.support import (
    run_sql_with_shared_terms,
    assert_same_table,
    ingested,
    collect_sorted,
    write_export,
)
from tillwater.analytics import queries, sketches
from tillwater.sources.dataset import read_raw

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Export synthetic payments whose cardinality is too high for any sketch to stay exact."""
    rows = [
        ingested(
            transaction_id=f"T{i}",
            customer_id="busy" if i % 3 == 0 else f"C{i * 7919 % 25_000}",
            ip_address=(
                "listed"
                if i % 200 == 0
                else "unlisted" if i % 256 == 1 else f"home {i}"
            ),
            amount=i * 7919 % 100_003 / 100,
            timestamp=f"2025-01-{1 + i % 4 * 3:02}T10:00:00",
        )
        for i in range(NUM_ROWS)
    ]
    return write_export(tmp_path_factory.mktemp("crowded"), raw_transactions=rows)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql_with_shared_terms(data_dir, sql).to_pylist()
    ]


def assert_close_counts(actual, expected):
    assert [row[0] for row in actual] == [row[0] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[1:] == pytest.approx(exact_counts[1:], rel=0.05, abs=2)


def test_daily_distinct_counts(spark, folder):
    expected = run_exact_query(
        folder,
        """SELECT transaction_date, count(*), count(DISTINCT customer_id),
            count(DISTINCT (merchant_name, merchant_category)) FILTER (merchant_id IS NOT NULL),
            count(DISTINCT transaction_id)
        FROM copies GROUP BY 1 ORDER BY 1 NULLS FIRST""",
    )
    actual = collect_sorted(queries.daily_uniques_approx(spark, folder))
    assert_close_counts(actual, expected)
    assert [row[1] for row in actual] == [row[1] for row in expected]


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, crowded_dir):
    raw_df = read_raw(spark, crowded_dir).coalesce(1)
    baseline_df, duplicated_df = (
        sketches.estimate_daily_uniques(df).drop("row_count")
        for df in (raw_df, raw_df.union(raw_df).repartition(3))
    )
    assert_same_table(baseline_df, duplicated_df)


def test_rolling_active_customers(spark, folder):
    expected = run_exact_query(
        folder,
        """WITH active AS (SELECT DISTINCT transaction_date AS seen, customer_id FROM copies WHERE customer_id NOTNULL)
        SELECT day, count(DISTINCT customer_id) FILTER (seen > day - 7),
            count(DISTINCT customer_id) FILTER (seen > day - 30), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen <= day GROUP BY 1 ORDER BY 1""",
    )
    assert_close_counts(
        collect_sorted(queries.rolling_active_customers_approx(spark, folder)), expected
    )


def test_upserting_sketches_from_overlapping_batches_matches_full_build(
    spark, store, crowded_dir
):
    raw_df = read_raw(spark, crowded_dir)
    table = store.table("sketches")
    for predicate in ("amount < 600", "amount > 400"):
        sketches.upsert_customer_sketches(table, raw_df.filter(predicate))
    expected_df = queries.rolling_active_customers_approx(spark, crowded_dir)
    assert_same_table(sketches.active_customers(table.read()), expected_df)


def test_amount_quantiles_are_within_rank_error(spark, folder):
    sql = "SELECT merchant_name, currency, list(amount ORDER BY amount) FROM copies WHERE amount NOTNULL GROUP BY ALL"
    groups = {
        (merchant, currency): amounts
        for merchant, currency, amounts in run_exact_query(folder, sql)
    }
    actual = collect_sorted(queries.amount_quantiles_approx(spark, folder))
    assert len(actual) == len(groups)
    for merchant, currency, size, *quantiles in actual:
        amounts = groups[merchant, currency]
        assert size == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * size)
            max_rank = math.ceil((probability + 0.005) * size)
            assert value in amounts[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    ((total,),) = run_exact_query(folder, "SELECT count(*) FROM copies")
    exact_counts = {
        (column, value): count
        for column in sketches.HEAVY_HITTER_COLUMNS
        for value, count in run_exact_query(
            folder,
            f"SELECT {column}, count(*) FROM copies WHERE {column} NOTNULL GROUP BY 1",
        )
    }
    estimates = {
        (column, value): count
        for column, value, count in collect_sorted(
            queries.heavy_hitters_approx(spark, folder)
        )
    }
    assert set(estimates) >= {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )
