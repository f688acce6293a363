"""Tests for incremental warehouse builds, data quality checks and the nightly run."""

from datetime import date, datetime

import pytest

from tests.faults import Crash, die_before, inject_commit_faults
from tests.support import (
    assert_same_table,
    make_df,
    ingested,
    collect_sorted,
    count_rows_read,
)
from tillwater.models import marts
from tillwater.models.queries import daily_revenue_summary
from tillwater.plans.build import (
    build_warehouse,
    merge_ingested_since,
    refresh_summary_days,
)
from tillwater.plans.nightly import GUARDED_RUNS, run_guarded, run_nightly
from tillwater.quality.constraints import Constraint, check
from tillwater.quality.profiling import find_merchant_name_variants

RUN_DATE = date(2025, 1, 10)


def make_payment(transaction_id, day, ingestion_day, **overrides):
    timestamp = f"2025-01-{day:02}T10:00:00" if day else "soon"
    return ingested(
        f"2025-01-{ingestion_day:02}T11:00:00",
        transaction_id=transaction_id,
        timestamp=timestamp,
        **overrides,
    )


def add(table, store, *rows):
    table.append(make_df(store.spark, rows))


def collect_fact_states(fact_table):
    rows = collect_sorted(
        fact_table.read(), "transaction_id", "transaction_date", "is_successful"
    )
    return [
        (transaction_id, day and day.day, is_successful)
        for transaction_id, day, is_successful in rows
    ]


def test_incremental_build_merges_lookback_window_and_backfill_merges_the_rest(store):
    day_by_id = {"edge": 7, "moved": 2, "old": 6, "undated": None}
    add(
        store.raw,
        store,
        *[
            make_payment(txn_id, day, 8, status="PENDING")
            for txn_id, day in day_by_id.items()
        ],
    )
    build_warehouse(store, RUN_DATE)
    pending_states = collect_fact_states(store.facts)

    add(
        store.raw,
        store,
        *[
            make_payment(txn_id, day, 9)
            for txn_id, day in (day_by_id | {"moved": 9}).items()
        ],
    )
    with pytest.raises(Crash):
        build_warehouse(
            inject_commit_faults(store, "fact_transactions", die_before), RUN_DATE
        )
    assert collect_fact_states(store.facts) == pending_states

    build_warehouse(store, RUN_DATE)
    assert collect_fact_states(store.facts) == [
        ("edge", 7, True),
        ("moved", 9, True),
        ("old", 6, False),
        ("undated", None, False),
    ]
    assert (
        store.spark.sql("SELECT count(*) FROM int_transactions_enriched").first()[0]
        == 8
    )

    merge_ingested_since(store.facts, store.raw.read(), date(2025, 1, 9))
    assert_same_table(store.facts.read(), marts.transaction_facts(store.raw.read()))


def test_build_loads_full_history_when_fact_table_is_empty(store):
    store.facts.replace(marts.transaction_facts(store.raw.read()))
    add(store.raw, store, make_payment("old", 1, 1))
    build_warehouse(store, RUN_DATE)
    assert collect_fact_states(store.facts) == [("old", 1, True)]


def test_incremental_summary_refresh_matches_full_rebuild(store):
    summary_table = store.table("daily_revenue_summary")
    add(
        store.raw,
        store,
        make_payment("a", 1, 1),
        make_payment("b", 2, 2),
        make_payment("c", None, 2),
    )
    summary_table.replace(marts.daily_summary(store.raw.read()))
    add(
        store.raw,
        store,
        make_payment("d", 2, 9),
        make_payment("e", None, 9),
        make_payment("f", 1, 9, is_valid=False),
    )
    for _ in range(2):
        refreshed_days_df = refresh_summary_days(
            summary_table, store.raw.read(), date(2025, 1, 9), partitioned=True
        )
        assert collect_sorted(refreshed_days_df, "transaction_date") == [
            None,
            date(2025, 1, 2),
        ]
        assert_same_table(summary_table.read(), marts.daily_summary(store.raw.read()))


def test_daily_summary_is_sorted_by_date_with_nulls_last(spark, awkward_dir):
    *dates, last_date = [
        row.transaction_date
        for row in daily_revenue_summary(spark, awkward_dir).collect()
    ]
    assert dates == sorted(dates) and last_date is None


def test_each_constraint_type_counts_failures(spark):
    child_df = make_df(
        spark,
        [{"city": city} for city in ("a", "a", "a", "b", "b", "", "c", None, None)],
    )
    parent_df = make_df(spark, [{"city": city} for city in ("b", "b", "c", None)])
    constraints = [
        Constraint("children", "city", kind) for kind in ("not_null", "unique")
    ]
    constraints.append(
        Constraint("children", "city", "relationships", parent="parents")
    )
    report_df = check({"children": child_df, "parents": parent_df}, constraints)
    assert collect_sorted(report_df, "test_name", "failures") == [
        ("not_null", 2),
        ("relationships", 4),
        ("unique", 2),
    ]


@pytest.mark.parametrize("parent_cities", [("b", "b", None), ("b",), ()])
@pytest.mark.parametrize("copies", [0, 1, 2])
def test_constraints_sharing_a_scan_count_null_and_duplicate_rows(
    spark, parent_cities, copies
):
    locations = [
        ("a", None),
        ("", "x"),
        ("b", None),
        ("b", "x"),
        (None, None),
        (None, "x"),
    ]
    child_df = make_df(
        spark, [{"city": city, "state": state} for city, state in locations] * copies
    )
    parent_df = make_df(spark, [{"city": city} for city in parent_cities])
    constraints = [Constraint("children", "city", "relationships", parent="parents")]
    constraints += [
        Constraint("children", column, "not_null") for column in ("city", "state")
    ]
    report_df = check(
        {"children": child_df, "parents": parent_df}, constraints, count_rows=True
    )
    assert collect_sorted(
        report_df, "column_name", "test_name", "failures", "row_count"
    ) == [
        ("city", "not_null", 2 * copies, 6 * copies),
        ("city", "relationships", (2 if parent_cities else 4) * copies, 6 * copies),
        ("state", "not_null", 3 * copies, 6 * copies),
    ]


def test_not_null_constraints_skip_files_without_nulls(store):
    add(
        store.raw,
        store,
        make_payment("a", 1, 1),
        make_payment("b", 1, 1),
        make_payment("c", 2, 2, amount=None),
    )
    constraints = [
        Constraint("raw", column, "not_null") for column in ("amount", "city")
    ]
    report_df = check({"raw": store.raw.read()}, constraints)
    assert count_rows_read(store.spark, report_df.collect) == 1
    assert collect_sorted(report_df, "column_name", "failures") == [
        ("amount", 1),
        ("city", 0),
    ]


def test_guarded_run_counts_lake_and_fact_rows_without_extra_scans(store):
    row_count = 500
    add(
        store.raw,
        store,
        *[make_payment(f"old {i}", 1, 1, amount=None) for i in range(row_count)],
    )
    add(
        store.lake,
        store,
        *[make_payment(f"unfinished {i}", 9, 9) for i in range(row_count)],
    )
    rows_read = count_rows_read(
        store.spark, lambda: run_guarded(store, datetime(2025, 1, 9, 12), retry_pause=0)
    )
    expected_scans = {"lake": 1, "marts": 4, "raw tests": 2, "fact tests": 2}
    assert rows_read // row_count == sum(expected_scans.values())
    assert collect_sorted(
        store.table(GUARDED_RUNS).read(), "outcome", "fact_rows", "failed_tests"
    ) == [("empty", row_count, 2)]


@pytest.mark.parametrize(
    ("kind", "parent"),
    [("sorted", None), ("relationships", None), ("unique", "parents")],
)
def test_invalid_constraint_definition_raises(kind, parent):
    with pytest.raises(ValueError):
        Constraint("children", "city", kind, parent)


def test_nightly_run_retries_step_twice_without_duplicating_rows(store):
    add(store.lake, store, make_payment("a", 9, 9), make_payment("b", 9, 9))
    run = run_nightly(
        inject_commit_faults(store, "raw_transactions", die_before, die_before),
        RUN_DATE,
        retry_pause=0,
    )
    assert run.succeeded
    assert (
        dict(collect_sorted(run.report, "item", "quantity"))["rows_loaded"]
        == store.raw.read().count()
        == 2
    )
    assert collect_sorted(store.audit.read(), "status") == [
        "FAILED",
        "FAILED",
        "SUCCESS",
    ]


def test_nightly_run_fails_after_three_attempts(store, caplog):
    add(store.lake, store, make_payment("a", 9, 9))
    with pytest.raises(Crash):
        run_nightly(
            inject_commit_faults(store, "raw_transactions", *[die_before] * 3),
            RUN_DATE,
            retry_pause=0,
        )
    assert store.facts.version() == 0
    assert "The nightly run failed" in caplog.text


def test_nightly_run_exits_without_writing_when_lake_is_empty(store, tmp_path):
    run = run_nightly(store, RUN_DATE)
    assert not run.succeeded
    assert collect_sorted(run.report) == [("check", "lake_rows", 0)]
    assert list(tmp_path.iterdir()) == []


def test_merchant_name_matching_normalizes_case_whitespace_and_unicode_but_not_accents(
    spark,
):
    canonical_name = "Caf\u00e9 Luna"
    variants = ["Cafe\u0301 Luna", "CAF\u00c9 LUNA", " Caf\u00e9\u00a0 Luna\t"]
    raw = make_df(
        spark,
        [
            ingested(merchant_name=name)
            for name in (canonical_name, canonical_name, *variants, "Cafe Luna", None)
        ],
    )
    actual = collect_sorted(
        find_merchant_name_variants(raw), "merchant_name", "usual_spelling"
    )
    assert dict(actual) == dict.fromkeys([canonical_name, *variants], canonical_name)
