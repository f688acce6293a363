"""Tests for loading the lake into the raw table, including crashes and concurrent loads."""

from datetime import date

import pytest

from tests.faults import Crash, die_after, die_before, inject_commit_faults
from tests.support import run_sql_with_shared_terms, make_df, ingested, collect_sorted
from tillwater.functions.times import current_utc_datetime
from tillwater.plans.audit import read_audit_state
from tillwater.plans.load import load_late_rows, load_new_dates
from tillwater.plans.queries import initial_load
from tillwater.sources.tables import ConcurrentChangeError


def add_to_lake(store, **day_by_id):
    """Append one payment per ID on the given day of January, or with an unparseable timestamp if the day is None."""
    rows = [
        ingested(
            transaction_id=transaction_id,
            timestamp=f"2025-01-{day:02}T10:00:00" if day else "soon",
        )
        for transaction_id, day in day_by_id.items()
    ]
    store.lake.append(make_df(store.spark, rows))


def loaded(store):
    return collect_sorted(store.raw.read(), "transaction_id")


def read_load_attempts(store):
    return collect_sorted(
        store.audit.read(), "id", "status", "last_loaded_day", "rows_loaded"
    )


def test_initial_load_audits_all_lake_transactions(spark, data_dir):
    started_at = current_utc_datetime()
    (row,) = initial_load(spark, data_dir).collect()
    dedup_sql = "SELECT * FROM lake QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY arrival DESC) = 1"
    (expected,) = run_sql_with_shared_terms(
        data_dir,
        f"SELECT count(*) AS rows, max(partition_date) AS newest FROM ({dedup_sql})",
    ).to_pylist()
    assert (row.id, row.table_name, row.status, row.rows_loaded) == (
        1,
        "raw_transactions",
        "SUCCESS",
        expected["rows"],
    )
    assert (
        date(row.last_loaded_year, row.last_loaded_month, row.last_loaded_day)
        == expected["newest"]
    )
    assert started_at <= row.load_timestamp <= current_utc_datetime()


def test_incremental_load_takes_only_newer_dates_and_writes_nothing_when_empty(store):
    add_to_lake(store, first=6, undated=None)
    load_new_dates(store)
    add_to_lake(store, late=6, newer=7, also_undated=None)
    assert load_new_dates(store).previous_watermark == date(2025, 1, 6)
    assert load_new_dates(store).row_count == 0
    assert loaded(store) == ["first", "newer", "undated"]
    assert read_load_attempts(store) == [(1, "SUCCESS", 6, 2), (2, "SUCCESS", 7, 1)]


def test_cutoff_date_skips_later_rows_and_resets_future_watermark(store, caplog):
    store.lake.append(
        make_df(
            store.spark,
            [ingested(transaction_id="future", timestamp="2099-01-01T10:00:00")],
        )
    )
    add_to_lake(store, first=6, undated=None)
    assert load_new_dates(store, through=date(2025, 1, 6)).watermark == date(2025, 1, 6)
    assert loaded(store) == ["first", "undated"] and "future" not in caplog.text

    load_new_dates(store)
    assert "2099-01-01 lies in the future" in caplog.text
    add_to_lake(store, second=7, third=8)
    load_late_rows(store, through=date(2025, 1, 7))
    load_new_dates(store, through=date(2025, 1, 8))
    assert loaded(store) == ["first", "future", "second", "third", "undated"]


def test_loading_only_undated_rows_leaves_watermark_unset(store):
    add_to_lake(store, undated=None)
    load_new_dates(store)
    assert read_load_attempts(store) == [(1, "SUCCESS", None, 1)]


def test_late_row_load_inserts_missing_ids_once_and_preserves_watermark(store):
    add_to_lake(store, known=10)
    load_new_dates(store)
    add_to_lake(store, known=9, in_reach=7, too_old=6)
    assert [load_late_rows(store).row_count for _ in range(2)] == [1, 0]
    assert loaded(store) == ["in_reach", "known"]
    assert read_audit_state(store.audit.read()).watermark == date(2025, 1, 10)


@pytest.mark.parametrize(
    ("table", "faults", "statuses"),
    [
        ("raw_transactions", [die_before], ["FAILED", "SUCCESS"]),
        ("load_audit", [die_before], ["FAILED", "SUCCESS"]),
        ("load_audit", [die_before, die_before], ["SUCCESS"]),
        ("load_audit", [die_after], ["SUCCESS", "FAILED"]),
    ],
    ids=["before the rows", "before the audit", "without a trace", "after the audit"],
)
def test_retry_after_crash_does_not_duplicate_rows(store, table, faults, statuses):
    add_to_lake(store, one=6, two=7)
    with pytest.raises(Crash):
        load_new_dates(inject_commit_faults(store, table, *faults))
    load_new_dates(store)
    assert loaded(store) == ["one", "two"]
    audit_rows = store.audit.read().orderBy("id").collect()
    assert [(row.id, row.status) for row in audit_rows] == list(enumerate(statuses, 1))
    for row in audit_rows:
        outcome = (
            row.last_loaded_day,
            row.rows_loaded,
            "Crash: died" in (row.error_message or ""),
        )
        assert outcome == ((None, 0, True) if row.status == "FAILED" else (7, 2, False))
        assert row.duration_seconds > 0


def test_load_fails_when_concurrent_load_commits_first(store):
    def commit_after_concurrent_load(commit):
        load_new_dates(store)
        return commit()

    add_to_lake(store, one=6)
    with pytest.raises(ConcurrentChangeError):
        load_new_dates(
            inject_commit_faults(store, "load_audit", commit_after_concurrent_load)
        )
    assert loaded(store) == ["one"]
    assert read_load_attempts(store) == [(1, "SUCCESS", 6, 1), (2, "FAILED", None, 0)]
