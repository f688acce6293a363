"""Test exactly-once export of changes, including after failures. The payments and the password are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.faults import Crash, die_before, inject_commit_faults
from tests.support import make_df, ingested, collect_sorted, count_rows_read
from tillwater.models.marts import transaction_facts
from tillwater.operators.compaction import compact
from tillwater.operators.merge import upsert
from tillwater.plans.export import export_changes, export_plain_lake, read_plain_lake
from tillwater.sources.files import Folder
from tillwater.sources.tables import Table
from tillwater.sources.targets import DatabaseTarget, FolderTarget

FACT_TABLE = "fact_transactions"


class PartialWriteSink(FolderTarget):
    def append(self, df):
        super().append(df.orderBy(*df.columns).limit(1))
        raise Crash("connection lost")


def merge(store, **amounts):
    rows = [
        ingested(transaction_id=txn_id, amount=float(amount))
        for txn_id, amount in amounts.items()
    ]
    upsert(
        store.facts, transaction_facts(make_df(store.spark, rows)), ["transaction_id"]
    )


def read_exported_rows(store):
    return collect_sorted(
        store.spark.read.parquet(store.path("sent")),
        "version_no",
        "transaction_id",
        "amount",
    )


def read_export_attempts(store):
    return collect_sorted(
        store.table("export_audit").read(), "version_no", "status", "rows_exported"
    )


def add_to_lake(store, **days):
    rows = [
        ingested(transaction_id=txn_id, timestamp=f"2025-01-0{day}T10:00:00")
        for txn_id, day in days.items()
    ]
    store.lake.append(make_df(store.spark, rows))


def read_ids_with_duckdb(folder):
    return sorted(
        txn_id
        for (txn_id,) in duckdb.sql(
            f"SELECT transaction_id FROM '{folder}/**/*.parquet'"
        ).fetchall()
    )


def test_jdbc_export_skips_unchanged_rows_and_omits_password_from_audit(store):
    calls, output_path = [], store.path("sent")

    def fake_jdbc_write(writer, url, table, mode, properties):
        calls.append((table, mode, properties["numPartitions"]))
        writer.parquet(output_path, mode)

    target = DatabaseTarget(
        "jdbc:made-up://host/db?password=made-up", "marts.facts", connections=3
    )
    with (
        patch.object(DataFrameWriter, "jdbc", fake_jdbc_write),
        patch.object(
            DataFrameReader,
            "jdbc",
            lambda reader, *_, **__: reader.parquet(output_path),
        ),
    ):
        for amounts in ({"a": 1, "b": 1}, {"b": 1}, {"b": 2, "c": 2}):
            merge(store, **amounts)
            export_changes(store, FACT_TABLE, target)
        export_changes(store, FACT_TABLE, target)
    assert read_exported_rows(store) == [
        (1, "a", 1),
        (1, "b", 1),
        (3, "b", 2),
        (3, "c", 2),
    ]
    assert read_export_attempts(store) == [
        (1, "SUCCESS", 2),
        (3, "SUCCESS", 2),
    ] and set(calls) == {("marts.facts", "append", "3")}
    assert set(collect_sorted(store.table("export_audit").read(), "target")) == {
        "jdbc:made-up://host/db/marts.facts"
    }


def test_retry_completes_partial_export_when_table_has_newer_version(store):
    class FailingTarget(FolderTarget):
        def append(self, df):
            super().append(df.filter("transaction_id = 'a'"))
            raise Crash("connection lost")

    merge(store, a=1, b=1)
    with pytest.raises(Crash):
        export_changes(store, FACT_TABLE, FailingTarget(store.path("sent")))
    assert collect_sorted(store.table("export_audit").read(), "error_message") == [
        "Crash: connection lost"
    ]
    merge(store, a=2)
    export_changes(store, FACT_TABLE, FolderTarget(store.path("sent")))
    assert read_exported_rows(store) == [(1, "a", 1), (1, "b", 1), (2, "a", 2)]
    assert read_export_attempts(store) == [
        (1, "FAILED", 0),
        (1, "SUCCESS", 2),
        (2, "SUCCESS", 1),
    ]


def test_retry_does_not_recompute_version_diff(store):
    table = store.table("notes")
    target = FolderTarget(store.path("sent"))
    table.replace(store.spark.range(1000).selectExpr("id", "'old' AS note"))
    export_changes(store, "notes", target)
    for added_rows in (
        [(None, None), (None, None), (7, "old"), (8, "")],
        [(1, "new"), (2, None), (3, "new")],
    ):
        df = table.read().union(
            store.spark.createDataFrame(added_rows, "id long, note string")
        )
        version = table.replace(df).version
        for _ in range(2):
            with pytest.raises(Crash):
                export_changes(store, "notes", PartialWriteSink(target.name))
        assert (
            count_rows_read(store.spark, lambda: export_changes(store, "notes", target))
            < 100
        )
        exported_df = store.spark.read.parquet(target.name).filter(
            f"version_no = {version}"
        )
        assert Counter(collect_sorted(exported_df, "id", "note")) == Counter(added_rows)
        assert read_export_attempts(store)[-3:] == [
            *[(version, "FAILED", 0)] * 2,
            (version, "SUCCESS", len(added_rows)),
        ]


def test_retry_recomputes_changes_that_failed_to_persist(store):
    target = FolderTarget(store.path("sent"))
    merge(store, a=1)
    export_changes(store, FACT_TABLE, target)
    merge(store, a=2, b=2)
    with patch.object(Table, "replace", side_effect=OSError), pytest.raises(Crash):
        export_changes(store, FACT_TABLE, PartialWriteSink(target.name))
    export_changes(store, FACT_TABLE, target)
    assert read_exported_rows(store) == [(1, "a", 1), (2, "a", 2), (2, "b", 2)]
    assert store.table_names() == ["export_audit", FACT_TABLE]


def test_unchanged_rows_of_refreshed_table_skip_full_row_comparison(store):
    table = store.table("notes")
    target = FolderTarget(store.path("sent"))
    df = store.spark.range(1000)
    compared_row_counts = []
    original_except_all = type(df).exceptAll

    def spy_except_all(new_df, old_df):
        compared_row_counts.append(new_df.count() + old_df.count())
        return original_except_all(new_df, old_df)

    with patch.object(type(df), "exceptAll", spy_except_all):
        for note_expr in ("'old'", "if(id = 7, 'new', 'old')"):
            table.replace(df.selectExpr("id", f"{note_expr} AS note"))
            export_changes(store, "notes", target)
    assert collect_sorted(
        store.spark.read.parquet(target.name).filter("version_no = 2"), "id", "note"
    ) == [(7, "new")]
    assert sum(compared_row_counts) == 1


def test_only_partitions_with_added_rows_are_scanned_twice(store):
    table = store.table("notes", ["day"])
    target = FolderTarget(store.path("sent"))
    unchanged_date, moved_from_date, moved_to_date, duplicate_date = (
        date(2025, 1, day) for day in (1, 2, 3, 4)
    )
    shared_rows = [(str(i), 1.0, unchanged_date) for i in range(1000)] + [
        ("copy", 1.0, duplicate_date),
        (None, None, None),
    ]
    added_rows = [
        ("moved", 1.0, moved_to_date),
        ("copy", 1.0, duplicate_date),
        (None, None, None),
    ]
    old_rows = [
        *shared_rows,
        ("moved", 1.0, moved_from_date),
        ("zero", 0.0, moved_to_date),
    ]
    new_rows = [*shared_rows, *added_rows, ("zero", -0.0, moved_to_date)]
    for rows in (old_rows, new_rows, new_rows, []):
        table.replace(
            store.spark.createDataFrame(rows, "key string, value double, day date")
        )
        assert (
            count_rows_read(store.spark, lambda: export_changes(store, "notes", target))
            < 2100
        )
    exported_df = store.spark.read.parquet(target.name).filter("version_no > 1")
    assert Counter(collect_sorted(exported_df, "key", "value", "day")) == Counter(
        added_rows
    )
    assert read_export_attempts(store) == [
        (1, "SUCCESS", len(old_rows)),
        (2, "SUCCESS", len(added_rows)),
    ]


def test_exports_subtle_row_changes_and_added_duplicates(store):
    timestamp = datetime(2025, 1, 1)
    table = store.table("notes")
    target = FolderTarget(store.path("sent"))
    duplicate_row = ("c", "", timestamp, 1.0)
    zero_row = ("z", "", timestamp, 0.0)
    null_row = (None, None, None, float("nan"))
    old_rows = [
        ("a", None, timestamp, 1.0),
        ("ab", "c", timestamp, 1.0),
        ("e", "", timestamp, 1.0),
        ("t", "", timestamp, 1.0),
    ]
    new_rows = [
        (None, "a", timestamp, 1.0),
        ("a", "bc", timestamp, 1.0),
        ("e", None, timestamp, 1.0),
        duplicate_row,
        duplicate_row,
    ]
    new_rows.append(("t", "", timestamp.replace(microsecond=1), 1.0))
    for rows in (
        [*old_rows, duplicate_row, zero_row, null_row],
        [*new_rows, duplicate_row, ("z", "", timestamp, -0.0), null_row],
    ):
        table.replace(
            store.spark.createDataFrame(
                rows, "a string, b string, time timestamp_ntz, hash double"
            )
        )
        export_changes(store, "notes", target)
    exported_df = (
        store.spark.read.parquet(target.name)
        .filter("version_no = 2")
        .drop("version_no")
    )
    assert Counter(map(tuple, exported_df.collect())) == Counter(new_rows)


def test_retry_after_audit_failure_does_not_duplicate_rows(store):
    merge(store, a=1)
    with pytest.raises(Crash):
        faulty_store = inject_commit_faults(
            store, "export_audit", die_before, die_before
        )
        export_changes(faulty_store, FACT_TABLE, FolderTarget(store.path("sent")))
    export_changes(store, FACT_TABLE, FolderTarget(store.path("sent")))
    assert (read_exported_rows(store), read_export_attempts(store)) == (
        [(1, "a", 1)],
        [(1, "SUCCESS", 1)],
    )


def test_plain_export_adds_late_rows_and_closed_dates_and_ignores_compaction(store):
    output_path = store.path("plain")
    for _ in range(2):
        add_to_lake(store, quiet=4, old=5, undated=0, open=7)
    export_plain_lake(store.lake, output_path, date(2025, 1, 7))
    initial_files = set(Path(output_path).glob("year=*/*/*/*.parquet"))
    add_to_lake(store, late=5, future=9)
    compact(store.lake, date(2025, 1, 8), undated=True)
    for _ in range(2):
        export_plain_lake(store.lake, output_path, date(2025, 1, 8))
    assert read_ids_with_duckdb(output_path) == sorted(
        ["late", *["quiet", "old", "undated", "open"] * 2]
    )
    assert initial_files < set(Path(output_path).glob("year=*/*/*/*.parquet"))
    export_run_by_id = dict(
        collect_sorted(
            read_plain_lake(store.spark, output_path), "transaction_id", "export_run"
        )
    )
    assert export_run_by_id == {
        "quiet": 1,
        "undated": 1,
        "old": 2,
        "late": 2,
        "open": 2,
    }


def test_plain_export_recovers_from_crash_between_file_moves(store):
    remaining_moves = [Folder.move]

    def move_once_then_crash(*args):
        if not remaining_moves:
            raise Crash("stopped while moving")
        remaining_moves.pop()(*args)

    add_to_lake(store, a=5, b=6)
    with patch.object(Folder, "move", move_once_then_crash), pytest.raises(Crash):
        export_plain_lake(store.lake, store.path("plain"), date(2025, 1, 7))
    export_plain_lake(store.lake, store.path("plain"), date(2025, 1, 7))
    assert read_ids_with_duckdb(store.path("plain")) == ["a", "b"]


def test_plain_export_fails_when_exported_rows_were_replaced_in_lake(store):
    add_to_lake(store, a=5)
    export_plain_lake(store.lake, store.path("plain"), date(2025, 1, 7))
    store.lake.replace(make_df(store.spark, [ingested(transaction_id="a")]))
    with pytest.raises(ValueError, match="new folder"):
        export_plain_lake(store.lake, store.path("plain"), date(2025, 1, 7))
