"""Tests that table writes are atomic and rewrite only the affected data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import col, expr, lit, md5

from tests.faults import Crash, die_before, inject_commit_faults
from tests.support import make_df, ingested, collect_sorted
from tillwater.models.live import MergeRule
from tillwater.operators.compaction import compact
from tillwater.operators.merge import insert_missing, upsert, upsert_within_partitions
from tillwater.operators.ranking import last_per_key
from tillwater.schemas import DATE, LONG, TEXT, build_schema
from tillwater.session import settings
from tillwater.sources import tables
from tillwater.sources.files import Folder
from tillwater.sources.live_tables import LiveTable
from tillwater.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_small_df,
    workspace,
)
from tillwater.sources.tables import ConcurrentChangeError, MissingTableError

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(
        spark, values, build_schema(key=TEXT, day=DATE, value=LONG)
    )


@pytest.fixture
def table(store):
    return store.table("things", ["day"])


def test_earlier_versions_stay_readable(table, rows):
    table.append(rows(("a", MONDAY, 1)))
    table.append(rows(("b", None, 2)))
    table.replace(rows(("c", TUESDAY, 3)))
    assert [collect_sorted(table.read(version), "key") for version in (1, 2, 3)] == [
        ["a"],
        ["a", "b"],
        ["c"],
    ]


def test_reading_missing_table_or_version_raises(table, rows):
    with pytest.raises(MissingTableError):
        table.read()
    table.replace(rows())
    assert collect_sorted(table.read()) == []
    with pytest.raises(MissingTableError):
        table.read(2)


def test_failed_replace_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", MONDAY, 1)))
    failing_df = (
        rows(("b", MONDAY, 2), ("c", TUESDAY, 0))
        .repartition(2)
        .withColumn("value", expr("4 div value"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [("a", MONDAY, 1)]


def test_concurrent_commits_all_succeed(table, rows):
    table.create(rows().schema)
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda writer_id: table.commit(notes={str(writer_id): True}), range(18)
            )
        )
    assert (table.version(), len(table.snapshot().notes)) == (19, 18)


@pytest.mark.parametrize("files_written", range(5))
def test_claim_tolerates_crashed_writer_without_renaming_files(
    spark, tmp_path, files_written
):
    failing_writer = Folder(spark, str(tmp_path))
    healthy_writer = Folder(spark, str(tmp_path))
    fs = failing_writer._system
    allowed_writes = iter(range(files_written))

    def create_or_crash(*args):
        if next(allowed_writes, None) is None:
            raise Crash("died between two files")
        return fs.create(*args)

    failing_writer._system = SimpleNamespace(
        create=create_or_crash, globStatus=fs.globStatus
    )
    healthy_writer._system = SimpleNamespace(
        create=fs.create, globStatus=fs.globStatus, open=fs.open
    )
    with suppress(Crash):
        failing_writer.claim("version", "first")
    assert healthy_writer.claimed("version") == (
        "first" if files_written == 4 else None
    )
    acquired = healthy_writer.claim("version", "second")
    assert healthy_writer.claimed("version") == (
        "second" if acquired else "first"
    ) and not (acquired and files_written > 2)


def test_append_does_not_read_or_write_full_folder_list(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "FULL_LIST_EVERY", 5)
    first_snapshot = table.append(rows(("a", MONDAY, 1)))
    # Simulate a long write history with fake folder names.
    fake_folders = [f"write=w{i}/day={MONDAY}" for i in range(3000)]
    table.commit(replace(first_snapshot, folders=fake_folders))
    for folder in fake_folders[:7]:
        table.commit(replacing=[folder])
    with patch.object(table, "_folders", side_effect=AssertionError):
        table.append(rows(("b", MONDAY, 1)))
    manifest_sizes = [
        file.stat().st_size
        for file in sorted(Path(table.path).glob("_versions/*/*.json"))
    ]
    assert [
        version for version, size in enumerate(manifest_sizes, 1) if size > 1000
    ] == [2, 6]
    assert table.snapshot().folders[:-1] == [*first_snapshot.folders, *fake_folders[7:]]


def test_direct_parquet_read_fails_instead_of_reading_stale_files(spark, table, rows):
    for _ in range(2):
        table.replace(rows(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_commit_based_on_stale_snapshot_is_rejected(table, rows):
    stale_snapshot = table.append(rows(("a", MONDAY, 1)))
    table.replace(rows(("b", MONDAY, 2)))
    with pytest.raises(ConcurrentChangeError):
        table.commit(based_on=stale_snapshot)
    with pytest.raises(ConcurrentChangeError):
        table.commit(replacing=stale_snapshot.folders)


def test_read_since_prunes_partitions(spark, store):
    timestamps = [
        "2024-12-31T10:00:00",
        "2025-01-06T10:00:00",
        "2025-02-01T10:00:00",
        "soon",
    ]
    snapshot = store.lake.append(
        make_df(
            spark,
            [ingested(timestamp=ts) for ts in timestamps] + [ingested(month=2, day=30)],
        )
    )
    recent_df = snapshot.read_since(MONDAY)
    assert collect_sorted(recent_df, "timestamp") == timestamps[1:3]
    assert len(recent_df.inputFiles()) == 2


def test_retired_folders_lists_only_folders_of_expired_versions(table, rows):
    first_snapshot = table.append(rows(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    upsert(table, rows(("a", MONDAY, 2)), ["key"])
    table.stage(rows(("c", MONDAY, 3)))
    assert (
        table.retired_folders(keep_versions=2)
        == table.retired_folders(keep_versions=9)
        == []
    )
    assert table.retired_folders(keep_versions=1) == [
        f"{table.path}/_data/{first_snapshot.folders[0]}"
    ]
    assert Path(table.path, "_data", first_snapshot.folders[0]).exists()


def test_upsert_removes_old_row_when_key_changes_partition(table, rows):
    table.append(
        rows(("a", MONDAY, 1), ("b", None, 1), ("c", None, 1), (None, TUESDAY, 1))
    )
    updates_df = rows(("a", None, 2), ("b", WEDNESDAY, 2), (None, TUESDAY, 2))
    for _ in range(2):
        merged = upsert(table, updates_df, ["key"])
        assert collect_sorted(merged.read()) == [
            (None, TUESDAY, 2),
            ("a", None, 2),
            ("b", WEDNESDAY, 2),
            ("c", None, 1),
        ]


def test_upsert_rewrites_only_folders_with_matching_keys(table, rows):
    monday_folder, tuesday_folder = table.append(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 1))
    ).folders
    merged = upsert(table, rows(("new", MONDAY, 2), ("b", TUESDAY, 2)), ["key"])
    assert monday_folder in merged.folders and tuesday_folder not in merged.folders


def test_live_table_ignores_stale_updates_and_fold_rewrites_only_changed_folders(
    spark, table, rows
):
    live_table = LiveTable(
        spark,
        table.path,
        MergeRule("day", ["key"], partial(last_per_key, keys=["key"], order=["value"])),
    )
    _, wednesday_folder = live_table.replace(
        rows(("a", WEDNESDAY, 5), ("b", MONDAY, 5), ("c", MONDAY, None))
    ).folders
    live_table.append(rows(("a", TUESDAY, 4), ("b", TUESDAY, 6), ("c", TUESDAY, 0)))
    expected = [("a", WEDNESDAY, 5), ("b", TUESDAY, 6), ("c", TUESDAY, 0)]
    assert collect_sorted(live_table.read()) == expected
    merged = live_table.fold()
    assert (
        collect_sorted(merged.read()) == collect_sorted(live_table.read()) == expected
        and wednesday_folder in merged.folders
    )


def test_upsert_within_partitions_keeps_one_folder_per_partition(table, rows):
    table.append(rows(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    merged = upsert_within_partitions(
        table, rows(("b", TUESDAY, 2), ("c", MONDAY, 2)), ["key"]
    )
    assert collect_sorted(merged.read(), "key", "value") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]
    assert len(merged.folders) == 2
    assert upsert_within_partitions(table, rows(), ["key"]).version == merged.version


def test_insert_missing_does_not_update_existing_rows(table, rows):
    insert_missing(table, rows(("a", MONDAY, 1), ("b", None, 1)), ["key"])
    insert_missing(
        table, rows(("a", MONDAY, 2), ("b", None, 2), ("c", MONDAY, 2)), ["key"]
    )
    assert collect_sorted(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(store, table, rows):
    for _ in range(2):
        table.append(rows(("a", MONDAY, 1)))
    with pytest.raises(Crash):
        compact(
            inject_commit_faults(store, "things", die_before).table("things"), TUESDAY
        )
    assert collect_sorted(table.read(), "key") == ["a", "a"]
    assert len(compact(table, TUESDAY).read().inputFiles()) == 1
    assert collect_sorted(table.read(), "key") == ["a", "a"]


def test_compaction_preserves_concurrent_appends(store, table, rows):
    def append_before_commit(commit):
        table.append(rows(("late", MONDAY, 1)))
        return commit()

    for key in "ab":
        table.append(rows((key, MONDAY, 1)))
    compact(
        inject_commit_faults(store, "things", append_before_commit).table("things"),
        TUESDAY,
    )
    assert collect_sorted(table.read(), "key") == ["a", "b", "late"]


def test_undated_compaction_is_opt_in_and_preserves_invalid_dates(spark, store):
    store.lake.append(
        make_df(spark, [ingested(timestamp="soon"), ingested(month=2, day=30)])
    )
    before = store.lake.append(make_df(spark, [ingested(timestamp="later")]))
    assert compact(store.lake, TUESDAY).version == before.version
    after = compact(store.lake, TUESDAY, undated=True)
    assert (
        collect_sorted(after.read()) == collect_sorted(before.read())
        and len(after.read().inputFiles()) == 2
    )


def test_compaction_skips_files_imported_in_place(spark, store, tmp_path):
    make_df(spark, [ingested(transaction_id="imported")]).write.parquet(
        str(tmp_path / "plain")
    )
    store.lake.inherit(str(tmp_path / "plain"))
    for transaction_ids in ("ab", "cd"):
        for transaction_id in transaction_ids:
            store.lake.append(make_df(spark, [ingested(transaction_id=transaction_id)]))
        assert len(compact(store.lake, TUESDAY).folders) == 1
    assert collect_sorted(store.lake.read(), "transaction_id") == [*"abcd", "imported"]


def test_compaction_skips_large_files(table, rows):
    (large_folder,) = table.append(
        rows(*[(f"key {i**3}", MONDAY, i) for i in range(3000)])
    ).folders
    for key in "abc":
        table.append(rows((key, MONDAY, 1)))
    compacted = compact(table, TUESDAY, file_bytes=20_000)
    assert len(compacted.folders) == 2 and large_folder in compacted.folders
    assert compacted.read().count() == 3003
    assert compact(table, TUESDAY, file_bytes=20_000).version == compacted.version


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", MONDAY, 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_workspace_cleans_up_only_its_own_tables(spark, rows):
    with workspace(spark) as materialize_temp:
        temp_df = materialize_temp(rows(("a", MONDAY, 1)))
        (temp_file,), retained_df = temp_df.inputFiles(), materialize(temp_df)
    assert not Folder(spark, temp_file).exists() and retained_df.count() == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        md5(col("id").cast("string")).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        snapshot = table.append(skewed_df.withColumn("day", lit(MONDAY)))
    assert len(snapshot.read().inputFiles()) >= 4
