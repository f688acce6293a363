"""Export stored tables to external consumers. Each export tracks its progress and is idempotent."""

import logging
from collections.abc import Mapping
from datetime import date
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from tillwater.functions.times import partition_date, current_utc_datetime
from tillwater.operators.differences import surplus_rows
from tillwater.operators.joins import lookup_join
from tillwater.schemas import (
    DATE_PARTITION_COLUMNS,
    EXPORT_AUDIT_SCHEMA,
    INGESTED_SCHEMA,
)
from tillwater.sources.files import Folder
from tillwater.sources.scratch import Materializer, create_small_df, workspace
from tillwater.sources.store import Store
from tillwater.sources.tables import Snapshot, Table
from tillwater.sources.targets import DatabaseTarget, FolderTarget

log = logging.getLogger(__name__)

_PLAIN_FILES_GLOB = "/".join(
    [*(f"{part}=*" for part in DATE_PARTITION_COLUMNS), "*.parquet"]
)


def export_changes(
    store: Store, table_name: str, target: DatabaseTarget | FolderTarget
) -> None:
    """Export the rows inserted or updated since the table version last audited as exported.

    Each row includes the table's ``version_no``, so a key's latest exported row is its current state. A
    failure is audited and re-raised. The next run first completes that version, writing only the rows
    missing from the target. Nothing is written if there are no changes. Run one export per target at a time.

    A failed write saves its changes to an outbox table, so the next run does not have to diff the versions again.
    """
    table = store.table(table_name).published()
    audit = store.table("export_audit")
    is_successful_export = (
        (col("table_name") == table_name)
        & (col("target") == target.name)
        & (col("status") == "SUCCESS")
    )
    exported_version = (
        audit.read().filter(is_successful_export).agg(F.max("version_no")).first()[0]
        or 0
    )
    latest_version = version = table.version()
    outbox = store.table(
        "export_outbox_"
        + sha256(f"{table.path} {target.name}".encode()).hexdigest()[:16]
    )

    def write_audit_entry(
        row_count: int, status: str, error: str | None = None
    ) -> None:
        entry = (
            table_name,
            target.name,
            version,
            current_utc_datetime(),
            row_count,
            status,
            error,
        )
        audit.append(create_small_df(store.spark, [entry], EXPORT_AUDIT_SCHEMA))

    try:
        while exported_version < latest_version:
            unaudited_df = target.read(
                _with_version_no(table.read(latest_version), latest_version)
            ).filter(col("version_no") > exported_version)
            partial_export = unaudited_df.select("version_no").first()
            version = partial_export.version_no if partial_export else latest_version
            version_range = {"old_version": exported_version, "new_version": version}
            is_in_outbox = (
                bool(partial_export) and outbox.snapshot().notes == version_range
            )
            with workspace(store.spark) as materialize:
                changes_df = (
                    outbox.read()
                    if is_in_outbox
                    else _compute_changes(table, exported_version, version, materialize)
                )
                if change_count := changes_df.count():
                    try:
                        target.append(
                            materialize(changes_df.exceptAll(unaudited_df))
                            if partial_export
                            else changes_df
                        )
                    except Exception:
                        if exported_version:
                            _save_for_retry(outbox, changes_df, version_range)
                        raise
                    write_audit_entry(change_count, "SUCCESS")
            log.info(
                "Version %d of %s has %d new or changed rows for %s.",
                version,
                table_name,
                change_count,
                target.name,
            )
            exported_version = version
    except Exception as error:
        write_audit_entry(0, "FAILED", f"{type(error).__name__}: {error}")
        raise


def export_plain_lake(lake: Table, path: str, run_date: date) -> None:
    """Incrementally export the lake's undated rows and its partitions before ``run_date`` to ``path``.

    The output is plain Parquet under ``year=/month=/day=``. Only missing rows are appended, as new
    files, so no file is ever replaced. Files are staged, logged, and then moved into place; a run
    interrupted during the move is completed by the next. A replay changes rows that were already
    exported, so it requires a new folder.
    """
    lake_snapshot = lake.snapshot()
    folder = Folder(lake_snapshot.spark, path)
    run_log = Table(lake_snapshot.spark, f"{folder.path}/_runs").create(INGESTED_SCHEMA)
    last_run = run_log.snapshot()
    _commit_staged_files(folder, last_run.notes)

    previous_open_from = date.fromisoformat(
        last_run.notes.get("open_from", run_date.isoformat())
    )
    open_from = max(run_date, previous_open_from)
    pending_df = _find_added_rows(
        lake.snapshot(last_run.notes.get("lake_version", 0)),
        lake_snapshot,
        previous_open_from,
    )
    pending_df = pending_df.union(
        lake_snapshot.read_since(previous_open_from).filter(
            partition_date() < open_from
        )
    )
    if last_run.notes and open_from == previous_open_from and pending_df.isEmpty():
        return
    staging_dir = f"_staging/{uuid4().hex}"
    pending_df.hint("rebalance", *DATE_PARTITION_COLUMNS).write.partitionBy(
        *DATE_PARTITION_COLUMNS
    ).parquet(f"{folder.path}/{staging_dir}")
    notes = {
        "run": last_run.version,
        "aside": staging_dir,
        "lake_version": lake_snapshot.version,
        "open_from": open_from.isoformat(),
    }
    _commit_staged_files(folder, run_log.commit(notes=notes, based_on=last_run).notes)


def read_plain_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as plain Parquet, adding the latest ``export_run`` that wrote to each row's date partition."""
    df = spark.read.schema(INGESTED_SCHEMA).parquet(path)
    run_number = regexp_extract("_metadata.file_name", r"^run(\d+)-", 1).cast("int")
    latest_runs_df = df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        F.max(run_number).alias("export_run")
    )
    return lookup_join(df, latest_runs_df, DATE_PARTITION_COLUMNS).select(
        *INGESTED_SCHEMA.names, "export_run"
    )


def _compute_changes(
    table: Table, old_version: int, new_version: int, materialize: Materializer
) -> DataFrame:
    old_df, new_df = table.differing(old_version, new_version)
    partition_by = table.snapshot(new_version).partition_by
    return _with_version_no(
        (
            materialize(surplus_rows(new_df, old_df, materialize, partition_by))
            if old_version
            else new_df
        ),
        new_version,
    )


def _save_for_retry(
    outbox: Table, changes_df: DataFrame, version_range: Mapping
) -> None:
    try:
        if outbox.snapshot().notes != version_range:
            outbox.replace(changes_df, version_range)
    except Exception:
        log.warning(
            "The changes could not be saved, so the next export works them out again.",
            exc_info=True,
        )


def _with_version_no(df: DataFrame, version: int) -> DataFrame:
    return df.select(lit(version).alias("version_no"), "*")


def _find_added_rows(old: Snapshot, new: Snapshot, open_from: date) -> DataFrame:
    """Return the rows added to closed or undated partitions, ignoring rows that were only rewritten by compaction."""
    is_closed = coalesce(partition_date() < open_from, lit(True))
    removed_df, added_df = (
        snapshot.read().filter(is_closed)
        for snapshot in (old.without(new), new.without(old))
    )
    if removed_df.isEmpty():
        return added_df
    if not removed_df.exceptAll(added_df).isEmpty():
        raise ValueError(
            "Rows that were exported have since been replaced in the lake. Export to a new folder."
        )
    return added_df.exceptAll(removed_df)


def _commit_staged_files(folder: Folder, notes: Mapping) -> None:
    """Move a logged run's staged files into their date partitions, prefixing each file name with the run number."""
    for staged_path in (
        folder.matching(f"{notes['aside']}/{_PLAIN_FILES_GLOB}") if notes else ()
    ):
        partition, _, file_name = staged_path.removeprefix(
            f"{notes['aside']}/"
        ).rpartition("/")
        target_path = f"{partition}/run{notes['run']}-{file_name}"
        # Where a move is a copy and delete, an interrupted move can leave the file in both places.
        if not folder.exists(target_path):
            folder.move(staged_path, target_path)
