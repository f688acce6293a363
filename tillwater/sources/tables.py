"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder exposes partial data to readers and loses the table if the job fails.
Instead, each write goes to a new folder, and a small manifest records the folders added and removed::

    lake/_data/write=w3f2a.../year=2025/month=1/day=6/part-0000.parquet
    lake/_versions/00000001/

Readers only see files referenced by a manifest. Nothing is deleted, so earlier versions stay readable.
Plain Parquet readers skip names that start with an underscore, so they cannot read stale files by mistake.
"""

import json
from collections import UserList
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwater.functions.times import calendar_date
from tillwater.schemas import TEXT, build_schema
from tillwater.sources.files import Folder

# Partition column (and folder level) holding the ID of the write that produced each row.
WRITE_COLUMN = "write"

# Every Nth manifest lists all folders, which caps the number of manifests a reader must open.
FULL_LIST_EVERY = 50


class MissingTableError(LookupError):
    """Raised when the table or the requested version has not been published."""


class ConcurrentChangeError(RuntimeError):
    """Raised when a commit conflicts with another job's changes. The operation is safe to retry."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of table folders: a version, a subset of one, or an uncommitted write."""

    spark: SparkSession
    path: str
    schema: StructType | None
    partition_by: Sequence[str]
    version: int = 0
    folders: Sequence[str] = ()
    inherited: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)

    @property
    def is_blank(self) -> bool:
        """Whether the snapshot has no data folders and no inherited paths."""
        return not self.folders and not self.inherited

    def row_date(self) -> Column:
        """Return each row's partition date, or null if the row has no date or the table is unpartitioned."""
        if len(self.partition_by) > 1:
            return calendar_date(*self.partition_by)
        return (
            col(self.partition_by[0]) if self.partition_by else lit(None).cast("date")
        )

    def read(self, *metadata_columns: str) -> DataFrame:
        """Read the snapshot, appending any ``metadata_columns`` (``write`` or Spark's ``_metadata`` fields)."""
        if self.schema is None:
            raise MissingTableError(f"No table has been published at {self.path}.")
        read_schema = build_schema(self.schema, **{WRITE_COLUMN: TEXT})
        scans = [
            self.spark.read.schema(read_schema).parquet(path) for path in self.inherited
        ]
        if self.folders:
            scans.append(self._load("parquet", read_schema))
        if not scans:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
            null_struct = lit(None).cast(
                build_schema(read_schema, _metadata=build_schema(file_path=TEXT))
            )
            scans.append(
                self.spark.range(0)
                .select(null_struct.alias("row"))
                .select("row.*")
                .limit(0)
            )
        columns = [f"`{name}`" for name in self.schema.names] + list(metadata_columns)
        return reduce(DataFrame.union, [scan.selectExpr(columns) for scan in scans])

    def files(self) -> DataFrame:
        """List the ``write``, partition values and ``length`` of each data file in the folders without opening it."""
        if not self.folders:
            return (
                self.read(WRITE_COLUMN, "0L AS length")
                .select(WRITE_COLUMN, *self.partition_by, "length")
                .limit(0)
            )
        partition_columns = [
            col(name).cast(self.schema[name].dataType) for name in self.partition_by
        ]
        return self._load("binaryFile").select(
            WRITE_COLUMN, *partition_columns, "length"
        )

    def read_since(self, start_date: date, *metadata_columns: str) -> DataFrame:
        """Read the partitions dated on or after ``start_date``. Earlier folders are pruned before file listing."""
        pruned = self._keeping(lambda _, day: day is not None and day >= start_date)
        return pruned.read(*metadata_columns).filter(self.row_date() >= start_date)

    def dates_of(self, rows: DataFrame) -> "Snapshot":
        """Prune to the partitions that ``rows`` belong to. Collects their distinct dates to the driver."""
        if not self.partition_by or not self.folders:
            return self
        partition_dates = {
            day for (day,) in rows.select(self.row_date()).distinct().collect()
        }
        return self._keeping(lambda _, day: day in partition_dates)

    def folders_of(self, rows: DataFrame) -> "Snapshot":
        """Prune to the folders containing ``rows``, which must have been read with the ``write`` column.

        Collects one (write ID, date) pair per folder to the driver.
        """
        if not self.folders:
            return self
        folder_keys = {
            tuple(row)
            for row in rows.select(WRITE_COLUMN, self.row_date()).distinct().collect()
        }
        return self._keeping(lambda write_id, day: (write_id, day) in folder_keys)

    def without(self, other: "Snapshot") -> "Snapshot":
        """Exclude the folders and inherited paths shared with ``other``, which cannot contain differences."""
        shared_paths = {*other.folders, *other.inherited}
        return replace(
            self,
            folders=[name for name in self.folders if name not in shared_paths],
            inherited=[path for path in self.inherited if path not in shared_paths],
        )

    def _keeping(self, predicate: Callable[[str, date | None], bool]) -> "Snapshot":
        return replace(
            self,
            folders=[
                name for name in self.folders if predicate(*_parse_folder_name(name))
            ],
        )

    def _load(self, file_format: str, schema: StructType | None = None) -> DataFrame:
        paths = [_data_path(self.path, name) for name in self.folders]
        return self.spark.read.load(
            paths, file_format, schema, basePath=_data_path(self.path)
        )


class Table:
    """A versioned table at ``path``, optionally partitioned by one date column or by year, month and day.

    If ``schema`` is declared, reading a table that was never written returns an empty DataFrame instead of raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
    ):
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._unwritten = Snapshot(spark, self.path, schema, tuple(partition_by))

    def version(self) -> int:
        """Return the latest version, or 0 if there is none. Uses exponential search, as versions are consecutive."""
        latest, step = 0, 1
        while self.folder.is_claimed(_manifest_name(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self.folder.is_claimed(_manifest_name(latest + step)):
                latest += step
        return latest

    def published(self) -> "Table":
        """Return this table, or raise ``MissingTableError`` if it has not been published."""
        if not self.version():
            raise MissingTableError(f"No table has been published at {self.path}.")
        return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest). Its folder list is loaded lazily."""
        if version is None:
            version = self.version()
        if version == 0:
            return self._unwritten
        state = self._manifest(version)["state"]
        state["schema"] = StructType.fromJson(state["schema"])
        return replace(
            self._unwritten,
            version=version,
            folders=_LazyList(partial(self._folders, version)),
            **state,
        )

    def compactable(self) -> Snapshot:
        """Return the part of the latest version eligible for compaction, excluding read-only inherited files."""
        return replace(self.snapshot(), inherited=())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest)."""
        return self.snapshot(version).read()

    def differing(
        self, old_version: int, new_version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the old and new rows that may differ between two versions. Shared folders are not read."""
        old = self.snapshot(old_version)
        new = self.snapshot(new_version)
        return (
            replace(old.without(new), schema=new.schema).read(),
            new.without(old).read(),
        )

    def append(
        self, rows: DataFrame, notes: Mapping | None = None, once: bool = False
    ) -> Snapshot:
        """Append ``rows``. See ``commit`` for the other arguments."""
        return self.commit(self.stage(rows), notes=notes, once=once)

    def replace(self, rows: DataFrame, notes: Mapping | None = None) -> Snapshot:
        """Atomically overwrite the table with ``rows``."""
        staged = self.stage(rows)
        return self._publish(
            replace(staged, version=self.version() + 1, notes=notes or {})
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.version():
            self._claim(replace(self._unwritten, version=1, schema=schema), folders=[])
        return self

    def inherit(self, path: str) -> Snapshot:
        """Initialize the table from the plain Parquet data at ``path``, which is read in place, not copied."""
        return self._publish(replace(self._unwritten, version=1, inherited=[path]))

    def stage(
        self, rows: DataFrame, rebalance: bool = True, kind: str = "w"
    ) -> Snapshot:
        """Write ``rows`` to a new folder that is invisible to readers until committed. ``kind`` prefixes the write ID.

        Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        It requires adaptive query execution (AQE), which Spark disables in stateful streaming queries.
        """
        partition_by = self._unwritten.partition_by or self.snapshot().partition_by
        if (
            self._unwritten.schema is not None
            and rows.columns != self._unwritten.schema.names
        ):
            rows = rows.select(*self._unwritten.schema.names)
        if (
            partition_by
            and rebalance
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            rows = rows.hint("rebalance", *partition_by)
        write_folder = f"{WRITE_COLUMN}={kind}{uuid4().hex[:16]}"
        rows.write.partitionBy(*partition_by).parquet(
            _data_path(self.path, write_folder)
        )
        pattern = "/".join([write_folder, *[f"{name}=*" for name in partition_by]])
        folders = Folder(rows.sparkSession, _data_path(self.path)).matching(pattern)
        return replace(
            self._unwritten,
            schema=rows.schema,
            partition_by=partition_by,
            folders=folders,
        )

    def commit(
        self,
        staged: Snapshot | None = None,
        replacing: Collection[str] = (),
        notes: Mapping | None = None,
        based_on: Snapshot | None = None,
        once: bool = False,
    ) -> Snapshot:
        """Atomically add the staged folders to the table and remove those in ``replacing``.

        ``notes`` is metadata stored in the same commit, so a retried job can tell whether it already
        committed. ``once`` makes the commit idempotent by skipping it if the table already has these
        notes. Concurrent appends are allowed unless ``based_on`` is given, in which case that snapshot
        must still be the latest version.
        """
        removed = set(replacing)
        while True:
            current = self.snapshot()
            if once and notes.items() <= current.notes.items():
                return current
            if (removed and not removed <= set(current.folders)) or (
                based_on and based_on.version != current.version
            ):
                raise ConcurrentChangeError(f"{self.path} was changed by another job.")
            added = staged or replace(current, folders=())
            change = {"added": list(added.folders), "retired": sorted(removed)}
            new_snapshot = replace(
                added,
                version=current.version + 1,
                folders=_LazyList(
                    partial(_apply_folder_changes, current.folders, [change])
                ),
                inherited=current.inherited,
                notes={**current.notes, **(notes or {})},
            )
            is_full_manifest = new_snapshot.version % FULL_LIST_EVERY == 1
            if self._claim(
                new_snapshot,
                **(
                    {"folders": list(new_snapshot.folders)}
                    if is_full_manifest
                    else change
                ),
            ):
                return new_snapshot

    def retired_folders(self, keep_versions: int) -> list[str]:
        """List the folders referenced by older versions but by none of the latest ``keep_versions``.

        These folders are safe to delete. In-progress writes are never included.
        """
        if keep_versions < 1:
            raise ValueError("The newest version must be kept.")
        # A removed folder is never added back, so only the oldest retained version needs to be checked.
        min_version = max(self.version() - keep_versions + 1, 0)
        manifests = map(self._manifest, range(1, min_version))
        used = {
            name
            for manifest in manifests
            for name in manifest.get("added", manifest.get("folders"))
        }
        return [
            _data_path(self.path, name)
            for name in sorted(used.difference(self.snapshot(min_version).folders))
        ]

    def _manifest(self, version: int) -> dict:
        manifest_json = self.folder.claimed(_manifest_name(version))
        if manifest_json is None:
            raise MissingTableError(f"{self.path} has no version {version}.")
        return json.loads(manifest_json)

    def _folders(self, version: int) -> list[str]:
        changes = []
        while "folders" not in (manifest := self._manifest(version - len(changes))):
            changes.insert(0, manifest)
        return _apply_folder_changes(manifest["folders"], changes)

    def _publish(self, snapshot: Snapshot) -> Snapshot:
        if not self._claim(snapshot, folders=snapshot.folders):
            raise ConcurrentChangeError(
                f"{self.path} already has a version {snapshot.version}."
            )
        return snapshot

    def _claim(self, snapshot: Snapshot, **folder_lists: Sequence[str]) -> bool:
        state = {
            "schema": snapshot.schema.jsonValue(),
            "partition_by": snapshot.partition_by,
            "inherited": snapshot.inherited,
            "notes": snapshot.notes,
        }
        return self.folder.claim(
            _manifest_name(snapshot.version),
            json.dumps({"state": state, **folder_lists}),
        )


class _LazyList(UserList):
    """A list that is computed on first access."""

    def __init__(self, factory: Callable[[], list]):
        self._make = factory

    @cached_property
    def data(self) -> list:
        return self._make()

    def __getitem__(self, index):
        return self.data[index]


def _apply_folder_changes(
    folders: Sequence[str], changes: Sequence[Mapping]
) -> list[str]:
    removed = {name for change in changes for name in change["retired"]}
    added = [name for change in changes for name in change["added"]]
    return [name for name in [*folders, *added] if name not in removed]


def _data_path(table_path: str, folder: str = "") -> str:
    return f"{table_path}/_data/{folder}"


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}"


def _parse_folder_name(folder: str) -> tuple[str, date | None]:
    write_id, *date_parts = (segment.split("=", 1)[1] for segment in folder.split("/"))
    try:
        return write_id, (
            date(*map(int, date_parts))
            if len(date_parts) > 1
            else date.fromisoformat("".join(date_parts))
        )
    except ValueError:
        return write_id, None
