"""Merge-on-read tables for streaming upserts, where write cost depends only on the batch size.

Each batch appends its changes without reading the table. Readers merge the changes with the base
rows by key, and ``fold`` compacts them into the base data on a separate schedule.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillwater.models.live import MergeRule
from tillwater.operators.joins import lookup_join, prefilter_history
from tillwater.operators.merge import replace_rows
from tillwater.sources.scratch import cached
from tillwater.sources.tables import WRITE_COLUMN, Snapshot, Table

# Write ID prefix for changes that have not yet been compacted into the base data.
_CHANGE_MARKER = "c"


class LiveTable(Table):
    """A merge-on-read table whose appended rows are changes, merged by key according to ``rule``."""

    def __init__(self, spark: SparkSession, path: str, rule: MergeRule):
        super().__init__(spark, path, [rule.date_column])
        self.rule = rule

    def append(
        self, rows: DataFrame, notes: Mapping | None = None, once: bool = False
    ) -> Snapshot:
        """Merge ``rows`` by key within the batch and append them as pending changes."""
        return self.commit(
            self.stage(self.rule.merge(rows), kind=_CHANGE_MARKER),
            notes=notes,
            once=once,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table with all pending changes applied."""
        snapshot = self.snapshot(version)
        key = self.rule.key
        base, pending = _split_base_and_changes(snapshot)
        df, changes_df = base.read(), pending.read()
        if not pending.is_blank:
            merged_df = self.rule.merge(
                self._affected(df, changes_df).union(changes_df)
            )
            df = lookup_join(
                df, changes_df.select(*key).distinct(), key, "anti"
            ).unionByName(merged_df)
        return self.rule.present(df, snapshot.notes)

    def differing(
        self, old_version: int, new_version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return both versions in full, since a change can affect a row in any folder."""
        new_df = self.read(new_version)
        return self.read(old_version) if old_version else new_df.limit(0), new_df

    def compactable(self) -> Snapshot:
        """Return the base data of the latest version, excluding pending changes."""
        base, _ = _split_base_and_changes(self.snapshot())
        return base

    def fold(self) -> Snapshot:
        """Compact pending changes into the base data, rewriting only folders with changed rows.

        This is safe to run while the stream is writing.
        """
        base, pending = _split_base_and_changes(self.snapshot())
        if pending.is_blank:
            return base
        changes_df = pending.read()
        columns = base.schema.names
        with (
            cached(self._affected(base.read(WRITE_COLUMN), changes_df)) as old_df,
            cached(
                self.rule.merge(old_df.drop(WRITE_COLUMN).union(changes_df))
            ) as new_df,
        ):
            deletes_df = lookup_join(old_df, new_df, columns, "anti")
            inserts_df = lookup_join(new_df, old_df, columns, "anti")
            return replace_rows(
                self, base, deletes_df, inserts_df, columns, retiring=pending.folders
            )

    def _affected(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        key = self.rule.key
        return lookup_join(
            prefilter_history(base_df, changes_df, key),
            changes_df.select(*key).distinct(),
            key,
            "semi",
        )


def _split_base_and_changes(snapshot: Snapshot) -> tuple[Snapshot, Snapshot]:
    """Split a snapshot into its base data and its pending changes."""
    pending = replace(
        snapshot,
        folders=[
            name
            for name in snapshot.folders
            if name.startswith(f"{WRITE_COLUMN}={_CHANGE_MARKER}")
        ],
    )
    return snapshot.without(pending), pending
