"""Upserts and other key-based table writes, each applied in a single commit.

Only folders that contain a replaced row are rewritten. Rows with new keys are appended.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwater.operators.joins import filter_new_rows, lookup_join, prefilter_history
from tillwater.sources.scratch import cached
from tillwater.sources.tables import WRITE_COLUMN, Snapshot, Table


def upsert(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Upsert ``updates_df``, which must have one row per key, replacing existing rows with the same keys.

    Existing rows are located across all date partitions by scanning only the key columns.
    """
    base = table.snapshot()
    if base.is_blank:
        return table.commit(table.stage(updates_df), based_on=base)
    with cached(updates_df):
        existing_df = prefilter_history(
            base.read(WRITE_COLUMN), updates_df, keys
        ).select(*dict.fromkeys([*keys, *base.partition_by, WRITE_COLUMN]))
        with cached(
            lookup_join(existing_df, updates_df.select(*keys), keys, "semi")
        ) as stale_df:
            affected = base.folders_of(stale_df)
            staged = _stage_rewrite(table, affected, stale_df.select(*keys), updates_df)
    return table.commit(staged, replacing=affected.folders, based_on=base)


def upsert_within_partitions(
    table: Table, updates_df: DataFrame, keys: Sequence[str]
) -> Snapshot:
    """Upsert by rewriting the updates' date partitions, without a key lookup. Keys must never change partition."""
    base = table.snapshot()
    if base.is_blank:
        return table.commit(table.stage(updates_df), based_on=base)
    with cached(updates_df):
        if not updates_df.count():
            return base
        affected = base.dates_of(updates_df)
        staged = _stage_rewrite(table, affected, updates_df.select(*keys), updates_df)
    return table.commit(staged, replacing=affected.folders, based_on=base)


def replace_rows(
    table: Table,
    base: Snapshot,
    stale_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    retiring: Sequence[str] = (),
) -> Snapshot:
    """Delete ``stale_df``, read from the ``base`` snapshot with the ``write`` column, and insert ``new_df``.

    Unlike an upsert, this tolerates concurrent appends of other keys, such as from streaming ingestion.
    The folders in ``retiring`` are removed from the table in the same commit.
    """
    affected = base.folders_of(stale_df)
    return table.commit(
        _stage_rewrite(table, affected, stale_df.select(*keys), new_df),
        replacing=[*affected.folders, *retiring],
    )


def insert_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Append the rows of ``df`` whose keys are not yet in the table. Keys must never change partition."""
    base = table.snapshot()
    if base.is_blank:
        return table.append(df)
    with cached(df):
        return table.append(
            filter_new_rows(
                df, prefilter_history(base.dates_of(df).read(), df, keys), keys
            )
        )


def _stage_rewrite(
    table: Table, affected: Snapshot, delete_keys_df: DataFrame, new_df: DataFrame
) -> Snapshot:
    """Stage a rewrite of the ``affected`` folders that drops rows matching ``delete_keys_df`` and adds ``new_df``."""
    if affected.inherited:
        raise ValueError(
            f"{table.path} reads files that it does not own; import it by copying before merging."
        )
    retained_df = lookup_join(
        affected.read(), delete_keys_df, delete_keys_df.columns, "anti"
    )
    return table.stage(retained_df.unionByName(new_df))
