"""Compaction of the small files produced by frequent appends."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    xxhash64,
)

from tillwater.operators.joins import lookup_join
from tillwater.sources.scratch import cached
from tillwater.sources.tables import WRITE_COLUMN, Snapshot, Table

TARGET_FILE_BYTES = 128 * 2**20
_MAX_BROADCAST_FOLDERS = 500_000


def compact(
    table: Table,
    cutoff_date: date,
    file_bytes: int = TARGET_FILE_BYTES,
    undated: bool = False,
) -> Snapshot:
    """Compact small files in date partitions before ``cutoff_date`` into files of about ``file_bytes``.

    Folders of large files are skipped, so a late-arriving row does not force a rewrite of its whole partition.
    A single commit replaces exactly the files that were read, so a stream can keep appending to the
    same partitions. Rows with a null date are included only if ``undated`` is true.
    """
    return prepare_compaction(table, cutoff_date, file_bytes, undated)()


def prepare_compaction(
    table: Table,
    cutoff_date: date,
    file_bytes: int = TARGET_FILE_BYTES,
    undated: bool = False,
) -> Callable[[], Snapshot]:
    """Stage the output files for ``compact`` and return a callable that commits them."""
    base = table.compactable()
    if not base.partition_by:
        raise ValueError(f"{table.path} is not partitioned by date.")
    is_eligible = coalesce(base.row_date() < cutoff_date, lit(undated))
    with cached(
        _find_compaction_candidates(base, file_bytes).filter(is_eligible)
    ) as candidates_df:
        source = base.folders_of(candidates_df)
        if not source.folders:
            return table.snapshot
        num_files = (
            candidates_df.dropDuplicates(list(base.partition_by))
            .agg(F.sum("_files"))
            .first()[0]
        )
        df = source.read(
            WRITE_COLUMN, "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )
        # Hash the file name and row index, not the values, so the distribution is even and deterministic on retry.
        file_bucket = pmod(
            xxhash64("_file", "_row"), coalesce("_files", lit(num_files))
        )
        can_broadcast = len(source.folders) <= _MAX_BROADCAST_FOLDERS
        output_df = lookup_join(
            df,
            broadcast(candidates_df) if can_broadcast else candidates_df,
            [WRITE_COLUMN, *base.partition_by],
        )
        output_df = output_df.repartition(num_files, *base.partition_by, file_bucket)
        staged = table.stage(output_df.select(*base.schema.names), rebalance=False)
    return partial(table.commit, staged, replacing=source.folders)


def _find_compaction_candidates(base: Snapshot, file_bytes: int) -> DataFrame:
    """Return the small-file folders worth compacting, with their partition's target file count in ``_files``."""
    partition_window = Window.partitionBy(*base.partition_by)
    return (
        base.files()
        .groupBy(WRITE_COLUMN, *base.partition_by)
        .agg(count("*").alias("files"), F.sum("length").alias("bytes"))
        .filter(col("bytes") / col("files") < file_bytes / 2)
        .withColumn("_files", ceil(F.sum("bytes").over(partition_window) / file_bytes))
        .withColumn("surplus", F.sum("files").over(partition_window) - col("_files"))
        .filter(col("surplus") > 0)
        .select(WRITE_COLUMN, *base.partition_by, "_files")
    )
