"""Helpers for running NumPy code over Spark partitions in size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.llm.arrays import chunk_by_size

# Return type of the mapped functions: batches of output rows, each with one array or list per column.
ColumnBatches = Iterable[Sequence]

# Batches are split to at most this size, so Spark's much larger default would only waste JVM and Python memory.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 4_000_000


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatches],
    schema: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to batches of about ``batch_bytes`` each. An oversized row is never split."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> ColumnBatches:
        for batch in batches:
            yield from func(batch)

    return map_partitions(df, process_batches, schema, batch_bytes)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], ColumnBatches],
    schema: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Like ``map_batches``, but pass ``func`` an iterator over all batches in a partition."""
    arrow_schema = _prepare_arrow_map(df, schema)

    def process_partition(batches):
        return _to_record_batches(
            func(
                chunk for batch in batches for chunk in _split_batch(batch, batch_bytes)
            ),
            arrow_schema,
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], ColumnBatches], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each complete group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_map(df, schema)

    def process_group(group):
        return pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        )

    return df.groupBy(key).applyInArrow(process_group, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers even if not installed, and default to small Arrow batches."""
    spark.conf.set(
        _TRANSFER_SETTING, spark.conf.get(_TRANSFER_SETTING, str(_TRANSFER_BYTES))
    )
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _prepare_arrow_map(df: DataFrame, schema: str) -> pa.Schema:
    prepare_workers(df.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    row_bytes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
    yield from (batch[row_slice] for row_slice in chunk_by_size(row_bytes, batch_bytes))
    pa.default_memory_pool().release_unused()


def _to_record_batches(
    results: ColumnBatches, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        yield from pa.Table.from_arrays(arrays, schema=arrow_schema).to_batches()
