"""Materialize and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwater.session import settings
from tillwater.sources.files import Folder

# Either ``materialize`` or the equivalent function yielded by ``workspace``.
Materializer = Callable[[DataFrame], DataFrame]

# Compress with zstd, and delete shuffle files when their job ends instead of at the next garbage collection.
LOW_DISK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_scratch_root(spark)).make_temporary("tillwater")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to shared storage and reading them back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing a join strategy.
    """
    return _write_and_read_back(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows"
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Provide scratch space for large intermediate results and free it as soon as the context exits.

    Yields a function like ``materialize`` whose results are only valid inside the context.
    """
    with settings(spark, LOW_DISK_SETTINGS), Folder(
        spark, _get_scratch_root(spark)
    ).briefly("tillwater") as temp_path:
        yield lambda rows: _write_and_read_back(rows, f"{temp_path}/{uuid4().hex}")


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python tuples, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
