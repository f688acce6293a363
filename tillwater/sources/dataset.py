"""Read the input tables for the named queries.

A data directory is either an export, which stores each table as ``NAME.parquet``, or the root of a store.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwater import schemas
from tillwater.sources.files import Folder
from tillwater.sources.store import Store

SCHEMAS = {
    "payment_messages": schemas.MESSAGE_SCHEMA,
    "lake_transactions": schemas.INGESTED_SCHEMA,
    "dead_letters": schemas.INGESTED_SCHEMA,
    "raw_transactions": schemas.INGESTED_SCHEMA,
    "load_audit": schemas.LOAD_AUDIT_SCHEMA,
    "card_history": schemas.CARD_HISTORY_SCHEMA,
    "bank_settlements": schemas.BANK_SETTLEMENT_SCHEMA,
}


def export_path(data_dir: str, table_name: str) -> str:
    """Return the path of an exported table, which may be a single file or a folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if _is_exported(spark, data_dir, table_name):
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            export_path(data_dir, table_name)
        )
    return (
        Store(spark, data_dir)
        .table(table_name)
        .read()
        .select(*SCHEMAS[table_name].names)
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_transactions``, the source table for most queries."""
    return read_table(spark, data_dir, "raw_transactions")


def create_working_copy(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a temporary store, seeded with the given tables from ``data_dir``, that jobs can safely modify.

    The lake is copied and partitioned by date. Other exported tables are read in place, regardless of size.
    """
    store = Store.temporary(spark)
    for table_name in table_names:
        if table_name != "lake_transactions" and _is_exported(
            spark, data_dir, table_name
        ):
            store.table(table_name).inherit(export_path(data_dir, table_name))
        else:
            store.table(table_name).append(read_table(spark, data_dir, table_name))
    return store


def _is_exported(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return Folder(spark, export_path(data_dir, table_name)).exists()
