"""Helpers for deduplicating documents by key and for filtering them by id without shuffling their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tillwater.operators.joins import MAX_BROADCAST_KEYS
from tillwater.sources.scratch import materialize


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, so that operators can use it as a unique identifier.

    Rows with a null key are dropped. Among rows that share a key, the one with the greatest
    ``content_col`` value is kept. Only the keys are shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    struct_df = df.select(struct("*").alias("row"))
    sort_key = struct(struct_df.row[content_col], struct_df.row.cast("string"))
    return (
        struct_df.groupBy(struct_df.row[key])
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids_df``, which is evaluated twice and should be cheap to compute."""
    return _join_on_doc_id(docs_df, ids_df, "semi")


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids_df``, which is evaluated twice and should be cheap to compute."""
    return _join_on_doc_id(docs_df, ids_df, "anti")


def flag_by_ids(docs_df: DataFrame, ids_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each document's ``doc_id`` is in ``ids_df``."""
    flagged_ids_df = _broadcast_if_small(
        materialize(ids_df.select(col("doc_id").alias(flag_col)).distinct())
    )
    return docs_df.join(
        flagged_ids_df, col("doc_id") == col(flag_col), "left"
    ).withColumn(flag_col, isnotnull(flag_col))


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string, preserving its name."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def text_as_utf8(name: str = "text") -> Column:
    """Return ``text_or_empty`` encoded as UTF-8 bytes."""
    return text_or_empty(name).cast("binary").alias(name)


def _broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_KEYS else ids_df


def _join_on_doc_id(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    ids_df = _broadcast_if_small(ids_df.select("doc_id"))
    return docs_df.alias("docs").join(
        ids_df.alias("ids"), col("docs.doc_id") == col("ids.doc_id"), how
    )
