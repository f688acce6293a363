"""Select the first, last or top N rows of each group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with any ``totals`` aggregated over all of the key's rows.

    This uses an aggregate rather than a window: partial aggregation reduces each task's rows to one
    per key, so a key with millions of duplicates shuffles only one row per task. The remaining
    columns break ties, so the result is deterministic across task retries.
    """
    return _pick_per_key(F.max, rows, keys, order, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key by ``order``. See ``last_per_key``."""
    return _pick_per_key(F.min, rows, keys, order, totals)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def _pick_per_key(
    agg_func: Callable,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    aggregated_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols)).alias("_row"),
        *[total.alias(name) for name, total in totals.items()],
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns], *totals
    )
