"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillwater.operators.ordered import GroupSum, SumBefore, scan_groups


def cumulative_share(count_col: str, keys: Sequence[str], bucket_col: str) -> Column:
    """Return the cumulative share of a group's count at each bucket. For histograms with few buckets, such as days."""
    group_window = Window.partitionBy(*keys)
    return F.sum(count_col).over(group_window.orderBy(bucket_col)) / F.sum(
        count_col
    ).over(group_window)


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return each group's ``group_size`` and, for each percentile p, the value at rank ceiling(p * size / 100).

    Null values are ignored. Spark's built-in exact percentile holds a group's values in one task's
    memory; this instead counts each distinct value and finds the ranks with a running sum.
    """
    value_counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_equal"))
    )
    frequency = col("_equal")
    ranked_df = scan_groups(
        value_counts,
        keys,
        [value],
        _below=SumBefore(frequency),
        _size=GroupSum(frequency),
    )
    cumulative_count = col("_below") + frequency
    return ranked_df.groupBy(*keys).agg(
        F.max("_size").alias("group_size"),
        *[
            F.min(
                when(cumulative_count * 100 >= col("_size") * percentile, col(value))
            ).alias(name)
            for name, percentile in percentiles.items()
        ],
    )
