"""Approximate aggregations for very large datasets. Tasks shuffle fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from tillwater.models.staging import enriched_transactions
from tillwater.sources.tables import Table

# HyperLogLog with 2**14 registers: 8 KB per sketch, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 10_000

# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256

CUSTOMER_SKETCHES_TABLE = "daily_customer_sketches"
HEAVY_HITTER_COLUMNS = ("merchant_name", "customer_id", "ip_address")


def distinct_sketch(*columns: str) -> Column:
    """Aggregate the distinct combinations of ``columns`` into an HLL sketch, skipping any that contain a null."""
    # Hashing first also includes empty strings, which the sketch would otherwise skip.
    has_no_nulls = concat(*columns).isNotNull()
    return hll_sketch_agg(when(has_no_nulls, xxhash64(*columns)), _HLL_LG_CONFIG_K)


def estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct count, independent of input order."""
    # An unmerged sketch has a running estimate that depends on row order. A self-union discards it.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_daily_uniques(raw_df: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct customers, merchants and transactions per day."""
    columns_by_metric = {
        "unique_customers": ["customer_id"],
        "unique_merchants": ["merchant_name", "merchant_category"],
        "unique_transactions": ["transaction_id"],
    }
    estimates = [
        estimate(distinct_sketch(*columns)).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    return (
        enriched_transactions(raw_df)
        .groupBy("transaction_date")
        .agg(count("*").alias("row_count"), *estimates)
    )


def upsert_customer_sketches(table: Table, raw_df: DataFrame) -> None:
    """Merge raw rows into the table of daily customer sketches. Reprocessing rows is idempotent."""
    sketches_df = (
        enriched_transactions(raw_df)
        .dropna(subset=["customer_id"])
        .groupBy("transaction_date")
        .agg(distinct_sketch("customer_id").alias("customers"))
        .dropna(subset=["transaction_date"])
    )
    if table.version():
        combined_df = sketches_df.union(table.read())
        sketches_df = combined_df.groupBy("transaction_date").agg(
            hll_union_agg("customers").alias("customers")
        )
    table.replace(sketches_df)


def active_customers(sketches_df: DataFrame) -> DataFrame:
    """Estimate 7-day, 30-day and all-time distinct customers using only the daily sketches.

    The window holds one 8 KB row per day, regardless of payment volume.
    """
    day_window = Window.orderBy(unix_date("transaction_date"))
    frame_starts = {
        "active_7d": -6,
        "active_30d": -29,
        "active_ever": Window.unboundedPreceding,
    }
    return sketches_df.select(
        "transaction_date",
        *[
            estimate(
                hll_union_agg("customers").over(day_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ],
    )


def estimate_amount_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per merchant and currency."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        enriched_transactions(raw_df)
        .dropna(subset=["amount"])
        .groupBy("merchant_name", "currency")
        .agg(
            count("*").alias("row_count"),
            *[quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )


def estimate_heavy_hitters(
    raw_df: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = 0.0045,
) -> DataFrame:
    """Find values of ``columns`` estimated to occur in at least ``min_share`` of the valid rows, in one scan.

    The default threshold returns every value with a frequency of at least 0.5% and none below 0.4%.
    """
    top_k = int(1 / min_share) + 1

    def build_sketch_aggs(function_name: str) -> list[Column]:
        return [
            call_function(function_name, col(name), lit(_MAX_ITEMS_TRACKED)).alias(name)
            for name in columns
        ]

    merged_df = (
        raw_df.filter("is_valid")
        .select(*columns, (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *build_sketch_aggs("approx_top_k_accumulate"))
        # Group by a constant: on empty input, a global aggregate would return a row with no valid sketch.
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("rows"), *build_sketch_aggs("approx_top_k_combine"))
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        merged_df.unpivot("rows", list(columns), "column_name", "sketch")
        .select("rows", "column_name", inline(top_items))
        .filter(col("item").isNotNull() & (col("count") >= col("rows") * min_share))
        .select(
            "column_name",
            col("item").alias("column_value"),
            col("count").alias("estimated_rows"),
        )
    )
