"""Revenue by segment, day, merchant and cohort. Amounts are never summed across currencies.

Window functions run on daily or weekly aggregates, so the date range bounds their partition size.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    to_date,
    trunc,
    try_divide,
    unix_date,
    when,
)

from tillwater.functions.money import sum_or_zero
from tillwater.functions.payments import all_not_null, is_fraudulent, succeeded
from tillwater.models.staging import payments, timed_payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.ranking import top_per_group
from tillwater.schemas import MONEY_TOTAL
from tillwater.sources.scratch import materialize

CUBE_DIMENSIONS = ("merchant_category", "payment_method", "device_type", "state")


def build_revenue_cube(raw_df: DataFrame) -> DataFrame:
    """Aggregate totals per currency for every subset of the four dimensions.

    ``level_id`` is a bitmask of the rolled-up dimensions. Payments are pre-aggregated at the finest
    grain, so the sixteen grouping sets expand only the aggregated rows rather than every payment.
    """
    base_agg_df = (
        payments(
            raw_df, "currency", *CUBE_DIMENSIONS, "amount", "is_successful", "is_fraud"
        )
        .groupBy("currency", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("transactions"),
            count_if("is_successful").alias("successful_count"),
            count_if(is_fraudulent()).alias("fraud_count"),
            F.sum("amount").alias("total_amount"),
            F.sum(when(col("is_successful"), col("amount"))).alias("successful_amount"),
        )
    )
    grouping_sets = [
        ["currency", *dims]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    count_cols = ("transactions", "successful_count", "fraud_count")
    amount_cols = ("total_amount", "successful_amount")
    return (
        base_agg_df.groupingSets(grouping_sets, "currency", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("level_id"),
            *[F.sum(name).alias(name) for name in count_cols],
            *[sum_or_zero(name).alias(name) for name in amount_cols],
        )
        .select("currency", "level_id", *CUBE_DIMENSIONS, *count_cols, *amount_cols)
    )


def compute_revenue_trend(raw_df: DataFrame) -> DataFrame:
    """Compute daily successful revenue per currency, with 7-day and month-to-date totals and week-over-week growth."""
    daily_df = (
        _get_successful_payments(raw_df, "currency")
        .groupBy("currency", "transaction_date")
        .agg(F.sum("amount").alias("revenue"))
    )
    day_window = Window.partitionBy("currency").orderBy(unix_date("transaction_date"))
    month_window = Window.partitionBy(
        "currency", trunc("transaction_date", "month")
    ).orderBy("transaction_date")
    revenue_7d_ago = F.max("revenue").over(day_window.rangeBetween(-7, -7))
    return daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(day_window.rangeBetween(-6, 0))
            .cast(MONEY_TOTAL),
            "month_to_date": F.sum("revenue").over(month_window).cast(MONEY_TOTAL),
            "weekly_growth": try_divide(
                (col("revenue") - revenue_7d_ago).cast("double"),
                revenue_7d_ago.cast("double"),
            ),
        }
    )


def get_top_merchants(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by successful revenue for each month, currency and category."""
    group_cols = ["month_start", "currency", "merchant_category"]
    merchants_df = materialize(
        _get_successful_payments(
            raw_df, "currency", "merchant_category", "merchant_name"
        )
        .dropna(subset=["merchant_name"])
        .withColumn("month_start", trunc("transaction_date", "month"))
        .groupBy(*group_cols, "merchant_name")
        .agg(F.sum("amount").alias("revenue"), count("*").alias("transactions"))
    )
    top_df = top_per_group(
        merchants_df,
        group_cols,
        [desc("revenue"), asc("merchant_name")],
        top_n,
        "merchant_rank",
    )
    totals_df = merchants_df.groupBy(*group_cols).agg(
        F.sum("revenue").cast("double").alias("group_revenue")
    )
    share = try_divide(col("revenue").cast("double"), "group_revenue")
    return lookup_join(top_df, totals_df, group_cols).select(
        *group_cols,
        "merchant_rank",
        "merchant_name",
        "revenue",
        "transactions",
        share.alias("share"),
    )


def compute_weekly_retention(raw_df: DataFrame) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first successful payment."""
    activity_df = (
        timed_payments(
            raw_df, "customer_id", where=succeeded() & all_not_null("customer_id")
        )
        .select(
            "customer_id", trunc(to_date("transaction_timestamp"), "week").alias("week")
        )
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    # Every customer is active in their first week, so that week's count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        activity_df.groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def _get_successful_payments(raw_df: DataFrame, *columns: str) -> DataFrame:
    required_cols = ("transaction_date", "amount")
    return payments(
        raw_df,
        *required_cols,
        *columns,
        where=succeeded() & all_not_null(*required_cols),
    )
