"""Daily payment volume forecasting using a weekly linear trend and day-of-week seasonality.

History is first aggregated to daily counts, so the model works on one row per day and payment method.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    floor,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    when,
)

from tillwater.functions.payments import all_not_null
from tillwater.models.staging import payments
from tillwater.schemas import DATE, PAYMENT_METHODS, TEXT, build_schema
from tillwater.sources.scratch import create_small_df

_METHOD_DATE_KEY = ["payment_method", "transaction_date"]

# Minimum effective sample size, in weeks, for a reliable trend. Below this, the forecast uses the weighted mean.
_MIN_TREND_WEEKS = 2.5

# Weight decay per week of age, and the outlier exponent: half or twice the median total scales a weight by 1/16.
_WEEKLY_DECAY, _OUTLIER_POWER = 0.9, 4


def compute_daily_volumes(raw_df: DataFrame) -> DataFrame:
    """Count transactions per payment method and day as ``actual``."""
    return (
        payments(raw_df, *_METHOD_DATE_KEY, where=all_not_null(*_METHOD_DATE_KEY))
        .groupBy(*_METHOD_DATE_KEY)
        .agg(count("*").alias("actual"))
    )


def forecast_week(volumes_df: DataFrame, first_day: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` volumes for each main payment method for seven days from ``first_day``.

    The trend is fitted on all earlier dates. Weeks are downweighted by age and by distance from the
    median total, so isolated old dates, outages and spikes have little effect.
    """
    week_offset = floor(datediff("transaction_date", lit(first_day)) / 7)
    weight = col("weight")
    weekday = dayofweek("transaction_date").alias("weekday")
    history_df = volumes_df.withColumn("week", week_offset).filter(col("week") < 0)
    weekly_df = _compute_weighted_weekly_totals(history_df)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    x, y = col("week"), col("weekly")
    slope = try_divide(
        weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y),
        weighted_mean(x * x) - weighted_mean(x) ** 2,
    )
    has_enough_weeks = (
        try_divide(F.sum(weight), weighted_mean(weight)) >= _MIN_TREND_WEEKS
    )
    # The forecast week is week 0, so its predicted total is the intercept of the fitted line.
    totals_df = weekly_df.groupBy("payment_method").agg(
        (
            weighted_mean(y)
            - when(has_enough_weeks, slope).otherwise(0) * weighted_mean(x)
        ).alias("next_week"),
        F.sum(weight * y).alias("all_days"),
    )
    weekday_totals_df = (
        history_df.join(weekly_df, ["payment_method", "week"])
        .groupBy("payment_method", weekday)
        .agg(F.sum(weight * col("actual")).alias("same_weekday"))
    )

    spine_rows = [
        (method, first_day + timedelta(days=offset))
        for method in PAYMENT_METHODS
        for offset in range(7)
    ]
    date_spine_df = create_small_df(
        volumes_df.sparkSession,
        spine_rows,
        build_schema(payment_method=TEXT, transaction_date=DATE),
    )
    forecast = greatest(
        col("next_week") * col("same_weekday") / col("all_days"), lit(0.0)
    )
    return (
        date_spine_df.select("*", weekday)
        .join(volumes_df, _METHOD_DATE_KEY, "left")
        .join(
            weekday_totals_df.join(totals_df, "payment_method"),
            ["payment_method", "weekday"],
            "left",
        )
        .select(
            *_METHOD_DATE_KEY,
            coalesce("actual", lit(0)).alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _compute_weighted_weekly_totals(history_df: DataFrame) -> DataFrame:
    """Compute the ``weekly`` total and regression ``weight`` for each payment method and week."""
    weekly_df = history_df.groupBy("payment_method", "week").agg(
        F.sum("actual").alias("weekly"), count("*").alias("days")
    )
    recency_weight = F.pow(_WEEKLY_DECAY, -col("week"))
    # The baseline is the median weekly total, weighted by recency and the number of days with payments.
    frequency = ceil(recency_weight * col("days") * 1_000_000)
    weekly_df = weekly_df.withColumn(
        "usual",
        percentile("weekly", 0.5, frequency).over(Window.partitionBy("payment_method")),
    )
    median_similarity = least("weekly", "usual") / greatest("weekly", "usual")
    return weekly_df.withColumn(
        "weight", recency_weight * median_similarity**_OUTLIER_POWER
    )
