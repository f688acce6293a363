"""Merchant-level fraud signals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    unix_date,
    when,
)

from tillwater.functions.payments import all_not_null, fraud_alert, is_fraudulent
from tillwater.models.staging import payments, timed_payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.ordered import Following, scan_groups
from tillwater.operators.quantiles import exact_percentiles
from tillwater.sources.scratch import materialize


def find_fraud_spikes(
    raw_df: DataFrame, baseline_days: int = 28, min_fraud_count: int = 3
) -> DataFrame:
    """Find days when a merchant's fraud rate exceeds the alert threshold and is at least twice its baseline."""
    group_cols = ["merchant_name", "transaction_date"]
    daily_df = (
        payments(raw_df, *group_cols, "is_fraud", where=all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("transactions"),
            count_if(is_fraudulent()).alias("fraud_count"),
        )
    )
    # With one row per day, window partitions stay small even for the busiest merchant.
    merchant_window = Window.partitionBy("merchant_name").orderBy(
        unix_date("transaction_date")
    )
    baseline_window = merchant_window.rangeBetween(-baseline_days, -1)
    daily_df = daily_df.withColumns(
        {
            "past_transactions": F.sum("transactions").over(baseline_window),
            "past_frauds": F.sum("fraud_count").over(baseline_window),
        }
    )
    fraud_count = col("fraud_count")
    txn_count = col("transactions")
    past_fraud_count = col("past_frauds")
    past_txn_count = col("past_transactions")
    rate_doubled = _exact_product(past_fraud_count * 2, txn_count) <= _exact_product(
        fraud_count, past_txn_count
    )
    return daily_df.filter(
        (fraud_count >= min_fraud_count)
        & fraud_alert(fraud_count, txn_count)
        & coalesce(rate_doubled, lit(True))
    ).select(
        *group_cols,
        txn_count,
        fraud_count,
        (fraud_count / txn_count).alias("fraud_rate"),
        (past_fraud_count / past_txn_count).alias("baseline_rate"),
    )


def find_amount_outliers(
    raw_df: DataFrame, min_payments: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find payments whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their merchant and currency."""
    group_cols = ["merchant_name", "currency"]
    payments_df = materialize(
        payments(
            raw_df, *group_cols, "amount", where=all_not_null(*group_cols, "amount")
        )
    )
    quartiles_df = exact_percentiles(
        payments_df, group_cols, "amount", lower_quartile=25, upper_quartile=75
    )
    eligible_groups_df = materialize(
        quartiles_df.filter(col("group_size") >= min_payments)
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        lookup_join(payments_df, eligible_groups_df, group_cols, "inner")
        .filter(col("amount") > q3 + (q3 - q1) * iqr_multiplier)
        .select("transaction_id", *group_cols, "amount", q1, q3, "group_size")
    )


def find_breach_suspects(raw_df: DataFrame, within_days: int = 14) -> DataFrame:
    """Compute each merchant's share of customers with fraud within ``within_days`` after a legitimate payment there.

    Only the next fraud after each payment matters, which avoids joining payments to every later fraud.
    """
    is_legitimate = (col("is_fraud") == 0) & col("merchant_name").isNotNull()
    is_relevant = all_not_null("customer_id") & (is_legitimate | is_fraudulent())
    payments_df = timed_payments(
        raw_df, "customer_id", "merchant_name", "is_fraud", where=is_relevant
    )
    timestamp = col("transaction_timestamp")
    # Fraud sorts before legitimate payments with the same timestamp, so the next fraud is strictly later.
    with_next_fraud_df = scan_groups(
        payments_df.withColumn("is_visit", is_legitimate),
        ["customer_id"],
        ["transaction_timestamp", "is_visit", "transaction_id"],
        next_fraud=Following(when(is_fraudulent(), timestamp)),
    )
    merchants_df = materialize(
        with_next_fraud_df.filter("is_visit")
        .groupBy("merchant_name", "customer_id")
        .agg(
            bool_or(col("next_fraud") <= timestamp + timedelta(days=within_days)).alias(
                "is_victim"
            )
        )
        .groupBy("merchant_name")
        .agg(count("*").alias("visitors"), count_if("is_victim").alias("victims"))
    )
    overall_rate = merchants_df.agg(F.sum("victims") / F.sum("visitors")).scalar()
    victim_rate = col("victims") / col("visitors")
    return merchants_df.withColumns(
        {"victim_rate": victim_rate, "lift": try_divide(victim_rate, overall_rate)}
    )


def _exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since the product can overflow a long."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")
