"""Data marts for analytics.

The fact table has one row per transaction. The dimensions and the daily summary count all valid
records, including duplicates, and sum amounts regardless of status or currency.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, try_divide, when

from tillwater.functions.money import from_cents, percentage, to_cents
from tillwater.functions.payments import (
    is_fraudulent,
    merchant_key,
    merchant_natural_key,
)
from tillwater.models.staging import CALENDAR_COLUMNS, enrich, payments, with_calendar
from tillwater.schemas import MONEY, PAYMENT_METHODS

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "amount",
    "is_fraud",
    "is_successful",
    "payment_method",
    "transaction_size",
    "time_of_day",
    "city",
    "state",
    "country",
    "transaction_timestamp",
    "transaction_date",
    "transaction_hour",
    "day_of_week",
    "ingestion_timestamp",
)


def transaction_facts(raw: DataFrame) -> DataFrame:
    """Return one row per transaction, in its latest state."""
    base_columns = [name for name in FACT_COLUMNS if name not in CALENDAR_COLUMNS]
    return with_calendar(payments(raw, *base_columns)).select(*FACT_COLUMNS)


def customer_dimension(raw: DataFrame) -> DataFrame:
    """Aggregate spending, success and fraud metrics by customer ID, name and email."""
    fraud_count = count_if(is_fraudulent())
    success_count = count_if("is_successful")
    return (
        _enrich_valid_rows(raw)
        .groupBy("customer_id", "customer_name", "customer_email")
        .agg(
            F.count("*").alias("total_transactions"),
            from_cents(F.sum("cents")).alias("total_spent"),
            _mean_amount().alias("avg_transaction_amount"),
            from_cents(F.max("cents"), MONEY).alias("max_transaction_amount"),
            fraud_count.alias("fraud_count"),
            success_count.alias("successful_count"),
            F.min("transaction_timestamp").alias("first_transaction_date"),
            F.max("transaction_timestamp").alias("last_transaction_date"),
            (fraud_count > 0).alias("has_fraud_history"),
            _percent_of_rows(success_count).alias("success_rate"),
        )
    )


def merchant_dimension(raw: DataFrame) -> DataFrame:
    """Aggregate revenue, success rate and fraud rate by merchant name and category."""
    fraud_count = count_if(is_fraudulent())
    success_count = count_if("is_successful")
    return (
        _enrich_valid_rows(raw)
        .groupBy("merchant_name", "merchant_category")
        .agg(
            F.count("*").alias("total_transactions"),
            from_cents(F.sum("cents")).alias("total_revenue"),
            _mean_amount().alias("avg_transaction_amount"),
            fraud_count.alias("fraud_count"),
            success_count.alias("successful_count"),
            _percent_of_rows(success_count).alias("success_rate"),
            _percent_of_rows(fraud_count).alias("fraud_rate"),
        )
        .select(
            merchant_key("merchant_name", "merchant_category").alias("merchant_id"), "*"
        )
    )


def daily_summary(raw: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, success, fraud and payment method metrics by day. Pending payments count as failed."""
    fraud_count = count_if(is_fraudulent())
    success_count = count_if("is_successful")
    fraud_cents = when(is_fraudulent(), col("cents")).otherwise(0)
    payment_method = col("payment_method")
    return (
        _enrich_valid_rows(raw)
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("total_transactions"),
            count_distinct("customer_id").alias("unique_customers"),
            count_distinct(
                merchant_natural_key("merchant_name", "merchant_category")
            ).alias("unique_merchants"),
            from_cents(F.sum("cents")).alias("total_revenue"),
            _mean_amount().alias("avg_transaction_amount"),
            from_cents(F.min("cents"), MONEY).alias("min_transaction_amount"),
            from_cents(F.max("cents"), MONEY).alias("max_transaction_amount"),
            success_count.alias("successful_transactions"),
            (F.count("*") - success_count).alias("failed_transactions"),
            _percent_of_rows(success_count).alias("success_rate"),
            fraud_count.alias("fraud_transactions"),
            from_cents(F.sum(fraud_cents)).alias("fraud_amount"),
            _percent_of_rows(fraud_count).alias("fraud_rate"),
            *[
                count_if(payment_method == name).alias(f"{name.lower()}_count")
                for name in PAYMENT_METHODS
            ],
        )
    )


def _enrich_valid_rows(raw: DataFrame) -> DataFrame:
    return enrich(raw.filter("is_valid").withColumn("cents", to_cents(col("amount"))))


def _mean_amount() -> Column:
    return try_divide(from_cents(F.sum("cents")).cast("double"), F.count("cents"))


def _percent_of_rows(count: Column) -> Column:
    return percentage(count, F.count("*"))
