"""Queries that build the warehouse models from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count

from tillwater.models import history, marts, staging
from tillwater.sources.dataset import read_raw
from tillwater.sources.store import Store


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw rows with typed amounts and timestamps, a success flag and a size bucket.

    Duplicates are kept. Values that cannot be cast become null, so one bad row never fails a build.
    """
    return staging.staged_transactions(read_raw(spark, data_dir))


def stg_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct merchants in the raw table with their surrogate keys.

    One row per name and category, compared exactly. The key is a hash of both, so it is stable across builds.
    """
    return staging.staged_merchants(read_raw(spark, data_dir))


def int_transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged transactions enriched with the merchant key, calendar columns and time of day.

    One row per valid raw row. This is the common base of the marts.
    """
    return staging.enriched_transactions(read_raw(spark, data_dir))


def latest_transaction_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table and count the valid records for each transaction.

    One row per transaction: the most recently ingested valid record, regardless of status.
    """
    return staging.deduplicate_transactions(
        staging.filter_valid_transactions(read_raw(spark, data_dir)), copies=count("*")
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a full refresh of the fact table, with the latest state of each transaction.

    The table is partitioned by transaction date, so reports and later merges can prune partitions.
    """
    return (
        Store.temporary(spark)
        .facts.replace(marts.transaction_facts(read_raw(spark, data_dir)))
        .read()
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension, with spending, success and fraud history.

    One row per ID, name and email, so a customer whose details changed has several rows.
    Metrics cover all valid records, including duplicates.
    """
    return Store.temporary(spark).publish(
        "dim_customers", marts.customer_dimension(read_raw(spark, data_dir))
    )


def dim_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merchant dimension, with revenue, success rate and fraud rate.

    One row per name and category. Metrics cover all valid records, including duplicates. Rates are percentages.
    """
    return Store.temporary(spark).publish(
        "dim_merchants", marts.merchant_dimension(read_raw(spark, data_dir))
    )


def daily_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily volume, revenue, success, fraud and payment method metrics, and return them sorted by date.

    Metrics cover all valid records, including duplicates, regardless of status or currency.
    Records with a null date are aggregated into the last row.
    """
    summary = Store.temporary(spark).publish(
        "daily_revenue_summary", marts.daily_summary(read_raw(spark, data_dir))
    )
    return summary.orderBy(asc_nulls_last("transaction_date"))


def customer_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each customer's name and email.

    Unlike the customer dimension, this has exactly one current row per customer, so joins on those rows do not fan out.
    """
    versions = history.customer_versions(read_raw(spark, data_dir))
    return Store.temporary(spark).publish("customer_detail_history", versions)
