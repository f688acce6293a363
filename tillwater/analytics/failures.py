"""Reports on failed payments, retries and duplicate charges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lower,
    struct,
    substring_index,
    trim,
    when,
)

from tillwater.functions.payments import (
    all_not_null,
    failed,
    has_final_status,
    succeeded,
)
from tillwater.functions.times import seconds_between
from tillwater.models.staging import payments, timed_payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.ordered import Following, Previous, scan_groups
from tillwater.operators.ranking import top_per_group
from tillwater.sources.scratch import materialize

# Payments that share this composite key are treated as attempts at the same purchase.
PURCHASE_KEY = ["customer_id", "merchant_name", "currency", "amount"]


def get_top_failure_reasons(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most common failure reasons per payment method, grouped by lowercased first line."""
    first_line = lower(trim(substring_index("failure_reason", "\n", 1)))
    # Some reasons contain full stack traces, so extract the first line before any shuffle.
    with_reason_df = raw.withColumn(
        "reason", when(first_line != "", first_line).otherwise("unknown")
    )
    group_keys = ["payment_method"]
    failures_df = payments(with_reason_df, *group_keys, "reason", where=failed())
    reason_counts_df = materialize(
        failures_df.groupBy(*group_keys, "reason").agg(count("*").alias("failures"))
    )
    top_reasons_df = top_per_group(
        reason_counts_df,
        group_keys,
        [desc("failures"), asc("reason")],
        top_n,
        "reason_rank",
    )
    totals_df = reason_counts_df.groupBy(*group_keys).agg(
        F.sum("failures").alias("all_failures")
    )
    share = col("failures") / col("all_failures")
    return lookup_join(top_reasons_df, totals_df, group_keys).select(
        *group_keys, "reason_rank", "reason", "failures", share.alias("share")
    )


def find_successful_retries(raw: DataFrame, within_seconds: float = 600) -> DataFrame:
    """Return each failed payment with its first successful retry, if one occurred within ``within_seconds``."""
    attempts_df = timed_payments(
        raw, *PURCHASE_KEY, "status", where=has_final_status()
    ).withColumn("failed", failed())
    successful_attempt = when(
        succeeded() & all_not_null(*PURCHASE_KEY),
        struct("transaction_timestamp", "transaction_id"),
    )
    # Successes sort before failures with the same timestamp, so the next success is strictly later.
    order_by = ["transaction_timestamp", "failed", "transaction_id"]
    retry_seconds = seconds_between(
        "transaction_timestamp", "retry.transaction_timestamp"
    )
    return (
        scan_groups(
            attempts_df, PURCHASE_KEY, order_by, retry=Following(successful_attempt)
        )
        .filter("failed")
        .select(
            "transaction_id",
            *PURCHASE_KEY,
            col("transaction_timestamp").alias("failed_at"),
            when(retry_seconds <= within_seconds, col("retry.transaction_id")).alias(
                "retry_id"
            ),
            when(retry_seconds <= within_seconds, retry_seconds).alias("retry_seconds"),
        )
    )


def find_duplicate_charges(raw: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Return successful payments made within ``within_seconds`` of the previous one for the same purchase."""
    charges_df = timed_payments(
        raw, *PURCHASE_KEY, where=succeeded() & all_not_null(*PURCHASE_KEY)
    )
    order_by = ["transaction_timestamp", "transaction_id"]
    gap_seconds = seconds_between(
        "previous.transaction_timestamp", "transaction_timestamp"
    )
    return (
        scan_groups(
            charges_df, PURCHASE_KEY, order_by, previous=Previous(struct(*order_by))
        )
        .filter(gap_seconds <= within_seconds)
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_id"),
            *PURCHASE_KEY,
            col("transaction_timestamp").alias("charged_at"),
            gap_seconds.alias("gap_seconds"),
        )
    )
