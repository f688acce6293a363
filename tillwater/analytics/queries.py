"""Business report queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwater.analytics import bank, failures, ledger, revenue, settlement, sketches
from tillwater.sources.dataset import read_raw, read_table
from tillwater.sources.store import Store


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, revenue and fraud for every combination of category, method, device and state.

    Dashboards can read any slice without a scan. Totals are per currency, and ``level_id`` separates them from nulls.
    """
    return revenue.build_revenue_cube(read_raw(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily successful revenue by currency, with 7-day total, month to date and weekly growth.

    Windows are calendar-based, so a day without revenue contributes nothing and does not shift the window.
    """
    return revenue.compute_revenue_trend(read_raw(spark, data_dir))


def revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bookings and reversals of successful revenue by posting date and transaction date.

    Late settlements and corrections are posted on their ingestion date, so previously reported days never change.
    """
    return Store.temporary(spark).publish(
        ledger.LEDGER_TABLE, ledger.build_postings(read_raw(spark, data_dir))
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by successful revenue for each month, currency and category.

    Each row includes the merchant's share of group revenue, as a measure of revenue concentration.
    """
    return revenue.get_top_merchants(read_raw(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention of paying customers by cohort.

    Customers are assigned to a cohort by the week of their first successful payment. Weeks start on Monday.
    """
    return revenue.compute_weekly_retention(read_raw(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payment status transitions, including reversals and stale redeliveries.

    Returns one row per status pair. A transition from a final status to pending means a settlement was reverted.
    """
    return settlement.transitions(read_raw(spark, data_dir))


def settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long pending payments take to settle, by payment method.

    The share settled within 72 hours shows whether the nightly lookback window is long enough for each method.
    """
    return settlement.compute_lag_by_method(read_raw(spark, data_dir))


def stuck_pending(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 12, 30)
) -> DataFrame:
    """Find payments that are still pending and older than the nightly merge's lookback window.

    Returns one row per transaction for the operations team to follow up on.
    """
    return settlement.find_stuck_payments(read_raw(spark, data_dir), run_date)


def bank_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with bank settlement lines and publish the result.

    Returns one row per transaction that succeeded or has a bank line, labeled 'matched' or with its first mismatch.
    """
    return bank.publish_reconciliation(
        Store.temporary(spark), *_read_raw_and_settlements(spark, data_dir)
    )


def stray_credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unambiguous matches between orphan bank credits and unsettled payments.

    Returns one row per credit with no known transaction ID. Unmatched and ambiguous credits need manual review.
    """
    return bank.publish_stray_credits(
        Store.temporary(spark), *_read_raw_and_settlements(spark, data_dir)
    )


def bank_settlement_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of bank payout delays for successful payments, by payment method.

    Returns one row per method and delay in days, with the cumulative share paid out, for cash flow planning.
    """
    return bank.compute_payout_delays(*_read_raw_and_settlements(spark, data_dir))


def daily_settlement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outstanding balance of booked revenue awaiting payout, by currency and day.

    A steadily rising balance indicates unsettled or underpaid payments. Credits that cannot be applied
    to a booked payment do not reduce the balance and are reported in separate columns.
    """
    return bank.compute_running_balance(*_read_raw_and_settlements(spark, data_dir))


def merchant_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bank refund counts, rates and amounts for each merchant.

    Returns one row per merchant and currency. A high refund rate is an early indicator of merchant risk.
    """
    return bank.count_refunds_by_merchant(*_read_raw_and_settlements(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common failure reasons for each payment method.

    Reasons are free text, so they are grouped by their trimmed, lowercased first line.
    """
    return failures.get_top_failure_reasons(read_raw(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with its successful retry within ten minutes, if any.

    A retry has the same customer, merchant, currency and amount. Failures without one are lost revenue.
    """
    return failures.find_successful_retries(read_raw(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges made within one minute under different transaction IDs.

    Deduplication by ID cannot catch these. Returns one row per duplicate charge, each a refund candidate.
    """
    return failures.find_duplicate_charges(read_raw(spark, data_dir))


def daily_uniques_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of customers, merchants and transactions.

    Estimates are within a few percent of the exact counts and avoid shuffling the IDs.
    """
    return sketches.estimate_daily_uniques(read_raw(spark, data_dir))


def rolling_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily customer sketches and estimate weekly, monthly and all-time active customers.

    Returns one row per day. Sketches are mergeable, so no period requires rescanning the history.
    """
    sketch_table = Store.temporary(spark).table(sketches.CUSTOMER_SKETCHES_TABLE)
    sketches.upsert_customer_sketches(sketch_table, read_raw(spark, data_dir))
    return sketches.active_customers(sketch_table.read())


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles for each merchant and currency.

    Each estimate is an observed amount close to the target rank, which is accurate enough for setting limits.
    """
    return sketches.estimate_amount_quantiles(read_raw(spark, data_dir))


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants, customers and addresses that account for roughly 0.5% of traffic or more.

    These hot keys can cause data skew. They are detected without counting every distinct value.
    """
    return sketches.estimate_heavy_hitters(read_raw(spark, data_dir))


def _read_raw_and_settlements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir), read_table(spark, data_dir, "bank_settlements")
