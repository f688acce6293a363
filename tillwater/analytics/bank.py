"""Reconcile bank settlement lines with payments. Positive amounts are credits and negative amounts are refunds.

Both sides are aggregated by transaction before joining, so duplicate IDs cannot cause join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwater.functions.money import sum_or_zero
from tillwater.functions.payments import all_not_null, succeeded
from tillwater.models.staging import payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.quantiles import cumulative_share
from tillwater.schemas import MONEY_TOTAL
from tillwater.sources.scratch import materialize
from tillwater.sources.store import Store

# Expected number of days between a payment and its bank payout.
PAYOUT_DAYS = (1, 2, 3)

_TRANSACTION_KEY = ["transaction_id"]


def reconcile(raw: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Compare each successful or bank-settled payment with the sum of its bank lines."""
    booked_df = payments(raw, "amount", "currency", "is_successful").withColumnRenamed(
        "amount", "booked_amount"
    )
    # Wrap currency in a struct so that min and max do not ignore nulls.
    currency = struct("currency")
    bank_totals_df = (
        bank_lines.dropna(subset=_TRANSACTION_KEY)
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            count("*").alias("lines"),
            F.sum("amount").alias("bank_amount"),
            F.min(currency).alias("least_currency"),
            F.max(currency).alias("greatest_currency"),
        )
    )
    difference = col("bank_amount") - col("booked_amount")
    outcome = (
        when(col("is_successful").isNull(), "unknown_payment")
        .when(col("lines").isNull(), "unsettled")
        .when(~col("is_successful"), "status_mismatch")
        .when(
            (col("least_currency") != currency)
            | (col("greatest_currency") != currency),
            "currency_mismatch",
        )
        .when(difference == 0, "matched")
        .otherwise("amount_mismatch")
    )
    return (
        booked_df.join(bank_totals_df, _TRANSACTION_KEY, "full")
        .filter(col("is_successful") | col("lines").isNotNull())
        .select(
            *_TRANSACTION_KEY,
            outcome.alias("outcome"),
            "booked_amount",
            "bank_amount",
            difference.alias("difference"),
            coalesce("lines", lit(0)).alias("bank_lines"),
        )
    )


def publish_reconciliation(
    store: Store, raw: DataFrame, bank_lines: DataFrame
) -> DataFrame:
    """Publish the reconciliation and write bank lines with a null transaction ID to a separate table."""
    store.table("unassigned_bank_lines").replace(
        bank_lines.filter(col("transaction_id").isNull())
    )
    return store.publish("bank_reconciliation", reconcile(raw, bank_lines))


def compute_payout_delays(raw: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Compute the distribution of days from a successful payment to its first bank credit, per payment method."""
    successful_df = payments(
        raw,
        "payment_method",
        "transaction_date",
        where=succeeded() & all_not_null("transaction_date"),
    )
    credits_df = bank_lines.filter(
        (col("amount") > 0) & all_not_null(*_TRANSACTION_KEY, "settled_date")
    )
    first_credits_df = credits_df.groupBy(*_TRANSACTION_KEY).agg(
        F.min("settled_date").alias("settled_date")
    )
    return (
        successful_df.join(first_credits_df, _TRANSACTION_KEY)
        .groupBy(
            "payment_method",
            datediff("settled_date", "transaction_date").alias("days_to_settle"),
        )
        .agg(count("*").alias("payments"))
        .withColumn(
            "cumulative_share",
            cumulative_share("payments", ["payment_method"], "days_to_settle"),
        )
    )


def count_refunds_by_merchant(raw: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Compute refund counts, rates and totals per merchant and settlement currency, for payments with bank lines."""
    bank_totals_df = (
        bank_lines.dropna(subset=[*_TRANSACTION_KEY, "amount"])
        .groupBy(*_TRANSACTION_KEY, "currency")
        .agg(*_credit_and_refund_totals())
    )
    payment_count = count("*")
    refund_count = count_if(col("refunded") > 0)
    return (
        payments(raw, "merchant_name", where=all_not_null("merchant_name"))
        .join(bank_totals_df, _TRANSACTION_KEY)
        .groupBy("merchant_name", "currency")
        .agg(
            payment_count.alias("payments"),
            refund_count.alias("refunded_payments"),
            (refund_count / payment_count).alias("refund_rate"),
            *[sum_or_zero(name).alias(name) for name in ("credited", "refunded")],
        )
    )


def compute_running_balance(raw: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Compute ``booked`` and ``paid_out`` totals and the running ``outstanding`` balance per currency and day.

    A credit is applied to the payment with the same transaction ID and currency, capped at the payment amount,
    and dated no earlier than the transaction date. All other credits and refunds are reported in separate columns.
    """
    is_sale = succeeded() & all_not_null("transaction_date") & (col("amount") > 0)
    sales_df = materialize(
        payments(raw, "currency", "transaction_date", "amount", where=is_sale)
    )
    daily_totals_df = bank_lines.groupBy(
        *_TRANSACTION_KEY, "currency", "settled_date"
    ).agg(*_credit_and_refund_totals())
    # Partitions of this window and of balance_window contain only one row per day.
    settlement_window = Window.partitionBy(*_TRANSACTION_KEY, "currency").orderBy(
        "settled_date"
    )
    daily_totals_df = daily_totals_df.withColumn(
        "earlier", F.sum("credited").over(settlement_window) - col("credited")
    )

    credit = col("credited")
    has_sale = col("sale").isNotNull()
    is_same_currency = has_sale & col("currency").eqNullSafe(col("sale.currency"))
    paid_out = when(
        is_same_currency,
        least(credit, greatest(col("sale.amount") - col("earlier"), lit(0))),
    )
    unapplied_amounts = {
        "excess_credits": credit - paid_out,
        "other_currency_credits": when(has_sale & ~is_same_currency, credit),
        "unmatched_credits": when(~has_sale, credit),
        "refunded": col("refunded"),
    }
    amount_columns = ["booked", "paid_out", *unapplied_amounts]

    def build_entry(balance_date: Column, **amounts: Column) -> Column:
        amount_fields = [
            lit(amounts.get(name)).cast(MONEY_TOTAL).alias(name)
            for name in amount_columns
        ]
        return struct("currency", balance_date.alias("balance_date"), *amount_fields)

    payout_date = when(paid_out > 0, greatest("settled_date", "sale.transaction_date"))
    bank_entries_df = daily_totals_df.join(
        sales_df.select(*_TRANSACTION_KEY, struct("*").alias("sale")),
        _TRANSACTION_KEY,
        "left",
    ).select(
        inline(
            array(
                build_entry(payout_date, paid_out=paid_out),
                build_entry(col("settled_date"), **unapplied_amounts),
            )
        )
    )
    booked_entries_df = sales_df.select(
        inline(array(build_entry(col("transaction_date"), booked=col("amount"))))
    )
    balance_window = Window.partitionBy("currency").orderBy("balance_date")
    return (
        booked_entries_df.union(bank_entries_df)
        .dropna(subset=["balance_date"])
        .groupBy("currency", "balance_date")
        .agg(*[sum_or_zero(name).alias(name) for name in amount_columns])
        .withColumn(
            "outstanding",
            F.sum(col("booked") - col("paid_out"))
            .over(balance_window)
            .cast(MONEY_TOTAL),
        )
    )


def match_orphan_credits(raw: DataFrame, bank_lines: DataFrame) -> DataFrame:
    """Match credits with a null or unknown transaction ID to unsettled payments.

    A payment is a candidate if the amount and currency match and the credit settled one to three days later.
    Only one-to-one matches are 'matched'; other credits are 'ambiguous' or 'unmatched'. Both sides are
    pre-aggregated by amount, currency and date so that common amounts cannot cause a join explosion.
    """
    payments_df = materialize(
        payments(raw, "amount", "currency", "transaction_date", "is_successful")
    )
    orphan_credits_df = materialize(
        lookup_join(
            bank_lines.filter(col("amount") > 0),
            payments_df.select(*_TRANSACTION_KEY),
            _TRANSACTION_KEY,
            "anti",
        )
    )
    unsettled_df = payments_df.filter("is_successful").join(
        bank_lines.select(*_TRANSACTION_KEY).distinct(), _TRANSACTION_KEY, "anti"
    )

    payment_keys = ["amount", "currency", "transaction_date"]
    credit_keys = ["amount", "currency", "settled_date"]
    due_dates = array(*[date_add("transaction_date", days) for days in PAYOUT_DAYS])
    candidates_df = (
        unsettled_df.groupBy(*payment_keys)
        .agg(count("*").alias("payments"), F.min("transaction_id").alias("least_id"))
        .withColumn("settled_date", explode(due_dates))
        .join(
            orphan_credits_df.groupBy(*credit_keys).agg(count("*").alias("credits")),
            credit_keys,
        )
        .withColumn("claims", F.sum("credits").over(Window.partitionBy(*payment_keys)))
        .groupBy(*credit_keys)
        .agg(
            F.sum("payments").alias("candidates"),
            F.sum("claims").alias("claims"),
            F.min("least_id").alias("least_id"),
        )
    )
    is_unique_match = (col("candidates") == 1) & (col("claims") == 1)
    return lookup_join(orphan_credits_df, candidates_df, credit_keys).select(
        "settlement_id",
        "settled_date",
        "amount",
        "currency",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(is_unique_match, "matched")
        .when(~is_unique_match, "ambiguous")
        .otherwise("unmatched")
        .alias("outcome"),
        when(is_unique_match, col("least_id")).alias("matched_id"),
    )


def publish_stray_credits(
    store: Store, raw: DataFrame, bank_lines: DataFrame
) -> DataFrame:
    """Publish proposed matches and credits that need manual review as separate tables, and return their union."""
    credits_df = materialize(match_orphan_credits(raw, bank_lines))
    is_matched = col("outcome") == "matched"
    proposed_df = store.publish(
        "proposed_credit_matches", credits_df.filter(is_matched)
    )
    return proposed_df.union(
        store.publish("credits_for_review", credits_df.filter(~is_matched))
    )


def _credit_and_refund_totals() -> tuple[Column, Column]:
    amount = col("amount")
    return (
        sum_or_zero(when(amount > 0, amount)).alias("credited"),
        sum_or_zero(when(amount < 0, -amount)).alias("refunded"),
    )
