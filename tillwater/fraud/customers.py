"""Fraud signals derived from each customer's payment history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, least, lit, struct, when

from tillwater.functions.payments import all_not_null
from tillwater.functions.times import seconds_between
from tillwater.models.staging import timed_payments
from tillwater.operators.ordered import (
    Following,
    Previous,
    Scan,
    SumBefore,
    scan_groups,
    with_scans,
)
from tillwater.schemas import MONEY_TOTAL

_CUSTOMER_KEY = ["customer_id"]
_PAYMENT_ORDER = ["transaction_timestamp", "transaction_id"]

# Query rows (``reading``) sort before delta rows with the same timestamp, so a payment's totals exclude
# itself and simultaneous payments but include one exactly a window length earlier. Further ordering does
# not affect the result; the payment hash only allows a skewed timestamp to be split across partitions.
_TIMELINE_ORDER = ["at", "is_change", "tie"]


def compute_velocity_features(raw_df: DataFrame) -> DataFrame:
    """Compute the customer's activity in the hour, day and week strictly before each payment.

    A sliding window frame is recomputed for every row, which is quadratic for a high-volume customer.
    Instead, each payment is added to running totals when it occurs and subtracted when it expires.
    For the distinct merchant count, a visit expires early if the customer returns to that merchant.
    """
    payments_df = timed_payments(
        raw_df,
        "customer_id",
        "merchant_name",
        "currency",
        "amount",
        where=all_not_null(*_CUSTOMER_KEY),
    )
    return with_scans(payments_df, _CUSTOMER_KEY, _compute_rolling_activity)


def _compute_rolling_activity(paid: DataFrame, scan: Scan) -> DataFrame:
    event_time = col("transaction_timestamp")
    amount = col("amount")
    expiry_24h = event_time + timedelta(hours=24)

    paid = scan(
        paid,
        ["customer_id", "merchant_name"],
        _PAYMENT_ORDER,
        next_visit=Following(event_time),
    )
    visit_expiry = when(
        all_not_null("merchant_name"),
        least("next_visit", event_time + timedelta(days=7)),
    ).otherwise(event_time)

    keys = ["customer_id", "currency"]
    payload = struct("transaction_id", visit_expiry.alias("visit_ends"))
    spending_df = _build_timeline(
        paid,
        keys,
        payload,
        [(event_time, {"spent": amount}), (expiry_24h, {"spent": -amount})],
    )
    paid = _extract_payment_totals(
        scan(spending_df, keys, _TIMELINE_ORDER, amount_24h=SumBefore(col("spent")))
    )

    one = lit(1)
    deltas = [
        (
            event_time,
            {"hourly": one, "daily": one, "visits": one, "paid_at": event_time},
        ),
        (event_time + timedelta(hours=1), {"hourly": -one}),
        (expiry_24h, {"daily": -one}),
        (col("visit_ends"), {"visits": -one}),
    ]
    activity_df = scan(
        _build_timeline(
            paid, _CUSTOMER_KEY, struct("transaction_id", "amount_24h"), deltas
        ),
        _CUSTOMER_KEY,
        _TIMELINE_ORDER,
        count_1h=SumBefore(col("hourly")),
        count_24h=SumBefore(col("daily")),
        merchants_7d=SumBefore(col("visits")),
        last_paid=Previous(col("paid_at")),
    )
    return _extract_payment_totals(activity_df).select(
        "transaction_id",
        "customer_id",
        event_time,
        "count_1h",
        "count_24h",
        col("amount_24h").cast(MONEY_TOTAL),
        "merchants_7d",
        seconds_between("last_paid", event_time).alias("seconds_since_previous"),
    )


def find_location_changes(raw_df: DataFrame, within_seconds: float = 3600) -> DataFrame:
    """Find payments made within ``within_seconds`` of the customer's previous one, in a different state or country."""
    required_cols = ["customer_id", "state", "country"]
    payments_df = timed_payments(
        raw_df, *required_cols, where=all_not_null(*required_cols)
    )
    previous = Previous(struct(*_PAYMENT_ORDER, "state", "country"))
    location_changed = (col("state") != col("previous.state")) | (
        col("country") != col("previous.country")
    )
    gap_seconds = seconds_between(
        "previous.transaction_timestamp", "transaction_timestamp"
    )
    return (
        scan_groups(payments_df, _CUSTOMER_KEY, _PAYMENT_ORDER, previous=previous)
        .filter(location_changed & (gap_seconds <= within_seconds))
        .select(
            "transaction_id",
            *required_cols,
            col("previous.transaction_id").alias("previous_id"),
            col("previous.state").alias("previous_state"),
            col("previous.country").alias("previous_country"),
            gap_seconds.alias("gap_seconds"),
        )
    )


def _build_timeline(
    paid: DataFrame,
    keys: list[str],
    payload: Column,
    deltas: list[tuple[Column, dict[str, Column]]],
) -> DataFrame:
    """Explode each payment into a query row at its event time and one row per (timestamp, values) delta.

    The query row stores ``payload`` in the ``reading`` column. The first delta must list every value
    column; columns missing from the query row or the other deltas are null.
    """
    field_names = ["reading", *deltas[0][1]]
    entries = [
        struct(
            timestamp.alias("at"),
            *[values.get(name, lit(None)).alias(name) for name in field_names],
        )
        for timestamp, values in [
            (col("transaction_timestamp"), {"reading": payload}),
            *deltas,
        ]
    ]
    timeline_df = paid.select(
        *keys, F.hash("transaction_id").alias("tie"), inline(array(*entries))
    )
    return timeline_df.withColumn("is_change", isnull("reading"))


def _extract_payment_totals(timeline_df: DataFrame) -> DataFrame:
    """Drop the delta rows from a timeline, returning one row per payment with its running totals."""
    return timeline_df.filter("NOT is_change").select(
        "*", "reading.*", col("at").alias("transaction_timestamp")
    )
