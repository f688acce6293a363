"""Append-only ledger of revenue from successful payments. Closed days are immutable.

Each successful payment has an *entry*: its amount, currency and date. When an entry is added,
updated or removed, the old value is reversed and the new value is booked on the ingestion date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lag,
    posexplode,
    struct,
    to_date,
    when,
)

from tillwater.functions.money import sum_or_zero
from tillwater.functions.payments import all_not_null, succeeded
from tillwater.functions.times import timestamp_literal
from tillwater.models.staging import enrich, filter_valid_transactions
from tillwater.operators.joins import prefilter_history
from tillwater.schemas import ARRIVAL_ORDER
from tillwater.sources.tables import Table

LEDGER_TABLE = "revenue_ledger"


def build_postings(raw: DataFrame) -> DataFrame:
    """Aggregate bookings and reversals by ``posting_date``, transaction date and currency."""
    entry = when(
        succeeded() & all_not_null("amount"),
        struct("transaction_date", "currency", "amount"),
    )
    daily_entries_df = (
        enrich(filter_valid_transactions(raw))
        .groupBy("transaction_id", to_date("ingestion_timestamp").alias("posting_date"))
        .agg(
            F.max(struct(*ARRIVAL_ORDER, entry.alias("entry")))["entry"].alias("entry")
        )
    )
    # Each window partition has one row per day, regardless of how many duplicates a transaction has.
    daily_entries_df = daily_entries_df.withColumn(
        "before",
        lag("entry").over(Window.partitionBy("transaction_id").orderBy("posting_date")),
    )
    changes_df = daily_entries_df.filter(~col("entry").eqNullSafe(col("before")))
    postings_df = changes_df.select(
        "posting_date", posexplode(array("before", "entry")).alias("side", "entry")
    )
    return (
        postings_df.filter(col("entry").isNotNull())
        .groupBy("posting_date", "entry.transaction_date", "entry.currency")
        .agg(*_posting_totals(is_booking=col("side") == 1, amount=col("entry.amount")))
        .withColumn("net_amount", col("booked_amount") - col("reversed_amount"))
    )


def close_days(ledger: Table, raw: DataFrame, end_date: date) -> None:
    """Append postings for all open days up to and including ``end_date``, and mark those days closed.

    Only transactions with a record ingested on an open day are shuffled. Close a day only after it is fully loaded.
    """
    snapshot = ledger.snapshot()
    first_open_date = date.fromisoformat(
        snapshot.notes.get("open_from", date.min.isoformat())
    )
    if end_date < first_open_date:
        return
    recent_df = raw.filter(
        col("ingestion_timestamp") >= timestamp_literal(first_open_date)
    )
    is_in_period = col("posting_date").between(
        timestamp_literal(first_open_date), timestamp_literal(end_date)
    )
    new_postings_df = build_postings(
        prefilter_history(raw, recent_df, ["transaction_id"])
    ).filter(is_in_period)
    ledger.commit(
        ledger.stage(new_postings_df),
        notes={"open_from": (end_date + timedelta(days=1)).isoformat()},
        based_on=snapshot,
    )


def _posting_totals(is_booking: Column, amount: Column) -> list[Column]:
    return [
        count_if(is_booking).alias("bookings"),
        count_if(~is_booking).alias("reversals"),
        sum_or_zero(when(is_booking, amount)).alias("booked_amount"),
        sum_or_zero(when(~is_booking, amount)).alias("reversed_amount"),
    ]
