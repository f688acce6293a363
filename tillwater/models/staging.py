"""Typed, enriched views of the raw table, and the deduplicated payments used by reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofweek,
    hour,
    lit,
    struct,
    to_date,
    when,
)

from tillwater.functions.money import amount_bucket, to_money
from tillwater.functions.payments import (
    NULL_KEY_PLACEHOLDER,
    all_not_null,
    merchant_key,
    succeeded,
    time_of_day,
)
from tillwater.functions.times import event_time
from tillwater.operators.ranking import last_per_key
from tillwater.schemas import ARRIVAL_ORDER, DATE_PARTITION_COLUMNS, EVENT_FIELDS

STAGED_COLUMNS = (
    *[name for name in EVENT_FIELDS if name != "timestamp"],
    "transaction_timestamp",
    "ingestion_timestamp",
    "is_successful",
    "transaction_size",
    *[f"partition_{part}" for part in DATE_PARTITION_COLUMNS],
)
CALENDAR_COLUMNS = (
    "transaction_hour",
    "day_of_week",
    "transaction_date",
    "time_of_day",
)


def enrich(events_df: DataFrame) -> DataFrame:
    """Round ``amount`` and add all columns that can be derived from the event alone.

    Spark prunes the columns a caller does not use. The merchant key is computed inline: it is a
    function of the row, so joining to the merchant table would only add a shuffle on a skewed key.
    """
    amount = col("amount")
    derived_columns = {
        "transaction_timestamp": event_time(),
        "amount": to_money(amount),
        "transaction_size": amount_bucket(amount),
        "is_successful": succeeded(),
        "merchant_id": merchant_key("merchant_name", "merchant_category"),
    }
    return with_calendar(events_df.withColumns(derived_columns))


def with_calendar(df: DataFrame) -> DataFrame:
    """Derive ``CALENDAR_COLUMNS`` from ``transaction_timestamp``. ``day_of_week`` starts at 0 for Sunday."""
    timestamp = col("transaction_timestamp")
    date_parts = (
        hour(timestamp),
        dayofweek(timestamp) - 1,
        to_date(timestamp),
        time_of_day(hour(timestamp)),
    )
    return df.withColumns(dict(zip(CALENDAR_COLUMNS, date_parts, strict=True)))


def enriched_transactions(raw: DataFrame) -> DataFrame:
    """Cast and enrich all valid raw rows, without deduplicating."""
    valid_df = raw.filter("is_valid").withColumnsRenamed(
        {part: f"partition_{part}" for part in DATE_PARTITION_COLUMNS}
    )
    return enrich(valid_df).select(*STAGED_COLUMNS, "merchant_id", *CALENDAR_COLUMNS)


def staged_transactions(raw: DataFrame) -> DataFrame:
    """Return all valid raw rows with a typed amount and timestamp, a success flag and a size bucket."""
    return enriched_transactions(raw).select(*STAGED_COLUMNS)


def staged_merchants(raw: DataFrame) -> DataFrame:
    """Return distinct named merchants with their surrogate keys, including those seen only in invalid rows."""
    merchants_df = raw.filter(col("merchant_name").isNotNull()).select(
        "merchant_name", "merchant_category"
    )
    surrogate_key = merchant_key(
        "merchant_name", coalesce("merchant_category", lit(NULL_KEY_PLACEHOLDER))
    )
    return merchants_df.distinct().select(surrogate_key.alias("merchant_id"), "*")


def filter_valid_transactions(raw: DataFrame) -> DataFrame:
    """Return the valid raw rows that have a non-null transaction ID."""
    return raw.filter(col("is_valid") & col("transaction_id").isNotNull())


def deduplicate_transactions(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Return each transaction's latest record by arrival order, with ``aggregations`` over all its records."""
    return last_per_key(df, ["transaction_id"], ARRIVAL_ORDER, **aggregations)


def payments(
    raw: DataFrame, *columns: str, where: Column | None = None, **aggregations: Column
) -> DataFrame:
    """Return each transaction's ID, its latest enriched ``columns`` and ``aggregations`` over its valid records.

    ``where`` filters on the latest state. A record that fails the filter can still supersede one that
    passes, so it is shuffled too, but with only its ID and arrival order columns.
    """
    state = struct(
        *[name for name in dict.fromkeys(columns) if name != "transaction_id"]
    )
    record = struct(
        *ARRIVAL_ORDER, (state if where is None else when(where, state)).alias("state")
    )
    return (
        enrich(filter_valid_transactions(raw))
        .groupBy("transaction_id")
        .agg(
            F.max(record).alias("latest"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .filter("latest.state IS NOT NULL")
        .select("transaction_id", "latest.state.*", *aggregations)
    )


def timed_payments(
    raw: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``payments`` with ``transaction_timestamp``, excluding those whose latest timestamp cannot be parsed."""
    has_time = all_not_null("transaction_timestamp")
    return payments(
        raw,
        "transaction_timestamp",
        *columns,
        where=has_time if where is None else has_time & where,
    )
