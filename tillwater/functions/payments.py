"""Row-level business rules for payments."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    unhex,
)

from tillwater.schemas import TEXT_FIELDS

# Required payment fields, and the error message stored on rows that fail validation.
REQUIRED_STRING_FIELDS = ("transaction_id", "customer_id", "timestamp")
VALIDATED_FIELDS = (*REQUIRED_STRING_FIELDS, "amount")
VALIDATION_ERROR_MESSAGE = (
    "Validation failed: missing required fields or invalid amount"
)

# Placeholder for a null category in a merchant key. Keys stored downstream depend on this exact value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Six-hour time-of-day buckets, starting at midnight.
TIMES_OF_DAY = ("night", "morning", "afternoon", "evening")

# Alert when the fraud rate exceeds this percentage of payments.
FRAUD_ALERT_PERCENT = 10

# Lookback window for late-arriving updates, since banks take up to three days to settle.
LOOKBACK_DAYS = 3


def rule_violations() -> dict[str, Column]:
    """Map each validation rule name to a non-null flag that is true when the event violates it.

    NaN amounts and unparseable timestamps pass validation; the warehouse converts both to null.
    """
    amount = col("amount")
    return {
        **{
            f"missing_{name}": coalesce(name, lit("")) == ""
            for name in REQUIRED_STRING_FIELDS
        },
        "missing_amount": amount.isNull(),
        "non_positive_amount": amount.isNotNull() & (amount <= 0),
    }


def passes_validation() -> Column:
    """Check whether the event passes all validation rules."""
    return ~reduce(operator.or_, rule_violations().values())


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, [isnotnull(name) for name in columns])


def succeeded() -> Column:
    """Check whether the status is exactly SUCCESS. Like the other status flags, the result is never null."""
    return col("status").eqNullSafe("SUCCESS")


def failed() -> Column:
    """Check whether the status is exactly FAILED."""
    return col("status").eqNullSafe("FAILED")


def has_pending_status() -> Column:
    """Check whether the status is exactly PENDING."""
    return col("status").eqNullSafe("PENDING")


def has_final_status() -> Column:
    """Check whether the payment has reached a final status."""
    return succeeded() | failed()


def is_fraudulent() -> Column:
    """Check whether the payment is labelled as fraud. The result is never null."""
    return col("is_fraud").eqNullSafe(1)


def fraud_alert(fraud_count: Column, payment_count: Column) -> Column:
    """Check whether the fraud rate strictly exceeds the alert threshold, cross-multiplying to avoid division."""
    return fraud_count * 100 > payment_count * FRAUD_ALERT_PERCENT


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket. A null hour defaults to night."""
    return lit(list(TIMES_OF_DAY))[coalesce((hour / 6).cast("int"), lit(0))]


def merchant_natural_key(name: Column | str, category: Column | str) -> Column:
    """Build a merchant's natural key from its name and category, returning null if either is null."""
    return concat(name, lit("-"), category)


def merchant_key(name: Column | str, category: Column | str) -> Column:
    """Build a merchant's surrogate key as the MD5 hash of its natural key, independent of other rows."""
    return md5(merchant_natural_key(name, category))


def event_fingerprint() -> Column:
    """Hash all event fields with SHA-256, so comparisons shuffle 32 bytes instead of the full event."""
    # Adding zero normalises -0.0 to 0.0, so equal amounts have the same hash.
    event = struct(*TEXT_FIELDS, (col("amount") + 0.0).alias("amount"), "is_fraud")
    return unhex(sha2(to_json(event), 256))
