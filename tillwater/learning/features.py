"""Model features derived from payment attributes and customer profiles.

To avoid leakage, no feature uses the status, failure reason, fraud label or any other payment being scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, struct, try_divide, when

from tillwater.functions.payments import all_not_null
from tillwater.operators.joins import lookup_join

# Enriched payment columns used as feature inputs.
PAYMENT_COLUMNS = (
    "customer_id",
    "merchant_category",
    "payment_method",
    "device_type",
    "state",
    "currency",
    "amount",
    "transaction_hour",
)

# Minimum number of payments needed to build a customer profile.
_MIN_PROFILE_PAYMENTS = 3
_PROFILE_ATTRIBUTES = ("state", "device_type")


def log_amount() -> Column:
    """Return ``log1p(amount)`` for positive amounts, otherwise null."""
    return when(col("amount") > 0, log1p("amount"))


def build_customer_profiles(history_df: DataFrame) -> DataFrame:
    """Compute the mean log amount and most frequent (state, device) pair for each customer with enough payments."""
    log_amount_col = log_amount()
    return (
        history_df.dropna(subset=["customer_id"])
        .groupBy("customer_id", *_PROFILE_ATTRIBUTES)
        .agg(
            count("*").alias("payments"),
            F.sum(log_amount_col).alias("sizes"),
            count(log_amount_col).alias("sized"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("payments").alias("past_payments"),
            try_divide(F.sum("sizes"), F.sum("sized")).alias("usual_size"),
            F.max(
                when(
                    all_not_null(*_PROFILE_ATTRIBUTES),
                    struct("payments", *_PROFILE_ATTRIBUTES),
                )
            ).alias("usual"),
        )
        .filter(col("past_payments") >= _MIN_PROFILE_PAYMENTS)
        .select(
            "customer_id",
            "usual_size",
            *[
                col(f"usual.{name}").alias(f"usual_{name}")
                for name in _PROFILE_ATTRIBUTES
            ],
        )
    )


def differs_from_profile(attribute: str) -> Column:
    """Check whether a payment's state or device differs from the customer profile; null if either value is null."""
    return col(attribute) != col(f"usual_{attribute}")


def with_features(payments_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add the ``feature_`` columns to ``payments_df``. Each is a non-null categorical string."""
    hour = col("transaction_hour")
    features = {
        "feature_method": _to_category("payment_method", "currency"),
        "feature_category": _to_category("merchant_category"),
        "feature_device": _to_category("device_type"),
        "feature_time": _to_category(floor(hour / 3)),
        "feature_method_by_time": _to_category("payment_method", floor(hour / 6)),
        "feature_size": _to_category("currency", floor(log_amount())),
        **{
            f"feature_new_{name}": _to_category(differs_from_profile(name))
            for name in _PROFILE_ATTRIBUTES
        },
    }
    return (
        lookup_join(payments_df, profiles_df, ["customer_id"])
        .withColumns(features)
        .select(*payments_df.columns, *features)
    )


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the names of the columns added by ``with_features``."""
    return [name for name in features_df.columns if name.startswith("feature_")]


def _to_category(*columns: Column | str) -> Column:
    return struct(*columns).cast("string")
