"""Payment status transitions and settlement lag."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillwater.functions.money import exact_mean
from tillwater.functions.payments import (
    LOOKBACK_DAYS,
    failed,
    has_pending_status,
    has_final_status,
    succeeded,
)
from tillwater.functions.times import decimal_seconds_between, seconds_between
from tillwater.models.staging import payments, filter_valid_transactions
from tillwater.operators.joins import lookup_join
from tillwater.operators.ordered import Previous, scan_groups
from tillwater.operators.quantiles import exact_percentiles
from tillwater.operators.ranking import first_per_key
from tillwater.schemas import ARRIVAL_ORDER
from tillwater.sources.scratch import materialize

_TRANSACTION_KEY = ["transaction_id"]


def transitions(raw_df: DataFrame) -> DataFrame:
    """Count status transitions between consecutive versions of a transaction, with the average time between them."""
    # Duplicate rows produce no transition in any order, so a tiebreaker avoids a shuffle to deduplicate them.
    tiebreaker = monotonically_increasing_id().alias("tie")
    versions_df = filter_valid_transactions(raw_df).select(
        *_TRANSACTION_KEY, *ARRIVAL_ORDER, tiebreaker, "status"
    )
    previous = Previous(struct("status", "ingestion_timestamp"))
    lagged_df = scan_groups(
        versions_df, _TRANSACTION_KEY, [*ARRIVAL_ORDER, "tie"], before=previous
    )
    return (
        lagged_df.filter(
            col("before").isNotNull() & ~col("before.status").eqNullSafe(col("status"))
        )
        .groupBy(
            col("before.status").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct(*_TRANSACTION_KEY).alias("transactions"),
            exact_mean(
                decimal_seconds_between(
                    "before.ingestion_timestamp", "ingestion_timestamp"
                )
            ).alias("avg_seconds"),
        )
    )


def compute_pending_durations(raw_df: DataFrame) -> DataFrame:
    """Return each transaction that was ever pending, with its settled ``status`` and the ``hours`` to settlement."""
    versions_df = filter_valid_transactions(raw_df).withColumn(
        "arrival", struct(*ARRIVAL_ORDER)
    )
    pending_df = versions_df.filter(has_pending_status()).select(
        *_TRANSACTION_KEY, col("arrival").alias("opening"), "payment_method"
    )
    first_pending_df = materialize(
        first_per_key(pending_df, _TRANSACTION_KEY, ["opening"])
    )
    final_status_df = lookup_join(
        versions_df.filter(has_final_status()).select(
            *_TRANSACTION_KEY, "arrival", "status"
        ),
        first_pending_df,
        _TRANSACTION_KEY,
        "inner",
    )
    settled_df = final_status_df.filter(col("arrival") > col("opening")).select(
        *_TRANSACTION_KEY, "arrival", "status"
    )
    hours = (
        seconds_between("opening.ingestion_timestamp", "arrival.ingestion_timestamp")
        / 3600
    )
    return first_pending_df.join(
        first_per_key(settled_df, _TRANSACTION_KEY, ["arrival"]),
        _TRANSACTION_KEY,
        "left",
    ).select(*_TRANSACTION_KEY, "payment_method", "status", hours.alias("hours"))


def compute_lag_by_method(raw_df: DataFrame) -> DataFrame:
    """Compute pending payment outcomes and the exact median and p95 settlement lag per payment method."""
    durations_df = materialize(
        compute_pending_durations(raw_df).drop(*_TRANSACTION_KEY)
    )
    counts_df = durations_df.groupBy("payment_method").agg(
        count("*").alias("opened"),
        count_if(succeeded()).alias("succeeded"),
        count_if(failed()).alias("failed"),
        count_if(~has_final_status()).alias("unsettled"),
        count_if(col("hours") <= 72).alias("within_72h"),
    )
    percentiles_df = exact_percentiles(
        durations_df, ["payment_method"], "hours", median_hours=50, p95_hours=95
    )
    return lookup_join(counts_df, percentiles_df.drop("group_size"), ["payment_method"])


def find_stuck_payments(
    raw_df: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return pending payments older than the lookback window. ``was_settled`` flags those reopened by a stale resend."""
    payment_cols = (
        "customer_id",
        "merchant_name",
        "payment_method",
        "currency",
        "amount",
        "transaction_date",
    )
    age_days = datediff(lit(run_date), "transaction_date")
    stuck_df = payments(
        raw_df,
        *payment_cols,
        where=has_pending_status() & (age_days > lookback_days),
        was_settled=bool_or(has_final_status())
    )
    return stuck_df.select(
        *_TRANSACTION_KEY, *payment_cols, age_days.alias("age_days"), "was_settled"
    )
