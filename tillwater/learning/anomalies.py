"""Unsupervised anomaly ranking for payments.

Each signal is a surprisal in nats: the negative log-likelihood of the payment's value under a
distribution estimated from all payments. The anomaly score is the sum of the signals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
)

from tillwater.learning.features import (
    PAYMENT_COLUMNS,
    differs_from_profile,
    build_customer_profiles,
    log_amount,
)
from tillwater.models.staging import payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.ordered import SumBefore, scan_groups
from tillwater.sources.scratch import materialize

_MERCHANT_CURRENCY_KEY = ["merchant_name", "currency"]
_OUTPUT_COLUMNS = ["transaction_id", "customer_id", *_MERCHANT_CURRENCY_KEY, "amount"]

# Smooth each merchant's variance with a unit-variance prior weighted as this many payments, so that
# merchants with few or identical payments do not produce extreme scores for every other amount.
_PRIOR_PAYMENTS = 5


def rank_anomalies(raw_df: DataFrame) -> DataFrame:
    """Return each transaction with its ``score``, 1-based ``anomaly_rank`` and strongest signal."""
    payments_df = materialize(payments(raw_df, *PAYMENT_COLUMNS, "merchant_name"))
    log_amount_col = log_amount()
    amount_count = count(log_amount())
    variance = (var_pop(log_amount_col) * amount_count + _PRIOR_PAYMENTS) / (
        amount_count + _PRIOR_PAYMENTS
    )
    merchant_stats_df = payments_df.groupBy(*_MERCHANT_CURRENCY_KEY).agg(
        avg(log_amount_col).alias("merchant_size"), variance.alias("merchant_variance")
    )
    features_df = materialize(
        lookup_join(
            lookup_join(
                payments_df, build_customer_profiles(payments_df), ["customer_id"]
            ),
            merchant_stats_df,
            _MERCHANT_CURRENCY_KEY,
        ).select(
            *_OUTPUT_COLUMNS,
            ((log_amount_col - col("merchant_size")) / sqrt("merchant_variance")).alias(
                "over_merchant"
            ),
            (log_amount_col - col("usual_size")).alias("over_customer"),
            col("transaction_hour").alias("hour"),
            differs_from_profile("state").cast("int").alias("place"),
            differs_from_profile("device_type").cast("int").alias("device"),
        )
    )
    signals = _build_anomaly_signals(features_df)
    score = F.round(sum(map(col, signals)), 6)
    top_signal = greatest(
        *[
            struct(col(name).alias("surprise"), lit(name).alias("name"))
            for name in signals
        ]
    )
    scored_df = features_df.withColumns(signals).select(
        *_OUTPUT_COLUMNS,
        score.alias("score"),
        top_signal["name"].alias("main_signal"),
        (-score).alias("ordinariness"),
    )
    ranked_df = scan_groups(
        scored_df, [], ["ordinariness", "transaction_id"], above=SumBefore(lit(1))
    )
    return ranked_df.withColumn("anomaly_rank", col("above") + 1).drop(
        "ordinariness", "above"
    )


def _build_anomaly_signals(features_df: DataFrame) -> dict[str, Column]:
    """Build a surprisal column per signal. Fitting the distributions takes one pass and collects a few dozen values."""
    cardinalities = {"hour": 24, "place": 2, "device": 2}
    histograms = [
        array(*[count_if(col(name) == level) for level in range(cardinality)]).alias(
            name
        )
        for name, cardinality in cardinalities.items()
    ]
    stats = features_df.agg(
        stddev_pop("over_customer").alias("customer_spread"), *histograms
    ).first()

    def categorical_surprisal(name: str) -> Column:
        counts = stats[name]
        return coalesce(
            log((max(counts) + 1) / (get(lit(counts), col(name)) + 1)), lit(0.0)
        )

    def upper_tail_surprisal(z_score: Column) -> Column:
        return F.pow(greatest(z_score, lit(0.0)), 2) / 2

    return {
        "amount_for_merchant": upper_tail_surprisal(col("over_merchant")),
        "amount_for_customer": upper_tail_surprisal(
            col("over_customer") / max(stats.customer_spread or 0, 0.1)
        ),
        **{f"unusual_{name}": categorical_surprisal(name) for name in cardinalities},
    }
