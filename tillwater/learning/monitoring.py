"""Feature drift and label delay metrics for deciding when to retrain and which data to use."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    greatest,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from tillwater.functions.payments import all_not_null, is_fraudulent
from tillwater.learning.features import (
    PAYMENT_COLUMNS,
    build_customer_profiles,
    feature_names,
    with_features,
)
from tillwater.models.staging import payments
from tillwater.operators.joins import lookup_join
from tillwater.operators.quantiles import cumulative_share
from tillwater.sources.scratch import materialize


def compute_weekly_drift(raw_df: DataFrame, split_date: date) -> DataFrame:
    """Compute weekly ``drift`` per ``feature`` from ``split_date`` onward, using earlier payments as the baseline.

    Drift is the total variation distance: the fraction of the week's payments, from 0 to 1, that would
    have to change value to match the baseline distribution. Null is treated as its own category. As in
    training, customer profiles are built from payments before ``split_date``.
    """
    txn_date = col("transaction_date")
    group_cols = ["week_start", "feature"]
    payments_df = materialize(
        payments(
            raw_df,
            "transaction_date",
            *PAYMENT_COLUMNS,
            where=all_not_null("transaction_date")
        )
    )
    features_df = with_features(
        payments_df, build_customer_profiles(payments_df.filter(txn_date < split_date))
    )
    counts_df = materialize(
        features_df.withColumn(
            "week_start", when(txn_date >= split_date, trunc(txn_date, "week"))
        )
        .unpivot("week_start", feature_names(features_df), "feature", "value")
        .groupBy(*group_cols, "value")
        .count()
    )
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("count").alias("payments"))
    shares_df = lookup_join(counts_df, totals_df, group_cols, "inner").withColumn(
        "share", col("count") / col("payments")
    )
    baseline_df = shares_df.filter(isnull("week_start")).select(
        "feature", "value", col("share").alias("share_before")
    )
    share_delta = col("share") - coalesce("share_before", lit(0.0))
    return (
        lookup_join(
            shares_df.dropna(subset=["week_start"]), baseline_df, ["feature", "value"]
        )
        .groupBy(*group_cols, "payments")
        .agg(F.sum(greatest(share_delta, lit(0.0))).alias("drift"))
    )


def compute_label_delays(raw_df: DataFrame) -> DataFrame:
    """Compute the distribution of days from first ingestion to first fraud label for fraudulent payments, by method."""
    ingestion_date = to_date("ingestion_timestamp")
    delay_days = datediff(
        F.min(when(is_fraudulent(), ingestion_date)), F.min(ingestion_date)
    )
    return (
        payments(
            raw_df, "payment_method", where=is_fraudulent(), days_to_label=delay_days
        )
        .groupBy("payment_method", "days_to_label")
        .agg(count("*").alias("frauds"))
        .withColumn(
            "cumulative_share",
            cumulative_share("frauds", ["payment_method"], "days_to_label"),
        )
    )
