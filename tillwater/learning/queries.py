"""Machine learning queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwater.learning import anomalies, forecast, monitoring, outcomes, segments
from tillwater.sources.dataset import read_raw
from tillwater.sources.scratch import materialize
from tillwater.sources.store import Store

TRAINING_CUTOFF_DATE = date(2024, 12, 16)


def fraud_model(
    spark: SparkSession, data_dir: str, split_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train the fraud model on payments before ``split_date`` and score payments from that date onward.

    Returns one row per scored payment, with its label and predicted fraud probability for model evaluation.
    """
    return _backtest(spark, data_dir, outcomes.FRAUD, split_date).select(
        "transaction_id", "is_fraud", "score"
    )


def fraud_threshold_report(
    spark: SparkSession, data_dir: str, split_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Report flagged payments, precision and recall at each fraud score threshold.

    Returns one row per 5% step, to help balance review workload against missed fraud.
    """
    return outcomes.build_threshold_report(
        _backtest(spark, data_dir, outcomes.FRAUD, split_date)
    )


def payment_failure_model(
    spark: SparkSession, data_dir: str, split_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train the failure model on payments before ``split_date`` and score payments from that date onward.

    Payments with a high failure probability can be routed to another payment method.
    """
    scored_df = _backtest(spark, data_dir, outcomes.FAILURE, split_date)
    return scored_df.select("transaction_id", col("label").alias("failed"), "score")


def fraud_label_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud label delay, which indicates how old payments should be before they are used for training.

    Returns one row per payment method and delay in days, with the cumulative share of frauds labelled.
    """
    return monitoring.compute_label_delays(read_raw(spark, data_dir))


def feature_drift(
    spark: SparkSession, data_dir: str, split_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Measure weekly feature drift from ``split_date`` onward, relative to the training period.

    Returns one row per week and feature. Rising drift indicates that the models should be retrained.
    """
    return monitoring.compute_weekly_drift(read_raw(spark, data_dir), split_date)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by activity, payment size, night-time usage and success rate.

    Returns one row per customer with these metrics, so each segment can be profiled and targeted.
    """
    return segments.segment_customers(read_raw(spark, data_dir))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 12, 23)
) -> DataFrame:
    """Forecast one week of daily volumes per payment method, alongside the actual volumes.

    Supports capacity and settlement planning. The model is fitted only on dates before ``first_day``.
    """
    return forecast.forecast_week(
        materialize(forecast.compute_daily_volumes(read_raw(spark, data_dir))),
        first_day,
    )


def unlabeled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by anomaly score to surface fraud patterns that labels do not cover.

    To guide review, each row includes its strongest signal, such as an unusually high amount for the merchant.
    """
    return anomalies.rank_anomalies(read_raw(spark, data_dir))


def _backtest(
    spark: SparkSession, data_dir: str, outcome: outcomes.Outcome, split_date: date
) -> DataFrame:
    return outcomes.backtest(
        Store.temporary(spark), outcome, read_raw(spark, data_dir), split_date
    )
