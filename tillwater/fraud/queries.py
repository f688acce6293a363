"""Fraud detection queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillwater.fraud import customers, merchants, network
from tillwater.sources.dataset import read_raw


def customer_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its customer's activity over the preceding hour, day and week.

    Only strictly earlier payments count, so the features are point-in-time correct for backtesting rules.
    """
    return customers.compute_velocity_features(read_raw(spark, data_dir))


def location_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive payments by the same customer from different states within an hour.

    Returns the later payment of each pair. Such fast travel is unlikely and may indicate account takeover.
    """
    return customers.find_location_changes(read_raw(spark, data_dir))


def merchant_fraud_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's fraud rate exceeds 10% and is at least twice its baseline.

    The baseline covers the previous 28 days. A minimum of three frauds per day limits noise from small merchants.
    """
    return merchants.find_fraud_spikes(read_raw(spark, data_dir))


def merchant_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with unusually high amounts for their merchant and currency.

    The threshold uses exact quartiles, which are robust to outliers. Groups with fewer than 20 payments are skipped.
    """
    return merchants.find_amount_outliers(read_raw(spark, data_dir))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each merchant's customers experience fraud soon after paying there.

    Returns one row per merchant. A ``lift`` well above 1 suggests a breach of payment details.
    """
    return merchants.find_breach_suspects(read_raw(spark, data_dir))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by shared emails or IP addresses to detect fraud rings.

    Returns one row per customer. Paths can be any length, but identifiers used by over ten customers are ignored.
    """
    return network.find_customer_components(read_raw(spark, data_dir))


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-identifier hops from each customer to the nearest customer with a fraud history.

    Returns one row per customer, with a null distance if none is reachable. Closer accounts should be reviewed first.
    """
    return network.compute_distance_to_fraud(read_raw(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and merchants by their exposure to known fraud in the payment graph.

    Returns one row per customer and per merchant. Scores sum to 1 if there is any fraud.
    """
    return network.propagate_risk(read_raw(spark, data_dir))
