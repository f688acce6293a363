"""Entry points that run each streaming query over all available messages in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwater.learning import outcomes
from tillwater.models.marts import FACT_COLUMNS
from tillwater.schemas import EVENT_FIELDS
from tillwater.session import settings
from tillwater.sources.dataset import read_raw, read_table
from tillwater.sources.store import Store
from tillwater.sources.topic import open_exported_topic
from tillwater.streaming import (
    dedup,
    facts,
    ingest,
    metrics,
    risk,
    sessions,
    settlements,
    velocity,
)
from tillwater.streaming.runtime import await_streams


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate every message, add ingestion metadata, and return the lake and dead-letter rows.

    One row per message, including duplicates. Nothing is dropped: messages that fail validation or JSON parsing
    go to the dead-letter table, so the lake can serve as the recovery point.
    """
    store = Store.temporary(spark)
    await_streams(*ingest.start_ingest(store, _read_message_stream(spark, data_dir)))
    return store.ingested()


def stream_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, invalid and fraudulent message counts, plus amounts, by minute of arrival at the broker.

    One row per minute, for monitoring ingestion health. Every message is counted, and rates are fractions.
    """
    store = Store.temporary(spark)
    events = ingest.IngestSettings(broker_clock=True).apply(
        _read_message_stream(spark, data_dir), ["is_fraud"]
    )
    await_streams(metrics.start_minute_metrics(store, events))
    return store.table(metrics.MINUTE_METRICS).read().drop("month_start")


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and fraud counts by event-time hour and currency, including messages up to three days late.

    Provides a real-time view of the business. Duplicates are counted, and hours with over 10% fraud are flagged.
    """
    store = Store.temporary(spark)
    return _run_stream_to_completion(
        store, data_dir, metrics.start_hourly_revenue, metrics.HOURLY_REVENUE
    ).drop("month_start")


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events, dropping resent messages and keeping updates.

    Two messages are duplicates if all 18 decoded fields match, so consumers see every change once.
    """
    events = _run_stream_to_completion(
        Store.temporary(spark), data_dir, dedup.start_dedup, dedup.DISTINCT_EVENTS
    )
    return events.select(*EVENT_FIELDS)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's fact table with all streamed messages upserted.

    One row per transaction. Unlike the nightly merge, settlements appear immediately regardless of payment age.
    """
    store = Store.temporary(spark)
    facts.seed_live_facts(store, read_table(spark, data_dir, "lake_transactions"))
    return _run_stream_to_completion(
        store, data_dir, facts.start_fact_upsert, facts.LIVE_FACTS
    ).select(*FACT_COLUMNS)


def stream_settlement_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pending payment as settled within 72 hours, still open, or overdue.

    One row per transaction that was ever pending, so the operations team can follow up on overdue payments.
    """
    store = Store.temporary(spark)
    settlement_outcomes = _run_stream_to_completion(
        store,
        data_dir,
        settlements.start_settlement_tracking,
        settlements.SETTLEMENT_OUTCOMES,
    )
    return settlement_outcomes.select(
        "transaction_id", "pending_at", "settled_at", "outcome"
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who made five or more payments within a ten-minute window.

    One row per customer and window; windows slide by five minutes. Such bursts may indicate account takeover.
    """
    store = Store.temporary(spark)
    return _run_stream_to_completion(
        store, data_dir, velocity.start_velocity_alerts, velocity.VELOCITY_ALERTS
    ).drop("window_date")


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's payment attempts and flag sessions with a successful payment.

    An inactivity gap of over 30 minutes ends a session. Sessions without a success indicate abandonment.
    """
    store = Store.temporary(spark)
    return _run_stream_to_completion(
        store, data_dir, sessions.start_customer_sessions, sessions.CUSTOMER_SESSIONS
    ).drop("end_date")


def stream_risk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid message with its customer's fraud history and its merchant's fraud rate.

    Exposes warehouse data to real-time rules. New customers have no history, and new merchants have a null rate.
    """
    store = Store.temporary(spark)
    risk.publish_risk_tables(store, read_raw(spark, data_dir))
    return _run_stream_to_completion(
        store, data_dir, risk.start_risk_lookup, risk.RISK_LOOKUPS
    ).drop("arrival_date")


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on warehouse data, save it, and use it to score every valid message.

    The score is a probability. It never depends on the message's own label or on other messages.
    """
    store = Store.temporary(spark)
    outcomes.train(store, outcomes.FRAUD, read_raw(spark, data_dir))
    return _run_stream_to_completion(
        store, data_dir, risk.start_fraud_scoring, risk.FRAUD_SCORES
    ).drop("arrival_date")


def _read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_exported_topic(data_dir).stream(spark)


def _run_stream_to_completion(
    store: Store,
    data_dir: str,
    start_query: Callable[[Store, DataFrame], StreamingQuery],
    output_table: str,
) -> DataFrame:
    # State is discarded after this run, so one partition per core is enough.
    with settings(
        store.spark,
        {"spark.sql.shuffle.partitions": store.spark.sparkContext.defaultParallelism},
    ):
        query = start_query(store, _read_message_stream(store.spark, data_dir))
    await_streams(query)
    return store.table(output_table).read()
