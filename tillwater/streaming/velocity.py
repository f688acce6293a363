"""Streaming alerts for customers with high payment velocity.

The state store holds one small entry per transaction ID and per merchant in each window rather than a set,
so a high-volume customer is distributed across all tasks. No watermark is set, as it would drop messages.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, to_date
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.times import floor_minutes
from tillwater.models.live import VELOCITY_ALERTS
from tillwater.sources.store import Store
from tillwater.streaming.payments import filter_on_time_payments
from tillwater.streaming.runtime import ROCKSDB_STATE_CONFIG, MicroBatch, start_stream

WINDOW_MINUTES = 10
SLIDE_MINUTES = 5
ALERT_PAYMENT_THRESHOLD = 5

_WINDOW_KEY = ["customer_id", "window_start"]


def assign_sliding_windows(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row per sliding window that contains it."""
    window_starts = [
        col("newest") - timedelta(minutes=offset)
        for offset in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
    ]
    return payments.withColumn(
        "newest", floor_minutes("transaction_timestamp", SLIDE_MINUTES)
    ).select(
        "customer_id",
        "transaction_id",
        "merchant_name",
        explode(array(*window_starts)).alias("window_start"),
    )


def find_high_velocity_windows(windowed_payments: DataFrame) -> DataFrame:
    """Return the windows in which a customer made at least ``ALERT_PAYMENT_THRESHOLD`` distinct payments."""
    return (
        windowed_payments.unpivot(
            _WINDOW_KEY, ["transaction_id", "merchant_name"], "kind", "value"
        )
        .dropna(subset=["value"])
        .dropDuplicates()
        .groupBy(*_WINDOW_KEY)
        .agg(
            count_if(col("kind") == "transaction_id").alias("transactions"),
            count_if(col("kind") == "merchant_name").alias("merchants"),
        )
        .filter(col("transactions") >= ALERT_PAYMENT_THRESHOLD)
        .withColumn("window_date", to_date("window_start"))
    )


def start_velocity_alerts(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Maintain one alert row per customer and high-velocity window, updating it as late messages arrive."""
    alerts = find_high_velocity_windows(
        assign_sliding_windows(
            filter_on_time_payments(
                messages, "customer_id", "transaction_id", "merchant_name"
            )
        )
    )
    table = store.table(VELOCITY_ALERTS).create(alerts.schema)

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(table, batch.rows)

    return start_stream(
        store,
        VELOCITY_ALERTS,
        alerts,
        append_batch,
        every,
        "update",
        ROCKSDB_STATE_CONFIG,
    )
