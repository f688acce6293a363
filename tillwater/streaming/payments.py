"""Late-data filtering for the event-time payment streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from tillwater.functions.times import event_time
from tillwater.operators.events import valid_events

MAX_DELAY = timedelta(hours=72)


def filter_on_time_payments(messages: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields``, event time and event date for valid messages that arrived at most 72 hours late.

    Lateness is measured against each message's Kafka timestamp rather than a watermark, so the result
    does not depend on partition read order or batch boundaries.
    """
    timestamp = col("transaction_timestamp")
    return (
        valid_events(messages, fields)
        .withColumn("transaction_timestamp", event_time())
        .filter(timestamp >= col("kafka_timestamp") - MAX_DELAY)
        .select(*fields, timestamp, to_date(timestamp).alias("transaction_date"))
    )
