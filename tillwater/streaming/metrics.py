"""Streaming aggregations by minute and by hour.

State has one row per period regardless of message volume, so it is kept in Spark's state store.
Each micro-batch emits only the periods that changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    substring_index,
    to_date,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.money import to_money, sum_or_zero
from tillwater.functions.payments import fraud_alert, is_fraudulent, succeeded
from tillwater.functions.times import floor_minutes, from_instant, to_instant
from tillwater.operators.merge import upsert_within_partitions
from tillwater.sources.store import Store
from tillwater.streaming.payments import filter_on_time_payments
from tillwater.streaming.runtime import MicroBatch, start_stream

MINUTE_METRICS = "minute_metrics"
HOURLY_REVENUE = "hourly_revenue"

# Each state partition writes checkpoint files on every batch, so use few partitions for this small state.
STATE_PARTITIONS_SETTING = "spark.tillwater.totalsPartitions"
_STATE_PARTITIONS = "4"


def minute_metrics(events: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Aggregate counts and amounts of all messages, valid or not, by ingestion minute.

    When streaming, a ``watermark_delay`` such as "1 day" lets Spark evict state that far behind the latest minute.
    """
    bucketed = events.withColumn(
        "start", to_instant(floor_minutes("ingestion_timestamp", 1))
    )
    if watermark_delay:
        bucketed = bucketed.withWatermark("start", watermark_delay)
    total_count = count("*")
    valid_count = count_if("is_valid")
    fraud_count = count_if(is_fraudulent())
    totals = bucketed.groupBy("start").agg(
        total_count.alias("total_transactions"),
        valid_count.alias("valid_transactions"),
        (total_count - valid_count).alias("invalid_transactions"),
        F.sum("amount").alias("total_amount"),
        avg("amount").alias("avg_amount"),
        fraud_count.alias("fraud_transactions"),
        (valid_count / total_count).alias("valid_rate"),
        (fraud_count / total_count).alias("fraud_rate"),
    )
    minute_label = substring_index(from_instant(col("start")).cast("string"), ":", 2)
    return totals.select(minute_label.alias("minute"), "*").drop("start")


def hourly_revenue(payments: DataFrame) -> DataFrame:
    """Aggregate message counts, successful revenue and fraud counts by event-time hour and currency."""
    total_count = count("*")
    fraud_count = count_if(is_fraudulent())
    return payments.groupBy(
        floor_minutes("transaction_timestamp", 60).alias("hour_start"), "currency"
    ).agg(
        total_count.alias("messages"),
        count_if(succeeded()).alias("successful_count"),
        sum_or_zero(when(succeeded(), to_money(col("amount")))).alias(
            "successful_amount"
        ),
        fraud_count.alias("fraud_count"),
        fraud_alert(fraud_count, total_count).alias("fraud_alert"),
    )


def start_minute_metrics(
    store: Store,
    events: DataFrame,
    every: float | None = None,
    watermark_delay: str | None = None,
    echo: bool = False,
) -> StreamingQuery:
    """Start a stream that upserts per-minute ingestion metrics. With ``echo``, also print the latest rows."""
    return _start_upsert_stream(
        store,
        MINUTE_METRICS,
        minute_metrics(events, watermark_delay),
        ["minute"],
        every,
        echo,
    )


def start_hourly_revenue(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Start a stream that upserts hourly revenue, updating past hours as late messages arrive."""
    totals = hourly_revenue(
        filter_on_time_payments(messages, "currency", "status", "amount", "is_fraud")
    )
    return _start_upsert_stream(
        store, HOURLY_REVENUE, totals, ["hour_start", "currency"], every
    )


def _start_upsert_stream(
    store: Store,
    name: str,
    totals: DataFrame,
    key_columns: list[str],
    every: float | None,
    echo: bool = False,
) -> StreamingQuery:
    """Upsert changed ``totals`` into a table partitioned by ``month_start``, derived from the first key column."""
    period_column = key_columns[0]
    totals = totals.withColumn("month_start", trunc(to_date(period_column), "month"))
    table = store.table(name, ["month_start"]).create(totals.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        current = upsert_within_partitions(table, batch.rows, key_columns)
        if echo:
            current.read().drop("month_start").orderBy(desc(period_column)).show(
                truncate=False
            )

    num_partitions = store.spark.conf.get(STATE_PARTITIONS_SETTING, _STATE_PARTITIONS)
    return start_stream(
        store,
        name,
        totals,
        upsert_batch,
        every,
        "update",
        {"spark.sql.shuffle.partitions": num_partitions},
    )
