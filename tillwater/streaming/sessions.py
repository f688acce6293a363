"""Streaming sessionization of each customer's payment attempts.

Spark's session windows cannot count distinct IDs or emit open sessions, and they sort each customer's
rows in a single task. Instead, each batch appends partial sessions to a live table, which merges them.
The state store tracks the 30-minute buckets in which each transaction was seen, so partial sessions
carry only count deltas and a session is never recounted, regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    current_timestamp,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.payments import failed, succeeded
from tillwater.functions.times import floor_minutes
from tillwater.models.live import CUSTOMER_SESSIONS, SESSION_GAP_MINUTES, join_sessions
from tillwater.sources.store import Store
from tillwater.streaming.payments import filter_on_time_payments
from tillwater.streaming.runtime import ROCKSDB_STATE_CONFIG, MicroBatch, start_stream


def start_customer_sessions(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Start a stream that maintains the sessions table. A late message may extend a session or merge two."""
    attempts = filter_on_time_payments(
        messages, "customer_id", "transaction_id", "status"
    )
    timestamp = col("transaction_timestamp")
    single_event_sessions = attempts.select(
        "customer_id",
        inline(
            array(_build_partial_session(timestamp, timestamp, has_success=succeeded()))
        ),
    )
    partial_sessions = single_event_sessions.union(_compute_count_deltas(attempts))
    sessions_table = store.table(CUSTOMER_SESSIONS).create(
        join_sessions(partial_sessions).schema
    )

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(sessions_table, batch.rows)

    return start_stream(
        store,
        CUSTOMER_SESSIONS,
        partial_sessions,
        append_batch,
        every,
        "update",
        ROCKSDB_STATE_CONFIG,
    )


def _compute_count_deltas(attempts: DataFrame) -> DataFrame:
    """Return partial sessions that retract the previous counts and add the current ones for each updated transaction."""
    transaction_key = ["customer_id", "transaction_id"]
    timestamp = col("transaction_timestamp")
    # In a streaming query this is the batch timestamp, which stays the same when a batch is replayed.
    batch_timestamp = current_timestamp()
    events_by_transaction = (
        attempts.withColumns(
            {"slot": floor_minutes(timestamp, SESSION_GAP_MINUTES), "failed": failed()}
        )
        .dropDuplicates([*transaction_key, "slot", "failed"])
        .withColumn("batch", batch_timestamp)
        .groupBy(*transaction_key)
        .agg(
            sort_array(
                collect_list(struct(timestamp.alias("time"), "failed", "batch"))
            ).alias("sightings")
        )
    )
    deltas = []
    for events, sign in (
        (col("sightings"), 1),
        (F.filter("sightings", lambda event: event.batch != batch_timestamp), -1),
    ):
        failures = F.filter(events, lambda event: event.failed)
        deltas += [
            _build_session_deltas(events.time, "transactions", sign),
            _build_session_deltas(failures.time, "failed_transactions", sign),
        ]
    return events_by_transaction.select("customer_id", inline(concat(*deltas)))


def _build_session_deltas(timestamps: Column, count_column: str, sign: int) -> Column:
    """Build deltas that add ``sign`` to ``count_column`` once per session containing any of the sorted ``timestamps``."""
    event_deltas = transform(
        timestamps,
        lambda timestamp: _build_partial_session(
            timestamp, timestamp, **{count_column: sign}
        ),
    )
    next_timestamps = F.filter(timestamps, lambda _, index: index > 0)
    corrections = zip_with(
        timestamps,
        next_timestamps,
        lambda start, end: _build_partial_session(
            start, end, is_correction=True, **{count_column: -sign}
        ),
    )
    return concat(event_deltas, F.slice(corrections, 1, size(next_timestamps)))


def _build_partial_session(start: Column, end: Column, **values: object) -> Column:
    values = {
        "transactions": 0,
        "failed_transactions": 0,
        "has_success": False,
        "is_correction": False,
        **values,
    }
    columns = {"session_start": start, "session_end": end, **values}
    return struct(*[lit(value).alias(name) for name, value in columns.items()])
