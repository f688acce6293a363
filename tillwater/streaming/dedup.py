"""Streaming deduplication of resent events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.payments import event_fingerprint
from tillwater.functions.times import event_time
from tillwater.operators.events import valid_events
from tillwater.schemas import EVENT_FIELDS
from tillwater.sources.store import Store
from tillwater.streaming.runtime import ROCKSDB_STATE_CONFIG, MicroBatch, start_stream

DISTINCT_EVENTS = "distinct_events"


def start_dedup(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Start a stream that appends each distinct valid event once, however late its duplicates arrive.

    The state store retains every event's 32-byte fingerprint indefinitely, because a watermark would
    drop late events. Each micro-batch looks up only its own fingerprints.
    """
    events_df = valid_events(messages).select(
        *EVENT_FIELDS,
        event_fingerprint().alias("fingerprint"),
        to_date(event_time()).alias("event_date")
    )
    deduped_df = events_df.dropDuplicates(["fingerprint"]).drop("fingerprint")
    table = store.table(DISTINCT_EVENTS, ["event_date"]).create(deduped_df.schema)

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(table, batch.rows)

    return start_stream(
        store,
        DISTINCT_EVENTS,
        deduped_df,
        append_batch,
        every,
        state_settings=ROCKSDB_STATE_CONFIG,
    )
