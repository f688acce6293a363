"""Streaming reconciliation of pending payments with their settlements, which may be read out of order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.payments import has_pending_status, has_final_status
from tillwater.models.live import SETTLEMENT_OUTCOMES, match_settlements
from tillwater.operators.events import valid_events
from tillwater.schemas import TOPIC_ORDER
from tillwater.sources.scratch import cached
from tillwater.sources.store import Store
from tillwater.streaming.runtime import MicroBatch, start_stream


def start_settlement_tracking(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Maintain one row per pending payment: settled within 72 hours, still OPEN, or OVERDUE.

    The latest Kafka timestamp seen is used as the current time, which avoids false alerts during catch-up.
    This high-water mark is stored in table metadata, so payments become overdue without rewriting their rows.
    """
    statuses = valid_events(messages, ["status"]).select(
        "transaction_id",
        "kafka_timestamp",
        when(has_pending_status(), col("kafka_timestamp")).alias("pending_at"),
        when(has_final_status(), struct(*TOPIC_ORDER, "status")).alias("settlement"),
    )
    outcomes_table = store.table(SETTLEMENT_OUTCOMES).create(
        match_settlements(statuses).schema
    )

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            if max_timestamp := batch_df.agg(F.max("kafka_timestamp")).first()[0]:
                high_water_mark = max(
                    max_timestamp,
                    datetime.fromisoformat(
                        outcomes_table.snapshot().notes.get(
                            "clock", max_timestamp.isoformat()
                        )
                    ),
                )
                status_updates = batch_df.dropna(
                    "all", subset=["pending_at", "settlement"]
                )
                batch.append_once(
                    outcomes_table, status_updates, clock=high_water_mark.isoformat()
                )

    return start_stream(store, SETTLEMENT_OUTCOMES, statuses, append_batch, every)
