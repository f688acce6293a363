"""Streaming ingestion from the Kafka topic into the lake, the dead-letter table and per-minute metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwater.functions.times import utc_now
from tillwater.operators.events import (
    PROCESSING_VERSION,
    select_accepted_rows,
    decode,
    rejected,
    stamp,
)
from tillwater.schemas import EVENT_FIELDS
from tillwater.sources.scratch import cached
from tillwater.sources.store import Store
from tillwater.streaming.metrics import start_minute_metrics
from tillwater.streaming.runtime import MicroBatch, start_stream

# Trigger intervals, in seconds, for the routing and metrics streams.
ROUTING_SECONDS = 30
METRICS_SECONDS = 60

# How far the cluster clock can move backwards before the watermark drops messages from the metrics.
_CLOCK_SKEW_TOLERANCE = "1 day"


@dataclass(frozen=True)
class IngestSettings:
    """Settings for message validation and ingestion metadata.

    ``broker_clock`` uses the Kafka timestamp as the ingestion time, which makes reprocessing
    deterministic. ``strict_timestamp`` also rejects messages with unparseable event times.
    """

    broker_clock: bool = False
    strict_timestamp: bool = False
    version: str = PROCESSING_VERSION

    def apply(
        self, messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
    ) -> DataFrame:
        """Decode and validate the messages, and add ingestion metadata."""
        ingestion_time = col("kafka_timestamp") if self.broker_clock else utc_now()
        return stamp(
            decode(messages, fields),
            ingestion_time,
            version=self.version,
            strict_timestamp=self.strict_timestamp,
        )


def start_routing(
    store: Store,
    messages: DataFrame,
    every: float | None = None,
    settings: IngestSettings = IngestSettings(),
) -> StreamingQuery:
    """Append each message exactly once to the lake or the dead-letter table, using a single source read."""

    def route_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append_once(store.lake, select_accepted_rows(batch_df))
            batch.append_once(store.dead_letters, rejected(batch_df))

    return start_stream(store, "ingest", settings.apply(messages), route_batch, every)


def start_ingest(
    store: Store,
    messages: DataFrame,
    every: float | None = None,
    metrics_every: float | None = None,
    settings: IngestSettings = IngestSettings(),
    echo_metrics: bool = False,
) -> list[StreamingQuery]:
    """Start the routing and metrics streams, each with its own checkpoint and trigger interval."""
    watermark_delay = None if settings.broker_clock else _CLOCK_SKEW_TOLERANCE
    return [
        start_routing(store, messages, every, settings),
        start_minute_metrics(
            store,
            settings.apply(messages, ["is_fraud"]),
            metrics_every,
            watermark_delay,
            echo_metrics,
        ),
    ]
