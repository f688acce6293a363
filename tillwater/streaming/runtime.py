"""Helpers to start, monitor, stop and restart streaming queries.

Every stream passes its micro-batches to a handler that commits them to tables. Spark replays
interrupted batches, so each handler must be idempotent.
"""

import logging
import signal
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwater.session import settings
from tillwater.sources.store import Store
from tillwater.sources.tables import ConcurrentChangeError, Table

log = logging.getLogger(__name__)

# A stream is lagging when its batch duration or message backlog exceeds these thresholds.
SLOW_BATCH_SECONDS = 300
BACKLOG_WARNING_THRESHOLD = 10_000

# Keep per-payment state in RocksDB on executor disks, and checkpoint only each batch's changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_POLL_SECONDS = 0.2
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. For a given checkpoint, ``stream_id`` is stable and ``number`` increases monotonically."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: Table, df: DataFrame, **metadata: object) -> None:
        """Append ``df`` to the table with ``metadata``, unless an earlier attempt already committed this batch."""
        last_batch_key = f"stream:{self.stream_id}"
        if table.snapshot().notes.get(last_batch_key, -1) < self.number:
            table.append(df, notes={last_batch_key: self.number, **metadata}, once=True)
        else:
            # Force evaluation, because streaming state is only updated when the batch is computed.
            self.rows.write.format("noop").mode("append").save()


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    commit_batch: Callable[[MicroBatch], object],
    every: float | None = None,
    output_mode: str = "append",
    state_settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the store.

    ``every`` is the trigger interval in seconds. If it is None, the stream processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cached batches are short-lived, and compressing them would cost more than decoding them did.
        # Each stream has its own session, so this setting does not affect other jobs.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        batch = MicroBatch(
            batch_df,
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )
        try:
            commit_batch(batch)
        except ConcurrentChangeError:
            log.warning(
                "Another job, such as a compaction, got ahead of batch %d of %s; redoing it.",
                batch_id,
                name,
            )
            commit_batch(batch)

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .queryName(store.checkpoint(name))
        .option("checkpointLocation", store.checkpoint(name))
        .trigger(**trigger)
    )
    # A stream copies the session config at startup, and its state settings are then fixed in the checkpoint.
    with _STREAM_START_LOCK, settings(stream_df.sparkSession, state_settings or {}):
        return writer.start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others and raise its exception."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def supervise_streams(
    queries: Sequence[StreamingQuery], grace_seconds: float = 60
) -> None:
    """Block until all queries finish, one fails, or SIGINT or SIGTERM is received. Re-raise any failure.

    In-flight batches get ``grace_seconds`` to finish. An interrupted batch is replayed on restart.
    """
    stop_requested = threading.Event()
    logged_batch_ids = {}
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while any(query.isActive for query in queries) and not _get_first_exception(
            queries
        ):
            if stop_requested.wait(_POLL_SECONDS):
                log.info("Stopping on a signal.")
                break
            _log_new_batches(queries, logged_batch_ids)
        if error := _get_first_exception(queries):
            raise error
    finally:
        _stop_between_batches(queries, grace_seconds)
        _log_new_batches(queries, logged_batch_ids)
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def log_progress(progress: Mapping) -> None:
    """Log a completed batch, at WARNING level if it was slow or Kafka reports a large backlog."""
    duration_seconds = progress["durationMs"]["triggerExecution"] / 1000
    backlog = max(
        int(source["metrics"].get("maxOffsetsBehindLatest", 0))
        for source in progress["sources"]
    )
    log.log(
        (
            logging.WARNING
            if duration_seconds > SLOW_BATCH_SECONDS
            or backlog > BACKLOG_WARNING_THRESHOLD
            else logging.INFO
        ),
        "%s: batch %d took %.1f seconds for %d messages, with a known backlog of %d.",
        progress["name"],
        progress["batchId"],
        duration_seconds,
        progress["numInputRows"],
        backlog,
    )


def _log_new_batches(
    queries: Sequence[StreamingQuery], logged_batch_ids: dict[str, int]
) -> None:
    for progress in filter(None, (query.lastProgress for query in queries)):
        if (
            progress["numInputRows"]
            and logged_batch_ids.get(progress["name"]) != progress["batchId"]
        ):
            logged_batch_ids[progress["name"]] = progress["batchId"]
            log_progress(progress)


def _stop_between_batches(
    queries: Sequence[StreamingQuery], grace_seconds: float
) -> None:
    deadline = time.monotonic() + grace_seconds
    for query in queries:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(_POLL_SECONDS)
        query.stop()


def _get_first_exception(queries: Sequence[StreamingQuery]) -> Exception | None:
    return next(filter(None, (query.exception() for query in queries)), None)
