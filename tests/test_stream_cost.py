"""Test that I/O for a small micro-batch stays roughly constant when the stream's history grows tenfold."""

from datetime import datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pytest

from tests.support import make_message, write_parquet
from tillwater import schemas
from tillwater.commands import STREAMS
from tillwater.models.live import MERGE_RULES
from tillwater.sources.topic import FileTopic
from tillwater.streaming.dedup import DISTINCT_EVENTS


def generate_messages(indices):
    """Yield synthetic messages one second apart. Every third is from the same customer, who is therefore never idle."""
    for i in indices:
        timestamp = (datetime(2025, 1, 6) + timedelta(seconds=i)).isoformat()
        # Every tenth message settles a much older payment.
        is_settlement = i % 10 == 0
        yield make_message(
            timestamp,
            timestamp=timestamp,
            transaction_id=sha256(
                str(i // 7 if is_settlement else i).encode()
            ).hexdigest(),
            customer_id=f"C{i % 997}" if i % 3 else "UNKNOWN",
            status="SUCCESS" if is_settlement else "PENDING",
        )


def measure_batch_io_bytes(query, store, indices):
    """Process one more batch and return the bytes Spark read from and wrote to storage, including checkpoints."""

    def get_io_counters():
        statistics = store.spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return [
            sum(fs_stats.getBytesRead() for fs_stats in statistics),
            sum(fs_stats.getBytesWritten() for fs_stats in statistics),
        ]

    baseline = get_io_counters()
    staging_path = Path(store.path("draft.parquet"))
    write_parquet(
        staging_path, list(generate_messages(indices)), schemas.MESSAGE_SCHEMA
    )
    staging_path.rename(Path(store.path("topic"), f"{indices[0]}.parquet"))
    for _ in range(2):
        query.processAllAvailable()
    return [
        after - before
        for after, before in zip(get_io_counters(), baseline, strict=True)
    ]


@pytest.mark.parametrize("output", [DISTINCT_EVENTS, *MERGE_RULES])
def test_batch_io_is_stable_when_history_grows_tenfold(store, output):
    Path(store.path("topic")).mkdir(parents=True)
    query = STREAMS[output](
        store, FileTopic(store.path("topic")).stream(store.spark), 0.1
    )
    try:
        batches = [
            range(3000),
            range(3000, 3050),
            range(3050, 30_000),
            range(30_000, 30_050),
        ]
        _, early_batch_io, large_batch_io, late_batch_io = [
            measure_batch_io_bytes(query, store, indices) for indices in batches
        ]
    finally:
        query.stop()
    for direction in (0, 1):
        assert 0 < late_batch_io[direction] <= 1.3 * early_batch_io[direction]
    assert large_batch_io[1] > 2 * early_batch_io[1]
