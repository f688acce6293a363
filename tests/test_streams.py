"""Test that each stream's final output is independent of message order, batch boundaries and crashes."""

import logging
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import die_after, die_before, inject_commit_faults
from tests.support import (
    assert_same_table,
    make_message,
    collect_sorted,
    run_sql,
    run_checks_concurrently,
    write_export,
    write_parquet,
)
from tillwater import schemas
from tillwater.catalog import discover_queries, load_reference_sql
from tillwater.commands import STREAMS
from tillwater.learning import outcomes
from tillwater.models.live import MERGE_RULES
from tillwater.session import settings
from tillwater.sources.dataset import export_path, create_working_copy
from tillwater.sources.topic import FileTopic
from tillwater.streaming import (
    dedup,
    facts,
    metrics,
    risk,
    sessions,
    settlements,
    velocity,
)
from tillwater.streaming.ingest import IngestSettings
from tillwater.streaming.runtime import await_streams, log_progress

# Each stream's output table, keyed by the query whose reference SQL defines the expected result.
OUTPUTS = {
    "stream_customer_sessions": sessions.CUSTOMER_SESSIONS,
    "stream_settlement_tracking": settlements.SETTLEMENT_OUTCOMES,
    "stream_fact_upsert": facts.LIVE_FACTS,
    "stream_velocity_alerts": velocity.VELOCITY_ALERTS,
    "stream_dedup": dedup.DISTINCT_EVENTS,
    "stream_risk_lookup": risk.RISK_LOOKUPS,
    "stream_hourly_revenue": metrics.HOURLY_REVENUE,
    "stream_minute_metrics": metrics.MINUTE_METRICS,
}


def start_minute_metrics(store, messages, every):
    return metrics.start_minute_metrics(
        store, IngestSettings(broker_clock=True).apply(messages), every
    )


def run_stream_batches(store, output_table, *batches):
    """Write one file per batch to the store's topic, process all available data and return the output table."""
    topic = FileTopic(store.path("topic"), {"maxFilesPerTrigger": "1"})
    for batch in batches:
        file_stem = f"{batch[0]['kafka_partition']}-{batch[0]['kafka_offset']}"
        write_parquet(
            f"{topic.path}/{file_stem}.parquet", batch, schemas.MESSAGE_SCHEMA
        )
    await_streams(
        STREAMS.get(output_table, start_minute_metrics)(
            store, topic.stream(store.spark), None
        )
    )
    return store.table(output_table).read()


@pytest.fixture(scope="module")
def after_a_rough_ride(request, spark, awkward_dir):
    messages = pq.read_table(export_path(awkward_dir, "payment_messages")).to_pylist()
    random.Random(4).shuffle(messages)

    def check_crash_recovery(query_name):
        store = create_working_copy(
            spark, awkward_dir, "lake_transactions", "raw_transactions"
        )
        output_table = OUTPUTS[query_name]
        run_stream_batches(store, output_table, messages[0::3])
        for fault, batches in ((die_before, [messages[1::3]]), (die_after, [])):
            with pytest.raises(StreamingQueryException, match="died"):
                run_stream_batches(
                    inject_commit_faults(store, output_table, fault),
                    output_table,
                    *batches,
                )
        if output_table in MERGE_RULES:
            store.table(output_table).fold()
        expected = run_sql(
            awkward_dir, load_reference_sql(discover_queries()[query_name])
        )
        assert_same_table(
            run_stream_batches(store, output_table, messages[2::3]).select(
                *expected.column_names
            ),
            expected,
        )

    return run_checks_concurrently(request, check_crash_recovery)


@pytest.mark.parametrize("name", OUTPUTS)
def test_out_of_order_batches_with_crashes_match_reference_sql(
    after_a_rough_ride, name
):
    after_a_rough_ride[name].result()


def test_fraud_scoring_is_exactly_once_and_deterministic_after_crashes(
    spark, awkward_dir
):
    messages = pq.read_table(export_path(awkward_dir, "payment_messages")).to_pylist()
    store = create_working_copy(spark, awkward_dir, "raw_transactions")
    outcomes.train(store, outcomes.FRAUD, store.raw.read())
    run_stream_batches(store, risk.FRAUD_SCORES, messages[0::3])
    for fault, batches in ((die_before, [messages[1::3]]), (die_after, [])):
        with pytest.raises(StreamingQueryException, match="died"):
            run_stream_batches(
                inject_commit_faults(store, risk.FRAUD_SCORES, fault),
                risk.FRAUD_SCORES,
                *batches,
            )
    expected_df = discover_queries()["stream_fraud_scoring"](spark, awkward_dir)
    assert_same_table(
        run_stream_batches(store, risk.FRAUD_SCORES, messages[2::3]).drop(
            "arrival_date"
        ),
        expected_df,
    )


@pytest.mark.parametrize(
    "query", ["stream_customer_sessions", "stream_settlement_tracking"]
)
def test_keys_repeated_across_time_and_batches_match_reference_sql(
    store, tmp_path, query
):
    rng = random.Random(1)
    base_time = datetime(2025, 1, 20)
    messages = [
        make_message(
            (base_time - timedelta(hours=12 * rng.randrange(24))).isoformat(),
            timestamp=(
                base_time + timedelta(minutes=5 * rng.randrange(160))
            ).isoformat(),
            customer_id=(customer_id := rng.choice("ABCDEFGH")),
            transaction_id=f"{customer_id}{rng.randrange(7)}",
            status=rng.choice(["PENDING", "FAILED", "SUCCESS", None]),
        )
        for _ in range(360)
    ]
    output_table = OUTPUTS[query]
    run_stream_batches(store, output_table, messages[0::5], messages[1::5])
    store.table(output_table).fold()
    run_stream_batches(
        store, output_table, messages[2::5], messages[3::5], messages[4::5]
    )
    expected = run_sql(
        write_export(tmp_path, payment_messages=messages),
        load_reference_sql(discover_queries()[query]),
    )
    for _ in range(2):
        assert_same_table(
            store.table(output_table).read().select(*expected.column_names), expected
        )
        store.table(output_table).fold()


def test_late_event_merges_two_sessions_across_midnight(store):
    def make_attempt(event_time, transaction_id, status):
        return make_message(
            "2025-01-07T09:00:00",
            timestamp=f"2025-01-{event_time}:00",
            transaction_id=transaction_id,
            status=status,
        )

    columns = ("transactions", "failed_transactions", "has_success")
    initial_batch = [
        make_attempt("06T23:20", "a", "FAILED"),
        make_attempt("07T00:20", "a", "SUCCESS"),
        make_attempt("07T00:51", "c", None),
    ]
    assert (
        run_stream_batches(store, sessions.CUSTOMER_SESSIONS, initial_batch).count()
        == 3
    )
    merged_df = run_stream_batches(
        store, sessions.CUSTOMER_SESSIONS, [make_attempt("06T23:50", "b", "PENDING")]
    )
    assert collect_sorted(merged_df, *columns) == [(1, 0, False), (2, 1, True)]


def test_velocity_window_spanning_midnight_alerts_on_fifth_distinct_payment(store):
    def make_payments(event_time, transaction_ids):
        return [
            make_message(
                "2025-01-07T01:00:00",
                timestamp=f"2025-01-{event_time}",
                transaction_id=transaction_id,
            )
            for transaction_id in transaction_ids
        ]

    assert (
        run_stream_batches(
            store, velocity.VELOCITY_ALERTS, make_payments("06T23:55:00", "abcddd")
        ).count()
        == 0
    )
    (alert,) = run_stream_batches(
        store, velocity.VELOCITY_ALERTS, make_payments("07T00:04:59", "e")
    ).collect()
    assert (alert.window_start.isoformat(), alert.transactions, alert.merchants) == (
        "2025-01-06T23:55:00",
        5,
        1,
    )


def test_velocity_alerts_handle_max_timestamp(store):
    for transaction_id in ("first", "second"):
        sentinel = make_message(
            timestamp="9999-12-31T23:59:59", transaction_id=transaction_id
        )
        assert (
            run_stream_batches(store, velocity.VELOCITY_ALERTS, [sentinel]).count() == 0
        )


def test_pending_payment_becomes_overdue_as_stream_time_advances(store):
    def process_message(arrival_time, transaction_id, status):
        batch = [
            make_message(
                f"2025-01-{arrival_time}", transaction_id=transaction_id, status=status
            )
        ]
        return collect_sorted(
            run_stream_batches(store, settlements.SETTLEMENT_OUTCOMES, batch), "outcome"
        )

    assert process_message("06T10:00:00", "slow", "PENDING") == ["OPEN"]
    assert process_message("09T10:00:00", "other", "SUCCESS") == ["OPEN"]
    assert process_message("09T10:00:01", "other", "SUCCESS") == ["OVERDUE"]
    assert process_message("09T10:00:00", "slow", "FAILED") == ["FAILED"]


def test_state_partition_count_is_independent_of_session_shuffle_partitions(
    spark, store
):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        run_stream_batches(store, metrics.HOURLY_REVENUE, [make_message()])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    state_metadata_df = spark.read.format("state-metadata").load(
        store.checkpoint(metrics.HOURLY_REVENUE)
    )
    assert collect_sorted(state_metadata_df, "numPartitions") == [4]


def test_batch_is_retried_after_commit_conflict(store):
    def commit_after_concurrent_write(commit):
        store.table(metrics.HOURLY_REVENUE).commit()
        return commit()

    run_stream_batches(store, metrics.HOURLY_REVENUE, [make_message()])
    hourly_df = run_stream_batches(
        inject_commit_faults(
            store, metrics.HOURLY_REVENUE, commit_after_concurrent_write
        ),
        metrics.HOURLY_REVENUE,
        [make_message()],
    )
    assert collect_sorted(hourly_df, "messages") == [2]


@pytest.mark.parametrize(
    ("seconds", "source_metrics", "level"),
    [
        (300, {"maxOffsetsBehindLatest": "10000"}, logging.INFO),
        (301, {}, logging.WARNING),
        (1, {"maxOffsetsBehindLatest": "10001"}, logging.WARNING),
    ],
)
def test_slow_batch_or_high_offset_lag_logs_warning(
    caplog, seconds, source_metrics, level
):
    progress = {
        "name": "ingest",
        "batchId": 3,
        "numInputRows": 9,
        "sources": [{"metrics": source_metrics}],
    }
    with caplog.at_level(logging.INFO, "tillwater"):
        log_progress(progress | {"durationMs": {"triggerExecution": seconds * 1000}})
    assert [record.levelno for record in caplog.records] == [level]
