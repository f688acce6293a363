"""Test lake ingestion and maintenance using synthetic payments."""

import csv
import io
import json
import random
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from tests.faults import die_after, die_before, inject_commit_faults
from tests.support import (
    run_sql_with_shared_terms,
    assert_same_table,
    make_event,
    make_df,
    make_message,
    collect_sorted,
    write_parquet,
)
from tillwater import schemas
from tillwater.functions.payments import VALIDATION_ERROR_MESSAGE
from tillwater.functions.times import current_utc_datetime
from tillwater.operators.events import decode
from tillwater.plans import lake
from tillwater.quality.profiling import detect_schema_drift
from tillwater.quality.queries import lake_inventory
from tillwater.session import settings
from tillwater.sources.card_history import parse_card_events, read_lines
from tillwater.sources.dataset import export_path, read_table
from tillwater.sources.tables import MissingTableError
from tillwater.sources.topic import FileTopic
from tillwater.streaming.ingest import IngestSettings, start_routing
from tillwater.streaming.queries import stream_ingest
from tillwater.streaming.runtime import await_streams

PROCESSING_TIME_COLUMNS = [
    "validation_timestamp",
    "ingestion_timestamp",
    "batch_timestamp",
]


def reference_decode(payload):
    try:
        parsed = json.loads(payload or "")
    except ValueError:
        parsed = None
    fields = {
        name: parsed.get(name) if isinstance(parsed, dict) else None
        for name in schemas.EVENT_FIELDS
    }
    return {
        name: None if value is None else str(value) for name, value in fields.items()
    } | {
        "amount": (
            float(fields["amount"]) if type(fields["amount"]) in (int, float) else None
        ),
        "is_fraud": fields["is_fraud"] if type(fields["is_fraud"]) is int else None,
    }


def reference_parse_timestamp(text):
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"[\d-]{10}[T ][\d:]{8}(\.\d{1,6})?", text)[0]
        )
    except (TypeError, ValueError):
        return None


def reference_ingest(record):
    row = reference_decode(record["payload"])
    amount = row["amount"]
    event_time = reference_parse_timestamp(row["timestamp"])
    is_valid = all(
        [
            row["transaction_id"],
            row["customer_id"],
            row["timestamp"],
            amount is not None and not amount <= 0,
        ]
    )
    return {
        **record,
        **row,
        "is_valid": is_valid,
        "error_reason": None if is_valid else VALIDATION_ERROR_MESSAGE,
        "processing_date": event_time,
        **{
            part: getattr(event_time, part, None)
            for part in ("year", "month", "day", "hour")
        },
        "data_source": "kafka_stream",
        "processing_version": "1.0",
    }


@pytest.fixture
def topic(tmp_path):
    return FileTopic(str(tmp_path / "topic"))


def publish_messages(topic, *messages):
    write_parquet(
        f"{topic.path}/from-{messages[0]['kafka_offset']}.parquet",
        list(messages),
        schemas.MESSAGE_SCHEMA,
    )


def run_routing(store, topic, **options):
    await_streams(
        start_routing(
            store, topic.stream(store.spark), settings=IngestSettings(**options)
        )
    )


def test_ingest_matches_reference_implementation(spark, data_dir):
    start_time = current_utc_datetime().replace(microsecond=0)
    actual = stream_ingest(spark, data_dir).toArrow()
    records = pq.read_table(export_path(data_dir, "payment_messages")).to_pylist()
    expected = pa.Table.from_pylist(
        [reference_ingest(record) for record in records],
        to_arrow_schema(schemas.INGESTED_SCHEMA),
    )
    assert actual.column_names == schemas.INGESTED_SCHEMA.names
    assert_same_table(
        actual.drop_columns(PROCESSING_TIME_COLUMNS),
        expected.drop_columns(PROCESSING_TIME_COLUMNS),
    )
    assert all(
        start_time <= timestamp <= current_utc_datetime()
        for name in PROCESSING_TIME_COLUMNS
        for timestamp in actual[name].to_pylist()
    )


def test_decode_matches_reference_on_fuzzed_payloads(spark):
    # Simulate corruption by replacing a few characters with a fragment of JSON syntax.
    rng = random.Random(6)
    valid_payload = json.dumps(make_event(extra=[1, {"amount": 2}]))
    fragments = [*'{}[],:"\\ \n0-x', "", "null", "NaN", "\\u00"]
    positions = [rng.randrange(len(valid_payload)) for _ in range(5000)]
    payloads = [
        valid_payload[:pos]
        + rng.choice(fragments)
        + valid_payload[pos + rng.choice([0, 1, 1, 9]) :]
        for pos in positions
    ]
    messages_df = make_df(
        spark, [{"payload": payload} for payload in payloads], schemas.MESSAGE_SCHEMA
    )
    expected = pa.Table.from_pylist(
        [reference_decode(payload) for payload in payloads],
        to_arrow_schema(schemas.EVENT_SCHEMA),
    )
    assert_same_table(decode(messages_df).select(*schemas.EVENT_FIELDS), expected)
    malformed_count = sum(not any(row.values()) for row in expected.to_pylist())
    assert collect_sorted(
        detect_schema_drift(messages_df).where("issue = 'not_object'"), "messages"
    ) == [malformed_count]


@pytest.mark.parametrize(
    ("ending", "issue"),
    [
        ("},null]} junk", ("not_object", None)),
        ('},null],"x":[1', ("not_object", None)),
        ('},{"amount":"guess"}]}', ("not_object", None)),
        ('}],"items":[{"transaction_id":"smuggled"}', ("not_object", None)),
        (',"meta":{"a":1,"a":2}}', ("unknown_key", "meta")),
    ],
)
def test_ingest_and_schema_drift_report_agree_on_valid_json_objects(
    spark, ending, issue
):
    # These synthetic suffixes try to escape the JSON wrapper used to parse payloads.
    messages_df = make_df(
        spark,
        [{"payload": json.dumps(make_event())[:-1] + ending}],
        schemas.MESSAGE_SCHEMA,
    )
    assert collect_sorted(detect_schema_drift(messages_df), "issue", "field_name") == [
        issue
    ]
    assert collect_sorted(decode(messages_df), "transaction_id") == [
        None if issue[0] == "not_object" else "T1"
    ]


@pytest.mark.parametrize(
    ("table", "fault"),
    [
        ("lake_transactions", die_before),
        ("dead_letters", die_before),
        ("dead_letters", die_after),
    ],
)
def test_restarted_ingest_writes_each_message_exactly_once(store, topic, table, fault):
    publish_messages(topic, make_message(offset=0), make_message(offset=1, amount=0))
    with pytest.raises(StreamingQueryException, match="died"):
        run_routing(inject_commit_faults(store, table, fault), topic)
    publish_messages(topic, make_message(offset=2), make_message(offset=3, amount=0))
    for _ in range(2):
        run_routing(store, topic)
        assert collect_sorted(store.lake.read(), "kafka_offset") == [0, 2]
        assert collect_sorted(store.dead_letters.read(), "kafka_offset") == [1, 3]


def test_replay_reroutes_messages_and_skips_those_not_yet_ingested(store, topic):
    publish_messages(
        topic,
        make_message("2025-01-06T10:00:00", offset=0, timestamp="soon"),
        make_message("2025-01-07T10:00:00", offset=1, timestamp="soon"),
        make_message("2025-01-06T23:59:00", offset=2),
        make_message("2025-01-06T10:00:00", partition=1, offset=3),
    )
    run_routing(store, topic, strict_timestamp=True)
    publish_messages(topic, make_message("2025-01-08T10:00:00", offset=4))

    def ingest_before_commit(commit):
        run_routing(store, topic)
        return commit()

    for replay_store in (
        store,
        inject_commit_faults(store, "lake_transactions", ingest_before_commit),
    ):
        lake.replay(replay_store, topic.read(store.spark), date(2025, 1, 7), "1.1")
    assert collect_sorted(store.lake.read(), "kafka_offset", "processing_version") == [
        (1, "1.1"),
        (2, "1.1"),
        (3, "1.0"),
        (4, "1.0"),
    ]
    assert collect_sorted(
        store.dead_letters.read(), "kafka_offset", "processing_version"
    ) == [(0, "1.0")]


def test_dead_letter_repair_is_idempotent(store, topic):
    unrepairable_messages = [
        make_message(offset=1, amount="-3"),
        make_message(offset=2, amount=5.0, customer_id=""),
    ]
    publish_messages(
        topic, make_message(offset=0, amount=" 12.50 "), *unrepairable_messages
    )
    run_routing(store, topic)
    for _ in range(2):
        lake.repair_dead_letters(store)
    assert collect_sorted(store.lake.read(), "amount", "is_valid", "error_reason") == [
        (12.5, True, None)
    ]
    expected = [
        (None, unrepairable_messages[0]["payload"]),
        (5.0, unrepairable_messages[1]["payload"]),
    ]
    assert collect_sorted(store.quarantine.read(), "amount", "payload") == expected


def test_replay_preserves_repaired_payments_without_repairing_others(store, topic):
    publish_messages(topic, make_message(offset=0, amount="12.50"))
    run_routing(store, topic)
    lake.repair_dead_letters(store)
    publish_messages(topic, make_message(offset=1, amount="3"))
    run_routing(store, topic)
    for _ in range(2):
        lake.replay(store, topic.read(store.spark), date(2025, 1, 6), "1.1")
        assert collect_sorted(store.lake.read(), "amount", "processing_version") == [
            (12.5, "1.1")
        ]
    assert collect_sorted(store.dead_letters.read(), "kafka_offset") == [0, 1]


def test_csv_lines_are_numbered_in_file_order_regardless_of_input_splits(
    spark, tmp_path
):
    lines = [f"line {i}" for i in range(300)]
    (tmp_path / "b.csv").write_text("\n".join(lines[100:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:100]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert collect_sorted(read_lines(spark, str(tmp_path))) == list(
            enumerate(lines, 1)
        )


def test_arbitrary_text_round_trips_through_csv_field(spark):
    rng, buffer = random.Random(7), io.StringIO()
    texts = [
        "".join(rng.choices([*'a ,"\\#\t\u00e9', "NULL"], k=rng.randint(1, 4)))
        for _ in range(2000)
    ]
    csv.writer(buffer).writerows([text] * 10 for text in texts)
    lines = [
        {"line_no": line_no, "csv_line": line}
        for line_no, line in enumerate(buffer.getvalue().splitlines())
    ]
    events_df = parse_card_events(
        make_df(spark, lines, schemas.CARD_HISTORY_SCHEMA), run_epoch=1
    )
    actual = collect_sorted(
        events_df, "kafka_offset", "timestamp", "merchant_name", "state"
    )
    assert actual == [(line_no, text, text, text) for line_no, text in enumerate(texts)]


def test_backfill_is_idempotent_per_run_epoch(spark, store, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "card_history")
    for run_epoch in (1000, 1000, 2000):
        lake.backfill_card_history(store, lines_df, run_epoch)
    assert Counter(
        collect_sorted(store.ingested(), "kafka_partition")
    ) == dict.fromkeys((-1000, -2000), lines_df.count())


def test_compaction_merges_files_of_closed_dates_and_preserves_rows(
    spark, store, awkward_dir
):
    df = read_table(spark, awkward_dir, "lake_transactions")
    for _ in range(2):
        store.lake.append(df)
    report = lake.compact_closed_dates(store.lake, date(2024, 12, 27))
    assert_same_table(store.lake.read(), df.union(df))
    expected_sql = """
        SELECT year, month, day, coalesce(partition_date < DATE '2024-12-27', false) AS is_closed,
            2 * count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
            2::BIGINT AS files_before, if(is_closed, 1, 2)::BIGINT AS files_after
        FROM lake GROUP BY year, month, day, is_closed
    """
    assert_same_table(report, run_sql_with_shared_terms(awkward_dir, expected_sql))


def test_inventory_counts_rows_and_data_files_per_date(spark, store, awkward_dir):
    store.lake.append(read_table(spark, awkward_dir, "lake_transactions"))
    committed_files = list(Path(store.lake.path).rglob("part-*.parquet"))
    store.lake.stage(make_df(spark, [{"transaction_id": "never committed"}]))
    inventory = lake_inventory(spark, store.root).toArrow()
    expected_sql = """
        SELECT year, month, day, count(*) AS row_count, count(DISTINCT transaction_id) AS transactions,
            min(ingestion_timestamp) AS first_ingested, max(ingestion_timestamp) AS last_ingested
        FROM lake GROUP BY ALL
    """
    assert_same_table(
        inventory.drop_columns(["file_count", "total_bytes"]),
        run_sql_with_shared_terms(awkward_dir, expected_sql),
    )
    assert sum(inventory["file_count"].to_pylist()) == len(committed_files)
    assert sum(inventory["total_bytes"].to_pylist()) == sum(
        file.stat().st_size for file in committed_files
    )


def test_inventory_fails_on_missing_or_empty_lake(spark, store, empty_dir):
    for folder in (store.root, empty_dir):
        with pytest.raises(MissingTableError):
            lake_inventory(spark, folder)
