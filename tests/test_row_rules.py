"""Tests for row-level parsing, validation and transformation rules. The malformed inputs are synthetic."""

import hashlib
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, isnull, lit

from tests.support import make_event, make_df, ingested, make_message
from tillwater import schemas
from tillwater.functions.money import percentage, amount_bucket, to_money
from tillwater.functions.payments import VALIDATION_ERROR_MESSAGE, event_fingerprint
from tillwater.functions.times import (
    event_time,
    floor_minutes,
    from_instant,
    timestamp_literal,
    to_instant,
)
from tillwater.models.staging import enriched_transactions, staged_merchants
from tillwater.operators.events import decode, stamp
from tillwater.sources.topic import KafkaTopic, from_kafka_records


def evaluate_column(spark, column, field_name, values):
    """Evaluate ``column`` with ``field_name`` set to each of ``values``, returning results in input order."""
    return [
        row[0]
        for row in make_df(spark, [{field_name: value} for value in values])
        .select(column)
        .collect()
    ]


def decode_to_tuples(spark, payloads, *fields):
    messages_df = make_df(
        spark,
        [make_message() | {"payload": payload} for payload in payloads],
        schemas.MESSAGE_SCHEMA,
    )
    return [tuple(row) for row in decode(messages_df, fields).select(*fields).collect()]


def test_to_money_rounds_decimal_representation_half_up(spark):
    rng = random.Random(1)
    amounts = [2.675, 1.005, -2.675, 0.004, 99999999.99] + [
        rng.randrange(10**10) / 1000 for _ in range(3000)
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert (
        evaluate_column(spark, to_money(col("amount")), "amount", amounts) == expected
    )


def test_to_money_returns_null_for_non_finite_or_overflowing_amounts(spark):
    amounts = [math.nan, math.inf, 99999999.995, -1e8, None]
    assert (
        evaluate_column(spark, to_money(col("amount")), "amount", amounts) == [None] * 5
    )


def test_amount_bucket_uses_unrounded_amount(spark):
    cases = {
        99.999: "small",
        100.0: "medium",
        1000.0: "medium",
        1000.001: "large",
        math.nan: "large",
        None: "large",
    }
    assert evaluate_column(
        spark, amount_bucket(col("amount")), "amount", cases
    ) == list(cases.values())


def test_percentage_rounds_half_up(spark):
    cases = {
        (201, 20_000): 1.01,
        (1, 32): 3.13,
        (1, 3): 33.33,
        (0, 0): None,
        (10**13, 3 * 10**13): 33.33,
    }
    columns = [
        percentage(lit(numerator).cast("long"), lit(denominator).cast("long"))
        for numerator, denominator in cases
    ]
    assert list(spark.range(1).select(*columns).first()) == list(cases.values())


def test_event_time_parses_only_complete_timestamps_without_time_zone(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2024-03-10 02:30:00.5",
        "0001-01-01T00:00:00.000001",
    ]
    invalid = [
        "2023-02-29T10:00:00",
        "2024-03-10",
        "2024-03-10T10:00",
        "2024-03-10T10:00:00Z",
        "",
        None,
    ]
    invalid += [
        " 2024-03-10T10:00:00",
        "2024-03-10T10:00:00\n",
        "2024-03-10T10:00:00.1234567",
        "2024-3-1 1:00:00",
    ]
    expected = [datetime.fromisoformat(text) for text in valid] + [None] * len(invalid)
    assert (
        evaluate_column(spark, event_time(), "timestamp", valid + invalid) == expected
    )


def test_timestamp_functions_ignore_session_time_zone_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 44, 59, 999999)
    row = (
        spark.range(1)
        .select(
            from_instant(to_instant(timestamp_literal(timestamp))),
            floor_minutes(timestamp_literal(timestamp), 5),
        )
        .first()
    )
    assert list(row) == [timestamp, datetime(2024, 3, 10, 2, 40)]


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    valid = '{"city": "Northam", "amount": 1}'
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        f"{valid}]",
    ]
    malformed += [
        valid.replace('"', "'"),
        valid.replace("1", "Infinity"),
        valid.replace("1", '1, "other": tru'),
    ]
    malformed += [
        f"{valid},{valid}]}}",
        f"{valid},7",
        valid.replace("th", "\n"),
        valid.replace("th", "\\x"),
    ]
    assert (
        decode_to_tuples(spark, [f" {valid}\n", *malformed], "city", "amount")
        == [("Northam", 1.0)] + [(None, None)] * 16
    )
    assert decode_to_tuples(spark, malformed, "amount") == [(None,)] * 16


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"amount": "12", "is_fraud": 1, "city": 7}': (None, 1, "7"),
        '{"amount": "NaN", "is_fraud": true, "city": "INF"}': (None, None, "INF"),
        '{"amount": 1e2, "is_fraud": 1.0, "City": "x"}': (100.0, None, None),
        '{"amount": {"value": 1}, "is_fraud": 3000000000, "city": " é "}': (
            None,
            None,
            " é ",
        ),
    }
    assert decode_to_tuples(spark, cases, "amount", "is_fraud", "city") == list(
        cases.values()
    )


def test_validation_requires_ids_timestamp_and_positive_amount(spark):
    valid_cases = [
        {},
        {"amount": math.nan},
        {"customer_id": " "},
        {"merchant_name": None},
        {"timestamp": "soon"},
    ]
    invalid_cases = [
        {field: blank}
        for field in ("transaction_id", "customer_id", "timestamp")
        for blank in (None, "")
    ]
    invalid_cases += [{"amount": amount} for amount in (None, 0.0, -0.01)]
    events_df = decode(
        make_df(
            spark,
            [make_message(**overrides) for overrides in valid_cases + invalid_cases],
            schemas.MESSAGE_SCHEMA,
        )
    )

    def run_validation(**options):
        validated_df = stamp(events_df, col("kafka_timestamp"), **options)
        return [
            tuple(row)
            for row in validated_df.select(
                "is_valid", "error_reason", isnull("payload")
            ).collect()
        ]

    valid = (True, None, True)
    invalid = (False, VALIDATION_ERROR_MESSAGE, False)
    assert run_validation() == [valid] * 5 + [invalid] * 9
    assert run_validation(strict_timestamp=True) == [valid] * 4 + [invalid] * 10


def test_enrichment_derives_sunday_based_day_of_week_and_time_of_day(spark):
    timestamps = [f"2025-01-05T{hour:02}:00:00" for hour in (5, 6, 11, 12, 17, 18)] + [
        "2025-01-11T23:59:59",
        "soon",
    ]
    rows = enriched_transactions(
        make_df(spark, [ingested(timestamp=timestamp) for timestamp in timestamps])
    ).collect()
    assert [row.day_of_week for row in rows] == [0] * 6 + [6, None]
    expected_periods = [
        "night",
        "morning",
        "morning",
        "afternoon",
        "afternoon",
        "evening",
        "evening",
        "night",
    ]
    assert [row.time_of_day for row in rows] == expected_periods


def test_merchant_with_null_category_is_staged_but_never_matched(spark):
    raw_df = make_df(
        spark,
        [
            ingested(merchant_category=None),
            ingested(is_valid=False),
            ingested(merchant_name=None),
        ],
    )
    hash_inputs = ["Tea House-_dbt_utils_surrogate_key_null_", "Tea House-Food"]
    staged_ids = {row.merchant_id for row in staged_merchants(raw_df).collect()}
    assert staged_ids == {
        hashlib.md5(text.encode()).hexdigest() for text in hash_inputs
    }
    assert [row.merchant_id for row in enriched_transactions(raw_df).collect()] == [
        None,
        None,
    ]


def test_fingerprints_match_if_and_only_if_events_are_equal(spark):
    distinct_cases = [
        {"city": None, "state": "a"},
        {"city": "a", "state": None},
        {"city": "a", "state": ""},
    ]
    distinct_cases += [{"amount": math.nan}, {"amount": None}, {"amount": 0.0}]
    events_df = make_df(
        spark,
        [
            make_event(**overrides)
            for overrides in [*distinct_cases, {"amount": math.nan}, {"amount": -0.0}]
        ],
    )
    assert events_df.select(event_fingerprint()).distinct().count() == len(
        distinct_cases
    )


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        "SELECT 5L AS offset, 2 AS partition, timestamp_seconds(60) AS timestamp, encode('{}', 'utf-8') AS value"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, [], schemas.MESSAGE_SCHEMA).dtypes
    assert tuple(messages_df.first()) == (5, 2, datetime(1970, 1, 1, 0, 1), "{}")


def test_kafka_topic_options_override_defaults():
    topic = KafkaTopic(
        "broker.example.test:9092", options={"startingOffsets": "earliest"}
    )
    assert topic.reader_options(startingOffsets="latest") == {
        "kafka.bootstrap.servers": "broker.example.test:9092",
        "subscribe": "transactions",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "1000000",
        "startingOffsets": "earliest",
    }
