"""A small synthetic export covering the edge cases that the tables' data contracts allow.

Values are drawn from small pools so that ties, nulls and boundary values are common. The data is
skewed: one customer, one merchant and one transaction id each account for a large share of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_event, ingested, make_message

# Gaps between events, chosen to fall on or right next to the thresholds used by the queries.
EVENT_GAPS_SECONDS = [
    0,
    0,
    0.5,
    30,
    60,
    60,
    60.000001,
    300,
    600,
    600.5,
    1800,
    1800.000001,
    3600,
    7200,
    86400,
]
ARRIVAL_DELAYS_SECONDS = [
    0,
    0,
    0,
    30,
    30,
    3600,
    72 * 3600,
    72 * 3600 + 1,
    9 * 86400,
    -7200,
]

EDGE_CASE_AMOUNTS = [
    0.004,
    2.675,
    99.999,
    100.0,
    1000.0,
    1000.001,
    99999999.999,
    float("nan"),
    0.0,
    -5.0,
    None,
]
FIELD_VALUE_POOLS = {
    "customer_name": ["Ada", "Ada", "Ada", "Åda", "", None],
    "merchant_name": ["Hub"] * 8
    + ["hub", "Hub ", "a-b", "a", "\U0001f600", "\uff5e", "", None],
    "merchant_category": ["Food", "Food", "Food", "c", "b-c", "", None],
    "amount": [20.0] * 14 + EDGE_CASE_AMOUNTS,
    "payment_method": ["UPI", "UPI", "Card", "NetBanking", "Wallet", "upi", None],
    "status": ["SUCCESS"] * 5
    + ["FAILED", "FAILED", "PENDING", "PENDING", "SUCCESS ", None],
    "failure_reason": [
        " No Funds ",
        "no funds\ntrace",
        "\nlate",
        "PIN",
        "Limit",
        "Busy",
        "Frozen",
        "",
        None,
    ],
    "state": ["North", "North", "South", None],
    "country": ["India"] * 5 + ["USA", None],
    "currency": ["INR"] * 6 + ["USD", None],
    "device_type": ["App", "Web", None],
    "is_fraud": [0] * 6 + [1, 1, 1, 2, None],
}
INVALID_TIMESTAMPS = [
    "2024-12-20",
    "2024-02-30T10:00:00",
    "2024-12-20T24:00:00",
    "2024-12-28T10:00:00Z",
    "soon",
    "",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    "{}",
    "ping",
    '{"amount": 5',
    '{"amount": 5} x',
    '[{"amount": 5}]',
]
MISTYPED_FIELDS = [
    {"amount": " 12.50 "},
    {"amount": "7"},
    {"amount": "-3"},
    {"amount": "0.00"},
    {"amount": "NaN"},
    {"amount": 12},
    {"amount": True},
    {"is_fraud": "1"},
    {"is_fraud": 1.0},
    {"customer_id": 4111},
    {"Amount": 3, "extra": {"amount": 1}},
]
CARD_CSV_LINES = [
    "trans_date_trans_time,cc_num,merchant,category,amt,first,last,city,state,is_fraud",
    "2024-10-01 08:00:00,9900,Shop,fuel,12.5,Ada,Quill,Northam,ZA,1",
    "2024-10-01 08:00:00,9900,Shop,fuel,12.5,Ada,Quill,Northam,ZA,1",
    '2024-10-02 08:00:00,9901,"Shop, ""Two""",fuel,7, Éva ,"Quill, Jr",Northam,ZA,yes',
    "yesterday,9902,Back\\slash,fuel,1e2,,Quill,,,",
    "2024-10-03 08:00:00,9903,Shop,fuel,-1,Ada,,Northam,ZA,0",
    "2024-10-03 08:00:00,9903,Shop,fuel,tbd,Ada,Quill,Northam,ZA,0",
    "2024-10-03 08:00:00,9903,Shop,fuel,5,Ada,Quill,Northam,ZA,0,",
    "2024-10-03 08:00:00,9903,Shop,fuel,5,Ada,Quill,Northam,ZA",
    ',"",,,,,,,,',
    "",
    " ",
    None,
]


def tables(seed=1):
    """Generate the rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = (
        _generate_raw_rows(rng, datetime(2024, 11, 30), 450)
        + _build_linked_accounts()
        + _build_purchase_attempts()
    )
    recent_rows = _generate_raw_rows(rng, datetime(2024, 12, 22), 220)
    required_fields = ("transaction_id", "customer_id", "timestamp", "amount")
    lake_rows = [
        row
        for row in recent_rows + raw_rows[300:450]
        if row["is_valid"] and None not in map(row.get, required_fields)
    ]
    dead_letters = [
        row | {"is_valid": False, "error_reason": "rejected"}
        for row in recent_rows
        if row not in lake_rows
    ]
    dead_letters.append(
        dead_letters[0] | dict.fromkeys(make_event()) | {"kafka_offset": 10**6}
    )
    return {
        "raw_transactions": raw_rows + rng.sample(raw_rows, 25),
        "lake_transactions": lake_rows
        + lake_rows[:5]
        + [lake_rows[7] | {"ingestion_timestamp": datetime(2025, 1, 5, 23)}],
        "dead_letters": dead_letters + dead_letters[:2],
        "payment_messages": _generate_messages(rng),
        "card_history": [
            {"line_no": line_no, "csv_line": line}
            for line_no, line in enumerate(CARD_CSV_LINES, 1)
        ],
        "bank_settlements": _generate_bank_settlements(rng),
        "load_audit": _build_audit_rows(),
    }


def _generate_events(rng, start_time, num_events):
    """Yield ``(broker arrival time, event)`` pairs in event-time order."""
    event_time = start_time
    for i in range(num_events):
        event_time += timedelta(seconds=rng.choice(EVENT_GAPS_SECONDS))
        customer_id = rng.choice(
            ["busy"] * 7 + [f"C{rng.randrange(30)}"] * 4 + ["", None]
        )
        valid_timestamp = event_time.isoformat(rng.choice("T "))
        yield event_time + timedelta(
            seconds=rng.choice(ARRIVAL_DELAYS_SECONDS)
        ), make_event(
            transaction_id=rng.choice(
                [f"T{i}"] * 10 + [f"T{i - 3}"] * 4 + ["resent"] * 4 + ["", None]
            ),
            customer_id=customer_id,
            customer_email=rng.choice(
                [f"{customer_id}@example.test"] * 12 + [" C1@Example.test", "", None]
            ),
            ip_address=rng.choice(
                ["gateway", "gateway", f"home of {customer_id}", "", None]
            ),
            timestamp=(
                valid_timestamp
                if rng.random() < 0.93
                else rng.choice(INVALID_TIMESTAMPS)
            ),
            **{name: rng.choice(pool) for name, pool in FIELD_VALUE_POOLS.items()},
        )


def _generate_raw_rows(rng, start_time, num_rows):
    rows = [
        ingested(
            arrival_time.replace(second=0, microsecond=0).isoformat(),
            kafka_timestamp=arrival_time,
            kafka_partition=rng.choice([0, 0, 0, 0, 1]),
            is_valid=rng.random() < 0.95,
            **fields,
        )
        for arrival_time, fields in _generate_events(rng, start_time, num_rows)
    ]
    return [
        row
        | rng.choice(
            [{}] * 30 + [{"day": None}, {"year": None}, {"month": 2, "day": 30}]
        )
        for row in rows
    ]


def _build_linked_accounts():
    """Build a chain of accounts linked alternately by email and IP address, with fraud at both ends."""
    customer_ids = "EBGADCF"
    return [
        ingested(
            "2024-12-10T12:00:00",
            transaction_id=f"chain{i}",
            customer_id=customer_id,
            customer_email=f"pair{i // 2}@example.test",
            ip_address=f"pair{(i + 1) // 2}@example.test",
            timestamp="2024-12-10T11:00:00",
            is_fraud=int(customer_id in "EF"),
        )
        for i, customer_id in enumerate(customer_ids)
    ]


def _build_purchase_attempts():
    """Build failed and successful payments at a new merchant, on and around the retry and double-charge thresholds."""
    attempts = [
        (0, "FAILED"),
        (0, "SUCCESS"),
        (0, "SUCCESS"),
        (60, "SUCCESS"),
        (60, "FAILED"),
        (59, "FAILED"),
    ]
    attempts += [
        (660, "SUCCESS"),
        (660, "SUCCESS"),
        (720.000001, "SUCCESS"),
        (800, "FAILED"),
        (1400.5, "SUCCESS"),
    ]
    return [
        ingested(
            "2024-12-27T12:00:00",
            transaction_id=f"try{9 - i}",
            merchant_name="Newcomer",
            status=status,
            timestamp=(datetime(2024, 12, 27) + timedelta(seconds=seconds)).isoformat(),
        )
        for i, (seconds, status) in enumerate(attempts)
    ]


def _generate_messages(rng):
    messages = []
    for offset, (arrival_time, fields) in enumerate(
        _generate_events(rng, datetime(2024, 12, 30), 320)
    ):
        fields |= rng.choice([{}] * 50 + MISTYPED_FIELDS)
        fields.pop(rng.choice([None] * 20 + ["city", "amount"]), None)
        payload = (
            json.dumps(fields)
            if rng.random() < 0.94
            else rng.choice(MALFORMED_PAYLOADS)
        )
        messages.append(
            make_message(arrival_time.isoformat(), offset % 2, offset)
            | {"payload": payload}
        )
        if rng.random() < 0.1:
            resent_payload = json.dumps(dict(reversed(fields.items())), indent=1)
            messages.append(
                messages[-1] | {"kafka_partition": 2, "payload": resent_payload}
            )
    return messages + [
        make_message(
            "2025-01-07T01:00:00",
            3,
            i,
            transaction_id=f"burst{i}",
            timestamp=f"2025-01-07T00:0{i}:00",
        )
        for i in range(7)
    ]


def _generate_bank_settlements(rng):
    return [
        {
            "settlement_id": settlement_id,
            "transaction_id": rng.choice(
                [f"T{rng.randrange(450)}"] * 8 + ["resent", None]
            ),
            "settled_date": rng.choice([date(2024, 12, 20), date(2024, 12, 21), None]),
            "amount": rng.choice(
                [Decimal("20.00")] * 4 + [Decimal("10.00"), Decimal("-20.00"), None]
            ),
            "currency": rng.choice(FIELD_VALUE_POOLS["currency"]),
        }
        for settlement_id in range(300)
    ]


def _build_audit_rows():
    attempts = [
        ("raw_transactions", (2024, 12, 5), 40, "SUCCESS"),
        ("raw_transactions", (2024, 12, 28), 0, "SUCCESS"),
        ("raw_transactions", (2024, 12, 29), 0, "FAILED"),
        ("other_table", (2025, 1, 9), 5, "SUCCESS"),
        ("raw_transactions", (2024, 12, 26), None, "SUCCESS"),
        ("raw_transactions", (2025, 2, 30), 9, "SUCCESS"),
        ("raw_transactions", (2025, 1, 3), 9, None),
        ("raw_transactions", (None, None, None), 0, "FAILED"),
    ]
    return [
        {
            "id": 2 * i + 1,
            "table_name": table_name,
            **dict(
                zip(
                    ("last_loaded_year", "last_loaded_month", "last_loaded_day"),
                    date_parts,
                )
            ),
            "load_timestamp": datetime(2024, 12, 20 + i, 2),
            "rows_loaded": rows_loaded,
            "status": status,
        }
        for i, (table_name, date_parts, rows_loaded, status) in enumerate(attempts)
    ]
