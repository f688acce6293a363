"""Test reports against hand-calculated results for a few synthetic payments."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_table, ingested, collect_sorted, write_export
from tillwater.analytics.ledger import close_days, build_postings
from tillwater.catalog import discover_queries
from tillwater.plans.build import filter_ingested_before
from tillwater.sources.dataset import read_raw


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, raw_rows=(), bank_rows=(), **tables):
        settlements = [
            {
                "settlement_id": settlement_id,
                "transaction_id": transaction_id,
                "settled_date": december(day),
                "amount": Decimal(amount),
                "currency": currency,
            }
            for settlement_id, (transaction_id, day, amount, currency) in enumerate(
                bank_rows
            )
        ]
        export_dir = write_export(
            tmp_path,
            raw_transactions=list(raw_rows),
            bank_settlements=settlements,
            **tables,
        )
        return discover_queries()[name](spark, export_dir)

    return run_report


def december(day):
    return date(2024, 12, day)


def paid(name, day, amount=10, seen=None, **overrides):
    """Return a payment record for ``day`` in December, ingested on day ``seen`` (the same day by default)."""
    event_time = f"{december(day)}T10:00:00"
    ingested_at = f"{december(seen or day)}T11:00:00"
    return ingested(
        ingested_at,
        transaction_id=name,
        timestamp=event_time,
        amount=float(amount),
        **overrides,
    )


def test_only_matching_credits_reduce_outstanding_balance(report):
    raw_rows = [
        paid("twice", 1, 100),
        paid("short", 1, 50),
        paid("abroad", 1, 30),
        paid("early", 4, 7),
    ]
    bank_rows = [
        ("twice", 2, 100, "INR"),
        ("twice", 3, 100, "INR"),
        ("short", 2, 20, "INR"),
        ("short", 3, -5, "INR"),
    ]
    bank_rows += [
        ("abroad", 2, 30, "EUR"),
        ("unknown", 2, 9, "INR"),
        (None, 2, 1, "INR"),
        ("early", 3, 7, "INR"),
    ]
    assert collect_sorted(report("daily_settlement_balance", raw_rows, bank_rows)) == [
        # booked, paid out, excess, other currency, unmatched, refunded, outstanding
        ("EUR", december(2), 0, 0, 0, 30, 0, 0, 0),
        ("INR", december(1), 180, 0, 0, 0, 0, 0, 180),
        ("INR", december(2), 0, 120, 0, 0, 10, 0, 60),
        ("INR", december(3), 0, 0, 100, 0, 0, 5, 60),
        ("INR", december(4), 7, 7, 0, 0, 0, 0, 60),
    ]


@pytest.mark.parametrize(
    ("change", "drifting"),
    [
        ({"amount": 500_000}, ["feature_size"]),
        ({"state": "South"}, ["feature_new_state"]),
        ({"customer_id": "new"}, ["feature_new_device_type", "feature_new_state"]),
    ],
)
def test_feature_drift_detects_amount_and_behavior_changes(report, change, drifting):
    raw_rows = [paid(f"T{day}", day, 5000) for day in (2, 3, 4, 17)] + [
        paid("changed", 18, **{"amount": 5000, **change})
    ]
    drift = dict(collect_sorted(report("feature_drift", raw_rows), "feature", "drift"))
    assert len(drift) == 8 and {
        feature: value for feature, value in drift.items() if value
    } == dict.fromkeys(drifting, 0.5)


def test_orphan_credit_matches_only_when_candidate_is_one_to_one(report):
    raw_rows = [
        paid("sure", 1, 11),
        paid("this", 1, 22),
        paid("that", 2, 22),
        paid("wanted", 1, 33),
        paid("done", 1, 44),
    ]
    bank_rows = [
        (None, 4, 11, "INR"),
        ("?", 3, 22, "INR"),
        (None, 2, 33, "INR"),
        (None, 3, 33, "INR"),
    ]
    bank_rows += [
        (None, 5, 11, "INR"),
        (None, 2, 11, "USD"),
        (None, 2, 44, "INR"),
        ("done", 2, 44, "INR"),
    ]
    result_df = report("stray_credit_matching", raw_rows, bank_rows)
    assert collect_sorted(
        result_df, "settlement_id", "candidates", "outcome", "matched_id"
    ) == [
        (0, 1, "matched", "sure"),
        (1, 2, "ambiguous", None),
        *[(settlement_id, 1, "ambiguous", None) for settlement_id in (2, 3)],
        *[(settlement_id, 0, "unmatched", None) for settlement_id in (4, 5, 6)],
    ]


def test_ledger_posts_corrections_on_ingestion_date(report):
    raw_rows = [
        paid("T", 1, status="PENDING"),
        paid("T", 1, seen=2),
        paid("T", 1, seen=3),
        paid("T", 1, 12, seen=4),
    ]
    raw_rows.append(paid("T", 1, 12, seen=6, status="FAILED"))
    assert collect_sorted(
        report("revenue_ledger", raw_rows),
        "posting_date",
        "bookings",
        "reversals",
        "net_amount",
    ) == [
        (december(2), 1, 0, 10),
        (december(4), 1, 1, 2),
        (december(6), 0, 1, -12),
    ]


def test_incremental_ledger_close_matches_full_build(spark, store, sample_dir):
    raw_df = read_raw(spark, sample_dir)
    ledger = store.table("revenue_ledger")
    for snapshot_df, cutoff_day in (
        (filter_ingested_before(raw_df, december(12)), 10),
        (raw_df, 31),
        (raw_df, 31),
    ):
        close_days(ledger, snapshot_df, december(cutoff_day))
    assert_same_table(ledger.read(), build_postings(raw_df))


def test_settlement_delay_uses_first_credit(report):
    bank_rows = [
        ("a", 2, 4, "INR"),
        ("a", 5, 6, "INR"),
        ("b", 2, -1, "INR"),
        ("b", 4, 10, "INR"),
    ]
    result_df = report(
        "bank_settlement_delay",
        [paid("a", 1), paid("b", 1), paid("unpaid", 1)],
        bank_rows,
    )
    assert collect_sorted(result_df) == [("UPI", 1, 1, 0.5), ("UPI", 3, 1, 1.0)]


def test_refund_rates_count_payments_not_settlement_lines(report):
    bank_rows = [
        ("a", 2, 10, "INR"),
        ("a", 3, -4, "INR"),
        ("a", 4, -6, "INR"),
        ("b", 2, 10, "INR"),
        ("?", 2, -9, "INR"),
    ]
    result_df = report("merchant_refund_rates", [paid("a", 1), paid("b", 1)], bank_rows)
    assert collect_sorted(result_df) == [("Tea House", "INR", 2, 1, 0.5, 20, 10)]


def test_fraud_label_delay_excludes_retracted_labels(report):
    raw_rows = [
        paid("at once", 1, is_fraud=1),
        paid("late", 1),
        paid("late", 1, seen=5, is_fraud=1),
    ]
    raw_rows += [paid("cleared", 1, is_fraud=1), paid("cleared", 1, seen=2)]
    assert collect_sorted(report("fraud_label_delay", raw_rows)) == [
        ("UPI", 0, 1, 0.5),
        ("UPI", 4, 1, 1.0),
    ]


def test_catchup_merge_updates_payment_outside_lookback_window(report):
    raw_rows = [
        paid("old", 1, status="PENDING"),
        paid("old", 1, 12, seen=28),
        paid("untouched", 2),
        paid("new", 29),
    ]
    actual = collect_sorted(
        report("fact_catchup_merge", raw_rows),
        "transaction_id",
        "amount",
        "is_successful",
    )
    assert actual == [("new", 10, True), ("old", 12, True), ("untouched", 10, True)]


def test_tieout_reports_summary_overcount_from_duplicates(report):
    raw_rows = [
        paid("a", 1),
        paid("a", 1),
        paid("a", 1, 12, seen=2),
        paid("b", 1, 5),
        paid(None, 1, 1),
    ]
    assert collect_sorted(report("summary_fact_tieout", raw_rows)) == [
        (december(1), "INR", 5, 2, 38, 17, 3, 21)
    ]


def test_merchant_name_variants_map_to_most_frequent_spelling(report):
    names = ["Tea House", "Tea House", " TEA  house", "Teahouse"]
    result_df = report(
        "merchant_name_variants", [paid("T", 1, merchant_name=name) for name in names]
    )
    assert collect_sorted(result_df) == [
        (" TEA  house", 1, "Tea House", 2),
        ("Tea House", 2, "Tea House", 2),
    ]


def test_ingest_lag_uses_first_ingestion_of_replayed_message(report):
    def make_lagged_row(offset, lag_minutes):
        return ingested(
            f"2024-12-01T10:{lag_minutes:02}:00",
            kafka_offset=offset,
            kafka_timestamp=sent_at,
        )

    sent_at = datetime(2024, 12, 1, 10)
    result_df = report(
        "ingest_lag",
        [make_lagged_row(1, 1)],
        lake_transactions=[make_lagged_row(1, 59)],
        dead_letters=[make_lagged_row(2, 7)],
    )
    assert collect_sorted(result_df) == [(sent_at, 2, 1, 240, 420, True)]
