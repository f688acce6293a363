"""End-to-end CLI tests, from a topic of synthetic payments to published reports."""

import json
import signal
import threading
import time
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from tests.awkward import CARD_CSV_LINES
from tests.support import make_df, ingested, make_message, collect_sorted, write_parquet
from tillwater import schemas
from tillwater.catalog import discover_queries
from tillwater.cli import main
from tillwater.functions.times import to_instant
from tillwater.sources.topic import KafkaTopic


@pytest.fixture
def run(store):
    return lambda command: main(["--store", store.root, *command.split()])


@pytest.fixture
def topic(tmp_path):
    messages = [
        make_message(transaction_id="paid"),
        make_message(transaction_id="texted", amount="4.50"),
    ]
    write_parquet(
        tmp_path / "topic" / "first.parquet", messages, schemas.MESSAGE_SCHEMA
    )
    return tmp_path / "topic"


def test_valid_and_repaired_payments_flow_from_topic_to_reports(
    run, store, topic, capsys
):
    assert run(f"ingest --files {topic} --once --broker-clock --print-metrics") == 0
    assert "2025-01-06 10:00" in capsys.readouterr().out
    assert run("nightly --run-date 2025-01-07") == 0

    for command in (
        "repair",
        "compact",
        "load --late-rows",
        "refresh-facts --since 2025-01-07",
    ):
        assert run(command) == 0
    assert len(store.lake.read().inputFiles()) == 1
    assert run("changes --from-version 1") == 0
    assert collect_sorted(
        store.table("reports/fact_changes").read(), "transaction_id", "new_amount"
    ) == [("texted", 4.5)]

    assert (
        run("refresh-summary --since 2025-01-07")
        == run("show daily_revenue_summary")
        == 0
    )
    assert "14.50" in capsys.readouterr().out


def test_stream_scoring_requires_trained_model(run, store, topic):
    score_command = f"stream fraud_scores --files {topic} --once"
    store.raw.append(make_df(store.spark, [ingested()]))
    assert [
        run(command) for command in (score_command, "train fraud", score_command)
    ] == [1, 0, 0]
    assert collect_sorted(
        store.table("fraud_scores").read(), "transaction_id", "score"
    ) == [("paid", 0.0)]


def test_replay_sets_processing_version_on_lake_and_dead_letters(run, store, topic):
    assert run(f"ingest --files {topic} --once") == 0
    assert (
        run(f"replay --files {topic} --since 2025-01-06 --processing-version 2.0") == 0
    )
    assert collect_sorted(store.ingested(), "is_valid", "processing_version") == [
        (False, "2.0"),
        (True, "2.0"),
    ]


def test_streaming_ingest_shuts_down_gracefully_on_sigterm(run, store, topic):
    original_handler = signal.getsignal(signal.SIGTERM)

    def send_sigterm_after_ingest():
        deadline = time.monotonic() + 120
        while not store.dead_letters.version() and time.monotonic() < deadline:
            time.sleep(0.1)
        while (
            signal.getsignal(signal.SIGTERM) == original_handler
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        if signal.getsignal(signal.SIGTERM) != original_handler:
            signal.raise_signal(signal.SIGTERM)

    threading.Thread(target=send_sigterm_after_ingest, daemon=True).start()
    assert run(f"ingest --files {topic}") == 0
    assert store.spark.streams.active == []
    assert store.ingested().count() == 2


def test_ingest_exits_with_error_on_unreadable_source(run, store, topic):
    # Simulate a corrupt Parquet file.
    (topic / "second.parquet").write_text("not Parquet")
    assert run(f"ingest --files {topic}") == 1
    assert store.spark.streams.active == []


def test_checks_fail_but_load_succeeds_on_empty_lake(run, store):
    store.lake.create(schemas.INGESTED_SCHEMA)
    assert [
        run(command) for command in ("inventory", "freshness", "nightly", "load")
    ] == [1, 1, 1, 0]


def test_missing_store_or_table_fails_without_creating_files(run, tmp_path, caplog):
    commands = (
        "load",
        "show fact_transaction",
        "refresh-facts --since 2025-01-01",
        "refresh-summary --since 2025-01-01",
    )
    assert [run(command) for command in commands] == [1, 1, 1, 1]
    assert "Traceback" not in caplog.text and list(tmp_path.iterdir()) == []


def test_lake_is_stale_after_two_hours(run, store):
    store.lake.append(make_df(store.spark, [ingested("2025-01-06T10:00:00")]))
    assert [
        run(f"freshness --at 2025-01-06T{check_time}")
        for check_time in ("12:00:00", "12:00:01")
    ] == [0, 1]


def test_failing_quality_test_sets_exit_code(run, store):
    store.raw.append(make_df(store.spark, [ingested()]))
    assert run("build") == run("test") == 0
    store.raw.append(make_df(store.spark, [ingested()]))
    assert run("test") == 1


def test_backfills_card_export_from_csv(run, store, tmp_path):
    (tmp_path / "cards.csv").write_text("\n".join(CARD_CSV_LINES[:2]))
    assert run(f"backfill {tmp_path / 'cards.csv'} --run-epoch 1700000000") == 0
    assert collect_sorted(store.lake.read(), "transaction_id", "amount", "year") == [
        ("TXN_2_1700000000", 12.5, 2024)
    ]


def test_backfill_with_header_allows_extra_missing_and_reordered_columns(
    run, store, tmp_path
):
    (tmp_path / "cards.csv").write_text(
        ',amt,job,trans_date_trans_time\n0,7.5,"Cook, head",2024-10-01 08:00:00'
    )
    assert (
        run(f"backfill {tmp_path / 'cards.csv'} --header --run-epoch 1700000000") == 0
    )
    assert collect_sorted(store.lake.read(), "customer_id", "amount", "day") == [
        ("UNKNOWN", 7.5, 1)
    ]


def test_stored_reports_and_staging_views_can_be_queried_with_sql(run, store, capsys):
    store.raw.append(make_df(store.spark, [ingested()]))
    for command in (
        "reconcile",
        "refresh-risk",
        "active-customers",
        "active-customers --since 2025-01-01",
    ):
        assert run(command) == 0
    capsys.readouterr()
    statement = """SELECT concat_ws('/', outcome, transaction_size, has_fraud_history)
        FROM bank_reconciliation JOIN stg_transactions USING (transaction_id) JOIN customer_risk USING (customer_id)"""
    assert main(["--store", store.root, "sql", statement]) == 0
    assert "unsettled/small/false" in capsys.readouterr().out
    assert run("retired daily_customer_sketches --keep-versions 1") == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


@pytest.mark.parametrize("manner", ["", "--in-place"])
def test_imports_plain_lake_with_timezone_aware_timestamps(
    run, store, tmp_path, manner
):
    df = make_df(store.spark, [ingested()])
    tz_aware_columns = {
        name: to_instant(name) for name, dtype in df.dtypes if dtype == "timestamp_ntz"
    }
    source_df = df.withColumns(
        {**tz_aware_columns, "kafka_partition": col("kafka_partition").cast("int")}
    )
    source_df.write.partitionBy(*schemas.DATE_PARTITION_COLUMNS).parquet(
        str(tmp_path / "plain")
    )
    assert (
        run(f"import lake_transactions {tmp_path / 'plain'} {manner}")
        == run("inventory")
        == 0
    )
    assert collect_sorted(store.lake.read()) == collect_sorted(df)


def test_query_accepts_arguments_and_can_be_published(run, store):
    store.raw.append(make_df(store.spark, [ingested(status="PENDING")]))
    assert run("query stuck_pending --set run_date=2025-01-16 --publish") == 0
    assert collect_sorted(store.table("reports/stuck_pending").read(), "age_days") == [
        10
    ]
    assert run("query stuck_pending --set day=2025-01-16") == 1


def test_query_on_store_defaults_dates_to_current_time(run, store):
    store.lake.append(make_df(store.spark, [ingested("2025-01-06T00:30:00")]))
    assert run("query layer_freshness --publish") == 0
    assert (
        collect_sorted(store.table("reports/layer_freshness").read(), "is_stale")
        == [True] * 3
    )


def test_guarded_nightly_run_aborts_on_stale_lake_and_only_warns_on_fraud(
    run, store, caplog
):
    current_day_row = ingested(
        "2025-01-07T01:00:00", transaction_id="today", timestamp="2025-01-07T00:59:00"
    )
    store.lake.append(make_df(store.spark, [ingested(is_fraud=1), current_day_row]))
    assert run("nightly --guarded 2025-01-07T03:00:01") == 1
    assert store.table_names() == ["lake_transactions", "nightly_runs"]
    assert (
        run("nightly --guarded 2025-01-07T03:00:00") == 0
        and "Fraud alert: 1 of the 1 rows" in caplog.text
    )
    assert collect_sorted(store.table("load_metrics").read()) == [(1, 1, 1, True)]
    assert collect_sorted(
        store.table("nightly_runs").read(), "outcome", "fact_rows"
    ) == [("loaded", 1), ("stale", None)]


def test_exports_exit_0_on_success_or_no_changes_and_1_on_failure(run, store, tmp_path):
    store.lake.append(make_df(store.spark, [ingested()]))
    for command in (
        f"export lake_transactions --folder {tmp_path / 'sent'}",
        f"export-lake {tmp_path / 'plain'}",
    ):
        assert run(command) == run(command) == 0
        assert store.spark.read.parquet(command.split()[-1]).count() == 1
    assert run("export lake_transactions --url jdbc:made-up") == 1


def test_live_facts_stream_starts_after_latest_lake_offsets(run, store):
    partition_offsets = [(0, 4), (0, 7), (1, 2)]
    store.lake.append(
        make_df(
            store.spark,
            [
                ingested(kafka_partition=partition, kafka_offset=offset)
                for partition, offset in partition_offsets
            ],
        )
    )
    store.lake.append(
        make_df(store.spark, [ingested(kafka_partition=-5, data_source="card_history")])
    )
    with patch.object(
        KafkaTopic, "stream", autospec=True, side_effect=ConnectionError
    ) as mock_stream:
        assert run("stream live_fact_transactions --kafka made-up:9092") == 1
    starting_offsets = mock_stream.call_args.args[0].reader_options(
        startingOffsets="latest"
    )["startingOffsets"]
    assert json.loads(starting_offsets) == {"transactions": {"0": 8, "1": 3}}


def test_compacting_live_table_merges_pending_changes(run, store, topic):
    store.lake.append(
        make_df(store.spark, [ingested(transaction_id="paid", status="PENDING")])
    )
    assert (
        run(f"stream live_fact_transactions --files {topic} --once")
        == run("compact live_fact_transactions")
        == 0
    )
    assert collect_sorted(
        store.table("live_fact_transactions").snapshot().read(), "is_successful"
    ) == [True]


def test_usage_error_exits_with_2(run):
    with pytest.raises(SystemExit, match="2"):
        run("ingest")


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__.splitlines()[0]}" in help_text
        for name, query in discover_queries().items()
    )
