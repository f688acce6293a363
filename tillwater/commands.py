"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import logging
from argparse import Namespace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwater.analytics import ledger, sketches
from tillwater.analytics.bank import publish_reconciliation, publish_stray_credits
from tillwater.catalog import discover_queries
from tillwater.functions.times import timestamp_literal, current_utc_datetime
from tillwater.learning import outcomes
from tillwater.operators import compaction
from tillwater.plans import lake
from tillwater.plans.build import (
    build_warehouse,
    diff_fact_versions,
    merge_ingested_since,
    refresh_summary_days,
    register_views,
)
from tillwater.plans.export import export_changes, export_plain_lake
from tillwater.plans.load import load_late_rows, load_new_dates
from tillwater.plans.nightly import run_guarded, run_nightly
from tillwater.quality import ingestion
from tillwater.quality.constraints import check_store
from tillwater.quality.queries import LAYER_TABLES
from tillwater.schemas import DATE_PARTITION_COLUMNS
from tillwater.sources.card_history import CSV_COLUMNS, read_header, read_lines
from tillwater.sources.live_tables import LiveTable
from tillwater.sources.scratch import cached
from tillwater.sources.store import Store
from tillwater.sources.targets import DatabaseTarget, FolderTarget
from tillwater.sources.topic import FileTopic, KafkaTopic
from tillwater.streaming import (
    dedup,
    facts,
    metrics,
    risk,
    sessions,
    settlements,
    velocity,
)
from tillwater.streaming.ingest import IngestSettings, start_ingest
from tillwater.streaming.runtime import supervise_streams

log = logging.getLogger(__name__)

IMPORTABLE_TABLES = (*LAYER_TABLES, "load_audit", "bank_settlements")
OUTCOMES = {"fraud": outcomes.FRAUD, "failure": outcomes.FAILURE}


class DataCheckError(Exception):
    """Raised when a command runs but a data quality check fails."""


def ingest(store: Store, options: Namespace) -> None:
    """Route the topic's messages to the lake or the dead-letter table, and maintain per-minute metrics."""
    settings = IngestSettings(
        options.broker_clock, options.strict_timestamp, options.processing_version
    )
    trigger_intervals = (
        (None, None) if options.once else (options.every, options.metrics_every)
    )
    supervise_streams(
        start_ingest(
            store,
            _build_topic(options).stream(store.spark),
            *trigger_intervals,
            settings,
            options.print_metrics,
        )
    )


def stream(store: Store, options: Namespace) -> None:
    """Run the streaming query that updates one of the live tables."""
    topic = _build_topic(options)
    if options.kafka and options.name == facts.LIVE_FACTS:
        topic = topic.starting_at(facts.seed_live_facts(store, store.lake.read()))
    supervise_streams(
        [
            STREAMS[options.name](
                store,
                topic.stream(store.spark),
                None if options.once else options.every,
            )
        ]
    )


def load(store: Store, options: Namespace) -> None:
    """Load the lake's new date partitions into the raw table, and audit the attempt."""
    store.lake.published()
    if options.late_rows:
        load_late_rows(store, options.lookback_days, options.through)
    else:
        load_new_dates(store, options.through)


def build(store: Store, options: Namespace) -> None:
    """Publish the fact table, both dimensions and the daily summary."""
    build_warehouse(
        store, options.run_date, options.lookback_days, options.full_refresh
    )


def refresh_facts(store: Store, options: Namespace) -> None:
    """Merge all recently ingested rows into the fact table, including those outside the lookback window."""
    merge_ingested_since(store.facts, store.raw.read(), options.since)


def refresh_summary(store: Store, options: Namespace) -> None:
    """Recompute the daily summary only for dates with recently ingested rows."""
    refresh_summary_days(
        store.table("daily_revenue_summary"),
        store.raw.read(),
        options.since,
        partitioned=True,
    )


def refresh_risk(store: Store, options: Namespace) -> None:
    """Publish the customer and merchant history lookup tables for the payment_risk stream."""
    risk.publish_risk_tables(store, store.raw.read())


def reconcile(store: Store, options: Namespace) -> None:
    """Publish the bank reconciliation and candidate payments for unmatched credits, and print counts by outcome."""
    for publish in (publish_reconciliation, publish_stray_credits):
        report_df = publish(
            store, store.raw.read(), store.table("bank_settlements").read()
        )
        _print_report(report_df.groupBy("outcome").count().orderBy("outcome"))


def close_ledger(store: Store, options: Namespace) -> None:
    """Post revenue changes since the last ledger close. Previously closed days are not restated."""
    ledger.close_days(
        store.table(ledger.LEDGER_TABLE),
        store.raw.read(),
        options.through or _days_ago(1),
    )


def active_customers(store: Store, options: Namespace) -> None:
    """Add recently ingested rows to the daily customer sketches, and show weekly and monthly active customers."""
    raw_df = store.raw.read()
    table = store.table(sketches.CUSTOMER_SKETCHES_TABLE)
    sketches.upsert_customer_sketches(
        table,
        raw_df.filter(raw_df.ingestion_timestamp >= timestamp_literal(options.since)),
    )
    sketches.active_customers(table.read()).orderBy(
        "transaction_date", ascending=False
    ).show(options.rows)


def changes(store: Store, options: Namespace) -> None:
    """Publish the transactions that changed between two versions of the fact table as reports/fact_changes."""
    changes_df = diff_fact_versions(
        store.facts, options.from_version, options.to_version
    )
    store.publish("reports/fact_changes", changes_df).show(options.rows)


def test(store: Store, options: Namespace) -> None:
    """Run the declared data quality tests; exit with an error if any fail."""
    failed_checks = [row for row in _print_report(check_store(store)) if not row.passed]
    if failed_checks:
        raise DataCheckError(f"{len(failed_checks)} of the quality tests failed.")


def nightly(store: Store, options: Namespace) -> None:
    """Check the lake, load, build and test, retrying a step that fails."""
    if options.guarded:
        failed_checks = run_guarded(
            store, options.guarded, options.lookback_days, options.retry_pause
        )
    else:
        run_result = run_nightly(
            store,
            options.run_date,
            options.lookback_days,
            options.retry_pause,
            options.through,
        )
        failed_checks = run_result.failed_checks
    if failed_checks:
        raise DataCheckError(f"Failed checks: {', '.join(failed_checks)}.")


def train(store: Store, options: Namespace) -> None:
    """Train a model on the raw table and save it in the store."""
    outcomes.train(store, OUTCOMES[options.outcome], store.raw.read())


def inventory(store: Store, options: Namespace) -> None:
    """Show row and file counts for each date partition; fail if the lake is empty."""
    _print_report(
        ingestion.inventory(store.lake.snapshot()).orderBy(*DATE_PARTITION_COLUMNS)
    )


def freshness(store: Store, options: Namespace) -> None:
    """Show the age of each layer's newest row; fail if the lake is stale."""
    layer_dfs = {name: store.table(name).read() for name in LAYER_TABLES}
    report_rows = _print_report(
        ingestion.freshness(layer_dfs, options.at or current_utc_datetime())
    )
    if any(
        row.is_stale for row in report_rows if row.table_name == "lake_transactions"
    ):
        raise DataCheckError("The lake is stale.")


def backfill(store: Store, options: Namespace) -> None:
    """Add a CSV export of card payments to the lake."""
    columns = read_header(store.spark, options.csv) if options.header else CSV_COLUMNS
    lake.backfill_card_history(
        store, read_lines(store.spark, options.csv), options.run_epoch, columns
    )


def replay(store: Store, options: Namespace) -> None:
    """Reprocess the topic from a given time, replacing the rows stored for those messages."""
    lake.replay(
        store,
        _build_topic(options).read(store.spark),
        options.since,
        options.processing_version,
    )


def repair(store: Store, options: Namespace) -> None:
    """Recover dead-letter records whose amount was sent as a string, and quarantine the rest."""
    lake.repair_dead_letters(store, options.since)


def compact(store: Store, options: Namespace) -> None:
    """Compact small files in past and undated partitions, and merge accumulated changes into live tables."""
    if "raw_transactions" in options.tables:
        raise ValueError(
            "The raw table keeps each load's files apart, so that a load can be withdrawn."
        )
    for name in options.tables:
        table = store.table(name)
        if isinstance(table, LiveTable):
            table.fold()
        compaction.compact(table, options.open_from or _days_ago(0), undated=True)


def retired(store: Store, options: Namespace) -> None:
    """List the folders referenced only by old versions of a table. Nothing is deleted."""
    for folder in store.table(options.table).retired_folders(options.keep_versions):
        print(folder)


def query(store: Store, options: Namespace) -> None:
    """Run a named query and print its result."""
    query_fn = discover_queries()[options.name]
    arguments = {
        name: parameter.default
        for name, parameter in list(inspect.signature(query_fn).parameters.items())[2:]
    }
    if not options.data:
        arguments |= {
            name: value
            for name, value in _default_date_arguments().items()
            if name in arguments
        }
    for name, text in options.set:
        if name not in arguments:
            raise ValueError(
                f"{options.name} takes no argument {name}; it takes {list(arguments)}."
            )
        arguments[name] = _parse_as_type_of(arguments[name], text)
    log.info(
        "Running %s(%s).",
        options.name,
        ", ".join(f"{name}={value}" for name, value in arguments.items()),
    )
    result_df = query_fn(store.spark, options.data or store.root, **arguments)
    if options.publish:
        result_df = store.publish(f"reports/{options.name}", result_df)
    result_df.show(options.rows)


def sql(store: Store, options: Namespace) -> None:
    """Run a Spark SQL query over the store's tables and the staging views."""
    register_views(store)
    store.spark.sql(options.statement).show(options.rows, truncate=False)


def show(store: Store, options: Namespace) -> None:
    """Print a stored table's version and a preview of its rows."""
    snapshot = store.table(options.table).snapshot(options.version)
    print(f"{options.table}, version {snapshot.version}")
    snapshot.read().show(options.rows, truncate=False)


def import_table(store: Store, options: Namespace) -> None:
    """Add existing Parquet data to one of the store's input tables."""
    table = store.table(options.table)
    if options.in_place:
        table.inherit(options.path)
    else:
        table.append(
            store.spark.read.schema(table.snapshot().schema).parquet(options.path)
        )


def export_table(store: Store, options: Namespace) -> None:
    """Export a table's new and changed rows to a database or a folder, and audit the attempt."""
    if options.url:
        target_table = options.into or options.table
        target = DatabaseTarget(
            options.url, target_table, options.connections, dict(options.property)
        )
    else:
        target = FolderTarget(options.folder)
    export_changes(store, options.table, target)


def export_lake(store: Store, options: Namespace) -> None:
    """Sync the lake's completed date partitions to a plain Parquet copy."""
    export_plain_lake(
        store.lake.published(), options.folder, options.run_date or _days_ago(0)
    )


def _start_live_facts(
    store: Store, messages: DataFrame, every: float | None
) -> StreamingQuery:
    facts.seed_live_facts(store, store.lake.read())
    return facts.start_fact_upsert(store, messages, every)


def _start_risk_lookup(
    store: Store, messages: DataFrame, every: float | None
) -> StreamingQuery:
    risk.publish_risk_tables(store, store.raw.read())
    return risk.start_risk_lookup(store, messages, every)


# Maps each output table name to the function that starts its streaming query.
STREAMS = {
    dedup.DISTINCT_EVENTS: dedup.start_dedup,
    metrics.HOURLY_REVENUE: metrics.start_hourly_revenue,
    facts.LIVE_FACTS: _start_live_facts,
    settlements.SETTLEMENT_OUTCOMES: settlements.start_settlement_tracking,
    velocity.VELOCITY_ALERTS: velocity.start_velocity_alerts,
    sessions.CUSTOMER_SESSIONS: sessions.start_customer_sessions,
    risk.RISK_LOOKUPS: _start_risk_lookup,
    risk.FRAUD_SCORES: risk.start_fraud_scoring,
}


def _build_topic(options: Namespace) -> KafkaTopic | FileTopic:
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic, dict(options.source_option))
    return FileTopic(options.files, dict(options.source_option))


def _days_ago(days: int) -> date:
    return current_utc_datetime().date() - timedelta(days=days)


def _default_date_arguments() -> dict[str, date | datetime | tuple[date, ...]]:
    """Return the default date arguments for named queries run against a live store."""
    return {
        "checked_at": current_utc_datetime(),
        **dict.fromkeys(("run_date", "first_day"), _days_ago(0)),
        **dict.fromkeys(
            ("since", "last_build", "last_refresh", "dimension_refreshed"), _days_ago(1)
        ),
        "run_dates": (_days_ago(2), _days_ago(1), _days_ago(0)),
        "split": _days_ago(14),
    }


def _parse_as_type_of(example: object, text: str) -> object:
    if isinstance(example, tuple):
        return tuple(_parse_as_type_of(example[0], part) for part in text.split(","))
    return (
        example.fromisoformat(text)
        if isinstance(example, date)
        else type(example)(text)
    )


def _print_report(report_df: DataFrame) -> list:
    """Print a small report and return its collected rows."""
    with cached(report_df):
        rows = report_df.collect()
        report_df.show(len(rows), truncate=False)
    return rows
