"""Batch jobs. Each runs on a temporary copy of a data directory and leaves the original unchanged.

Date-dependent jobs take their dates as arguments.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit

from tillwater.functions.times import partition_date
from tillwater.models import marts
from tillwater.operators.joins import lookup_join
from tillwater.plans import build, lake, load
from tillwater.plans.nightly import run_nightly
from tillwater.schemas import DATE_PARTITION_COLUMNS, EVENT_FIELDS, MESSAGE_KEY
from tillwater.sources.dataset import read_raw, read_table, create_working_copy
from tillwater.sources.store import Store
from tillwater.sources.tables import Table
from tillwater.sources.topic import open_exported_topic
from tillwater.streaming.ingest import IngestSettings, start_routing
from tillwater.streaming.runtime import await_streams

LOADER_TABLES = ("lake_transactions", "raw_transactions", "load_audit")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire lake into an empty warehouse and return the new audit log.

    Used to bootstrap the warehouse or for disaster recovery. Undated rows are also loaded.
    """
    store = create_working_copy(spark, data_dir, "lake_transactions")
    load.load_new_dates(store)
    return store.audit.read().drop("error_message", "duration_seconds")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake's dates after the audited watermark, and return the rows appended.

    One row per transaction of those dates, its latest copy. The cost follows the new data, not the history.
    """
    return load.load_new_dates(
        create_working_copy(spark, data_dir, *LOADER_TABLES)
    ).rows


def late_rows_catchup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent transactions missing from the raw table, flagging those dated on or before the watermark.

    Uses a three-day lookback, since late-arriving rows in already loaded partitions would otherwise never be loaded.
    """
    load_result = load.load_late_rows(
        create_working_copy(spark, data_dir, *LOADER_TABLES)
    )
    return load_result.rows.select(
        "transaction_id",
        "status",
        "amount",
        partition_date().alias("partition_date"),
        coalesce(
            partition_date() <= lit(load_result.previous_watermark), lit(False)
        ).alias("is_late"),
        "ingestion_timestamp",
        *MESSAGE_KEY,
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all seven models and return their control totals.

    One row per model. Counts and amounts must reconcile across the transaction views, dimensions and summary.
    """
    return build.compute_control_totals(
        build.build_warehouse(create_working_copy(spark, data_dir, "raw_transactions"))
    )


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (
        date(2024, 12, 28),
        date(2024, 12, 29),
        date(2024, 12, 30),
    ),
) -> DataFrame:
    """Return the fact table after a series of nightly merges, each over the rows ingested before its run date.

    The first run is a full load. Later runs upsert the last three days of payments, so settlements update
    pending payments without a rebuild.
    """
    raw_df = read_raw(spark, data_dir)
    fact_table = Store.temporary(spark).facts
    for run_date in run_dates:
        build.merge_facts(
            fact_table, build.filter_ingested_before(raw_df, run_date), run_date
        )
    return fact_table.read()


def fact_catchup_merge(
    spark: SparkSession, data_dir: str, last_build: date = date(2024, 12, 27)
) -> DataFrame:
    """Merge all changes since ``last_build`` into the fact table, including those outside the lookback window.

    The result matches a full rebuild, but only newly ingested rows are deduplicated and merged.
    """
    return _facts_in_two_versions(spark, data_dir, last_build).read()


def daily_summary_incremental(
    spark: SparkSession, data_dir: str, last_refresh: date = date(2024, 12, 29)
) -> DataFrame:
    """Incrementally refresh the daily summary from ``last_refresh`` and flag the recomputed days.

    One row per day, matching a full refresh. Only days affected by newly ingested rows are recomputed.
    """
    raw_df = read_raw(spark, data_dir)
    summary_table = Store.temporary(spark).table("daily_revenue_summary")
    summary_table.replace(
        marts.daily_summary(build.filter_ingested_before(raw_df, last_refresh))
    )
    days_df = build.refresh_summary_days(summary_table, raw_df, last_refresh)
    flagged_df = lookup_join(
        summary_table.read(),
        days_df.withColumn("refreshed", lit(True)),
        days_df.columns,
    )
    return flagged_df.fillna({"refreshed": False})


def fact_version_changes(
    spark: SparkSession, data_dir: str, last_build: date = date(2024, 12, 23)
) -> DataFrame:
    """Publish the fact table as of ``last_build`` and as of now, and return the diff between the two versions.

    One row per inserted or updated transaction with its old and new values, as a change feed for downstream replicas.
    """
    return build.diff_fact_versions(
        _facts_in_two_versions(spark, data_dir, last_build), old_version=1
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline (lake check, load, build and tests) and return its report.

    One row per metric. Test failures fail the run, but the marts remain published.
    """
    return run_nightly(
        create_working_copy(spark, data_dir, *LOADER_TABLES), retry_pause=1
    ).report


def card_history_backfill(
    spark: SparkSession, data_dir: str, run_epoch: int = 1_735_689_600
) -> DataFrame:
    """Backfill the lake from the card export and return the stored record for each line.

    Lines go through the same validation as live messages, so historical and live data can be analysed together.
    """
    store = Store.temporary(spark)
    lake.backfill_card_history(
        store, read_table(spark, data_dir, "card_history"), run_epoch
    )
    line_no = col("kafka_offset").alias("line_no")
    return store.ingested().select(
        line_no, *EVENT_FIELDS, "is_valid", *DATE_PARTITION_COLUMNS
    )


def topic_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, load and build the warehouse, and return the published daily summary.

    Runs end to end from an empty store. The load deduplicates, so each transaction is counted once.
    """
    store = _ingested_topic(spark, data_dir, IngestSettings(broker_clock=True))
    load.load_new_dates(store)
    return build.build_warehouse(store)["daily_revenue_summary"].orderBy(
        asc_nulls_last("transaction_date")
    )


def topic_replay(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 1, 10),
    version: str = "1.1",
) -> DataFrame:
    """Ingest the topic, replay it from ``since`` under a new processing version, and return the lake.

    Used to recover from an ingestion bug. Each message still has exactly one row, tagged with its version.
    """
    store = _ingested_topic(spark, data_dir, IngestSettings())
    lake.replay(store, open_exported_topic(data_dir).read(spark), since, version)
    return store.lake.read().select(
        *MESSAGE_KEY,
        "transaction_id",
        "amount",
        partition_date().alias("partition_date"),
        "processing_version",
    )


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, repair dead letters whose amount was sent as a string, and return each dead letter's outcome.

    Only plain positive numbers are parsed. Ambiguous records stay quarantined with their payloads.
    """
    store = _ingested_topic(spark, data_dir, IngestSettings())
    lake.repair_dead_letters(store)
    return lake.get_repair_outcomes(store)


def _facts_in_two_versions(
    spark: SparkSession, data_dir: str, last_build: date
) -> Table:
    raw_df = read_raw(spark, data_dir)
    fact_table = Store.temporary(spark).facts
    fact_table.replace(
        marts.transaction_facts(build.filter_ingested_before(raw_df, last_build))
    )
    build.merge_ingested_since(fact_table, raw_df, last_build)
    return fact_table


def _ingested_topic(
    spark: SparkSession, data_dir: str, settings: IngestSettings
) -> Store:
    store = Store.temporary(spark)
    await_streams(
        start_routing(
            store, open_exported_topic(data_dir).stream(spark), settings=settings
        )
    )
    return store
