"""Data quality tests and monitors for the tables in a data directory."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwater.functions.payments import all_not_null, merchant_key
from tillwater.models.marts import merchant_dimension
from tillwater.models.staging import payments
from tillwater.plans.audit import read_audit_state
from tillwater.plans.build import filter_ingested_before
from tillwater.quality import constraints, ingestion, loading, profiling
from tillwater.sources.dataset import read_raw, read_table, create_working_copy
from tillwater.sources.scratch import materialize
from tillwater.sources.store import Store

LAYER_TABLES = ("lake_transactions", "dead_letters", "raw_transactions")


def quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared not-null, uniqueness and relationship tests on the raw and fact tables.

    One row per test with its failure count. A failing test does not stop the others.
    """
    raw_df = read_raw(spark, data_dir)
    tested_columns = [
        test.column
        for test in constraints.CONSTRAINTS
        if test.relation == "fact_transactions"
    ]
    facts_df = materialize(payments(raw_df, *tested_columns))
    return constraints.check(
        {
            "raw_transactions": raw_df,
            "fact_transactions": facts_df,
            "dim_merchants": merchant_dimension(raw_df),
        }
    )


def orphan_merchant_facts(
    spark: SparkSession, data_dir: str, dimension_refreshed: date = date(2024, 12, 23)
) -> DataFrame:
    """Return current fact rows whose merchant is missing from the dimension as of ``dimension_refreshed``.

    A report would drop these rows when joining to the stale dimension.
    """
    raw_df = read_raw(spark, data_dir)
    merchant_columns = ("merchant_name", "merchant_category")
    facts_df = payments(
        raw_df,
        *merchant_columns,
        "ingestion_timestamp",
        where=all_not_null(*merchant_columns)
    ).select(
        "transaction_id",
        merchant_key(*merchant_columns).alias("merchant_id"),
        *merchant_columns,
        "ingestion_timestamp"
    )
    return constraints.find_orphans(
        facts_df,
        merchant_dimension(filter_ingested_before(raw_df, dimension_refreshed)),
        "merchant_id",
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per lake partition. Raise an error if the lake is empty.

    Run this before a load, or to find partitions that need compaction.
    """
    lake_table = Store(spark, data_dir).lake
    if not lake_table.version():
        lake_table = create_working_copy(spark, data_dir, "lake_transactions").lake
    return ingestion.inventory(lake_table.snapshot())


def layer_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = datetime(2025, 1, 6, 1)
) -> DataFrame:
    """Check whether the lake, dead-letter and raw tables are empty or have had no new rows for over two hours.

    One row per table. Detects a stalled ingestion or load before the dashboards go stale.
    """
    return ingestion.freshness(
        {name: read_table(spark, data_dir, name) for name in LAYER_TABLES}, checked_at
    )


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion gaps longer than two hours and the backlog after each.

    Unlike the freshness check, this finds historical outages, which explain dips in reports.
    """
    return ingestion.find_outages(_union_tables(spark, data_dir, *LAYER_TABLES))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly broker-to-ingestion lag and flag the hours when ingestion fell behind.

    An hour is flagged if a message's lag exceeded five minutes or a batch's backlog exceeded 10,000 messages.
    """
    return ingestion.hourly_lag(_union_tables(spark, data_dir, *LAYER_TABLES))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic offset ranges missing from both the lake and the dead-letter table.

    Ingestion continues when Kafka expires unconsumed messages; this reports the resulting data loss.
    """
    return ingestion.find_missing_offsets(
        _union_tables(spark, data_dir, "lake_transactions", "dead_letters")
    )


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's rejected messages by root cause, with their share of that day's traffic.

    All dead letters have the same error text. A message is counted under every rule it violates.
    """
    dead_letters_df = read_table(spark, data_dir, "dead_letters")
    return ingestion.count_rejection_causes(
        dead_letters_df, read_table(spark, data_dir, "lake_transactions")
    )


def load_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that failed or succeeded with zero rows, and when loading recovered.

    One row per such attempt, with the next successful non-empty load of the same table.
    """
    return loading.find_audit_alerts(read_table(spark, data_dir, "load_audit"))


def load_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quality metrics per load, flagging loads with a fraud rate above 10%.

    One row per load, with its audited row count and its actual row count in the raw table.
    """
    metrics_df = loading.quality_by_load(
        read_raw(spark, data_dir), read_table(spark, data_dir, "load_audit")
    )
    return Store.temporary(spark).publish("load_quality_metrics", metrics_df)


def lake_warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lake messages missing from the raw table, and whether a future load will pick them up.

    A message is 'waiting' for the next load, 'skipped' because its partition was already loaded, or 'undated'.
    """
    watermark = read_audit_state(read_table(spark, data_dir, "load_audit")).watermark
    lake_df = read_table(spark, data_dir, "lake_transactions")
    return loading.find_unloaded_messages(lake_df, read_raw(spark, data_dir), watermark)


def summary_fact_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resends and updates inflate the daily summary's row counts and amounts.

    One row per day and currency. Explains discrepancies between the summary and the fact table.
    """
    return loading.measure_double_counting(read_raw(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival delay of first records and updates, to check that the lookback window is long enough.

    One row per record kind and delay in days, with the cumulative share of arrivals.
    """
    return loading.measure_arrival_delays(read_raw(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payload drift from the event schema: unknown keys, missing keys and type mismatches.

    Decoding silently turns these into nulls. One row per issue and field, with when it was first and last seen.
    """
    return profiling.detect_schema_drift(
        read_table(spark, data_dir, "payment_messages")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's text columns: null and empty counts, cardinality, maximum length and mode.

    One row per column, with exact counts. A dominant value is often a placeholder.
    """
    return profiling.profile_text_columns(read_raw(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate transaction ID as a reload, a resend or an update.

    One row per ID that fails the raw table's uniqueness test. Only reloads indicate a loader bug.
    """
    return profiling.classify_duplicates(read_raw(spark, data_dir))


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return name variants that split a merchant across dimension rows, each with the most frequent spelling.

    One row per variant of a name with multiple spellings. Can be used as a mapping to normalize names.
    """
    return profiling.find_merchant_name_variants(read_raw(spark, data_dir))


def _union_tables(spark: SparkSession, data_dir: str, *table_names: str) -> DataFrame:
    return reduce(
        DataFrame.union, [read_table(spark, data_dir, name) for name in table_names]
    )
