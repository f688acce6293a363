"""Publish the warehouse models, either as a full refresh or incrementally."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, to_date

from tillwater.functions.payments import LOOKBACK_DAYS
from tillwater.functions.times import (
    event_time,
    timestamp_literal,
    partition_date,
    current_utc_datetime,
)
from tillwater.models import history, marts, staging
from tillwater.operators.joins import lookup_join
from tillwater.operators.merge import upsert
from tillwater.schemas import MONEY_TOTAL
from tillwater.session import run_concurrently
from tillwater.sources.scratch import materialize
from tillwater.sources.store import Store
from tillwater.sources.tables import Snapshot, Table

VIEWS = {
    "stg_transactions": staging.staged_transactions,
    "stg_merchants": staging.staged_merchants,
    "int_transactions_enriched": staging.enriched_transactions,
}
REFRESHED_TABLES = {
    "dim_customers": marts.customer_dimension,
    "dim_merchants": marts.merchant_dimension,
    "daily_revenue_summary": marts.daily_summary,
}
MARTS = ("fact_transactions", *REFRESHED_TABLES)

# Names of the monetary columns across the models.
_AMOUNT_COLUMNS = ("amount", "total_spent", "total_revenue")


def build_warehouse(
    store: Store,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> dict[str, DataFrame]:
    """Build all seven models from one version of the raw table, and register them as temporary views.

    The views are defined first; the four tables are independent and are written concurrently.
    Each scans only the columns it needs, which is cheaper than materializing the wide enriched view once.
    """
    raw_df = store.raw.read()
    models = {name: build_model(raw_df) for name, build_model in VIEWS.items()}

    def publish_facts() -> DataFrame:
        if full_refresh or store.facts.snapshot().is_blank:
            return store.facts.replace(marts.transaction_facts(raw_df)).read()
        effective_date = run_date or current_utc_datetime().date()
        recent_df = _filter_partitions_from(
            raw_df, effective_date - timedelta(days=lookback_days)
        )
        return merge_facts(store.facts, recent_df, effective_date, lookback_days).read()

    refresh_jobs = [
        partial(store.publish, name, build_model(raw_df))
        for name, build_model in REFRESHED_TABLES.items()
    ]
    models.update(
        zip(
            MARTS,
            run_concurrently(store.spark, publish_facts, *refresh_jobs),
            strict=True,
        )
    )
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return models


def register_views(store: Store) -> None:
    """Register the store's tables, and the views over its raw table, as temporary SQL views."""
    models = {
        name: build_model(store.raw.read()) for name, build_model in VIEWS.items()
    }
    for name, df in (
        models | {name: store.table(name).read() for name in store.table_names()}
    ).items():
        df.createOrReplaceTempView(name)


def merge_facts(
    facts: Table, raw_df: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> Snapshot:
    """Upsert the last ``lookback_days`` of transactions into the fact table; the first run loads all transactions."""
    if facts.version():
        start_date = run_date - timedelta(days=lookback_days)
        # Parseable timestamps start with their date, and the string comparison can be pushed down to Parquet.
        raw_df = raw_df.filter(
            (col("timestamp") >= start_date.isoformat()) & event_time().isNotNull()
        )
    return upsert(facts, marts.transaction_facts(raw_df), ["transaction_id"])


def merge_ingested_since(
    facts: Table, raw_df: DataFrame, ingested_since: date | datetime
) -> Snapshot:
    """Upsert all rows ingested since the given time into the fact table, even if their event time is old or missing.

    This recovers rows that the lookback window missed, without rebuilding the table.
    """
    ingested_df = raw_df.filter(
        col("ingestion_timestamp") >= timestamp_literal(ingested_since)
    )
    return upsert(
        facts.published(), marts.transaction_facts(ingested_df), ["transaction_id"]
    )


def diff_fact_versions(
    facts: Table, old_version: int, new_version: int | None = None
) -> DataFrame:
    """Return the transactions inserted or updated between two versions. Folders common to both are not read."""
    return history.fact_changes(*facts.differing(old_version, new_version))


def refresh_summary_days(
    summary: Table,
    raw_df: DataFrame,
    ingested_since: date | datetime,
    partitioned: bool = False,
) -> DataFrame:
    """Recompute the summary for dates affected by rows ingested since the given time, and return those dates.

    Distinct counts are not additive, so each affected date is recomputed from all its rows. If
    ``raw_df`` is ``partitioned`` by event date, as a store's raw table is, other dates' partitions are pruned.
    """
    valid_df = raw_df.filter("is_valid").withColumn(
        "transaction_date", to_date(event_time())
    )
    ingested_df = valid_df.filter(
        col("ingestion_timestamp") >= timestamp_literal(ingested_since)
    )
    affected_dates_df = materialize(ingested_df.select("transaction_date").distinct())
    if partitioned:
        dates = [day for (day,) in affected_dates_df.dropna().collect()]
        valid_df = valid_df.filter(
            partition_date().isNull() | partition_date().isin(dates)
        )
    # Safe to broadcast: there is only one row per date.
    affected_df = lookup_join(
        valid_df, broadcast(affected_dates_df), affected_dates_df.columns, "semi"
    )
    upsert(
        summary.published(), marts.daily_summary(affected_df), affected_dates_df.columns
    )
    return affected_dates_df


def compute_control_totals(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's row count, transaction count and total amount, for reconciliation across models."""

    def compute_model_totals(name: str, df: DataFrame) -> DataFrame:
        amount_col = next(
            (column for column in _AMOUNT_COLUMNS if column in df.columns), None
        )
        if "total_transactions" in df.columns:
            transaction_count = coalesce(F.sum("total_transactions"), lit(0))
        else:
            transaction_count = count("*") if amount_col else lit(None)
        return df.agg(
            lit(name).alias("relation"),
            count("*").alias("row_count"),
            transaction_count.cast("long").alias("transactions"),
            (F.sum(amount_col) if amount_col else lit(None))
            .cast(MONEY_TOTAL)
            .alias("total_amount"),
        )

    return reduce(
        DataFrame.union, [compute_model_totals(name, df) for name, df in models.items()]
    )


def filter_ingested_before(raw_df: DataFrame, cutoff: date | datetime) -> DataFrame:
    """Return the rows ingested before ``cutoff``, giving a point-in-time view of the raw table."""
    return raw_df.filter(col("ingestion_timestamp") < timestamp_literal(cutoff))


def _filter_partitions_from(raw_df: DataFrame, start_date: date) -> DataFrame:
    return raw_df.filter(partition_date().isNull() | (partition_date() >= start_date))
