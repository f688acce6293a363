"""Load monitoring and lake-to-warehouse reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    lit,
    struct,
    to_date,
    when,
)

from tillwater.functions.money import sum_or_zero
from tillwater.functions.payments import fraud_alert, is_fraudulent
from tillwater.functions.times import event_time, partition_date
from tillwater.models.staging import (
    enriched_transactions,
    payments,
    filter_valid_transactions,
)
from tillwater.operators.joins import filter_new_rows, find_existing_keys, lookup_join
from tillwater.operators.ordered import Following, scan_small_groups
from tillwater.operators.quantiles import cumulative_share
from tillwater.operators.ranking import first_per_key, last_per_key
from tillwater.plans.audit import loaded_through_date
from tillwater.schemas import ARRIVAL_ORDER, MESSAGE_KEY
from tillwater.sources.scratch import materialize


def find_audit_alerts(audit_df: DataFrame) -> DataFrame:
    """Return loads that failed or succeeded with zero rows, each with the next successful non-empty load."""
    succeeded = col("status") == "SUCCESS"
    rows_loaded = col("rows_loaded")
    alert = when(col("status") == "FAILED", "failed").when(
        succeeded & (rows_loaded == 0), "silent"
    )
    recovery = Following(
        when(succeeded & (rows_loaded > 0), struct("id", "load_timestamp"))
    )
    return (
        scan_small_groups(audit_df, ["table_name"], ["id"], recovery=recovery)
        .filter(alert.isNotNull())
        .select(
            "id",
            "table_name",
            "load_timestamp",
            alert.alias("alert"),
            col("recovery.id").alias("recovered_by"),
            col("recovery.load_timestamp").alias("recovered_at"),
        )
    )


def quality_by_load(raw_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Count stored, invalid, duplicate and fraudulent rows per load, alongside its audited row count.

    Each row is attributed to the first load covering its partition date. Unmatched rows get a null ``load_id``.
    """
    dated_df = raw_df.withColumn("partition_date", partition_date())
    loads_df = audit_df.select(
        loaded_through_date().alias("partition_date"),
        struct("id", "rows_loaded").alias("load"),
    )
    # One row per date keeps both the unpartitioned window and the broadcast below small.
    load_by_date_df = (
        dated_df.select("partition_date")
        .distinct()
        .unionByName(loads_df, allowMissingColumns=True)
        .dropna(subset=["partition_date"])
        .groupBy("partition_date")
        .agg(F.min("load").alias("load"))
        .withColumn("load", F.min("load").over(Window.orderBy(desc("partition_date"))))
        .select(
            "partition_date",
            col("load.id").alias("load_id"),
            col("load.rows_loaded").alias("audited_rows"),
        )
    )
    row_count = count("*")
    fraud_count = count_if(is_fraudulent())
    return (
        dated_df.join(broadcast(load_by_date_df), "partition_date", "left")
        .groupBy("load_id", "audited_rows")
        .agg(
            row_count.alias("stored_rows"),
            count_if(~col("is_valid")).alias("invalid_rows"),
            (count("transaction_id") - count_distinct("transaction_id")).alias(
                "surplus_rows"
            ),
            fraud_count.alias("fraud_count"),
            (fraud_count / row_count).alias("fraud_rate"),
            fraud_alert(fraud_count, row_count).alias("fraud_alert"),
        )
    )


def find_unloaded_messages(
    lake_df: DataFrame, raw_df: DataFrame, watermark: date | None
) -> DataFrame:
    """Return lake messages missing from the raw table, labelled 'waiting', 'skipped' (permanently) or 'undated'."""
    dated_df = lake_df.select(
        *MESSAGE_KEY,
        "ingestion_timestamp",
        "transaction_id",
        partition_date().alias("partition_date")
    )
    missing_df = materialize(
        filter_new_rows(
            last_per_key(dated_df, MESSAGE_KEY, ["ingestion_timestamp"]),
            raw_df,
            MESSAGE_KEY,
        )
    )
    existing_ids_df = find_existing_keys(missing_df, raw_df, ["transaction_id"])
    day = col("partition_date")
    reason = (
        when(day.isNull(), "undated")
        .when(day <= lit(watermark), "skipped")
        .otherwise("waiting")
    )
    return lookup_join(
        missing_df, existing_ids_df.withColumn("known", lit(True)), ["transaction_id"]
    ).select(
        *MESSAGE_KEY,
        "transaction_id",
        day,
        reason.alias("reason"),
        col("known").isNotNull().alias("id_in_warehouse")
    )


def measure_double_counting(raw_df: DataFrame) -> DataFrame:
    """Measure how much the daily summary, which includes duplicates, exceeds the fact table per day and currency.

    The difference consists of valid rows that were superseded by a later record or have no transaction ID.
    """
    group_keys = ["transaction_date", "currency"]
    enriched_df = enriched_transactions(raw_df).select(
        *group_keys, "amount", lit(False).alias("is_fact")
    )
    facts_df = payments(raw_df, *group_keys, "amount").select(
        *group_keys, "amount", lit(True)
    )
    is_fact = col("is_fact")
    amount = col("amount")
    return (
        enriched_df.union(facts_df)
        .groupBy(*group_keys)
        .agg(
            count_if(~is_fact).alias("summary_rows"),
            count_if(is_fact).alias("fact_rows"),
            sum_or_zero(when(~is_fact, amount)).alias("summary_amount"),
            sum_or_zero(when(is_fact, amount)).alias("fact_amount"),
        )
        .withColumn("surplus_rows", col("summary_rows") - col("fact_rows"))
        .withColumn("surplus_amount", col("summary_amount") - col("fact_amount"))
    )


def measure_arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Return the distribution of event-to-ingestion delay in days for transactions' 'first' and 'later' records."""
    days_late = datediff(to_date("ingestion_timestamp"), to_date(event_time()))
    delays_df = (
        filter_valid_transactions(raw_df)
        .select("transaction_id", *ARRIVAL_ORDER, days_late.alias("days_late"))
        .dropna(subset=["days_late"])
    )
    # Count later records as the total minus first records to avoid ranking each transaction's rows.
    total_counts_df = delays_df.groupBy("days_late").agg(
        count_distinct(*ARRIVAL_ORDER).alias("every")
    )
    first_counts_df = (
        first_per_key(delays_df, ["transaction_id"], ARRIVAL_ORDER)
        .groupBy("days_late")
        .count()
    )
    first_count = coalesce("count", lit(0))
    counts_by_kind = create_map(
        lit("first"), first_count, lit("later"), col("every") - first_count
    )
    share = cumulative_share("row_count", ["copy_kind"], "days_late")
    return (
        total_counts_df.join(first_counts_df, "days_late", "left")
        .select("days_late", explode(counts_by_kind).alias("copy_kind", "row_count"))
        .filter(col("row_count") > 0)
        .select("copy_kind", "days_late", "row_count", share.alias("cumulative_share"))
    )
