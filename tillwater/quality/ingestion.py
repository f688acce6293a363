"""Monitors for ingestion health and completeness."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bit_get,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    to_date,
    when,
)

from tillwater.functions.payments import rule_violations
from tillwater.functions.times import (
    decimal_seconds_between,
    floor_minutes,
    timestamp_literal,
    seconds_between,
)
from tillwater.operators.joins import lookup_join
from tillwater.operators.ordered import Previous, scan_groups
from tillwater.schemas import DATE_PARTITION_COLUMNS, EVENT_FIELDS, MESSAGE_KEY
from tillwater.sources.scratch import materialize
from tillwater.sources.tables import MissingTableError, Snapshot
from tillwater.streaming.runtime import BACKLOG_WARNING_THRESHOLD, SLOW_BATCH_SECONDS

# After this long without a new row, a table is stale and ingestion is considered down.
STALE_AFTER_SECONDS = 7200


def inventory(snapshot: Snapshot) -> DataFrame:
    """Return row and file statistics per lake partition. Raise ``MissingTableError`` if there are no data files."""
    if not snapshot.folders and snapshot.read().isEmpty():
        raise MissingTableError(f"The lake at {snapshot.path} holds no data.")
    lake_df = snapshot.read("_metadata.file_path", "_metadata.file_size")
    partition_stats_df = (
        lake_df.groupBy(*DATE_PARTITION_COLUMNS, "file_path", "file_size")
        .agg(
            count("*").alias("rows"),
            F.min("ingestion_timestamp").alias("oldest"),
            F.max("ingestion_timestamp").alias("newest"),
        )
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("oldest").alias("first_ingested"),
            F.max("newest").alias("last_ingested"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )
    )
    id_counts_df = lake_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
        count_distinct("transaction_id").alias("transactions")
    )
    return lookup_join(partition_stats_df, id_counts_df, DATE_PARTITION_COLUMNS).select(
        *DATE_PARTITION_COLUMNS,
        "row_count",
        "transactions",
        "first_ingested",
        "last_ingested",
        "file_count",
        "total_bytes",
    )


def freshness(
    tables: Mapping[str, DataFrame],
    checked_at: datetime,
    stale_after_seconds: float = STALE_AFTER_SECONDS,
) -> DataFrame:
    """Return each table's row count and the age of its latest row. Empty tables are considered stale."""
    latest_ingestion = F.max("ingestion_timestamp")
    age = seconds_between(latest_ingestion, timestamp_literal(checked_at))
    metrics = [
        count("*").alias("row_count"),
        (count("*") > 0).alias("has_data"),
        latest_ingestion.alias("newest_ingestion"),
        age.alias("age_seconds"),
        (age.isNull() | (age > stale_after_seconds)).alias("is_stale"),
    ]
    reports = [
        df.agg(lit(name).alias("table_name"), *metrics) for name, df in tables.items()
    ]
    return reduce(DataFrame.union, reports)


def find_outages(
    ingested_df: DataFrame, threshold_seconds: float = STALE_AFTER_SECONDS
) -> DataFrame:
    """Return gaps between ingestion batches that exceed the threshold, each with the size of the next batch."""
    batch_times_df = ingested_df.select(
        col("ingestion_timestamp").alias("gap_end")
    ).distinct()
    gaps_df = materialize(
        scan_groups(batch_times_df, [], ["gap_end"], gap_start=Previous(col("gap_end")))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > threshold_seconds)
    )
    messages_df = ingested_df.select(
        col("ingestion_timestamp").alias("gap_end"), *MESSAGE_KEY
    )
    return (
        lookup_join(messages_df, gaps_df, ["gap_end"], "inner")
        .groupBy("gap_start", "gap_end", "gap_seconds")
        .agg(count_distinct(*MESSAGE_KEY).alias("backlog_messages"))
    )


def hourly_lag(ingested_df: DataFrame) -> DataFrame:
    """Return broker-to-ingestion lag and batch size statistics per ingestion hour.

    Uses each message's first ingestion timestamp, so replays and reloads do not inflate the lag.
    """
    ingested_at = col("ingestion_timestamp")
    lag_seconds = decimal_seconds_between("kafka_timestamp", "ingestion_timestamp")
    batches_df = (
        ingested_df.groupBy(*MESSAGE_KEY)
        .agg(
            F.min(ingested_at).alias("ingestion_timestamp"),
            F.min("kafka_timestamp").alias("kafka_timestamp"),
        )
        .groupBy(ingested_at)
        .agg(
            count("*").alias("size"),
            F.sum(lag_seconds).alias("waited"),
            F.max(lag_seconds).alias("longest"),
        )
    )
    max_batch_size = F.max("size")
    max_lag_seconds = F.max("longest").cast("double")
    return batches_df.groupBy(floor_minutes(ingested_at, 60).alias("hour_start")).agg(
        F.sum("size").alias("messages"),
        max_batch_size.alias("largest_batch"),
        (F.sum("waited").cast("double") / F.sum("size")).alias("avg_wait_seconds"),
        max_lag_seconds.alias("max_wait_seconds"),
        (
            (max_batch_size > BACKLOG_WARNING_THRESHOLD)
            | (max_lag_seconds > SLOW_BATCH_SECONDS)
        ).alias("fell_behind"),
    )


def find_missing_offsets(ingested_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges between each topic partition's first and last stored message.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only bitmaps adjacent to a gap are unpacked.
    """
    offset = col("kafka_offset")
    bitmask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(64)).cast("int")
    )
    bitmaps_df = ingested_df.groupBy(
        "kafka_partition", (shiftright(offset, 6) * 64).alias("base")
    ).agg(bit_or(bitmask).alias("bits"), F.max(offset).alias("last_offset"))
    bitmaps_df = scan_groups(
        bitmaps_df, ["kafka_partition"], ["base"], before=Previous(col("last_offset"))
    )

    base = col("base")
    is_contiguous = (col("bits") == -1) & col("before").eqNullSafe(base - 1)
    stored_offsets = F.filter(
        sequence(base, base + 63),
        lambda x: bit_get("bits", (x - base).cast("int")) == 1,
    )
    offset_pairs = arrays_zip(
        concat(array("before"), stored_offsets).alias("lower"),
        stored_offsets.alias("upper"),
    )
    return (
        bitmaps_df.filter(~is_contiguous)
        .select("kafka_partition", inline(offset_pairs))
        .select(
            "kafka_partition",
            (col("lower") + 1).alias("first_missing"),
            (col("upper") - 1).alias("last_missing"),
            (col("upper") - col("lower") - 1).alias("missing_messages"),
        )
        .filter(col("missing_messages") > 0)
    )


def count_rejection_causes(dead_letters_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Count the messages violating each validation rule per ingestion date, with their share of that day's total."""
    violations = array_compact(
        array(
            *[
                when(is_violated, name)
                for name, is_violated in rule_violations().items()
            ]
        )
    )
    is_undecodable = least(*[col(name).isNull() for name in EVENT_FIELDS])
    causes = (
        when(is_undecodable, lit(["undecodable"]))
        .when(size(violations) > 0, violations)
        .otherwise(lit(["other"]))
    )
    day = to_date("ingestion_timestamp").alias("ingestion_date")
    message_count = count_distinct(*MESSAGE_KEY)

    by_cause_df = (
        dead_letters_df.withColumn("cause", explode(causes))
        .groupBy(day, "cause")
        .agg(message_count.alias("messages"))
    )
    all_messages_df = dead_letters_df.select(day, *MESSAGE_KEY).union(
        lake_df.select(day, *MESSAGE_KEY)
    )
    by_day_df = all_messages_df.groupBy("ingestion_date").agg(
        message_count.alias("day_messages")
    )
    return by_cause_df.join(by_day_df, "ingestion_date").withColumn(
        "share", col("messages") / col("day_messages")
    )
