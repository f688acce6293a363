"""Lake maintenance: backfill, replay, repair and compaction. Each job is safe to rerun."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    trim,
    when,
)

from tillwater.functions.payloads import (
    JSON_STRING,
    build_payload_schema,
    json_type,
    parse_payloads,
)
from tillwater.functions.payments import passes_validation
from tillwater.functions.times import (
    timestamp_literal,
    partition_date,
    utc_now,
    current_utc_datetime,
)
from tillwater.operators.compaction import TARGET_FILE_BYTES, compact
from tillwater.operators.events import select_accepted_rows, decode, rejected, stamp
from tillwater.operators.joins import lookup_join
from tillwater.operators.merge import insert_missing, replace_rows
from tillwater.operators.ranking import last_per_key
from tillwater.schemas import DATE_PARTITION_COLUMNS, MESSAGE_KEY
from tillwater.session import run_concurrently
from tillwater.sources.card_history import CSV_COLUMNS, parse_card_events
from tillwater.sources.scratch import cached, materialize
from tillwater.sources.store import Store
from tillwater.sources.tables import WRITE_COLUMN, Table

# The data_source values written by these jobs.
CARD_HISTORY_SOURCE = "card_history"
REPAIR_SOURCE = "dead_letter_repair"

# An amount that is safe to parse from a string: no sign, currency symbol or thousands separator.
_PLAIN_NUMBER_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def backfill_card_history(
    store: Store, lines: DataFrame, run_epoch: int, columns: Sequence[str] = CSV_COLUMNS
) -> None:
    """Validate a card export's lines like live messages, and append them to the lake and dead-letter tables.

    A table that already contains the export for this ``run_epoch`` is skipped. Each write reads the
    lines separately, which is cheaper than caching the wide rows on the executors.
    """
    idempotency_key = f"{CARD_HISTORY_SOURCE}:{run_epoch}"
    events_df = stamp(
        parse_card_events(lines, run_epoch, columns),
        timestamp_literal(current_utc_datetime()),
        CARD_HISTORY_SOURCE,
    )

    def append_once(table: Table, df: DataFrame) -> None:
        if idempotency_key not in table.snapshot().notes:
            table.append(df, notes={idempotency_key: True}, once=True)

    run_concurrently(
        store.spark,
        lambda: append_once(store.lake, select_accepted_rows(events_df)),
        lambda: append_once(store.dead_letters, rejected(events_df)),
    )


def find_restart_offsets(messages: DataFrame, since: date | datetime) -> DataFrame:
    """Return each topic partition's ``first_offset`` with a broker timestamp at or after ``since``."""
    recent_df = messages.filter(col("kafka_timestamp") >= timestamp_literal(since))
    return recent_df.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset")
    )


def replay(
    store: Store, messages: DataFrame, since: date | datetime, version: str
) -> None:
    """Reprocess the topic from ``since``, replacing each message's existing row in the lake or dead-letter table.

    Messages past the last ingested offset are skipped, because live ingestion would duplicate them.
    A previously repaired message that is rejected again is also repaired again.
    """
    partition_key = ["kafka_partition"]
    offset = col("kafka_offset")
    # The start and end offsets are safe to broadcast: each has only one row per topic partition.
    start_offsets = broadcast(materialize(find_restart_offsets(messages, since)))
    replay_df = lookup_join(messages, start_offsets, partition_key, "inner").filter(
        offset >= col("first_offset")
    )
    min_timestamp = replay_df.agg(F.min("kafka_timestamp")).first()[0]
    if min_timestamp is None:
        return
    # An existing row may be in any date partition, but filtering on broker timestamp lets Parquet skip older files.
    is_recent = col("kafka_timestamp") >= timestamp_literal(min_timestamp)
    end_offsets = (
        store.ingested()
        .filter(is_recent)
        .groupBy(*partition_key)
        .agg(F.max(offset).alias("last_offset"))
    )
    replay_df = lookup_join(
        replay_df, broadcast(end_offsets), partition_key, "inner"
    ).filter(offset <= col("last_offset"))
    events_df = materialize(
        stamp(decode(replay_df.select(*messages.columns)), utc_now(), version=version)
    )
    repaired_keys = (
        store.lake.read()
        .filter(is_recent & (col("data_source") == REPAIR_SOURCE))
        .select(*MESSAGE_KEY)
    )
    repaired_df = _with_parsed_amount(
        lookup_join(rejected(events_df), repaired_keys, MESSAGE_KEY, "semi")
    )
    valid_df = select_accepted_rows(events_df).union(
        select_accepted_rows(stamp(repaired_df, utc_now(), REPAIR_SOURCE, version))
    )
    for table, replacement_df in (
        (store.lake, valid_df),
        (store.dead_letters, rejected(events_df)),
    ):
        snapshot = table.snapshot()
        existing_df = (
            snapshot.read(WRITE_COLUMN)
            .filter(is_recent)
            .select(*MESSAGE_KEY, *DATE_PARTITION_COLUMNS, WRITE_COLUMN)
        )
        with cached(
            lookup_join(
                existing_df, events_df.select(*MESSAGE_KEY), MESSAGE_KEY, "semi"
            )
        ) as stale_df:
            replace_rows(table, snapshot, stale_df, replacement_df, MESSAGE_KEY)


def repair_dead_letters(
    store: Store, ingested_since: date | datetime | None = None
) -> None:
    """Repair dead letters whose only error is a string-typed amount, copy them to the lake, and quarantine the rest."""
    dead_letters = store.dead_letters.read()
    if ingested_since:
        dead_letters = dead_letters.filter(
            col("ingestion_timestamp") >= timestamp_literal(ingested_since)
        )
    with cached(
        _with_parsed_amount(
            last_per_key(dead_letters, MESSAGE_KEY, ["ingestion_timestamp"])
        )
    ) as parsed_df:
        insert_missing(
            store.lake,
            select_accepted_rows(stamp(parsed_df, utc_now(), REPAIR_SOURCE)),
            MESSAGE_KEY,
        )
        unrepairable_df = parsed_df.filter(~passes_validation()).withColumn(
            "amount", col("rejected_amount")
        )
        insert_missing(store.quarantine, rejected(unrepairable_df), MESSAGE_KEY)


def get_repair_outcomes(store: Store) -> DataFrame:
    """Return the outcome and original payload of each dead letter processed by the repair job."""
    payloads_df = store.dead_letters.read().select(*MESSAGE_KEY, "payload").distinct()
    repaired_df = (
        store.lake.read()
        .filter(col("data_source") == REPAIR_SOURCE)
        .join(payloads_df, list(MESSAGE_KEY))
    )
    quarantined_df = store.quarantine.read().withColumn(
        "amount", lit(None).cast("double")
    )
    return (
        repaired_df.withColumn("outcome", lit("repaired"))
        .unionByName(quarantined_df.withColumn("outcome", lit("quarantined")))
        .select(*MESSAGE_KEY, "transaction_id", "outcome", "amount", "payload")
    )


def compact_closed_dates(
    lake: Table, open_from: date, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the lake's date partitions before ``open_from``, and return row and file counts for each date."""
    before = lake.snapshot()
    after = compact(lake, open_from, target_file_bytes)
    by_date = after.read().groupBy(*DATE_PARTITION_COLUMNS)
    report = by_date.agg(
        coalesce(partition_date() < open_from, lit(False)).alias("is_closed"),
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transactions"),
    )
    for name, snapshot in (("files_before", before), ("files_after", after)):
        report = lookup_join(
            report,
            snapshot.files()
            .groupBy(*DATE_PARTITION_COLUMNS)
            .agg(count("*").alias(name)),
            DATE_PARTITION_COLUMNS,
        )
    return report


def _with_parsed_amount(dead_letters: DataFrame) -> DataFrame:
    """Parse ``amount`` from a plain numeric string in the payload, keeping the old value as ``rejected_amount``."""
    raw_amount = col("sent.amount")
    amount_text = trim(raw_amount.cast("string"))
    amount = when(
        (json_type(raw_amount) == JSON_STRING)
        & amount_text.rlike(_PLAIN_NUMBER_PATTERN),
        amount_text.cast("double"),
    )
    parsed_df = parse_payloads(dead_letters, build_payload_schema(["amount"]))
    return parsed_df.withColumns(
        {"rejected_amount": col("amount"), "amount": amount}
    ).drop("sent")
