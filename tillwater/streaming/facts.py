"""Streaming upserts into the live fact table, so that settlements appear before the nightly batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillwater.models.live import LIVE_FACTS
from tillwater.models.marts import FACT_COLUMNS, transaction_facts
from tillwater.models.staging import enrich
from tillwater.operators.events import STREAM_SOURCE, valid_events
from tillwater.schemas import TOPIC_ORDER, TOPIC_POSITION_SCHEMA
from tillwater.sources.store import Store
from tillwater.streaming.runtime import MicroBatch, start_stream


def seed_live_facts(store: Store, lake_df: DataFrame) -> dict[str, int]:
    """Seed the live fact table from ``lake_df`` if it does not exist, and return the starting offsets.

    Each topic partition starts at the first offset after the seed data. Seed rows have a null
    topic position, so any streamed message supersedes them.
    """
    table = store.table(LIVE_FACTS)
    if not table.version():
        streamed_df = lake_df.filter(col("data_source") == STREAM_SOURCE)
        next_offsets_df = streamed_df.groupBy(
            col("kafka_partition").cast("string")
        ).agg(F.max("kafka_offset") + 1)
        facts_df = transaction_facts(lake_df).withColumn(
            "topic_position", lit(None).cast(TOPIC_POSITION_SCHEMA)
        )
        table.replace(
            facts_df, notes={"first_offsets": dict(next_offsets_df.collect())}
        )
    return table.snapshot().notes.get("first_offsets", {})


def start_fact_upsert(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Start a stream that upserts valid messages into the live fact table, keeping the latest by topic position.

    Each row stores its topic position, so an out-of-order message cannot overwrite a newer one.
    """
    facts_df = (
        enrich(valid_events(messages))
        .withColumn("ingestion_timestamp", col("kafka_timestamp"))
        .select(*FACT_COLUMNS, struct(*TOPIC_ORDER).alias("topic_position"))
    )
    table = store.table(LIVE_FACTS).create(facts_df.schema)

    def upsert_batch(batch: MicroBatch) -> None:
        batch.append_once(table, batch.rows)

    return start_stream(store, LIVE_FACTS, facts_df, upsert_batch, every)
