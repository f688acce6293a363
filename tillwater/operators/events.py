"""Transformations from Kafka messages to data lake rows. Each supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, extract, inline, lit, struct, when

from tillwater.functions.payloads import (
    build_payload_schema,
    event_field,
    parse_payloads,
)
from tillwater.functions.payments import (
    VALIDATION_ERROR_MESSAGE,
    VALIDATED_FIELDS,
    passes_validation,
)
from tillwater.functions.times import event_time
from tillwater.schemas import (
    DATE_PARTITION_COLUMNS,
    EVENT_FIELDS,
    INGESTED_SCHEMA,
    REJECTED_SCHEMA,
)

# Values that streaming ingestion writes to data_source and processing_version.
STREAM_SOURCE = "kafka_stream"
PROCESSING_VERSION = "1.0"


def decode(messages_df: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Parse the requested ``fields``, plus those needed for validation, and prepend them to the message columns.

    A malformed payload yields null in every parsed field. Other fields are not parsed.
    """
    field_names = [
        name for name in EVENT_FIELDS if name in fields or name in VALIDATED_FIELDS
    ]
    # Unpacking with a generator stops the optimizer from duplicating the parse in every downstream filter.
    event_columns = inline(array(struct(*[event_field(name) for name in field_names])))
    return parse_payloads(messages_df, build_payload_schema(field_names)).select(
        event_columns, *messages_df.columns
    )


def valid_events(
    messages_df: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages and return those that pass validation."""
    return decode(messages_df, fields).filter(passes_validation()).drop("payload")


def stamp(
    events_df: DataFrame,
    clock: Column,
    source: str = STREAM_SOURCE,
    version: str = PROCESSING_VERSION,
    strict_timestamp: bool = False,
) -> DataFrame:
    """Validate decoded events and add the validation result, the ingestion time (``clock``) and partition columns.

    A row with an unparseable timestamp gets a null date; with ``strict_timestamp`` it is also rejected.
    Only rejected rows keep their payload.
    """
    timestamp = col("processing_date")
    is_invalid = ~col("is_valid")
    is_valid = (
        passes_validation() & timestamp.isNotNull()
        if strict_timestamp
        else passes_validation()
    )
    metadata = {
        "error_reason": when(is_invalid, VALIDATION_ERROR_MESSAGE),
        "payload": when(is_invalid, col("payload")),
        **dict.fromkeys(
            ("validation_timestamp", "ingestion_timestamp", "batch_timestamp"), clock
        ),
        **{
            part: extract(lit(part), timestamp)
            for part in (*DATE_PARTITION_COLUMNS, "hour")
        },
        "data_source": lit(source),
        "processing_version": lit(version),
    }
    return (
        events_df.withColumn("processing_date", event_time())
        .withColumn("is_valid", is_valid)
        .withColumns(metadata)
    )


def select_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``stamp``, projected to the data lake schema."""
    return validated_df.filter("is_valid").selectExpr(INGESTED_SCHEMA.names)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``stamp``, projected to the dead-letter schema."""
    return validated_df.filter("NOT is_valid").selectExpr(REJECTED_SCHEMA.names)
