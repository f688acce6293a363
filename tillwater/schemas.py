"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by additional nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A payment event, as written to the topic by producers.
EVENT_SCHEMA = build_schema(
    transaction_id=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    customer_email=TEXT,
    merchant_name=TEXT,
    merchant_category=TEXT,
    amount=DOUBLE,
    payment_method=TEXT,
    status=TEXT,
    failure_reason=TEXT,
    timestamp=TEXT,
    city=TEXT,
    state=TEXT,
    country=TEXT,
    currency=TEXT,
    device_type=TEXT,
    ip_address=TEXT,
    is_fraud=INT,
)

MESSAGE_SCHEMA = build_schema(
    kafka_offset=LONG, kafka_partition=LONG, kafka_timestamp=TIME, payload=TEXT
)

# An ingested message. Shared by the lake, dead-letter and raw tables.
INGESTED_SCHEMA = build_schema(
    EVENT_SCHEMA,
    kafka_timestamp=TIME,
    kafka_offset=LONG,
    kafka_partition=LONG,
    is_valid=BOOLEAN,
    validation_timestamp=TIME,
    error_reason=TEXT,
    ingestion_timestamp=TIME,
    processing_date=TIME,
    year=INT,
    month=INT,
    day=INT,
    hour=INT,
    batch_timestamp=TIME,
    data_source=TEXT,
    processing_version=TEXT,
)

# Rejected rows keep their original payload so they can be inspected and repaired.
REJECTED_SCHEMA = build_schema(INGESTED_SCHEMA, payload=TEXT)

LOAD_AUDIT_SCHEMA = build_schema(
    id=LONG,
    table_name=TEXT,
    last_loaded_year=INT,
    last_loaded_month=INT,
    last_loaded_day=INT,
    load_timestamp=TIME,
    rows_loaded=LONG,
    status=TEXT,
    error_message=TEXT,
    duration_seconds=DOUBLE,
)

EXPORT_AUDIT_SCHEMA = build_schema(
    table_name=TEXT,
    target=TEXT,
    version_no=INT,
    exported_at=TIME,
    rows_exported=LONG,
    status=TEXT,
    error_message=TEXT,
)

CARD_HISTORY_SCHEMA = build_schema(line_no=LONG, csv_line=TEXT)

BANK_SETTLEMENT_SCHEMA = build_schema(
    settlement_id=LONG,
    transaction_id=TEXT,
    settled_date=DATE,
    amount=MONEY,
    currency=TEXT,
)

EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
TEXT_FIELDS = tuple(field.name for field in EVENT_SCHEMA if field.dataType == TEXT)

# The lake's partition columns.
DATE_PARTITION_COLUMNS = ("year", "month", "day")

# Composite key that identifies a message in the topic.
MESSAGE_KEY = ("kafka_partition", "kafka_offset")

# Sort keys that define a total order for topic messages and ingested records, respectively.
TOPIC_ORDER = ("kafka_timestamp", *MESSAGE_KEY)
ARRIVAL_ORDER = ("ingestion_timestamp", *TOPIC_ORDER)

# A message's position in topic order, as a single comparable struct.
TOPIC_POSITION_SCHEMA = build_schema(
    **{name: MESSAGE_SCHEMA[name].dataType for name in TOPIC_ORDER}
)

# The payment methods that reports break out.
PAYMENT_METHODS = ("UPI", "Card", "NetBanking", "Wallet")
