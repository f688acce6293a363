"""Enrichment of streaming payments with risk data from the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwater.functions.payments import is_fraudulent
from tillwater.learning.classifier import PaymentClassifier
from tillwater.learning.features import PAYMENT_COLUMNS
from tillwater.learning.outcomes import FRAUD
from tillwater.models.marts import merchant_dimension
from tillwater.models.staging import enrich
from tillwater.operators.events import valid_events
from tillwater.operators.joins import lookup_join, prefilter_history
from tillwater.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_KEY,
    TEXT,
    build_schema,
)
from tillwater.session import run_concurrently
from tillwater.sources.scratch import cached
from tillwater.sources.store import Store
from tillwater.streaming.runtime import MicroBatch, start_stream

RISK_LOOKUPS = "payment_risk"
FRAUD_SCORES = "fraud_scores"
CUSTOMER_RISK = "customer_risk"
MERCHANT_RISK = "merchant_risk"

_MESSAGE_ID_SCHEMA = build_schema(
    kafka_partition=LONG, kafka_offset=LONG, transaction_id=TEXT
)
RISK_LOOKUP_SCHEMA = build_schema(
    _MESSAGE_ID_SCHEMA,
    customer_id=TEXT,
    customer_transactions=LONG,
    has_fraud_history=BOOLEAN,
    merchant_fraud_rate=DOUBLE,
)
FRAUD_SCORE_SCHEMA = build_schema(_MESSAGE_ID_SCHEMA, is_fraud=INT, score=DOUBLE)

_CUSTOMER_KEY = ["customer_id"]
_MERCHANT_KEY = ["merchant_name", "merchant_category"]


def publish_risk_tables(store: Store, raw: DataFrame) -> None:
    """Aggregate history into per-customer and per-merchant lookup tables. Running streams pick up the changes."""
    customers = (
        raw.filter("is_valid")
        .groupBy(*_CUSTOMER_KEY)
        .agg(
            count("*").alias("customer_transactions"),
            bool_or(is_fraudulent()).alias("has_fraud_history"),
        )
    )
    merchants = merchant_dimension(raw).select(
        *_MERCHANT_KEY, col("fraud_rate").alias("merchant_fraud_rate")
    )
    run_concurrently(
        store.spark,
        lambda: store.table(CUSTOMER_RISK).replace(customers),
        lambda: store.table(MERCHANT_RISK).replace(
            merchants.dropna(subset=_MERCHANT_KEY)
        ),
    )


def start_risk_lookup(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Append each valid message with its customer's fraud history and its merchant's fraud rate."""

    def add_risk_columns(events: DataFrame) -> DataFrame:
        customers = prefilter_history(
            store.table(CUSTOMER_RISK).read(), events, _CUSTOMER_KEY
        )
        merchants = prefilter_history(
            store.table(MERCHANT_RISK).read(), events, _MERCHANT_KEY
        )
        enriched = lookup_join(
            lookup_join(events, customers, _CUSTOMER_KEY), merchants, _MERCHANT_KEY
        )
        return enriched.fillna({"customer_transactions": 0, "has_fraud_history": False})

    fields = ["transaction_id", *_CUSTOMER_KEY, *_MERCHANT_KEY]
    events = valid_events(messages, fields).select(
        *MESSAGE_KEY, *fields, "kafka_timestamp"
    )
    return _start_enrichment_stream(
        store, RISK_LOOKUPS, RISK_LOOKUP_SCHEMA, events, add_risk_columns, every
    )


def start_fraud_scoring(
    store: Store, messages: DataFrame, every: float | None = None
) -> StreamingQuery:
    """Load the latest saved model and append each valid message with its fraud probability."""
    model = PaymentClassifier.load(store.table(FRAUD.model_name))

    def add_score(payments: DataFrame) -> DataFrame:
        return model.for_customers_of(payments).score(payments)

    input_columns = [
        *MESSAGE_KEY,
        "transaction_id",
        "is_fraud",
        "kafka_timestamp",
        *PAYMENT_COLUMNS,
    ]
    payments = enrich(valid_events(messages)).select(*input_columns)
    return _start_enrichment_stream(
        store, FRAUD_SCORES, FRAUD_SCORE_SCHEMA, payments, add_score, every
    )


def _start_enrichment_stream(
    store: Store,
    name: str,
    schema: StructType,
    stream_df: DataFrame,
    enrich_batch: Callable[[DataFrame], DataFrame],
    every: float | None,
) -> StreamingQuery:
    table = store.table(name, ["arrival_date"]).create(
        build_schema(schema, arrival_date=DATE)
    )
    arrival_date = to_date("kafka_timestamp").alias("arrival_date")

    def append_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append_once(
                table, enrich_batch(batch_df).select(*schema.names, arrival_date)
            )

    return start_stream(store, name, stream_df, append_batch, every)
