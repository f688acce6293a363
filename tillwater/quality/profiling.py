"""Data profiling: payload schema drift, column statistics, duplicates and spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    coalesce,
    col,
    collate,
    concat,
    count_distinct,
    inline,
    length,
    lit,
    nullif,
    regexp_replace,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from tillwater.functions.payloads import (
    JSON_NULL,
    accepted_json_types,
    parse_keys_and_types,
)
from tillwater.functions.payments import event_fingerprint
from tillwater.operators.joins import lookup_join
from tillwater.schemas import (
    EVENT_FIELDS,
    LONG,
    MESSAGE_KEY,
    TEXT,
    TEXT_FIELDS,
    build_schema,
)
from tillwater.sources.scratch import materialize, create_small_df


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Count non-object payloads and unknown, missing or mistyped keys, with when each was first and last seen."""

    def tag_fields(issue: str, field_names: Column) -> Column:
        return transform(
            field_names,
            lambda name: struct(lit(issue).alias("issue"), name.alias("field_name")),
        )

    def detect_type_mismatch(name: str) -> Column:
        actual_type = try_element_at(
            "types", nullif(array_position("keys", name), lit(0)).cast("int")
        )
        return when(~actual_type.isin(JSON_NULL, *accepted_json_types(name)), name)

    # Producers use few distinct schemas, so group payloads by schema before validating.
    schemas_df = (
        parse_keys_and_types(messages_df)
        .groupBy("keys", "types")
        .agg(
            F.count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )
    expected_keys = lit(list(EVENT_FIELDS))
    issues = when(
        col("keys").isNull(), tag_fields("not_object", array(lit(None).cast(TEXT)))
    ).otherwise(
        concat(
            tag_fields("unknown_key", array_except("keys", expected_keys)),
            tag_fields("missing_key", array_except(expected_keys, "keys")),
            tag_fields(
                "wrong_type",
                array_compact(
                    array(*[detect_type_mismatch(name) for name in EVENT_FIELDS])
                ),
            ),
        )
    )
    return (
        schemas_df.select("messages", "first_seen", "last_seen", inline(issues))
        .groupBy("issue", "field_name")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def profile_text_columns(
    df: DataFrame, columns: tuple[str, ...] = TEXT_FIELDS
) -> DataFrame:
    """Compute each text column's null and empty counts, exact cardinality, maximum length and mode in one scan."""
    value, count = col("value"), col("count")
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts_df = create_small_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        build_schema(column_name=TEXT, value=TEXT, count=LONG),
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def classify_duplicates(raw_df: DataFrame) -> DataFrame:
    """Classify each duplicate transaction ID as 'updated' content, a 'resent' message or a 'reloaded' row."""
    cause = (
        when(col("variants") > 1, "updated")
        .when(col("messages") > 1, "resent")
        .otherwise("reloaded")
    )
    return (
        raw_df.dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(
            F.count("*").alias("copies"),
            count_distinct(*MESSAGE_KEY).alias("messages"),
            count_distinct(event_fingerprint()).alias("variants"),
            F.min("ingestion_timestamp").alias("first_ingested"),
            F.max("ingestion_timestamp").alias("last_ingested"),
        )
        .filter(col("copies") > 1)
        .withColumn("cause", cause)
        .select(
            "transaction_id",
            "copies",
            "messages",
            "variants",
            "cause",
            "first_ingested",
            "last_ingested",
        )
    )


def find_merchant_name_variants(raw_df: DataFrame) -> DataFrame:
    """Map merchant names that differ only in case, whitespace or Unicode form to their most frequent spelling.

    Each spelling gets its own merchant key, so variants split a merchant's metrics across several rows.
    """
    normalized_name = trim(regexp_replace("merchant_name", r"[\s\p{Z}]+", " "))
    valid_df = raw_df.filter("is_valid").dropna(subset=["merchant_name"])
    spellings_df = materialize(
        valid_df.groupBy("merchant_name").agg(F.count("*").alias("row_count"))
    )
    spellings_df = spellings_df.withColumn(
        "name", collate(normalized_name, "UNICODE_CI")
    )
    most_frequent = F.min(struct(-col("row_count"), "merchant_name"))["merchant_name"]
    canonical_df = spellings_df.groupBy("name").agg(
        most_frequent.alias("usual_spelling"), F.count("*").alias("spellings")
    )
    return lookup_join(
        spellings_df, canonical_df.filter(col("spellings") > 1), ["name"], "inner"
    ).drop("name")
