"""Strict parsing of JSON payloads.

Spark's JSON parser is more permissive than the event schema: it ignores trailing content after the
first value, continues past malformed strings, parses the string "NaN" as a number, and accepts single
quotes and unquoted infinities.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillwater.schemas import EVENT_SCHEMA, TEXT, TEXT_FIELDS, build_schema

# The ``json_type`` names for JSON strings and nulls, and the types accepted for each numeric field.
JSON_STRING, JSON_NULL = "STRING", "VOID"
_NUMERIC_TYPES = {"amount": ("BIGINT", "DECIMAL", "DOUBLE"), "is_fraud": ("BIGINT",)}

# Matches a capital I outside any string, which can only be the start of INF or Infinity.
_UNQUOTED_INFINITY_PATTERN = r'\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def build_payload_schema(fields: Sequence[str]) -> StructType:
    """Build the schema for parsing event fields. Numeric fields use variants to preserve their JSON type."""
    return build_schema(
        **{name: TEXT if name in TEXT_FIELDS else VariantType() for name in fields}
    )


def parse_payloads(messages_df: DataFrame, schema: DataType) -> DataFrame:
    """Parse the payload into the struct or map column ``sent``, which is null unless it is exactly one JSON object.

    If ``schema`` is a struct, it must include an ``amount`` field.
    """
    payload, sentinel = col("payload"), uuid4().hex
    # Wrap the payload in an array so trailing content becomes a syntax error or an extra element. The sender
    # cannot know the random sentinel at both ends, so a payload cannot close the array or open another undetected.
    wrapped = concat(
        lit(f'{{"items":[{{"amount":"{sentinel}"}},'),
        payload,
        lit(f',{{"amount":"{sentinel}"}}]}}'),
    )
    envelope_schema = build_schema(items=ArrayType(schema), broken=TEXT)
    parsed = from_json(
        wrapped,
        envelope_schema,
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"},
    )
    has_start_sentinel, has_end_sentinel = (
        get("_parsed.items", index)["amount"].cast("string") == sentinel
        for index in (0, 2)
    )
    is_well_formed = isnull("_parsed.broken") & has_start_sentinel & has_end_sentinel
    has_infinity = (
        payload.contains("INF") | payload.contains("Infinity")
    ) & payload.rlike(_UNQUOTED_INFINITY_PATTERN)
    valid_payload = when(is_well_formed & ~has_infinity, get("_parsed.items", 1))
    return (
        messages_df.withColumn("_parsed", parsed)
        .withColumn("sent", valid_payload)
        .drop("_parsed")
    )


def parse_keys_and_types(messages_df: DataFrame) -> DataFrame:
    """Replace the payload with its top-level ``keys`` and value ``types``, both null if it is not a JSON object.

    Values are parsed as strings because variants reject some well-formed JSON, such as objects with
    duplicate keys. Each JSON string is first prefixed with "s" to distinguish it from other value types.
    """

    def infer_json_type(value: Column) -> Column:
        return (
            when(value.isNull(), JSON_NULL)
            .when(value.startswith("s"), JSON_STRING)
            .when(value.rlike(r"\A-?\d+\z"), "BIGINT")
            .when(value.rlike(r"\A(?:true|false|\{|\[)"), "OTHER")
            .otherwise("DOUBLE")
        )

    prefixed_df = messages_df.withColumn(
        "payload", regexp_replace("payload", _JSON_STRING_PATTERN, '"s$1')
    )
    keys = transform(map_keys("sent"), lambda key: substr(key, lit(2)))
    output_cols = {
        "keys": keys,
        "types": transform(map_values("sent"), infer_json_type),
    }
    return (
        parse_payloads(prefixed_df, MapType(TEXT, TEXT))
        .withColumns(output_cols)
        .drop("payload", "sent")
    )


def json_type(value: Column) -> Column:
    """Return a variant's base type name, such as STRING, BIGINT or DECIMAL."""
    return substring_index(substring_index(schema_of_variant(value), "<", 1), "(", 1)


def accepted_json_types(field: str) -> tuple[str, ...]:
    """Return the ``json_type`` values that the event schema allows for a field."""
    return _NUMERIC_TYPES.get(field, (JSON_STRING,))


def event_field(name: str) -> Column | str:
    """Extract a field from ``sent`` as its declared type. Numeric fields with the wrong JSON type become null."""
    if name in TEXT_FIELDS:
        return f"sent.{name}"
    value = col(f"sent.{name}")
    has_valid_type = json_type(value).isin(*accepted_json_types(name))
    return when(has_valid_type, value.try_cast(EVENT_SCHEMA[name].dataType)).alias(name)
