"""WARC 1.1 records and a content-addressed archive that deduplicates their payloads.

A record is a row with two binary columns: ``head`` holds the WARC header and any HTTP header, and
``payload`` holds the rest of the block. Concatenating them and appending two CRLFs reproduces the exact
record. An archive is a folder with two Parquet tables, ``heads`` and ``payloads``, joined on the payload's SHA-256.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    substring,
    unhex,
    when,
)

from tillwater.llm.documents import deduplicate_by_key, text_as_utf8
from tillwater.operators.joins import lookup_join
from tillwater.session import settings
from tillwater.sources.scratch import LOW_DISK_SETTINGS, materialize

MIN_REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per page, with its UTF-8 encoded ``html`` as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id``
    becomes a response record and the rest become revisit records that refer to it. Null ``html`` is treated
    as empty. A missing ``url`` is written as ``about:blank``, and spaces and control characters in URLs are
    replaced with ``%20``. Null and duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select("page_id", "url", text_as_utf8("html"))
    large_pages = pages.filter(length("html") >= min_revisit_bytes)
    page_digests = materialize(
        large_pages.select("page_id", _payload_key(col("html")).alias("key"))
    )
    originals = page_digests.groupBy("key").agg(F.max("page_id").alias("original"))
    revisits = lookup_join(page_digests, originals, ["key"], "inner").filter(
        col("page_id") != col("original")
    )
    pages = pages.join(materialize(revisits.drop("key")), "page_id", "left")

    fetched_at = fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at
    is_revisit = col("original").isNotNull()
    target_uri = when(col("url") != "", col("url")).otherwise("about:blank")
    payload = when(is_revisit, lit(b"")).otherwise(col("html"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("html"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(fetched_at, col("page_id")),
        "WARC-Date": lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": regexp_replace(target_uri, r"[\x00-\x20\x7f]", "%20"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("html")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(fetched_at, col("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + length(payload),
    }
    head = concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return pages.select(head.alias("head"), payload.alias("payload"))


def parse_page_records(records: DataFrame) -> DataFrame:
    """Parse complete ``record`` values in the ``build_page_records`` format into one metadata row each.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type``,
    ``refers_to`` and ``url``. For a response, the size and digest are computed from the payload.
    For a revisit, they are read from the headers and describe the referenced response.
    """
    # Latin-1 maps each byte to one character, so the match length equals the length in bytes.
    head = regexp_extract(
        decode("record", "ISO-8859-1"), r"(?s)\A.*?\r\n\r\n.*?\r\n\r\n", 0
    )
    with_head_size = records.select("record", length(head).alias("head_bytes"))
    payload_bytes = length("record") - col("head_bytes") - len(RECORD_END)
    split_records = with_head_size.select(
        substring("record", 1, col("head_bytes")).cast("string").alias("head"),
        substring("record", col("head_bytes") + 1, payload_bytes).alias("payload"),
    )

    def extract_field(pattern: str) -> Column:
        return nullif(regexp_extract("head", rf"\r\n{pattern}\r\n", 1), lit(""))

    record_type = extract_field(r"WARC-Type: (\w+)")
    is_revisit = record_type == "revisit"
    declared_bytes = extract_field(r"HTTP/(?s:.*)\r\nContent-Length: (\d+)").cast(
        "long"
    )
    declared_digest = extract_field(r"WARC-Payload-Digest: sha1:(\w+)")
    return split_records.select(
        extract_field(r"WARC-Record-ID: <\S*:(-?\d+)>").cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        record_type.alias("record_type"),
        extract_field(r"WARC-Refers-To: <\S*:(-?\d+)>").cast("long").alias("refers_to"),
        extract_field(r"WARC-Target-URI: ([^\r]*)").alias("url"),
    )


def write_archive(records: DataFrame, folder: str) -> None:
    """Write ``records`` to a new archive, preserving duplicate records and treating null heads or payloads as empty.

    Payloads are deduplicated by their bytes, and a digest collision raises ``ValueError``.
    The ``heads`` table is written last, so its presence marks the archive as complete. Other columns are ignored.
    """
    spark = records.sparkSession
    head, payload = (
        coalesce(name, lit(b"")).alias(name) for name in ("head", "payload")
    )
    keyed_records = records.select(head, payload).withColumn(
        "key", _payload_key(col("payload"))
    )
    with settings(spark, LOW_DISK_SETTINGS):
        keyed_records.select("key", "payload").distinct().write.parquet(
            f"{folder}/payloads"
        )
        if (
            not spark.read.parquet(f"{folder}/payloads")
            .groupBy("key")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError("Different payloads share a SHA-256 digest.")
        keyed_records.select("head", "key").write.parquet(f"{folder}/heads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``head``, ``payload`` and complete ``record`` of every archived record, byte for byte.

    Reading a payload that is missing or does not match its digest raises an error.
    """
    heads, payloads = (
        spark.read.parquet(f"{folder}/{name}") for name in ("heads", "payloads")
    )
    integrity_error = raise_error(
        concat(
            lit("The archive lacks a sound payload for sha256:"), lower(F.hex("key"))
        )
    )
    verified_payload = when(
        _payload_key(col("payload")) == col("key"), col("payload")
    ).otherwise(integrity_error)
    joined = lookup_join(heads, payloads, ["key"]).select(
        "head", verified_payload.alias("payload")
    )
    return joined.withColumn("record", concat("head", "payload", lit(RECORD_END)))


def _payload_key(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _record_id(fetched_at: datetime, page_id: Column) -> Column:
    return concat(
        lit(f"<urn:tillwater:{fetched_at:%Y%m%d%H%M%S}:"),
        page_id.cast("string"),
        lit(">"),
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header terminated by a blank line, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))
