"""Read and parse the CSV export of historical card payments."""

import csv
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    format_string,
    from_csv,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    trim,
    when,
)

from tillwater import schemas
from tillwater.functions.times import timestamp_literal
from tillwater.operators.ordered import SumBefore, scan_groups

# CSV columns used to build events, in the order they appear in an export with no extra columns.
CSV_COLUMNS = (
    "trans_date_trans_time",
    "cc_num",
    "merchant",
    "category",
    "amt",
    "first",
    "last",
    "city",
    "state",
    "is_fraud",
)

# Default values for empty cells. The "first" and "last" defaults apply only to the email address.
EMPTY_CELL_DEFAULTS = {
    "cc_num": "UNKNOWN",
    "merchant": "Unknown Merchant",
    "category": "misc_net",
    "amt": "0",
    "first": "user",
    "last": "example",
    "city": "Unknown",
    "state": "Unknown",
    "is_fraud": "0",
}

# Constant values for event fields that the export does not contain.
FIXED_FIELDS = {
    "payment_method": "Card",
    "status": "SUCCESS",
    "failure_reason": None,
    "country": "USA",
    "currency": "USD",
    "device_type": "Mobile",
    "ip_address": "192.168.1.1",
}
EMAIL_FORMAT = "%s.%s@email.com"

# Validate before casting, because Spark's cast also accepts "NaN", "Infinity" and "12d" as numbers.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as text lines, numbered from 1 by file path and position in the file."""
    lines_df = spark.read.text(path).select(
        col("value").alias("csv_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
    )
    order_by = ["file_path", "file_block_start", "position"]
    numbered_df = scan_groups(lines_df, [], order_by, lines_before=SumBefore(lit(1)))
    return numbered_df.select((col("lines_before") + 1).alias("line_no"), "csv_line")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from the first line of one of the CSV files at ``path``."""
    first_lines = spark.read.text(path).filter("_metadata.file_block_start = 0").take(1)
    return next(csv.reader(line for (line,) in first_lines), list(CSV_COLUMNS))


def parse_card_events(
    lines_df: DataFrame, run_epoch: int, header: Sequence[str] = CSV_COLUMNS
) -> DataFrame:
    """Parse each CSV line into a decoded message.

    If a line's field count does not match ``header``, all 18 event fields are null. Unknown
    columns are ignored, and columns missing from the export are treated as empty.
    ``run_epoch``, in seconds, identifies the export. It is part of every transaction ID, and its
    negation is used as the topic partition, so these rows never collide with live messages.
    """
    column_names = [
        name if name in CSV_COLUMNS else f"ignored_{index}"
        for index, name in enumerate(header)
    ]
    schema_ddl = ", ".join(f"`{name}` string" for name in (*column_names, "malformed"))
    parsed = from_csv(
        "csv_line",
        schema_ddl,
        {"escape": '"', "columnNameOfCorruptRecord": "malformed"},
    )
    missing_columns = [
        lit(None).cast("string").alias(name)
        for name in CSV_COLUMNS
        if name not in header
    ]
    fields = {
        "transaction_id": concat_ws("_", lit("TXN"), "line_no", lit(run_epoch)),
        "customer_id": _cell_or_default("cc_num"),
        "customer_name": trim(concat_ws(" ", "first", "last")),
        "customer_email": lower(
            format_string(
                EMAIL_FORMAT, _cell_or_default("first"), _cell_or_default("last")
            )
        ),
        "merchant_name": _cell_or_default("merchant"),
        "merchant_category": _cell_or_default("category"),
        "amount": when(
            _cell_or_default("amt").rlike(_NUMBER_PATTERN),
            _cell_or_default("amt").try_cast("double"),
        ),
        "timestamp": col("trans_date_trans_time"),
        "city": _cell_or_default("city"),
        "state": _cell_or_default("state"),
        "is_fraud": _cell_or_default("is_fraud").try_cast("int"),
        **{name: lit(value).cast("string") for name, value in FIXED_FIELDS.items()},
    }
    is_well_formed = col("malformed").isNull() & col("csv_line").contains(",")
    event = struct(*[fields[name].alias(name) for name in schemas.EVENT_FIELDS])
    # Flatten the structs with generators so the optimizer does not duplicate the parsing in downstream filters.
    return lines_df.select("*", inline(array(parsed)), *missing_columns).select(
        inline(array(when(is_well_formed, event))),
        col("line_no").alias("kafka_offset"),
        lit(-run_epoch).cast("long").alias("kafka_partition"),
        timestamp_literal(
            datetime.fromtimestamp(run_epoch, UTC).replace(tzinfo=None)
        ).alias("kafka_timestamp"),
        col("csv_line").alias("payload"),
    )


def _cell_or_default(name: str) -> Column:
    return coalesce(name, lit(EMPTY_CELL_DEFAULTS[name]))
