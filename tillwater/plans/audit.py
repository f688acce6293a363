"""The load audit log, which records every attempt and provides the watermark for the next load."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from tillwater.functions.times import calendar_date, current_utc_datetime
from tillwater.schemas import LOAD_AUDIT_SCHEMA
from tillwater.sources.scratch import create_small_df

LOADED_TABLE = "raw_transactions"


@dataclass(frozen=True)
class AuditState:
    """Current state of the audit log. IDs are 0 and the watermark is None until first recorded."""

    last_id: int
    last_success_id: int
    watermark: date | None


def is_successful_load() -> Column:
    """Return whether an audit row records a successful load of the raw table."""
    return (col("table_name") == LOADED_TABLE) & (col("status") == "SUCCESS")


def loaded_through_date() -> Column:
    """Return the watermark date of a successful raw table load, or null for other audit rows."""
    return when(
        is_successful_load(),
        calendar_date("last_loaded_year", "last_loaded_month", "last_loaded_day"),
    )


def read_audit_state(audit_df: DataFrame) -> AuditState:
    """Read the audit state. The latest successful load with a date sets the watermark, even if it moves backwards."""
    state_row = audit_df.agg(
        coalesce(F.max("id"), lit(0)),
        coalesce(F.max(when(is_successful_load(), col("id"))), lit(0)),
        max_by(
            loaded_through_date(), when(loaded_through_date().isNotNull(), col("id"))
        ),
    ).first()
    return AuditState(*state_row)


def build_success_entry(
    spark: SparkSession,
    state: AuditState,
    watermark: date | None,
    row_count: int,
    elapsed_seconds: float,
) -> DataFrame:
    """Build the next audit row for a successful load, which updates the watermark."""
    date_parts = (
        (watermark.year, watermark.month, watermark.day)
        if watermark
        else (None, None, None)
    )
    row = (
        state.last_id + 1,
        LOADED_TABLE,
        *date_parts,
        current_utc_datetime(),
        row_count,
        "SUCCESS",
        None,
        elapsed_seconds,
    )
    return create_small_df(spark, [row], LOAD_AUDIT_SCHEMA)


def build_failure_entry(
    spark: SparkSession, state: AuditState, error: Exception, elapsed_seconds: float
) -> DataFrame:
    """Build the next audit row for a failed load, which leaves the watermark unchanged."""
    message = f"{type(error).__name__}: {error}"
    row = (
        state.last_id + 1,
        LOADED_TABLE,
        None,
        None,
        None,
        current_utc_datetime(),
        0,
        "FAILED",
        message,
        elapsed_seconds,
    )
    return create_small_df(spark, [row], LOAD_AUDIT_SCHEMA)
