"""Merge rules for the live tables.

Each merge function preserves its input columns and is associative and commutative, so the same
function can be applied to a single batch, at read time and during the final compaction.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    to_date,
    when,
)

from tillwater.functions.times import floor_minutes
from tillwater.operators.joins import lookup_join
from tillwater.operators.ranking import last_per_key
from tillwater.schemas import TIME

LIVE_FACTS = "live_fact_transactions"
SETTLEMENT_OUTCOMES = "settlement_outcomes"
VELOCITY_ALERTS = "velocity_alerts"
CUSTOMER_SESSIONS = "customer_sessions"

SETTLEMENT_DEADLINE = timedelta(hours=72)
SESSION_GAP_MINUTES = 30


@dataclass(frozen=True)
class MergeRule:
    """``merge`` combines rows by ``key``. ``present`` builds the read view from them and the table's metadata."""

    date_column: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame, Mapping], DataFrame] = lambda rows, notes: rows


def match_settlements(rows: DataFrame) -> DataFrame:
    """Match each transaction's earliest ``pending_at`` to the first ``settlement`` at or after it.

    Earlier settlements are kept as separate rows, because an earlier pending event may still arrive.
    """
    key = ["transaction_id"]
    first_pending_df = rows.groupBy(*key).agg(F.min("pending_at").alias("opened_at"))
    is_matched = col("pending_at").isNotNull() | (
        col("settlement.kafka_timestamp") >= col("opened_at")
    )
    return (
        lookup_join(rows, first_pending_df.dropna(), key)
        .withColumn("pending_at", when(is_matched, col("opened_at")))
        .groupBy(
            *key, "pending_at", when(col("pending_at").isNull(), col("settlement"))
        )
        .agg(F.min("settlement").alias("settlement"))
        .select(*key, "pending_at", "settlement")
        .withColumn(
            "pending_date",
            to_date(coalesce("pending_at", "settlement.kafka_timestamp")),
        )
    )


def settlement_outcomes(matched: DataFrame, notes: Mapping) -> DataFrame:
    """Return each pending payment's outcome as of ``notes["clock"]``: on-time settlement status, OPEN or OVERDUE."""
    deadline = col("pending_at") + SETTLEMENT_DEADLINE
    settlement = when(col("settlement.kafka_timestamp") <= deadline, col("settlement"))
    unsettled_status = when(
        lit(notes.get("clock")).cast(TIME) > deadline, "OVERDUE"
    ).otherwise("OPEN")
    return matched.filter(col("pending_at").isNotNull()).select(
        "transaction_id",
        "pending_at",
        settlement["kafka_timestamp"].alias("settled_at"),
        coalesce(settlement["status"], unsettled_status).alias("outcome"),
        "pending_date",
    )


def join_sessions(parts: DataFrame) -> DataFrame:
    """Merge each customer's partial sessions that are at most 30 minutes apart, and sum their counts.

    An ``is_correction`` row does not extend a session. Its counts apply only once its start and end
    fall in the same session, which cancels the double count of a transaction counted at both times.

    A session gap cannot fit inside a 30-minute bucket, so partial sessions are pre-aggregated by bucket.
    The window's sort is then bounded by the time range rather than by the customer's event volume.
    """
    start = col("session_start")
    end = col("session_end")
    is_correction = col("is_correction")
    first_slot, last_slot = (
        floor_minutes(timestamp, SESSION_GAP_MINUTES) for timestamp in (start, end)
    )
    aggregations = [
        F.min(start).alias("session_start"),
        F.max(end).alias("session_end"),
        *[F.sum(name).alias(name) for name in ("transactions", "failed_transactions")],
        bool_or("has_success").alias("has_success"),
        bool_and(is_correction).alias("is_correction"),
    ]
    slot = when(is_correction, last_slot).otherwise(first_slot).alias("slot")
    slots_df = parts.groupBy("customer_id", slot, first_slot.alias("first_slot")).agg(
        *aggregations
    )

    window = Window.partitionBy("customer_id").orderBy(
        "slot", "is_correction", "first_slot"
    )
    previous_end = F.max(when(~is_correction, end)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = is_correction | (
        start <= previous_end + timedelta(minutes=SESSION_GAP_MINUTES)
    ).eqNullSafe(True)
    slots_df = slots_df.withColumn("fresh_start", when(~is_continuation, start))
    slots_df = slots_df.withColumn("session", F.max("fresh_start").over(window))

    span_key = when(start < col("session"), struct("first_slot", "slot")).alias(
        "straddling"
    )
    sessions_df = (
        slots_df.groupBy("customer_id", "session", span_key)
        .agg(*aggregations)
        .drop("session", "straddling")
    )
    should_keep = (
        ~is_correction | (col("transactions") != 0) | (col("failed_transactions") != 0)
    )
    return sessions_df.filter(should_keep).withColumn("end_date", to_date(end))


def _drop_session_corrections(parts: DataFrame, notes: Mapping) -> DataFrame:
    return parts.filter(~col("is_correction")).drop("is_correction")


def _keep_latest_rule(
    date_column: str, key: Sequence[str], order: Sequence[str]
) -> MergeRule:
    return MergeRule(date_column, key, partial(last_per_key, keys=key, order=order))


MERGE_RULES = {
    LIVE_FACTS: _keep_latest_rule(
        "transaction_date", ["transaction_id"], ["topic_position"]
    ),
    VELOCITY_ALERTS: _keep_latest_rule(
        "window_date", ["customer_id", "window_start"], ["transactions", "merchants"]
    ),
    SETTLEMENT_OUTCOMES: MergeRule(
        "pending_date", ["transaction_id"], match_settlements, settlement_outcomes
    ),
    CUSTOMER_SESSIONS: MergeRule(
        "end_date", ["customer_id"], join_sessions, _drop_session_corrections
    ),
}
