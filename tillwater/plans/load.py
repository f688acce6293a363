"""Load the lake into the raw table.

A load commits to two tables and may crash between the commits. Its rows count as loaded only once
they are audited: the next attempt rolls back any rows without an audit entry before it starts.
Commits use optimistic concurrency control, so if two loads overlap, at least one fails.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillwater.functions.payments import LOOKBACK_DAYS, is_fraudulent
from tillwater.functions.times import partition_date, current_utc_datetime
from tillwater.models.staging import deduplicate_transactions
from tillwater.operators.joins import filter_new_rows
from tillwater.plans import audit
from tillwater.sources.store import Store
from tillwater.sources.tables import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The rows a load appended, the watermarks before and after it, and its audit ID (None for an empty load)."""

    rows: DataFrame
    row_count: int
    previous_watermark: date | None
    watermark: date | None
    audit_id: int | None
    fraud_count: int


def load_new_dates(store: Store, through: date | None = None) -> LoadResult:
    """Append the lake's date partitions after the watermark, keeping the latest record for each transaction.

    Only those partitions are read. Without a watermark the whole lake is loaded, including undated rows.
    Dates after ``through`` are deferred to a later load. Without ``through``, a single future-dated
    payment advances the watermark to its date, and later loads find nothing.
    """
    return _run_load(
        store,
        lambda watermark: deduplicate_transactions(
            _read_lake_between(store, watermark, through)
        ),
    )


def load_late_rows(
    store: Store, lookback_days: int = LOOKBACK_DAYS, through: date | None = None
) -> LoadResult:
    """Append transactions missing from the raw table, starting ``lookback_days`` before the watermark.

    This picks up late-arriving rows whose date was already loaded. It never loads duplicates,
    so it also resets a future watermark to ``through``, if given.
    """

    def select_rows(watermark: date | None) -> DataFrame:
        recent_df = _read_lake_between(
            store, watermark and watermark - timedelta(days=lookback_days + 1), through
        )
        return filter_new_rows(
            deduplicate_transactions(recent_df), store.raw.read(), ["transaction_id"]
        )

    return _run_load(store, select_rows, rewind_to=through)


def _read_lake_between(
    store: Store, after: date | None, through: date | None
) -> DataFrame:
    lake_snapshot = store.lake.snapshot()
    df = (
        lake_snapshot.read_since(after).filter(partition_date() > after)
        if after
        else lake_snapshot.read()
    )
    return (
        df.filter(partition_date().isNull() | (partition_date() <= through))
        if through
        else df
    )


def _is_future_watermark(watermark: date | None) -> bool:
    return watermark is not None and watermark > current_utc_datetime().date()


def _run_load(
    store: Store,
    select_rows: Callable[[date | None], DataFrame],
    rewind_to: date | None = None,
) -> LoadResult:
    start_time = time.monotonic()
    try:
        raw_snapshot, audit_snapshot, state = _recover_load_state(store)
        if rewind_to and _is_future_watermark(state.watermark):
            state = replace(state, watermark=rewind_to)
        staged = store.raw.stage(select_rows(state.watermark))
        staged_df = staged.read()
        row_count, fraud_count, max_date = staged_df.agg(
            count("*"), count_if(is_fraudulent()), F.max(partition_date())
        ).first()
        watermark = max(filter(None, (state.watermark, max_date)), default=None)
        if row_count:
            load_metadata = {
                "follows": state.last_success_id,
                "folders": staged.folders,
            }
            store.raw.commit(
                staged, notes={"last_load": load_metadata}, based_on=raw_snapshot
            )
            entry = audit.build_success_entry(
                store.spark, state, watermark, row_count, time.monotonic() - start_time
            )
            store.audit.commit(store.audit.stage(entry), based_on=audit_snapshot)
    except Exception as error:
        _audit_failure(store, error, time.monotonic() - start_time)
        raise
    log.info(
        "Appended %d rows to the raw table; the watermark was %s.",
        row_count,
        state.watermark,
    )
    if _is_future_watermark(watermark):
        log.warning(
            "The watermark %s lies in the future; mend it with load --late-rows --through DATE.",
            watermark,
        )
    return LoadResult(
        staged_df,
        row_count,
        state.watermark,
        watermark,
        state.last_id + 1 if row_count else None,
        fraud_count,
    )


def _recover_load_state(store: Store) -> tuple[Snapshot, Snapshot, audit.AuditState]:
    """Roll back any unaudited rows, then return the raw snapshot, the audit snapshot and the audit state."""
    # Order matters: if another load finishes between the two reads, the commit to the raw table fails.
    raw_snapshot = store.raw.snapshot()
    audit_snapshot = store.audit.snapshot()
    state = audit.read_audit_state(audit_snapshot.read())
    load_metadata = raw_snapshot.notes.get("last_load")
    if load_metadata and load_metadata["follows"] == state.last_success_id:
        log.warning("Withdrawing the rows of a load that was never audited.")
        # If that load is still running, this empty commit fences it off so it cannot record success.
        audit_snapshot = store.audit.commit(based_on=audit_snapshot)
        raw_snapshot = store.raw.commit(
            replacing=load_metadata["folders"],
            notes={"last_load": None},
            based_on=raw_snapshot,
        )
    return raw_snapshot, audit_snapshot, state


def _audit_failure(store: Store, error: Exception, elapsed_seconds: float) -> None:
    try:
        store.audit.append(
            audit.build_failure_entry(
                store.spark,
                audit.read_audit_state(store.audit.read()),
                error,
                elapsed_seconds,
            )
        )
    except Exception:
        log.critical(
            "A load failed, and so did the attempt to audit that.", exc_info=True
        )
