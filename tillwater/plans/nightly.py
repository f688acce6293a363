"""The nightly pipeline: check the lake, load, build, test. It can be run from any scheduler."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from tillwater.functions.payments import LOOKBACK_DAYS, fraud_alert
from tillwater.plans.audit import read_audit_state
from tillwater.plans.build import REFRESHED_TABLES, build_warehouse
from tillwater.plans.load import LoadResult, load_new_dates
from tillwater.quality.constraints import check_store
from tillwater.quality.ingestion import freshness
from tillwater.schemas import DATE, BOOLEAN, INT, LONG, TEXT, TIME, build_schema
from tillwater.sources.scratch import create_small_df
from tillwater.sources.store import Store

log = logging.getLogger(__name__)

# Maximum retries per step, initial backoff delay, and expected runtime of the whole pipeline.
RETRIES = 2
RETRY_PAUSE_SECONDS = 300
EXPECTED_RUNTIME_MINUTES = 60

REPORT_SCHEMA = build_schema(step=TEXT, item=TEXT, quantity=LONG)

# Tables written by guarded runs, with one row per load and one row per run respectively.
LOAD_METRICS, GUARDED_RUNS = "load_metrics", "nightly_runs"
_FRAUD_METRIC_FIELDS = {
    "rows_loaded": LONG,
    "fraud_count": LONG,
    "fraud_alert": BOOLEAN,
}
LOAD_METRIC_SCHEMA = build_schema(load_id=LONG, **_FRAUD_METRIC_FIELDS)
GUARDED_RUN_SCHEMA = build_schema(
    run_date=DATE,
    outcome=TEXT,
    newest_ingestion=TIME,
    **_FRAUD_METRIC_FIELDS,
    watermark=DATE,
    fact_rows=LONG,
    failed_tests=INT,
)


@dataclass(frozen=True)
class NightlyRunResult:
    """A run's step metrics, the names of its failed checks, and its load result if the load step ran."""

    report: DataFrame
    failed_checks: list[str]
    load: LoadResult | None

    @property
    def succeeded(self) -> bool:
        """Whether the lake was non-empty and every test passed."""
        return not self.failed_checks


def run_nightly(
    store: Store,
    run_date: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    retry_pause: float = RETRY_PAUSE_SECONDS,
    through: date | None = None,
    watch_fraud: bool = False,
    lake_rows: int | None = None,
) -> NightlyRunResult:
    """Run the pipeline. Every step is safe to retry; a step that exhausts its retries raises its error.

    An empty lake ends the run before anything is written. Failing tests fail the run, but leave
    the marts published. Dates after ``through`` are not loaded yet. With ``watch_fraud``, the load's
    fraud metrics are stored, and an alert is logged if the fraud rate is too high. A caller that has
    just counted the lake can pass ``lake_rows`` to avoid another scan.
    """
    start_time = time.monotonic()
    report, load_result, models = [], None, {}

    def run_step(
        step_name: str, action: Callable[[], dict[str, int]]
    ) -> dict[str, int]:
        metrics = _with_retries(step_name, action, retry_pause)
        report.extend((step_name, metric, value) for metric, value in metrics.items())
        return metrics

    def check_lake() -> dict[str, int]:
        return {
            "lake_rows": store.lake.read().count() if lake_rows is None else lake_rows
        }

    def load_raw_table() -> dict[str, int]:
        nonlocal load_result
        load_result = load_new_dates(store, through)
        return {"rows_loaded": load_result.row_count}

    def build_models() -> dict[str, int]:
        models.update(build_warehouse(store, run_date, lookback_days))
        return _count_table_rows({name: models[name] for name in REFRESHED_TABLES})

    def run_quality_tests() -> dict[str, int]:
        results = check_store(store, opened=models, count_rows=True).collect()
        # The tests already scan the whole fact table, so reuse their row count for the build step.
        fact_table = "fact_transactions"
        row_counts = {row.relation: row.row_count for row in results if row.row_count}
        report.append(
            (
                "build",
                fact_table,
                row_counts.get(fact_table) or models[fact_table].count(),
            )
        )
        return {
            f"{row.relation}.{row.column_name}.{row.test_name}": row.failures
            for row in results
        }

    failed_checks = ["lake_rows"]
    try:
        if run_step("check", check_lake)["lake_rows"]:
            run_step("load", load_raw_table)
            if watch_fraud:
                run_step(
                    "watch",
                    lambda: {"fraud_count": _monitor_fraud_rate(store, load_result)},
                )
            run_step("build", build_models)
            failed_checks = [
                name
                for name, failures in run_step("test", run_quality_tests).items()
                if failures
            ]
    finally:
        _log_summary(not failed_checks, report, (time.monotonic() - start_time) / 60)
    return NightlyRunResult(
        create_small_df(store.spark, report, REPORT_SCHEMA), failed_checks, load_result
    )


def run_guarded(
    store: Store,
    run_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    retry_pause: float = RETRY_PAUSE_SECONDS,
) -> list[str]:
    """Run the pipeline with all safeguards, append the outcome to the runs table, and return the failed checks.

    If the lake has no rows from the last two hours, the run stops before anything is loaded or built.
    Otherwise only closed dates are loaded. A high fraud rate triggers an alert but does not stop the run.
    """
    run_date = run_at.date()
    lake_freshness = freshness({"lake": store.lake.read()}, run_at).first()
    if lake_freshness.is_stale:
        log.error(
            "The nightly run stops, because the lake's newest row dates from %s.",
            lake_freshness.newest_ingestion,
        )
        failed_checks = ["lake_freshness"]
        result = (
            "stale",
            lake_freshness.newest_ingestion,
            0,
            0,
            read_audit_state(store.audit.read()).watermark,
            None,
            None,
        )
    else:
        through = run_date - timedelta(days=1)
        run = run_nightly(
            store,
            run_date,
            lookback_days,
            retry_pause,
            through,
            watch_fraud=True,
            lake_rows=lake_freshness.row_count,
        )
        failed_checks = run.failed_checks
        metrics = dict(run.report.select("item", "quantity").collect())
        result = (
            "loaded" if run.load.row_count else "empty",
            lake_freshness.newest_ingestion,
            run.load.row_count,
            metrics["fraud_count"],
            run.load.watermark,
            metrics["fact_transactions"],
            len(failed_checks),
        )
    store.table(GUARDED_RUNS).append(
        _build_fraud_alert_row(store.spark, (run_date, *result), GUARDED_RUN_SCHEMA)
    )
    return failed_checks


def _count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    combined_df = reduce(
        DataFrame.union,
        [table.select(lit(name).alias("source")) for name, table in tables.items()],
    )
    return (
        combined_df.agg(
            *[count_if(col("source") == name).alias(name) for name in tables]
        )
        .first()
        .asDict()
    )


def _monitor_fraud_rate(store: Store, load_result: LoadResult) -> int:
    fraud_count = load_result.fraud_count
    if load_result.row_count:
        metrics_df = _build_fraud_alert_row(
            store.spark,
            (load_result.audit_id, load_result.row_count, fraud_count),
            LOAD_METRIC_SCHEMA,
        )
        store.table(LOAD_METRICS).append(
            metrics_df, notes={"load_id": load_result.audit_id}, once=True
        )
        if metrics_df.first().fraud_alert:
            log.warning(
                "Fraud alert: %d of the %d rows loaded are labelled as fraud.",
                fraud_count,
                load_result.row_count,
            )
    return fraud_count


def _build_fraud_alert_row(
    spark: SparkSession, values: tuple, schema: StructType
) -> DataFrame:
    """Build a single-row DataFrame with ``schema``, deriving ``fraud_alert`` from the other columns' ``values``."""
    df = create_small_df(
        spark,
        [values],
        StructType([field for field in schema if field.name != "fraud_alert"]),
    )
    return df.withColumn(
        "fraud_alert", fraud_alert(df.fraud_count, df.rows_loaded)
    ).select(*schema.names)


def _with_retries(
    step_name: str, action: Callable[[], dict[str, int]], base_delay: float
) -> dict[str, int]:
    for attempt in range(RETRIES):
        try:
            return action()
        except Exception:
            log.warning(
                "Step %s failed; trying again in %g seconds.",
                step_name,
                base_delay * 2**attempt,
                exc_info=True,
            )
            time.sleep(base_delay * 2**attempt)
    return action()


def _log_summary(
    succeeded: bool, report: list[tuple[str, str, int]], elapsed_minutes: float
) -> None:
    details = ", ".join(
        f"{step_name} {metric}={value}" for step_name, metric, value in report
    )
    level, outcome = (
        (logging.INFO, "succeeded") if succeeded else (logging.ERROR, "failed")
    )
    log.log(
        level,
        "The nightly run %s after %.1f minutes: %s",
        outcome,
        elapsed_minutes,
        details,
    )
    if elapsed_minutes > EXPECTED_RUNTIME_MINUTES:
        log.warning(
            "The nightly run took longer than %d minutes.", EXPECTED_RUNTIME_MINUTES
        )
