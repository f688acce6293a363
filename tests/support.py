"""Helpers for building test rows and comparing results. All customer and payment data here is synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwater import schemas
from tillwater.catalog import with_shared_terms
from tillwater.sources.dataset import SCHEMAS, export_path
from tillwater.sources.scratch import create_small_df

_offsets = count()


def make_event(**overrides):
    """Build a valid payment event, then apply ``overrides``."""
    defaults = {
        "transaction_id": "T1",
        "customer_id": "C1",
        "customer_name": "Ada Quill",
        "customer_email": "ada@example.test",
        "merchant_name": "Tea House",
        "merchant_category": "Food",
        "amount": 10.0,
        "payment_method": "UPI",
        "status": "SUCCESS",
        "failure_reason": None,
        "timestamp": "2025-01-06T10:00:00",
        "city": "Northam",
        "state": "North",
        "country": "India",
        "currency": "INR",
        "device_type": "App",
        "ip_address": "192.0.2.1",
        "is_fraud": 0,
    }
    return defaults | overrides


def make_message(arrived="2025-01-06T10:00:05", partition=0, offset=None, **overrides):
    """Build a Kafka message whose payload is a payment event with ``overrides`` applied."""
    return {
        "kafka_offset": next(_offsets) if offset is None else offset,
        "kafka_partition": partition,
        "kafka_timestamp": datetime.fromisoformat(arrived),
        "payload": json.dumps(make_event(**overrides)),
    }


def ingested(ingested_at="2025-01-06T10:00:30", **overrides):
    """Build a data lake or raw table row, with partition columns derived from the event timestamp."""
    row = make_event(**overrides)
    ingestion_time = datetime.fromisoformat(ingested_at)
    try:
        event_time = datetime.fromisoformat(row["timestamp"])
    except (TypeError, ValueError):
        event_time = None
    metadata = {
        "kafka_offset": next(_offsets),
        "kafka_partition": 0,
        "is_valid": True,
        "processing_date": event_time,
        "data_source": "kafka_stream",
        "processing_version": "1.0",
        **{
            f"{name}_timestamp": ingestion_time
            for name in ("kafka", "validation", "ingestion", "batch")
        },
        **{
            part: getattr(event_time, part, None)
            for part in ("year", "month", "day", "hour")
        },
    }
    return metadata | row


def make_df(spark, records, schema=schemas.INGESTED_SCHEMA):
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return create_small_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def write_parquet(path, records, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_export(folder, **tables):
    """Write the given tables to a data directory and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(export_path(str(folder), name), tables.get(name, []), schema)
    return str(folder)


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, or as sorted values if only one is given."""
    rows = sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def count_rows_read(spark, action):
    """Run ``action`` and return the number of input rows read by its Spark tasks."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(export_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_with_shared_terms(data_dir, sql):
    """Add the catalog's shared SQL definitions to a query and run it with ``run_sql``."""
    return run_sql(data_dir, with_shared_terms(sql))


def assert_same_table(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"\nfound  {left}\nwanted {right}"
    assert len(actual_rows) == len(expected_rows)


def run_checks_concurrently(request, check):
    """Run ``check`` for the ``name`` parameter of every selected test that uses the requesting fixture.

    Spark is mostly idle on small inputs, so the checks run in a thread pool. Returns a completed
    future per name, whose ``result()`` returns the check's value or re-raises its exception.
    """
    names = {
        item.callspec.params["name"]: None
        for item in request.session.items
        if _uses_fixture(item, request)
    }
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def _uses_fixture(item, request):
    return item.module is request.module and request.fixturename in item.fixturenames


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row):
    def value_key(value):
        if value is None:
            return (0,)
        return (2,) if value != value else (1, value)

    return tuple(map(value_key, row))
