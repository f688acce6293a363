"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import collect_sorted
from tillwater.analytics import revenue
from tillwater.models import marts, staging
from tillwater.operators.events import valid_events
from tillwater.operators.joins import lookup_join, prefilter_history
from tillwater.operators.ordered import Previous, scan_groups
from tillwater.session import settings
from tillwater.sources.dataset import read_raw, read_table

# Simulate cluster scale on test data: nothing is small enough to auto-broadcast, and a hot key counts as skewed.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def raw(spark, sample_dir):
    return read_raw(spark, sample_dir)


@pytest.fixture
def one_hot_key(spark):
    return spark.range(0, 150_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )


def test_enrichment_avoids_shuffle_and_pushes_down_filter(plan_of, raw):
    plan = plan_of(staging.enriched_transactions(raw))
    assert "Exchange" not in plan and "EqualTo(is_valid,true)" in plan


@pytest.mark.parametrize(
    "model",
    [marts.transaction_facts, marts.customer_dimension, marts.merchant_dimension],
)
def test_mart_shuffles_once_after_partial_aggregation(plan_of, raw, model):
    _, pre_shuffle_plan = plan_of(model(raw)).split("Exchange")
    assert "partial_" in pre_shuffle_plan


def test_report_prunes_unused_columns(plan_of, raw):
    (read_schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(revenue.compute_revenue_trend(raw))
    )
    assert (
        "currency" in read_schema
        and "failure_reason" not in read_schema
        and "merchant_name" not in read_schema
    )


def test_payload_is_parsed_once_despite_downstream_filters(plan_of, spark, sample_dir):
    events_df = valid_events(
        read_table(spark, sample_dir, "payment_messages"), ["status"]
    ).filter("status = 'FAILED'")
    plan = plan_of(events_df)
    assert plan.count("from_json(") == 1 and "merchant_name" not in plan


@pytest.mark.parametrize("narrow", [False, True])
def test_lookup_join_against_aggregate_uses_skew_join(
    plan_of, spark, one_hot_key, narrow
):
    totals_df = one_hot_key.groupBy("key").count()
    if narrow:
        totals_df = prefilter_history(totals_df, one_hot_key, ["key"])
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = lookup_join(one_hot_key, totals_df, ["key"]).agg(F.max(F.hash("*")))
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)


def test_prefilter_history_avoids_shuffling_history_and_handles_large_batches(
    plan_of, spark
):
    batch_df = spark.range(3).selectExpr("int(nullif(id, 0)) AS key")
    history_df = spark.range(1000).selectExpr("nullif(ceil(id / 2), 0) AS key")
    with settings(spark, CLUSTER_LIKE_CONF):
        filtered_df = prefilter_history(history_df, batch_df, ["key"])
        history_plan, _ = plan_of(filtered_df).split("BroadcastExchange")
    assert "Exchange" not in history_plan and collect_sorted(filtered_df, "key") == [
        None,
        1,
        1,
        2,
        2,
    ]
    candidate_keys = set(
        collect_sorted(
            prefilter_history(
                history_df, spark.range(1, 101).toDF("key"), ["key"], most_rows=8
            ),
            "key",
        )
    )
    assert candidate_keys >= set(range(1, 101)) and len(candidate_keys) < 250


def test_scan_groups_splits_hot_key_across_partitions(spark, one_hot_key):
    with settings(spark, CLUSTER_LIKE_CONF):
        scanned_df = scan_groups(
            one_hot_key, ["key"], ["id"], before=Previous(col("id"))
        )
        partition_counts_df = scanned_df.groupBy(spark_partition_id()).agg(
            count("before").alias("hot_rows")
        )
        assert partition_counts_df.agg(F.max("hot_rows")).first()[0] < 45_000
