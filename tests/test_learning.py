"""Test model accuracy on held-out payments and check for label leakage."""

import json
import math
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    run_sql_with_shared_terms,
    assert_same_table,
    make_df,
    ingested,
    make_message,
    collect_sorted,
    write_export,
)
from tillwater.learning import forecast, outcomes, queries
from tillwater.learning.anomalies import rank_anomalies
from tillwater.learning.classifier import PaymentClassifier
from tillwater.learning.features import PAYMENT_COLUMNS
from tillwater.learning.segments import segment_customers
from tillwater.models.staging import payments
from tillwater.schemas import DATE, LONG, TEXT, build_schema
from tillwater.sources.dataset import export_path, read_raw
from tillwater.sources.scratch import create_small_df
from tillwater.streaming.queries import stream_fraud_scoring

SPLIT_DATE = date(2024, 12, 16)
HOLDOUT_FILTER = f"transaction_date >= DATE '{SPLIT_DATE}'"


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(scope="module")
def fraud_scores(spark, sample_dir):
    return queries.fraud_model(spark, sample_dir).toPandas()


def test_fraud_scores_meet_min_auc_and_are_calibrated_on_holdout(
    fraud_scores, sample_dir
):
    holdout = run_sql_with_shared_terms(
        sample_dir,
        f"SELECT transaction_id FROM payments WHERE is_fraud IN (0, 1) AND {HOLDOUT_FILTER}",
    )
    assert sorted(fraud_scores.transaction_id) == sorted(holdout[0].to_pylist())
    assert compute_roc_auc(fraud_scores.is_fraud == 1, fraud_scores.score) >= 0.75
    assert fraud_scores.score.mean() == pytest.approx(
        fraud_scores.is_fraud.mean(), abs=0.05
    )


def test_threshold_report_matches_fraud_scores(spark, fraud_scores, sample_dir):
    report = (
        queries.fraud_threshold_report(spark, sample_dir)
        .orderBy("threshold_pct")
        .collect()
    )
    fraud_count = fraud_scores.is_fraud.sum()
    assert [row.threshold_pct for row in report] == list(range(0, 100, 5))
    for row in report:
        flagged = fraud_scores.is_fraud[fraud_scores.score >= row.threshold_pct / 100]
        precision = flagged.mean() if len(flagged) else None
        expected = (
            len(fraud_scores),
            fraud_count,
            len(flagged),
            flagged.sum(),
            precision,
            flagged.sum() / fraud_count,
        )
        assert row[1:] == pytest.approx(expected)
    assert report[4].precision_rate >= 2 * fraud_scores.is_fraud.mean()


def test_failure_scores_meet_min_auc_on_holdout(spark, sample_dir):
    scored = queries.payment_failure_model(spark, sample_dir).toPandas()
    assert compute_roc_auc(scored.failed, scored.score) >= 0.72


@pytest.mark.parametrize(
    "outcome",
    [outcomes.FRAUD, outcomes.FAILURE],
    ids=lambda outcome: outcome.model_name,
)
def test_holdout_labels_do_not_leak_into_scores(spark, store, awkward_dir, outcome):
    raw_df = read_raw(spark, awkward_dir)
    holdout_condition = f"timestamp >= '{SPLIT_DATE}'"
    flip_exprs = {
        "is_fraud": "1 - is_fraud",
        "status": "decode(status, 'FAILED', 'SUCCESS', 'SUCCESS', 'FAILED')",
    }
    flipped_df = raw_df.withColumns(
        {
            name: expr(f"if({holdout_condition}, {flip_expr}, {name})")
            for name, flip_expr in flip_exprs.items()
        }
    )
    baseline_scores, flipped_scores = (
        dict(
            collect_sorted(
                outcomes.backtest(store, outcome, df, SPLIT_DATE),
                "transaction_id",
                "score",
            )
        )
        for df in (raw_df, flipped_df)
    )
    assert len(set(baseline_scores.values())) > 1 and all(
        0 <= score <= 1 for score in baseline_scores.values()
    )
    assert flipped_scores == pytest.approx(baseline_scores, abs=1e-9)


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([0, 0], 0.0), ([1, 1], 1.0)])
def test_scores_equal_training_base_rate_with_fewer_than_two_classes(
    spark, store, labels, score
):
    training_rows = [
        ingested(
            transaction_id=f"E{i}", timestamp="2024-12-01T10:00:00", is_fraud=label
        )
        for i, label in enumerate(labels)
    ]
    scored_df = outcomes.backtest(
        store, outcomes.FRAUD, make_df(spark, [*training_rows, ingested()]), SPLIT_DATE
    )
    assert collect_sorted(scored_df, "score") == [score]


def test_loaded_model_scores_match_trained_model(spark, store, awkward_dir):
    raw_df = read_raw(spark, awkward_dir)
    trained_model = outcomes.train(store, outcomes.FRAUD, raw_df)
    loaded_model = PaymentClassifier.load(store.table(outcomes.FRAUD.model_name))
    payments_df = payments(raw_df, *PAYMENT_COLUMNS)
    assert_same_table(loaded_model.score(payments_df), trained_model.score(payments_df))


def test_stream_scoring_meets_min_auc_ignores_label_and_handles_edge_cases(
    spark, sample_dir, tmp_path
):
    tables = {
        name: pq.read_table(export_path(sample_dir, name)).to_pylist()
        for name in ("raw_transactions", "payment_messages")
    }
    edge_case_event = {
        "transaction_id": "odd",
        "customer_id": "new",
        "timestamp": "soon",
        "amount": math.nan,
        "currency": "?",
    }
    tables["payment_messages"] += [
        make_message(partition=-1)
        | {"payload": json.dumps(edge_case_event | {"is_fraud": label})}
        for label in (0, 1, None)
    ]
    export_dir = write_export(tmp_path, **tables)
    scored = stream_fraud_scoring(spark, export_dir).toArrow()
    expected = run_sql_with_shared_terms(
        export_dir,
        "SELECT kafka_partition, kafka_offset, transaction_id, is_fraud FROM valid_messages",
    )
    assert_same_table(scored.drop_columns("score"), expected)
    scored = scored.to_pandas()
    assert scored.score.between(0, 1).all()
    assert scored.score[scored.transaction_id == "odd"].nunique() == 1
    labelled = scored[scored.is_fraud.isin([0, 1])]
    assert compute_roc_auc(labelled.is_fraud == 1, labelled.score) >= 0.75


def test_segments_have_correct_features_and_low_within_cluster_variance(
    spark, data_dir
):
    actual = queries.customer_segments(spark, data_dir).toArrow()
    expected_sql = """
        SELECT customer_id, count(*) AS transactions, avg(amount) AS avg_amount,
            avg((transaction_hour < 6)::INTEGER) AS night_share, avg(is_successful::INTEGER) AS success_share
        FROM timed_payments WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY ALL
    """
    assert_same_table(
        actual.drop_columns("segment"),
        run_sql_with_shared_terms(data_dir, expected_sql),
    )
    customers = actual.to_pandas()
    features = np.log1p(customers[["transactions", "avg_amount"]]).join(
        customers[["night_share", "success_share"]]
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    assert set(customers.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.65 * (
        scaled_features**2
    ).to_numpy().sum()


@pytest.mark.parametrize("customers", [0, 1, 5])
def test_customers_with_identical_features_share_one_segment(spark, customers):
    raw_df = make_df(
        spark,
        [
            ingested(transaction_id=f"T{i}", customer_id=f"C{i}")
            for i in range(customers)
        ],
    )
    assert collect_sorted(segment_customers(raw_df), "segment") == [0] * customers


def test_distinct_profiles_get_own_segments_when_fewer_than_segment_count(spark):
    rows = [
        ingested(transaction_id=f"T{i}", customer_id=f"C{i}", amount=10.0 + i % 2)
        for i in range(3)
    ]
    segments = dict(
        collect_sorted(
            segment_customers(make_df(spark, rows)), "customer_id", "segment"
        )
    )
    assert segments["C0"] == segments["C2"] != segments["C1"]


def test_forecast_error_is_within_tolerance_on_holdout_week(spark, sample_dir):
    predictions = queries.daily_volume_forecast(spark, sample_dir).toPandas()
    assert len(predictions) == 28
    assert (
        predictions.forecast - predictions.actual
    ).abs().sum() <= 0.3 * predictions.actual.sum()


def test_forecast_extrapolates_trend_and_seasonality_and_ignores_outlier_and_future_dates(
    spark,
):
    monday = date(2024, 12, 23)
    history = [
        ("UPI", monday + timedelta(weeks=week, days=day), (10 + week) * (day + 1))
        for week in range(-4, 0)
        for day in range(7)
    ]
    noise = [("UPI", date(2001, 1, 1), 9999), ("UPI", monday, 9999)]
    volumes_df = create_small_df(
        spark,
        history + noise,
        build_schema(payment_method=TEXT, transaction_date=DATE, actual=LONG),
    )
    predictions = collect_sorted(forecast.forecast_week(volumes_df, monday))
    assert [row[2:] for row in predictions if row[0] != "UPI"] == [(0, 0.0)] * 21
    assert [row[3] for row in predictions if row[0] == "UPI"] == pytest.approx(
        [10 * (day + 1) for day in range(7)]
    )


@pytest.mark.parametrize("odd_week", [-21, -8, -1])
def test_forecast_uses_long_history_and_is_robust_to_sparse_week(spark, odd_week):
    monday = date(2024, 12, 23)
    rng = np.random.default_rng(0)
    day_offsets = [day for day in range(-140, 7) if day // 7 != odd_week]
    counts = {
        day: int(rng.poisson((500 + day) * (1 + day % 7 / 7))) for day in day_offsets
    }
    counts |= {7 * odd_week + 2: 1, (date(2001, 1, 1) - monday).days: 1}

    def run_forecast(counts):
        rows = [
            ("UPI", monday + timedelta(days=day), count)
            for day, count in counts.items()
        ]
        volumes_df = create_small_df(
            spark,
            rows,
            build_schema(payment_method=TEXT, transaction_date=DATE, actual=LONG),
        )
        return forecast.forecast_week(volumes_df, monday).toPandas()

    predictions = run_forecast(counts)
    assert (
        predictions.forecast - predictions.actual
    ).abs().sum() <= 0.08 * predictions.actual.sum()
    assert run_forecast(
        counts | {-140: counts[-140] + 300}
    ).forecast.sum() != pytest.approx(predictions.forecast.sum())


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    ranked = rank_anomalies(read_raw(spark, sample_dir).drop("is_fraud")).toPandas()
    labelled = ranked.merge(
        run_sql_with_shared_terms(
            sample_dir, "SELECT transaction_id, is_fraud FROM payments"
        ).to_pandas()
    )
    assert compute_roc_auc(labelled.is_fraud == 1, labelled.score) >= 0.7


def test_every_payment_is_ranked_and_injected_outlier_ranks_first(spark, awkward_dir):
    shared_fields = {"merchant_name": "Kiosk", "timestamp": "2024-12-05T12:00:00"}
    injected_rows = [
        ingested(transaction_id=f"K{i}", amount=9.0 + i % 3, **shared_fields)
        for i in range(400)
    ]
    injected_rows.append(
        ingested(
            transaction_id="outlier",
            customer_id="stranger",
            amount=90_000.0,
            **shared_fields,
        )
    )
    raw_df = read_raw(spark, awkward_dir).union(make_df(spark, injected_rows))
    ranked = rank_anomalies(raw_df).orderBy("anomaly_rank").collect()
    assert [row.anomaly_rank for row in ranked] == list(
        range(1, payments(raw_df, "amount").count() + 1)
    )
    assert all(
        0 <= current.score <= previous.score
        for previous, current in zip(ranked, ranked[1:])
    )
    assert (ranked[0].transaction_id, ranked[0].main_signal) == (
        "outlier",
        "amount_for_merchant",
    )


def test_empty_input_returns_no_anomalies(spark, empty_dir):
    assert queries.unlabeled_anomaly_scores(spark, empty_dir).count() == 0
