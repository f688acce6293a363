"""Training and backtesting for the fraud and payment failure models."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwater.functions.payments import failed, is_fraudulent, has_final_status
from tillwater.functions.times import timestamp_literal
from tillwater.learning.classifier import PaymentClassifier
from tillwater.learning.features import PAYMENT_COLUMNS
from tillwater.models.staging import payments
from tillwater.sources.scratch import materialize
from tillwater.sources.store import Store


@dataclass(frozen=True)
class Outcome:
    """A prediction target. ``label`` derives it from ``column`` and is null when the outcome is unknown."""

    model_name: str
    column: str
    label: Callable[[], Column]


FRAUD = Outcome(
    "fraud_model", "is_fraud", lambda: when(col("is_fraud").isin(0, 1), is_fraudulent())
)
FAILURE = Outcome("failure_model", "status", lambda: when(has_final_status(), failed()))


def train(store: Store, outcome: Outcome, raw_df: DataFrame) -> PaymentClassifier:
    """Train on all labelled payments and save the model to the store."""
    return _fit_and_save(
        store,
        outcome,
        materialize(
            _build_labelled_examples(outcome, raw_df).select(*PAYMENT_COLUMNS, "label")
        ),
    )


def backtest(
    store: Store, outcome: Outcome, raw_df: DataFrame, split_date: date
) -> DataFrame:
    """Train on payments before ``split_date``, save the model, and score payments from that date onward."""
    labelled_df = materialize(_build_labelled_examples(outcome, raw_df))
    is_train = col("transaction_timestamp") < timestamp_literal(split_date)
    return _fit_and_save(store, outcome, labelled_df.filter(is_train)).score(
        labelled_df.filter(~is_train)
    )


def build_threshold_report(scored_df: DataFrame, step_percent: int = 5) -> DataFrame:
    """Compute the flagged count, true positives, precision and recall at each ``score`` threshold."""

    def build_threshold_counts(threshold_pct: int) -> Column:
        is_flagged = col("score") >= threshold_pct / 100
        return struct(
            lit(threshold_pct).alias("threshold_pct"),
            count("*").alias("scored"),
            count_if("label").alias("frauds"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & col("label")).alias("caught"),
        )

    counts_df = scored_df.agg(
        array(
            *[
                build_threshold_counts(percent)
                for percent in range(0, 100, step_percent)
            ]
        ).alias("cutoffs")
    )
    return counts_df.select(inline("cutoffs")).withColumns(
        {
            "precision_rate": try_divide("caught", "flagged"),
            "recall_rate": try_divide("caught", "frauds"),
        }
    )


def _build_labelled_examples(outcome: Outcome, raw_df: DataFrame) -> DataFrame:
    label = outcome.label()
    labelled_df = payments(
        raw_df,
        *PAYMENT_COLUMNS,
        "transaction_timestamp",
        outcome.column,
        where=label.isNotNull()
    )
    return labelled_df.withColumn("label", label)


def _fit_and_save(
    store: Store, outcome: Outcome, train_df: DataFrame
) -> PaymentClassifier:
    model = PaymentClassifier.fit(train_df)
    model.save(store.table(outcome.model_name))
    return model
