"""A payment classifier that can be trained in one job and loaded for scoring in another."""

from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwater.learning.features import (
    build_customer_profiles,
    feature_names,
    with_features,
)
from tillwater.operators.joins import prefilter_history
from tillwater.sources.scratch import materialize
from tillwater.sources.tables import Table

# Feature hashing needs no vocabulary, so values unseen in training can still be scored.
_NUM_HASHED_FEATURES = 2**14

# L2 penalty, divided by the training row count: strong for small datasets, negligible for large ones.
_REGULARIZATION_STRENGTH = 20.0


@dataclass(frozen=True)
class PaymentClassifier:
    """A logistic regression model and the customer profiles used to compute its features.

    If the training data has only one class, ``regression`` is None and every score is the ``base_rate``.
    """

    profiles: DataFrame
    regression: LogisticRegressionModel | None
    base_rate: float

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PaymentClassifier":
        """Fit the model on all of ``train_df``, which holds enriched payments with a boolean ``label``.

        All features are categorical, so rows with the same features and label are aggregated into one
        weighted row. This produces the same model without scanning every payment on each iteration.
        """
        profiles_df = materialize(build_customer_profiles(train_df))
        features_df = with_features(train_df, profiles_df).withColumn(
            "label", col("label").cast("double")
        )
        group_cols = [*feature_names(features_df), "label"]
        weighted_df = materialize(
            features_df.groupBy(*group_cols).count().sortWithinPartitions(*group_cols)
        )
        row_count, positive_count = weighted_df.agg(
            F.sum("count"), F.sum(col("count") * col("label"))
        ).first()
        base_rate = positive_count / row_count if row_count else 0.0
        if base_rate in (0, 1):
            return cls(profiles_df, None, base_rate)
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_REGULARIZATION_STRENGTH / row_count,
            maxIter=50,
            tol=1e-4,
        )
        return cls(profiles_df, estimator.fit(_hash_features(weighted_df)), base_rate)

    def for_customers_of(self, payments_df: DataFrame) -> "PaymentClassifier":
        """Return a copy with profiles prefiltered for the cached batch ``payments_df``, to avoid shuffling the rest."""
        return replace(
            self,
            profiles=prefilter_history(self.profiles, payments_df, ["customer_id"]),
        )

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of the positive class, to enriched payments."""
        if self.regression is None:
            return payments_df.withColumn("score", lit(self.base_rate))
        scored_df = self.regression.transform(
            _hash_features(with_features(payments_df, self.profiles))
        )
        return scored_df.select(
            *payments_df.columns, vector_to_array(col("probability"))[1].alias("score")
        )

    def save(self, table: Table) -> None:
        """Save the model as a new table version, updating profiles and weights atomically."""
        model_dir = f"_regression-{uuid4().hex}" if self.regression else None
        if model_dir:
            self.regression.save(f"{table.path}/{model_dir}")
        table.replace(
            self.profiles, notes={"regression": model_dir, "base_rate": self.base_rate}
        )

    @classmethod
    def load(cls, table: Table) -> "PaymentClassifier":
        """Load the most recently saved model."""
        snapshot = table.snapshot()
        profiles_df = snapshot.read()
        model_dir = snapshot.notes["regression"]
        regression = (
            LogisticRegressionModel.load(f"{table.path}/{model_dir}")
            if model_dir
            else None
        )
        return cls(profiles_df, regression, snapshot.notes["base_rate"])


def _hash_features(features_df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=feature_names(features_df),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(features_df)
