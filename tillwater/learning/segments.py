"""Customer segmentation by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillwater.functions.money import exact_mean
from tillwater.functions.payments import all_not_null
from tillwater.models.staging import payments
from tillwater.sources.scratch import materialize

# Features with a standard deviation below this are constant apart from floating-point noise.
_MIN_STDDEV = 1e-9


def compute_customer_behaviour(raw_df: DataFrame) -> DataFrame:
    """Compute each customer's payment count, mean amount, and shares of night-time and successful payments."""
    is_valid = all_not_null("customer_id", "transaction_hour") & (col("amount") > 0)
    return (
        payments(
            raw_df,
            "customer_id",
            "amount",
            "transaction_hour",
            "is_successful",
            where=is_valid,
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            exact_mean("amount").alias("avg_amount"),
            (count_if(col("transaction_hour") < 6) / count("*")).alias("night_share"),
            (count_if("is_successful") / count("*")).alias("success_share"),
        )
    )


def segment_customers(
    raw_df: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return ``compute_customer_behaviour`` with a ``segment`` assigned by k-means on standardised features."""
    customers_df = materialize(compute_customer_behaviour(raw_df))
    features = [
        log1p("transactions"),
        log1p("avg_amount"),
        col("night_share"),
        col("success_share"),
    ]
    feature_stats = customers_df.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_features:
        return customers_df.withColumn("segment", lit(0))
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
