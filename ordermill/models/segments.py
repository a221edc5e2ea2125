"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``compute_rfm_metrics``.

    Order count and spend are log-transformed so that a few large accounts do not form their own
    segments. All three features are standardised to give them equal weight.
    """
    features = [col("recency_days"), log("orders"), log1p(greatest("paid", lit(0)))]
    count, *stats = customers.agg(
        F.count("*"),
        *(struct(avg(feature), stddev_pop(feature)) for feature in features),
    ).first()
    if not count:
        return customers.withColumn("segment", lit(0))

    standardised = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
