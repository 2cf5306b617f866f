"""Cluster visitors into behavioral segments."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, log, log1p, stddev_pop

from footfall.operators.visitors import compute_visitor_kpis
from footfall.session import run_concurrently
from footfall.workspace import materialize_to_parquet

# k-means can converge to a poor local optimum, so run it with this many seeds and keep the lowest-cost model.
_KMEANS_RUNS = 4

# A standard deviation below this is treated as floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def segment_visitors(hits: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each visitor's session count, KPIs and ``segment``, using k-means on log-scaled, standardized features."""
    visitors = materialize_to_parquet(
        compute_visitor_kpis(hits).select(
            "uvid", "sessions", "br", "avgtime", "avgdeep"
        ),
        "visitor-kpis",
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))
    features = _standardize(
        visitors,
        [log("sessions"), col("br"), log1p(col("avgtime") / 1000), log("avgdeep")],
    )

    # Many visitors share a feature vector (e.g. one bounced session), so fit on distinct vectors weighted by count.
    train_df = materialize_to_parquet(
        visitors.groupBy(features.alias("point")).count(), "visitor-points"
    )
    train_df = train_df.select(array_to_vector("point").alias("features"), "count")
    # Spark's block solver fails when there are fewer distinct points than segments.
    k_means = partial(
        KMeans, k=num_segments, weightCol="count", maxIter=50, tol=1e-2, solver="row"
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, train_df) for seed in range(_KMEANS_RUNS)
    ]
    best_model = min(
        run_concurrently(hits.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    predictions = best_model.transform(
        visitors.withColumn("features", array_to_vector(features))
    )
    return predictions.select(*visitors.columns, col("prediction").alias("segment"))


def _standardize(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance over ``df``; constant features become 0."""
    stats = df.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > _MIN_SPREAD else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    return array(*scaled)
