"""Predict whether a session will bounce from its first hit."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, min_by, struct

from footfall.functions.clock import Instant, epoch_ms
from footfall.functions.pages import host, page_kind, page_section, query_string
from footfall.models.classify import with_probability
from footfall.operators.history import TIME_ORDER
from footfall.operators.sessions import is_bounce
from footfall.workspace import checkpoint_eagerly, materialize_to_parquet

_HASHED_FEATURES = 1 << 12


def predict_bounces(hits: DataFrame, cutoff: Instant) -> DataFrame:
    """Return the actual ``bounce`` and predicted ``p_bounce`` for sessions starting at or after ``cutoff``.

    Fits a logistic regression on features of the landing hit. Both features and labels are computed as of
    the cutoff, so later hits cannot leak into training.
    """
    is_before_cutoff = col("sstime") < epoch_ms(cutoff)
    features = {
        "kind": page_kind("urlname"),
        "section": page_section("urlname"),
        "host": host("url"),
        "campaign": query_string("url"),
        "counter_at_start": col("sscount") == "0",
    }
    sessions = materialize_to_parquet(
        hits.groupBy("ssid")
        .agg(
            min_by(
                struct("sstime", "url", "urlname", "sscount"), struct(*TIME_ORDER)
            ).alias("first"),
            count("*").alias("hits"),
            count_if(is_before_cutoff).alias("past_hits"),
        )
        .select(
            "ssid",
            "first.*",
            is_bounce().alias("bounce"),
            is_bounce("past_hits").alias("label"),
        )
        .withColumns(features)
        .drop("url", "urlname", "sscount"),
        "bounce-features",
    )
    # Collapse identical examples into one weighted row, so training iterations do not scan every session.
    train_df = checkpoint_eagerly(
        sessions.where(is_before_cutoff).groupBy(*features, "label").count()
    )
    # Without standardization, regularization shrinks rare sections and campaigns but barely affects common ones.
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    scored = with_probability(
        sessions.where(~is_before_cutoff), "p_bounce", train_df, hasher, classifier
    )
    return scored.select("ssid", "bounce", "p_bounce")
