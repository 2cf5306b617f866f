"""Predict which visitors will return."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log1p,
    when,
)

from footfall.functions.clock import DAY_MS, Instant, epoch_ms
from footfall.models.classify import with_probability
from footfall.workspace import materialize_to_parquet

_FEATURES = ["days_away", "days_spanned", "active_days", "recent_days", "hits_a_day"]


def predict_returns(
    hits: DataFrame, cutoff: Instant, horizon_days: int = 7
) -> DataFrame:
    """Predict ``p_return`` for visitors seen before ``cutoff``, alongside whether they ``returned`` within the horizon.

    The model is trained on a snapshot from one horizon earlier, whose labels are fully observed at the cutoff.
    """
    day = floor((col("sstime") - epoch_ms(cutoff)) / DAY_MS).alias("day")
    daily_hits = materialize_to_parquet(
        hits.groupBy("uvid", day).agg(count("*").alias("hits")), "visitor-days"
    )
    train_df = materialize_to_parquet(
        _build_feature_snapshot(daily_hits, -horizon_days, horizon_days),
        "return-examples",
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    classifier = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4)
    scored = with_probability(
        _build_feature_snapshot(daily_hits, 0, horizon_days),
        "p_return",
        train_df,
        assembler,
        classifier,
    )
    return scored.select("uvid", col("label").alias("returned"), "p_return")


def _build_feature_snapshot(
    daily_hits: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build visitor features from activity before ``as_of_day``; ``label`` marks a return within the horizon."""
    age = lit(as_of_day) - col("day")
    past_age = when(age > 0, age)
    return (
        daily_hits.where(age > -horizon_days)
        .groupBy("uvid")
        .agg(
            log(F.min(past_age)).alias("days_away"),
            log1p(F.max(past_age) - F.min(past_age)).alias("days_spanned"),
            log1p(count(past_age)).alias("active_days"),
            log1p(F.sum(exp(-past_age / horizon_days))).alias("recent_days"),
            log(avg(when(age > 0, col("hits")))).alias("hits_a_day"),
            bool_or(age <= 0).cast("int").alias("label"),
        )
        .where(col("days_away").isNotNull())
    )
