"""Detect bots with a classifier trained on manually labeled visitors."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    regexp_count,
    stddev,
    unix_millis,
    when,
)

from footfall.functions.clock import Instant, epoch_ms, hour_of_day
from footfall.functions.pages import page_kind, page_section
from footfall.models.classify import with_probability
from footfall.operators.history import TIME_ORDER
from footfall.operators.ordered import build_ordered_groups
from footfall.operators.visits import VISIT_TIMEOUT_MS
from footfall.workspace import materialize_to_parquet

_FAST_GAP_MS = 3_000

# Sentinel for features that are undefined, e.g. for single-hit visitors; all valid values are non-negative.
_MISSING_VALUE = -1.0


def score_robots(hits: DataFrame, labels: DataFrame, cutoff: Instant) -> DataFrame:
    """Predict ``p_robot`` for each visitor using a random forest on timing and navigation features.

    Only labels from before ``cutoff`` are used for training (``label_use`` is ``train``). Visitors with only
    later labels are held out for evaluation as ``test``, and unlabeled visitors are ``none``.
    """
    features = _build_visitor_features(hits)
    visitors = materialize_to_parquet(
        features.join(_aggregate_labels(labels, cutoff), "uvid", "left").fillna(
            {"label_use": "none"}
        ),
        "habits",
    )
    train_df = visitors.where(col("label_use") == "train").withColumn(
        "label", col("robot").cast("int")
    )
    assembler = VectorAssembler(inputCols=features.columns[1:], outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=5, minInstancesPerNode=3, seed=1
    )
    scored = with_probability(visitors, "p_robot", train_df, assembler, classifier)
    return scored.select("uvid", "label_use", "robot", "p_robot")


def _aggregate_labels(labels: DataFrame, cutoff: Instant) -> DataFrame:
    """Assign each visitor to the train or test split, and set ``robot`` if any label in that split is positive."""
    train_label = bool_or(
        when(unix_millis("labeled_at") < epoch_ms(cutoff), col("is_robot"))
    )
    return (
        labels.where(col("is_robot").isNotNull())
        .groupBy("uvid")
        .agg(
            when(train_label.isNotNull(), "train").otherwise("test").alias("label_use"),
            coalesce(train_label, bool_or("is_robot")).alias("robot"),
        )
    )


def _build_visitor_features(hits: DataFrame) -> DataFrame:
    def fraction_where(condition: Column) -> Column:
        return avg(condition.cast("int"))

    gap_ms = col("sstime") - col("previous_ms")
    in_visit_gap_ms = when(gap_ms <= VISIT_TIMEOUT_MS, gap_ms)
    return (
        build_ordered_groups(
            hits.select("uvid", "urlname", *TIME_ORDER), ["uvid"], TIME_ORDER
        )
        .with_previous(previous_ms="sstime", previous_page="urlname")
        .rows.groupBy("uvid")
        .agg(
            count("*").alias("pv"),
            (count("*") / count_if(in_visit_gap_ms.isNull())).alias("hits_per_visit"),
            avg(log1p(in_visit_gap_ms)).alias("usual_gap"),
            stddev(log1p(in_visit_gap_ms)).alias("gap_spread"),
            F.max(log1p(in_visit_gap_ms)).alias("longest_gap"),
            fraction_where(in_visit_gap_ms < _FAST_GAP_MS).alias("fast_share"),
            fraction_where(hour_of_day("sstime") < 6).alias("night_share"),
            fraction_where(col("urlname") == col("previous_page")).alias(
                "reload_share"
            ),
            fraction_where(page_kind("urlname") == page_kind("previous_page")).alias(
                "same_kind_share"
            ),
            fraction_where(
                page_section("urlname") == page_section("previous_page")
            ).alias("same_section_share"),
            avg(regexp_count("urlname", lit("/"))).alias("page_level"),
        )
        .fillna(_MISSING_VALUE)
    )
