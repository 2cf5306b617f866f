"""Deterministic, size-limited stratified sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

MAX_CLASSES = 500

_DRAWS = 1 << 40


def sample_per_class(
    df: DataFrame, label_col: str, sample_key: Column, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows per non-null value of ``label_col``, using the hash of ``sample_key``.

    Each class is deduplicated by key, and the added ``draw`` column provides a pseudorandom sort order. Classes
    are downsampled and duplicates combined before the shuffle, so no task receives much more than the limit.
    """
    df = df.where(col(label_col).isNotNull())
    class_counts = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    thresholds = [
        when(col(label_col) == label, _DRAWS * (1.2 * max_rows + 20) / count)
        for label, count in class_counts
    ]
    return (
        df.withColumn("draw", pmod(xxhash64(sample_key), lit(_DRAWS)))
        .where(col("draw") < coalesce(*thresholds, lit(0.0)))
        .dropDuplicates([label_col, "draw"])
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(label_col).orderBy("draw"))
        )
        .where(col("_rank") <= max_rows)
        .drop("_rank")
    )


def limit_bytes_per_class(
    sample: DataFrame, label_col: str, max_bytes: int
) -> DataFrame:
    """Keep each class's rows in ``draw`` order until their cumulative ``text`` size reaches ``max_bytes``."""
    preceding_rows = (
        Window.partitionBy(label_col)
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_bytes = coalesce(F.sum(octet_length("text")).over(preceding_rows), lit(0))
    return (
        sample.withColumn("_used", preceding_bytes)
        .where(col("_used") < max_bytes)
        .drop("_used")
    )
