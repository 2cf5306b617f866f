"""Exact percentiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, when

from footfall.workspace import checkpoint_eagerly

# Each bucket holds up to 65,536 distinct values; a year of milliseconds spans about half a million buckets.
_BUCKET_BITS = 16


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``count`` n and, for each percentile p, the integer ``column`` at rank ceil(p * n / 100).

    Rows are pre-aggregated into value counts. Cumulative counts then run over the buckets in each group and
    the values in each bucket, so neither window grows with the row count.
    """
    value_counts = checkpoint_eagerly(
        df.groupBy(*keys, column).agg(count("*").alias("tally"))
    )
    return compute_percentiles_from_counts(value_counts, keys, column, percentiles)


def compute_percentiles_from_counts(
    value_counts: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles from materialized counts: one row per group and value, with its count in ``tally``."""
    bucket_keys = [*keys, "band"]
    value_counts = value_counts.withColumn("band", shiftright(column, _BUCKET_BITS))
    group_window = Window.partitionBy(*keys)
    buckets = (
        value_counts.groupBy(bucket_keys)
        .agg(F.sum("tally").alias("size"))
        .withColumn(
            "below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .withColumn("count", F.sum("size").over(group_window))
    )

    def reaches_percentile(rank: Column, p: int) -> Column:
        return rank * 100 >= col("count") * p

    has_percentile = lit(False)
    for p in percentiles.values():
        has_percentile |= reaches_percentile(
            col("below") + col("size"), p
        ) & ~reaches_percentile(col("below"), p)
    percentile_aggs = [
        F.min(when(reaches_percentile(col("place"), p), col(column))).alias(name)
        for name, p in percentiles.items()
    ]
    return (
        value_counts.join(buckets.where(has_percentile), bucket_keys)
        .withColumn(
            "place",
            col("below")
            + F.sum("tally").over(Window.partitionBy(bucket_keys).orderBy(column)),
        )
        .groupBy(*keys, "count")
        .agg(*percentile_aggs)
    )
