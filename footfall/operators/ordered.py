"""Skew-aware window calculations that split hot keys across multiple tasks.

A window over ``PARTITION BY key`` sends all rows of a key to one task, and in web traffic one gateway,
probe or blank cookie can account for a third of the rows. This module uses a small sample to detect hot
keys and choose split points that divide them into range buckets. Windows then run per bucket, and the
carry-over state from other buckets (one row per bucket) is joined back, broadcast if small enough. Sampling
only affects the split points: every row is processed, and results match those of a plain window. If there
are no hot keys, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from footfall.operators.joins import measure_size
from footfall.session import MIN_SPLIT_ROWS, get_setting, get_shuffle_partitions
from footfall.workspace import checkpoint_eagerly, materialize_to_parquet

# Approximate upper limit on split points per input, which bounds the size of every broadcast.
MAX_SPLIT_POINTS = 20_000
_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 32


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Maps each running aggregate to its aggregate function and a null-safe function to merge two partial results.
_RUNNING_AGGREGATES = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (F.sum, _null_safe_add),
}


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_group_rows: int | None = None,
    save: bool = False,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort each group by ``order``, ascending with nulls first.

    ``order`` must uniquely identify rows within a group. ``df`` is sampled eagerly and, if it has hot keys,
    re-read for each calculation, so pass a scan or a materialized DataFrame. With ``save``, the bucketed rows
    are written to Parquet instead, so ``df`` is read only twice; select just the required columns first.
    ``max_group_rows`` is an optional upper bound on group size that lets small inputs skip sampling.
    """
    keys, order = list(keys), list(order)
    is_small = max_group_rows is not None and max_group_rows <= get_setting(
        df.sparkSession, MIN_SPLIT_ROWS
    )
    split_points = None if is_small else _compute_split_points(df, keys, order)
    if split_points is None:
        return OrderedGroups(df, keys, order, is_split=False)
    max_splits = split_points.agg(F.max(size("_cuts"))).first()[0] or 0
    joined = df.join(measure_size(split_points).hinted, keys, "left").withColumn(
        "_is_hot", col("_cuts").isNotNull()
    )
    bucketed = with_insertion_index(
        joined, "_piece", struct(*order), among="_cuts", longest=max_splits
    ).drop("_cuts")
    return OrderedGroups(
        materialize_to_parquet(bucketed, "pieces") if save else bucketed,
        keys,
        order,
        is_split=True,
    )


def with_insertion_index(
    df: DataFrame, name: str, value: Column, among: Column | str, longest: int
) -> DataFrame:
    """Add a column counting the elements <= ``value`` in the sorted array ``among`` (maximum length ``longest``).

    Uses an unrolled binary search to stay within whole-stage codegen, which an array filter does not support.
    """
    df = df.withColumn(name, lit(0))
    for bit in reversed(range(longest.bit_length())):
        next_index = col(name) + (1 << bit)
        df = df.withColumn(
            name,
            when(get(among, next_index - 1) <= value, next_index).otherwise(col(name)),
        )
    return df


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped, ordered DataFrame. Chained calculations share one shuffle; ``rows`` returns the result."""

    _rows: DataFrame
    keys: list[str]
    order: list[str]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_piece", "_is_hot")

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Subsequent calculations use only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_earlier(self, agg_name: str, **values: Column | str) -> OrderedGroups:
        """Add each value's running ``min``, ``max`` or ``sum`` over the group's preceding rows, or null if none."""
        agg_fn, merge_fn = _RUNNING_AGGREGATES[agg_name]

        def running_agg(value: Column | str, window: WindowSpec) -> Column:
            return agg_fn(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

        return self._calculate(values, running_agg, agg_fn, merge_fn)

    def with_previous(self, **values: Column | str) -> OrderedGroups:
        """Add each value from the previous row in the group (``lag``). Values must be non-null."""
        return self._calculate(
            values,
            lambda value, window: lag(value).over(window),
            lambda value: max_by(value, struct(*self.order)),
            coalesce,
        )

    def with_next(self, **values: Column | str) -> OrderedGroups:
        """Add each value from the next row in the group (``lead``). Values must be non-null."""
        return self._calculate(
            values,
            lambda value, window: lead(value).over(window),
            lambda value: min_by(value, struct(*self.order)),
            coalesce,
        )

    def _calculate(
        self,
        values: Mapping[str, Column | str],
        window_fn: Callable[[Column | str, WindowSpec], Column],
        bucket_agg_fn: Callable[[Column | str], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        """Apply a window function within each bucket and across the bucket aggregates, then merge the results."""
        bucket_keys = [*self.keys, "_piece"] if self.is_split else self.keys
        window = (
            Window.partitionBy(*bucket_keys, "_is_hot")
            if self.is_split
            else Window.partitionBy(bucket_keys)
        )
        df = self._rows.withColumns(
            {
                name: window_fn(value, window.orderBy(self.order))
                for name, value in values.items()
            }
        )
        if not self.is_split:
            return replace(self, _rows=df)

        # "_is_hot" is a window partition key, so the filter is pushed down through earlier calculations to the scan.
        cross_bucket_window = Window.partitionBy(self.keys).orderBy("_piece")
        carry_cols = {name: f"_carried_{name}" for name in values}
        carry_df = checkpoint_eagerly(
            self._rows.where("_is_hot")
            .groupBy(bucket_keys)
            .agg(*[bucket_agg_fn(value).alias(name) for name, value in values.items()])
            .select(
                *bucket_keys,
                *[
                    window_fn(name, cross_bucket_window).alias(carry_cols[name])
                    for name in values
                ],
            )
        )
        df = (
            df.join(measure_size(carry_df).hinted, bucket_keys, "left")
            .withColumns(
                {name: merge_fn(col(name), col(carry_cols[name])) for name in values}
            )
            .drop(*carry_cols.values())
        )
        return replace(self, _rows=df)


def _compute_split_points(
    df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame | None:
    """Return one row per hot key with its sorted split points (``_cuts``), or None if no group needs splitting."""
    spark = df.sparkSession
    min_bucket_rows = get_setting(spark, MIN_SPLIT_ROWS)
    fraction = min(1.0, _SAMPLES_PER_SPLIT / min_bucket_rows)
    sample = (
        df.sample(fraction, seed=1)
        .select(*keys, struct(*order).alias("_place"))
        .persist()
    )
    try:
        sample_count, max_group_count = (
            sample.groupBy(keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        num_buckets = min(
            MAX_SPLIT_POINTS, _SPLITS_PER_TASK * get_shuffle_partitions(spark)
        )
        rows_per_bucket = max(
            min_bucket_rows, int((sample_count or 0) / fraction / num_buckets)
        )
        if (max_group_count or 0) / fraction <= rows_per_bucket:
            return None
        # Downsample to a fixed number of rows per bucket so the sample stays small regardless of input size.
        stride = min(_SAMPLES_PER_SPLIT, rows_per_bucket)
        return checkpoint_eagerly(
            sample.sample(min(1.0, stride / rows_per_bucket / fraction), seed=2)
            .withColumn(
                "_rank", row_number().over(Window.partitionBy(keys).orderBy("_place"))
            )
            .where(col("_rank") % stride == 0)
            .groupBy(keys)
            .agg(sort_array(collect_list("_place")).alias("_cuts"))
        )
    finally:
        sample.unpersist()
