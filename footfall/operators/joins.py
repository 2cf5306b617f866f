"""Skew-aware joins that broadcast based on measured size and salt hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from footfall.session import (
    BROADCAST_BYTES,
    MIN_SPLIT_ROWS,
    get_setting,
    get_shuffle_partitions,
)
from footfall.workspace import checkpoint_eagerly

_BYTES_PER_VALUE = 16
_SAMPLES_PER_SPLIT = 32


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame, its row count, and whether it fits within ``spark.footfall.broadcastBytes``."""

    rows: DataFrame
    count: int
    fits_broadcast: bool

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.fits_broadcast else self.rows


def measure_size(df: DataFrame) -> SizedTable:
    """Count the rows of a materialized DataFrame and estimate its size in bytes."""
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "struct", "map")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    row_count, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return SizedTable(
        df,
        row_count,
        (total_bytes or 0) <= get_setting(df.sparkSession, BROADCAST_BYTES),
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, broadcasting it if it fits and salting hot keys otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``df`` is sampled to detect keys with more
    than one task's share of rows. These are salted with the hash of ``spread_by``, and only their lookup
    rows are replicated. Sampling affects only partitioning, never the result, and is skipped if
    ``counted_in`` names a lookup column that holds the row count per key.
    """
    if not isinstance(lookup, SizedTable):
        lookup = measure_size(checkpoint_eagerly(lookup))
    if lookup.fits_broadcast:
        return df.join(broadcast(lookup.rows), list(join_keys), how)
    key_hash = xxhash64(
        *[col(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    if counted_in:
        hot_keys, num_salts = _find_hot_keys(lookup.rows.select(key_hash, counted_in))
    else:
        fraction = min(
            1.0, _SAMPLES_PER_SPLIT / get_setting(df.sparkSession, MIN_SPLIT_ROWS)
        )
        hot_keys, num_salts = _find_hot_keys(
            df.select(key_hash, lit(1 / fraction)).sample(fraction, seed=1)
        )
    if not hot_keys:
        return df.join(lookup.rows, list(join_keys), how)
    salts_per_key = when(key_hash.isin(hot_keys), num_salts).otherwise(1).cast("bigint")
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), salts_per_key))
    replicated_lookup = lookup.rows.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def _find_hot_keys(key_counts: DataFrame) -> tuple[list[int], int]:
    """Given (key, row count) pairs, return the hot keys (fewer than partitions) and the salt count for the hottest."""
    num_partitions = get_shuffle_partitions(key_counts.sparkSession)
    totals = (
        key_counts.toDF("key", "rows").rollup("key").agg(F.sum("rows").alias("rows"))
    )
    top_counts = dict(totals.orderBy(desc("rows")).limit(num_partitions + 1).collect())
    rows_per_task = max(
        get_setting(key_counts.sparkSession, MIN_SPLIT_ROWS),
        top_counts.pop(None, 0) / num_partitions,
    )
    hot_keys = [
        key for key, row_count in top_counts.items() if row_count > rows_per_task
    ]
    return hot_keys, math.ceil(2 * max(top_counts.values(), default=0) / rows_per_task)
