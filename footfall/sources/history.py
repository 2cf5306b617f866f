"""Readers for the hit store."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import Instant, dates_between, epoch_ms
from footfall.functions.ids import TIME_DIGITS
from footfall.operators.history import get_valid_hits
from footfall.sinks import FolderTable, layouts
from footfall.sources.tables import read_parquet, get_table_path


def read_history(
    spark: SparkSession, location: str, **partitions: Collection
) -> DataFrame:
    """Read a history table maintained by the jobs, or a plain Parquet export of the hit store.

    Table reads are pruned to ``partitions``, if given. Exports are unpartitioned and always read in full.
    """
    table = FolderTable(spark, location, layouts.HISTORY)
    return (
        table.read(**partitions)
        if table.exists()
        else read_parquet(spark, location, "hit_history")
    )


def read_window(
    spark: SparkSession, location: str, end: Instant, lookback_ms: int
) -> DataFrame:
    """Read a superset of the rows whose time cell falls within the ``lookback_ms`` before ``end``."""
    return read_history(
        spark,
        location,
        hit_date=dates_between(epoch_ms(end) - lookback_ms, epoch_ms(end)),
    )


def read_key_range(
    spark: SparkSession, location: str, end: Instant, lookback_ms: int
) -> DataFrame:
    """Read a superset of the rows whose key sorts lexicographically between ``end - lookback_ms`` and ``end``."""
    bounds = epoch_ms(end) - lookback_ms, epoch_ms(end)
    if any(len(str(bound)) != TIME_DIGITS for bound in bounds):
        return read_history(spark, location)
    return read_history(spark, location, key_date=[*dates_between(*bounds), None])


def read_hit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the ``hit_history`` table in ``data_dir``."""
    return read_history(spark, get_table_path(data_dir, "hit_history"))


def read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid hits from the ``hit_history`` table in ``data_dir``."""
    return get_valid_hits(read_hit_history(spark, data_dir))
