"""A watermark controlled by the streaming job, so that a single skewed clock cannot advance it."""

from __future__ import annotations

import time
from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_millis

from footfall.folders import Folder, ManagedFolder
from footfall.functions.clock import as_event_time

# Number of consecutive batches whose arrival time must reach a value before the horizon advances with it.
_ARRIVAL_SAMPLES = 3


def median_arrival_agg() -> Column:
    """Return the aggregate for ``RetentionHorizon.witness``: the approximate median ``received_at`` in epoch ms."""
    return percentile_approx(unix_millis("received_at"), 0.5, 100)


class RetentionHorizon:
    """A retention cutoff, ``ms``, that lags by ``keep_ms``. Older state may be evicted; all other state is retained.

    Jobs fall back to a table lookup for hits older than the horizon, so it affects only processing cost, never
    the results.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, retention_ms: int, step_ms: int
    ):
        self._folder = Folder(spark, f"{checkpoint}/horizons")
        self._keep_ms = retention_ms
        self._step_ms = step_ms
        self._arrivals: deque[int] = deque(maxlen=_ARRIVAL_SAMPLES)
        self._own_marks: deque[ManagedFolder] = deque()
        self.ms = max(
            (int(name.partition("=")[2]) for name in self._folder.names("load=*")),
            default=-(1 << 52),
        )

    def expiring(self, stream_df: DataFrame, time_ms: Column) -> DataFrame:
        """Add a watermarked ``key_time`` column. Grouping by it lets Spark evict state older than the horizon."""
        self._folder.create()
        reader = self._folder.spark.readStream.schema("ms bigint").option(
            "recursiveFileLookup", True
        )
        markers_df = (
            reader.parquet(self._folder.path)
            .select(_to_key_time(col("ms")))
            .withWatermark("key_time", "1 second")
        )
        return markers_df.unionByName(
            stream_df.select("*", _to_key_time(time_ms)), allowMissingColumns=True
        )

    def witness(self, median_arrival_ms: int | None) -> None:
        """Record a batch's median arrival time, and advance the horizon once there are enough samples."""
        if median_arrival_ms is not None:
            self._arrivals.append(median_arrival_ms)
        if len(self._arrivals) == _ARRIVAL_SAMPLES:
            self.follow(min(self._arrivals))

    def follow(self, now_ms: int) -> None:
        """Advance the horizon using ``now_ms`` as the current time, capped at wall-clock time."""
        target_ms = (
            (min(now_ms, time.time_ns() // 10**6) - self._keep_ms)
            // self._step_ms
            * self._step_ms
        )
        if target_ms > self.ms:
            marker_df = self._folder.spark.range(
                target_ms, target_ms + 1, numPartitions=1
            ).toDF("ms")
            self._own_marks.append(self._folder.publish(marker_df, str(target_ms)))
            self.ms = target_ms
            # The next batch reads a marker and commits within two more advances, after which it is safe to delete.
            if len(self._own_marks) > 2:
                self._own_marks.popleft().remove()


def _to_key_time(epoch_ms: Column) -> Column:
    return as_event_time(epoch_ms * 1000).alias("key_time")
