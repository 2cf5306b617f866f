"""Streaming aggregations that also expose each key's values from before the current batch.

A streaming aggregation emits a key's value only *after* a batch. To detect first occurrences or compute
deltas, a job also needs the value *before* it. A stateful Python function could track that, but it would
process all hits for a hot key in one task. Instead, each batch writes the values it received as feedback
records to the ``notes`` folder, which streams back into the same aggregation::

    queue --- observations ---+
                              +--> groupBy(key) in the state store --> updated keys, before and after
    notes folder -------------+                                                |
         ^                                                                     v
         +----------------------------- feedback <----------------------- batch code --> tables

The work per batch scales with batch size rather than history, runs entirely in the JVM, and hot keys are
partially aggregated before the shuffle. Spark's checkpoint records which feedback files each batch read,
so a retried batch sees the same values. The folder must be listed again for every batch, which rules out
the ``availableNow`` trigger.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, max_by
from pyspark.sql.types import LongType, StructField, StructType

from footfall.folders import Folder, ManagedFolder
from footfall.streaming.horizon import RetentionHorizon
from footfall.streaming.job import PROGRESS_FOLDER, MicroBatch


def emit_first_occurrences(
    stream_df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with aggregates over its rows in that batch.

    No feedback records are needed. This uses an aggregation because ``dropDuplicates`` would shuffle every row
    of a hot key to one task. In a stream, ``current_timestamp`` is the batch time and is stable across retries.
    """
    is_first = (F.min("batch_time") == F.max("batch_time")).alias("is_first")
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(*key)
        .agg(is_first, *aggregates)
        .where("is_first")
        .drop("is_first")
    )


class KeyedState:
    """A job's keyed state. Each batch receives these integer columns for every key it updates:

    ``times``, ``times_before``    the key's observation count, including and excluding the batch;
    ``<name>``, ``<name>_before``  the same for each ``tracked`` aggregate over the observations;
    ``<name>``                     each ``noted`` value saved by earlier batches, combined by its merge function.

    All values from before the batch are null for a new key.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        key: Sequence[str],
        tracked: Mapping[str, Column] | None = None,
        noted: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        self._key = list(key)
        self._tracked = {"times": count("is_observed"), **(tracked or {})}
        self._noted = dict(noted or {})
        self._notes = Folder(spark, f"{checkpoint}/notes")
        self._saved_in_this_run: dict[int, list[ManagedFolder]] = defaultdict(list)
        self.is_blank = not Folder(spark, f"{checkpoint}/{PROGRESS_FOLDER}").exists()

    def seed(self, seed_df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Seed the state with external ``noted`` values for the batch after ``batch``, or by default the first batch.

        A retried batch seeds them again, so their merge functions must be idempotent.
        """
        if published_folder := self._notes.publish(
            self._as_notes(seed_df), f"seed_{uuid.uuid4().hex}"
        ):
            self._saved_in_this_run[batch.number if batch else -1].append(
                published_folder
            )

    def aggregate(
        self,
        observations_df: DataFrame,
        *extra_aggs: Column,
        expiry: tuple[RetentionHorizon, Column] | None = None,
    ) -> DataFrame:
        """Return the stream of updated keys. ``extra_aggs`` are aggregates whose previous values are not needed.

        ``expiry`` pairs a retention horizon with the key's time in epoch ms. Keys older than the horizon are evicted.
        """
        self._notes.create()
        value_cols = [*[f"{name}_before" for name in self._tracked], *self._noted]
        fields = [
            *observations_df.select(self._key).schema,
            *[StructField(name, LongType()) for name in value_cols],
        ]
        feedback_reader = self._notes.spark.readStream.schema(StructType(fields))
        # inline_outer makes all columns nullable. Otherwise the state schema would depend on whether the
        # first batch has feedback records, and Spark would refuse to resume from the checkpoint.
        nullable_df = observations_df.selectExpr(
            "inline_outer(array(struct(*, true AS is_observed)))"
        )
        input_df = feedback_reader.parquet(self._notes.path, recursiveFileLookup=True)
        input_df = input_df.unionByName(nullable_df, allowMissingColumns=True)
        group_cols = self._key
        if expiry:
            horizon, time_ms = expiry
            input_df = horizon.expiring(input_df, time_ms)
            group_cols = [*group_cols, "key_time"]
        return (
            input_df.groupBy(group_cols)
            .agg(
                *extra_aggs,
                *[aggregate.alias(name) for name, aggregate in self._tracked.items()],
                *[
                    max_by(f"{name}_before", "times_before").alias(f"{name}_before")
                    for name in self._tracked
                ],
                *[
                    merge_func(name).alias(name)
                    for name, merge_func in self._noted.items()
                ],
            )
            .where("times > coalesce(times_before, 0)")
            .drop("key_time")
        )

    def save(
        self, state_df: DataFrame, batch: MicroBatch, noted: DataFrame | None = None
    ) -> None:
        """Write feedback records. Every batch must call this with its state rows and any ``noted`` values."""
        feedback_df = state_df.selectExpr(
            *self._key, *[f"bigint({name}) AS {name}_before" for name in self._tracked]
        )
        if noted is not None:
            feedback_df = feedback_df.unionByName(
                self._as_notes(noted), allowMissingColumns=True
            )
        if published_folder := self._notes.publish(feedback_df, batch.name):
            self._saved_in_this_run[batch.number].append(published_folder)
        # Feedback from batch N is read by batch N+1, so by batch N+2 it is committed to state and safe to delete.
        for batch_id in [
            batch_id
            for batch_id in self._saved_in_this_run
            if batch_id <= batch.number - 2
        ]:
            for folder in self._saved_in_this_run.pop(batch_id):
                folder.remove()

    def _as_notes(self, df: DataFrame) -> DataFrame:
        """Select the key and ``noted`` columns as feedback records. Missing key columns are read back as null."""
        key_cols = [name for name in self._key if name in df.columns]
        return df.selectExpr(
            *key_cols, *[f"bigint({name}) AS {name}" for name in self._noted]
        )
