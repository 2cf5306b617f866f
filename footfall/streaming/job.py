"""Shared infrastructure for streaming jobs: query startup and micro-batch handling."""

from __future__ import annotations

import logging
import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from footfall.folders import Folder
from footfall.operators.parsing import filter_accepted, split_lines
from footfall.session import defaults, run_concurrently
from footfall.sources.queue import Queue
from footfall.workspace import scratch_space

DEFAULT_INTERVAL = "3 seconds"

# The subfolder of a job's checkpoint that holds Spark's own offsets and state.
PROGRESS_FOLDER = "progress"

# Coalesce small batches, since scheduling one task per core would take longer than the work itself.
_MIN_ROWS_PER_TASK = 15_000

_MIN_CLUSTER_PARTITIONS = 200

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count costs an extra read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, Hadoop already writes a checksum alongside every file.
_DISABLE_CHECKPOINT_CHECKSUM_CONF = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"
}

log = logging.getLogger(__name__)


def read_hit_stream(spark: SparkSession, queue: Queue) -> DataFrame:
    """Read the stream of well-formed lines with their parsed fields, including redeliveries."""
    return filter_accepted(split_lines(queue.deliveries(spark)))


def union_messages_and_state(messages_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union messages with the state rows they updated, so that each micro-batch contains both."""
    return messages_df.unionByName(
        state_df.select(struct("*").alias("state")), allowMissingColumns=True
    )


def split_messages_and_state(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from ``union_messages_and_state`` into messages and state rows."""
    return batch_df.where("msg_id IS NOT NULL").drop("state"), batch_df.where(
        "msg_id IS NULL"
    ).select("state.*")


class MicroBatch:
    """Context manager for a single micro-batch.

    ``name`` is prefixed with ``job_name`` and is stable across retries, so tables can use it for idempotent
    writes. After ``take`` is called, ``size`` is the row count and ``messages`` is the number of those rows
    that are messages.
    """

    def __init__(self, spark: SparkSession, batch_id: int):
        self.spark = spark
        self.number = batch_id
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace(
            "-", ""
        )
        self.job_name = f"batch_{query_id}"
        self.name = f"{self.job_name}_{batch_id:010d}"
        self.size = self.messages = 0
        self.summary: list = []
        self._cleanup = ExitStack()

    def __enter__(self) -> MicroBatch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def take(
        self, source_df: DataFrame, summary_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        """Materialize and count the batch's rows, and store the results of ``summary_aggs`` in ``summary``.

        This ensures state is updated only once, even if several writes read the rows or an executor is lost.
        The rows are read back in the caller's session, since the stream's session has adaptive execution disabled.
        """
        batch_df = self.saved(source_df)
        message_count = count("msg_id") if "msg_id" in batch_df.columns else lit(0)
        self.size, self.messages, *self.summary = batch_df.agg(
            count("*"), message_count, *summary_aggs
        ).first()
        return batch_df.coalesce(max(1, math.ceil(self.size / _MIN_ROWS_PER_TASK)))

    def saved(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in shared scratch space until the batch ends."""
        return self._cleanup.enter_context(scratch_space(self.spark))(df, self.name)

    def run(self, *writes: Callable[[], None]) -> None:
        """Run the batch's writes concurrently."""
        run_concurrently(self.spark, *writes)


class StreamingJob(ABC):
    """Base class for jobs that define a streaming plan and write each of its micro-batches."""

    output_mode = "update"

    @abstractmethod
    def plan(self, spark: SparkSession, queue: Queue, checkpoint: str) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write``."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write a non-empty micro-batch. Must be idempotent, since the batch may be retried."""

    def summary(self) -> Sequence[Column]:
        """Return the batch-level aggregates that ``write`` needs. They run in the same Spark job as the row count."""
        return ()

    def start(
        self,
        spark: SparkSession,
        queue: Queue,
        checkpoint: str,
        interval: str = DEFAULT_INTERVAL,
        before_commit: Callable[[MicroBatch], None] | None = None,
    ) -> StreamingQuery:
        """Start the job, or resume from an existing ``checkpoint``. A failed write ends the query with its error.

        ``before_commit`` is called after each batch is written and before Spark commits it.
        """

        def process_batch(source_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            with MicroBatch(spark, batch_id) as batch:
                batch_df = batch.take(source_df, self.summary())
                if batch.size:
                    self.write(batch_df, batch)
                if before_commit:
                    before_commit(batch)
            elapsed = time.monotonic() - start_time
            log.info(
                "%s handled batch %d, of %d rows, in %.1f s",
                type(self).__name__,
                batch_id,
                batch.size,
                elapsed,
            )

        writer = (
            self.plan(spark, queue, checkpoint)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        spark_conf = {
            **_ROCKSDB_STATE_CONF,
            **(
                _DISABLE_CHECKPOINT_CHECKSUM_CONF
                if Folder(spark, checkpoint).is_mounted()
                else {}
            ),
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
        }
        with defaults(spark, spark_conf):
            return writer.trigger(processingTime=interval).start(
                checkpointLocation=f"{checkpoint}/{PROGRESS_FOLDER}"
            )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions, one per core.

    The count is fixed for the life of the checkpoint, so a minimum applies on clusters, which may scale up later.
    """
    is_local = spark.sparkContext.master.split("[")[0] == "local"
    return max(
        spark.sparkContext.defaultParallelism,
        1 if is_local else _MIN_CLUSTER_PARTITIONS,
    )
