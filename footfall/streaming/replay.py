"""Replay archived messages through a streaming job, to reprocess them or to test crash recovery."""

from __future__ import annotations

import math
import time

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.folders import Folder
from footfall.session import get_parquet_codec
from footfall.sources.queue import FolderQueue, Queue
from footfall.streaming.job import MicroBatch, StreamingJob
from footfall.workspace import new_temp_path

IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"

_MIN_MESSAGES_PER_FILE = 4_000
_MAX_MESSAGES_PER_FILE = 500_000


def build_replay_queue(
    archive_df: DataFrame, min_batches: int = 3, after: FolderQueue | None = None
) -> FolderQueue:
    """Write an archive in ``msg_id`` order to a new queue, or append it to the fully consumed queue ``after``.

    Batch size is capped, so a large archive produces more batches rather than larger ones.
    """
    spark = archive_df.sparkSession
    message_count = archive_df.count()
    max_files_per_batch = message_count // min_batches // _MIN_MESSAGES_PER_FILE
    files_per_batch = max(
        1, min(spark.sparkContext.defaultParallelism, max_files_per_batch)
    )
    batch_count = max(
        min_batches, math.ceil(message_count / files_per_batch / _MAX_MESSAGES_PER_FILE)
    )
    folder = Folder(spark, after.path if after else new_temp_path(spark, "queue"))
    existing_files = set(folder.names("part-*"))
    partitioned_df = archive_df.repartitionByRange(
        batch_count * files_per_batch, "msg_id"
    )
    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        folder.path, mode="append", compression=get_parquet_codec(spark)
    )

    # Part files are numbered in range order, but the streaming file source reads them by modification time.
    new_files = sorted(
        set(folder.names("part-*")) - existing_files,
        key=lambda name: int(name.split("-")[1]),
    )
    base_mtime = int(time.time()) - len(new_files)
    for index, name in enumerate(new_files):
        folder.set_modified(name, (base_mtime + index // files_per_batch) * 1000)
    return FolderQueue(folder.path, files_per_batch)


def drain(query: StreamingQuery) -> None:
    """Wait until the query has processed all available messages, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def replay(job: StreamingJob, archive_df: DataFrame, min_batches: int = 3) -> None:
    """Replay the whole archive through a job, starting from a fresh checkpoint."""
    spark = archive_df.sparkSession
    drain(
        job.start(
            spark,
            build_replay_queue(archive_df, min_batches),
            new_temp_path(spark, "checkpoint"),
            IMMEDIATE_TRIGGER_INTERVAL,
        )
    )


def crash_and_resume(
    job: StreamingJob,
    spark: SparkSession,
    queue: Queue,
    checkpoint: str,
    crash_in_batch: int = 1,
) -> None:
    """Inject a failure after a batch is written but before it is committed, then resume the job.

    Spark retries that batch on restart. Any failure other than the injected one is propagated.
    """
    crashed_batch_ids = []

    def inject_failure(batch: MicroBatch) -> None:
        if batch.number == crash_in_batch:
            crashed_batch_ids.append(batch.number)
            raise InterruptedError("stopped on purpose to rehearse a restart")

    try:
        drain(
            job.start(
                spark,
                queue,
                checkpoint,
                IMMEDIATE_TRIGGER_INTERVAL,
                before_commit=inject_failure,
            )
        )
    except StreamingQueryException:
        if not crashed_batch_ids:
            raise
    drain(job.start(spark, queue, checkpoint, IMMEDIATE_TRIGGER_INTERVAL))
