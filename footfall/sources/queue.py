"""Message queue sources, read as a stream of ``msg_id``, ``received_at`` and ``line``.

Each queue type defines its arrival order columns (``order``) and how to deduplicate redeliveries (``once``).
Batch size is bounded, so a backlog is processed in full over as many micro-batches as needed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, make_valid_utf8, shiftleft

from footfall.sources.tables import SCHEMAS

MAX_BATCH_BYTES = 1 << 30
MAX_BATCH_RECORDS = 5_000_000

# A Kafka message id packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderQueue:
    """A queue backed by a landing folder of Parquet files, with at-least-once delivery.

    Messages are ordered by id within a batch. A late-arriving file is still processed, however low its ids
    are: its messages are treated as arriving when the file lands.
    """

    path: str
    files_per_batch: int | None = None
    redelivered_within: str | None = None

    order = ("msg_id",)

    def deliveries(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS["hit_messages"])
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.path
            )
        return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(self.path)

    def once(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate messages by ``msg_id``.

        Ids stay in state indefinitely unless ``redelivered_within`` bounds the redelivery delay, e.g. ``7 days``.
        The watermark uses processing time, so no message is dropped as late data.
        """
        if not self.redelivered_within:
            return messages_df.dropDuplicates(["msg_id"])
        return (
            messages_df.withColumn("read_at", current_timestamp())
            .withWatermark("read_at", self.redelivered_within)
            .dropDuplicatesWithinWatermark(["msg_id"])
            .drop("read_at")
        )


@dataclass(frozen=True)
class KafkaQueue:
    """A Kafka topic of log lines. Requires the ``spark-sql-kafka`` package; ``options`` are passed to that source.

    Offsets are not comparable across partitions, so messages are ordered by timestamp, with the id as a
    tiebreaker.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    order = ("received_at", "msg_id")

    def deliveries(self, spark: SparkSession) -> DataFrame:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MAX_BATCH_RECORDS,
        }
        return parse_kafka_records(
            spark.readStream.format("kafka")
            .options(**{**defaults, **self.options})
            .load()
        )

    def once(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages unchanged. Spark reads each offset once, so no deduplication is needed."""
        return messages_df


Queue = FolderQueue | KafkaQueue


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        make_valid_utf8(col("value").cast("string")).alias("line"),
    )
