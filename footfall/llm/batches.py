"""Helpers for running NumPy code over a DataFrame's texts in Arrow batches of a few megabytes.

Task memory scales with the batch size or the longest single text, never with the partition size.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import flatten_binary_array, run_bounds
from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.session import get_shuffle_partitions

BATCH_BYTES = 4 << 20
# Small enough for a chunk's working set to fit in the CPU cache.
CHUNK_BYTES = 256 << 10

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BLOCK_BYTES = 48 << 10

Columns = Sequence[np.ndarray | pa.Array | list]


class Layout:
    """A task's output schema in Spark and Arrow form, parsed from a DDL string."""

    def __init__(self, schema_ddl: str):
        self.spark = StructType.fromDDL(schema_ddl)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=self.arrow)

    def table(self, columns: Columns) -> pa.Table:
        return pa.Table.from_batches([self.batch(columns)])


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    _, bounds = flatten_binary_array(texts)
    return itertools.starmap(
        slice, itertools.pairwise(run_bounds(bounds[:-1] // chunk_bytes).tolist())
    )


def make_arrow_udf(
    spark: SparkSession, schema_ddl: str, func: Callable[..., Columns]
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns its output columns as a struct matching ``schema_ddl``."""
    layout = Layout(schema_ddl)
    _limit_arrow_batch_size(spark)

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return layout.batch(func(*columns)).to_struct_array()

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(compute_struct, layout.spark).asNondeterministic()


def annotate_texts(
    docs: DataFrame,
    schema_ddl: str,
    annotate: Callable[[pa.Array], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns ``annotate`` computes for each ``text``, replacing any of the same name. Does not shuffle."""
    layout = Layout(schema_ddl)

    def annotate_in_chunks(texts: pa.Array) -> Columns:
        batches = [
            layout.batch(annotate(texts[chunk]))
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        return [
            column.combine_chunks()
            for column in pa.Table.from_batches(batches, layout.arrow).columns
        ]

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, schema_ddl, annotate_in_chunks)(
            sanitize_text()
        ),
    )


def map_arrow_batches(
    df: DataFrame,
    schema_ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It may yield columns with any number of rows."""
    layout = Layout(schema_ddl)
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(lambda batches: map(layout.batch, func(batches)), layout.spark)


def aggregate_texts(
    docs: DataFrame,
    shape: Sequence[int],
    dtype: type,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Aggregate every ``text`` into one fixed-shape array, which ``accumulate(acc, texts)`` updates in place.

    Each task builds a partial aggregate. These are summed block by block on the executors, using a two-level tree
    reduction on large clusters, and only the final array is collected to the driver.
    """
    spark = docs.sparkSession
    schema_ddl = "block int, data binary"
    result = np.zeros(shape, dtype)
    num_blocks = min(
        get_shuffle_partitions(spark), math.ceil(result.nbytes / _MIN_BLOCK_BYTES)
    )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], chunk_bytes):
                accumulate(acc, batch["text"][chunk])
        for block_id, block in enumerate(np.array_split(acc.ravel(), num_blocks)):
            if block.any():
                yield [block_id], [block.tobytes()]

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
                sums[block_id] = sums.get(block_id, 0) + np.frombuffer(
                    data.as_buffer(), dtype
                )
        yield list(sums), [block.tobytes() for block in sums.values()]

    partials = map_arrow_batches(
        docs.select(sanitize_text().alias("text")), schema_ddl, aggregate_partition
    )
    tasks_per_block = spark.sparkContext.defaultParallelism // num_blocks
    if tasks_per_block > 1:
        partials = partials.withColumn(
            "task",
            col("block") * tasks_per_block + spark_partition_id() % tasks_per_block,
        )
        partials = map_arrow_batches(
            partials.repartitionById(num_blocks * tasks_per_block, "task"),
            schema_ddl,
            merge_partials,
        )
    result_blocks = np.array_split(result.ravel(), num_blocks)
    for block_id, data in map_arrow_batches(
        partials.repartitionById(num_blocks, "block"), schema_ddl, merge_partials
    ).collect():
        result_blocks[block_id] += np.frombuffer(data, dtype)
    return result


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as NumPy needs many times a batch's size in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES))
