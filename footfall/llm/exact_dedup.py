"""Sort-based exact deduplication, using only DataFrame functions.

Sampled split points range-partition the normalised texts into partitions of equal byte size. Spark's external
sorter sorts each partition so that equal texts are adjacent, and each text is compared in full with its
neighbour; equality is never decided by a hash. Split points include the id, so a very large duplicate group
spans many partitions. Groups that cross a partition boundary are then merged in a second, much smaller sort.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lag,
    last,
    length,
    lit,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from footfall.llm.columns import array_literal, id_sort_key
from footfall.operators.ordered import MAX_SPLIT_POINTS, with_insertion_index
from footfall.session import get_shuffle_partitions
from footfall.workspace import materialize_to_parquet

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SAMPLES_PER_RANGE = 40
_SPLITTER_BYTES = 16
_ROW_OVERHEAD_BYTES = 200


def mark_exact_duplicates(
    docs: DataFrame, columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``columns`` and the duplicate group of each row of ``docs(doc_id, text)``, ignoring whitespace.

    ``keep_id`` identifies the row to keep: the one with the most characters, then the smallest id. ``kept`` is
    true only for that row, ``group_size`` is the group's row count, and ``text_sha256`` is the digest of the text
    with whitespace removed.

    Null, empty and blank texts form one group. Null ids sort last in ties. Identical rows are all counted, and only
    one of them is kept. Texts are compared in full regardless of length. Empty input returns no rows. Other columns
    do not affect the result, and those with the same name as a result column are dropped.
    """
    columns = [name for name in columns if name.lower() not in RESULT_COLUMNS]
    return _mark_duplicate_groups(docs, columns).toDF(*columns, *RESULT_COLUMNS)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with their columns unchanged."""
    return (
        _mark_duplicate_groups(docs, docs.columns)
        .where("kept")
        .drop(*RESULT_COLUMNS)
        .toDF(*docs.columns)
    )


def _mark_duplicate_groups(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Implement ``mark_exact_duplicates``, aliasing the input columns by position to avoid name collisions."""
    aliases = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    passthrough_cols = [aliases[name] for name in columns]
    df = docs.toDF(*aliases.values())
    runs = materialize_to_parquet(
        _sorted_runs(df, aliases["doc_id"], aliases["text"], passthrough_cols),
        "sorted-copies",
    )

    # One row for each of a range's two split points, so this is small enough for a single window and a broadcast.
    by_edge_content = Window.partitionBy("edge_content")
    merged_runs = runs.where(col("edge_content").isNotNull()).select(
        "range",
        "run",
        F.min(struct("leader", "range")).over(by_edge_content).alias("best"),
        F.sum("run_size").over(by_edge_content).alias("total"),
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").select(
        *passthrough_cols,
        coalesce("best.leader", "leader")["doc_id"].alias("keep_id"),
        coalesce("total", "run_size").alias("group_size"),
        (col("opens_run") & (coalesce("best.range", "range") == col("range"))).alias(
            "kept"
        ),
        "text_sha256",
    )


def _sorted_runs(
    df: DataFrame, id_col: str, text_col: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Assign each row to a run of equal texts within its range. Runs that may span ranges retain their content."""
    priority = struct(
        (-coalesce(length(text_col), lit(0))).alias("shortness"),
        id_sort_key(id_col).alias("id_rank"),
        col(id_col).alias("doc_id"),
    )
    by_content = Window.partitionBy("range").orderBy("content", "merit")
    by_position = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _in_ranges(df, id_col, text_col)
        .select(
            *passthrough_cols,
            "range",
            "at_splitter",
            _normalized_bytes(text_col).alias("content"),
            priority.alias("merit"),
        )
        .withColumns(
            {
                "opens_run": ~col("content").eqNullSafe(
                    lag("content").over(by_content)
                ),
                "position": row_number().over(by_content),
            }
        )
        .withColumn("text_sha256", sha2("content", 256))
        .withColumn(
            "edge_content", when(col("opens_run") & col("at_splitter"), col("content"))
        )
        .drop("content")
        .withColumns(
            {
                "run": count_if("opens_run").over(by_position),
                "leader": last(
                    when(col("opens_run"), col("merit")), ignorenulls=True
                ).over(by_position),
            }
        )
        .withColumn("run_size", count("*").over(Window.partitionBy("range", "run")))
        .drop("merit", "position", "at_splitter")
    )


def _in_ranges(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Range-partition the rows on sampled split points, with one ``range`` per partition.

    The partition key uses a text's first bytes followed by its hash, which keeps split points small however long
    texts are. As a result, texts that may span a boundary can sort anywhere within their range, so ``at_splitter``
    flags them. Duplicates that also share an id are distinguished by their source partition.
    """
    partition_key = struct(
        F.hex(substring("content", 1, _SPLITTER_BYTES)).alias("start"),
        xxhash64("content").alias("rest"),
        id_sort_key(id_col).alias("id_rank"),
        spark_partition_id().alias("origin"),
    )
    num_ranges = min(MAX_SPLIT_POINTS, get_shuffle_partitions(df.sparkSession))
    sample = sorted(
        df.sample(
            min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(1, df.count())), seed=1
        )
        .withColumn("content", _normalized_bytes(text_col))
        .select(partition_key, length("content") + _ROW_OVERHEAD_BYTES)
        .collect()
    )
    cumulative_sizes = list(itertools.accumulate(size for _, size in sample))
    upper_bounds = {
        (size - 1) * num_ranges // cumulative_sizes[-1]: row[0].asDict()
        for row, size in zip(sample, cumulative_sizes)
    }
    split_points = list(upper_bounds.values())[:-1]

    keyed = df.withColumn("content", _normalized_bytes(text_col)).withColumn(
        "place", partition_key
    )
    split_array = array_literal(
        split_points,
        "struct<start: string, rest: bigint, id_rank: bigint, origin: int>",
    )
    with_range = with_insertion_index(
        keyed, "range", col("place"), split_array, len(split_points)
    )
    at_lower_bound, at_upper_bound = (
        get(split_array, col("range") + offset)["rest"] == col("place.rest")
        for offset in (-1, 0)
    )
    with_range = with_range.withColumn("at_splitter", at_lower_bound | at_upper_bound)
    return with_range.drop("content", "place").repartitionById(
        len(split_points) + 1, "range"
    )


def _normalized_bytes(text_col: str) -> Column:
    """Return the UTF-8 bytes of a text column with whitespace removed."""
    content = coalesce(col(text_col).cast("string"), lit(""))
    for character in _WHITE_SPACE:
        content = replace(content, lit(character))
    return content.cast("binary")
