"""Exact candidate generation for the oversized buckets of an LSH forest, without an all-pairs comparison.

Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with shingles in a global order, rarest first, two similar
sets must share a shingle in their prefixes, and its position bounds the size of the other set. Texts that only
share a passage never become candidates, since their unique shingles sort first. Near duplicates do, but they are
first merged into one component through a pivot, and pairs within a component need no verification. A bitmap
filter (Sandes, Teodoro and Melo, 2020) prunes most of the remaining pairs before any text is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from footfall.llm.arrays import to_list_array, element_row_indices
from footfall.llm.batches import (
    Columns,
    map_arrow_batches,
    aggregate_texts,
    iter_text_chunks,
)
from footfall.llm.components import with_component
from footfall.llm.shingles import SimilaritySettings
from footfall.operators.joins import SizedTable, skew_aware_join, measure_size
from footfall.workspace import SaveFn

# Number of hashed counters for shingle frequencies. Collisions perturb the order, which adds work but loses no links.
_COUNTERS = 1 << 22
_PARITY_WORDS = 16


def build_prefix_index(
    texts: DataFrame, similarity: SimilaritySettings, save: SaveFn
) -> DataFrame:
    """Index ``texts(doc_id, text)`` with one row per text and prefix ``shingle`` on which it may match another text.

    ``size`` is the text's shingle count, and ``room`` is the maximum size of a text first matched on this shingle.
    The shingle's ``pivot`` is the text with the highest ratio of ``room`` to ``size``, and so the least unique
    content. ``parity`` is a bitmap in which each of the text's shingles flips one bit, so the Hamming distance
    between two bitmaps is a lower bound on the number of shingles in which the sets differ.
    """

    def count_shingles(acc: np.ndarray, chunk: pa.Array) -> None:
        np.add.at(acc, similarity.hashed_sets(chunk)[0] % _COUNTERS, np.float32(1))

    counts_bc = texts.sparkSession.sparkContext.broadcast(
        aggregate_texts(texts, [_COUNTERS], np.float32, count_shingles)
    )

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"])
        ):
            hashes, bounds = similarity.hashed_sets(rows["text"])
            row_idx, frequencies = (
                element_row_indices(bounds),
                counts_bc.value[hashes % _COUNTERS],
            )
            rarest_first = np.lexsort((frequencies, row_idx))
            size = np.diff(bounds)[row_idx]
            remaining = bounds[row_idx + 1] - np.arange(len(row_idx))
            max_match_size = (
                remaining * (100 + similarity.percent) // similarity.percent - size
            )
            is_indexed = (100 * max_match_size >= similarity.percent * size) & (
                frequencies[rarest_first] > 1
            )
            shingles = hashes[rarest_first[is_indexed]].view(np.int64)
            doc_ids, bitmaps = (
                column.take(row_idx[is_indexed])
                for column in (rows["doc_id"], _parity_bitmaps(hashes, bounds))
            )
            yield shingles, doc_ids, size[is_indexed], max_match_size[
                is_indexed
            ], bitmaps

    schema = (
        "shingle bigint, doc_id bigint, size bigint, room bigint, parity array<bigint>"
    )
    entries = save(map_arrow_batches(texts, schema, extract_prefixes), "prefixes")
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            max_by("doc_id", col("room") / col("size")).alias("pivot"),
            count("*").alias("members"),
        )
        .where((col("members") > 1) & (col("least_size") <= col("most_room")))
    )
    return save(
        skew_aware_join(
            entries,
            measure_size(save(shared_shingles, "shared-prefixes")),
            ["shingle"],
            spread_by=["doc_id"],
            how="inner",
        )
        .where((col("room") >= col("least_size")) & (col("size") <= col("most_room")))
        .drop("least_size", "most_room"),
        "crowd-index",
    )


def pivot_pairs(index: DataFrame) -> DataFrame:
    """Pair each text (``src``) with the pivot (``dst``) of its most widely shared shingle."""
    non_pivots = index.where(col("doc_id") != col("pivot"))
    return non_pivots.groupBy(col("doc_id").alias("src")).agg(
        max_by("pivot", "members").alias("dst")
    )


def cross_component_pairs(
    index: DataFrame,
    components: SizedTable,
    similarity: SimilaritySettings,
    save: SaveFn,
) -> DataFrame:
    """Return all candidate pairs ``src > dst`` whose texts are in different components.

    At least one text of such a pair is outside their pivot's component, so one side of the join is restricted to
    those outliers.
    """
    entries = with_component(
        index, components, "doc_id", "component", spread_by="shingle"
    )
    comparison_cols = "doc_id", "size", "room", "parity", "component"
    outliers = (
        with_component(entries, components, "pivot", "main", spread_by="doc_id")
        .where(col("component") != col("main"))
        .select(
            "shingle", *[col(name).alias(f"stray_{name}") for name in comparison_cols]
        )
    )
    hamming_distance = sum(
        expr(f"bit_count(parity[{word}] ^ stray_parity[{word}])")
        for word in range(_PARITY_WORDS)
    )
    return (
        skew_aware_join(
            entries,
            measure_size(save(outliers, "strays")),
            ["shingle"],
            spread_by=["doc_id"],
            how="inner",
        )
        .where(
            "component != stray_component AND size <= stray_room AND stray_size <= room"
        )
        .where(
            (100 + similarity.percent) * hamming_distance
            <= (100 - similarity.percent) * expr("size + stray_size")
        )
        .selectExpr(
            "greatest(doc_id, stray_doc_id) AS src",
            "least(doc_id, stray_doc_id) AS dst",
        )
    )


def _parity_bitmaps(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    num_bits = 64 * _PARITY_WORDS
    flip_counts = np.bincount(
        element_row_indices(bounds) * num_bits + (hashes % num_bits).view(np.int64),
        minlength=(len(bounds) - 1) * num_bits,
    )
    return to_list_array(
        np.packbits(flip_counts & 1).view(np.int64),
        np.arange(len(bounds)) * _PARITY_WORDS,
    )
