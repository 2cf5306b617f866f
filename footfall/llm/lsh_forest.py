"""Near-duplicate candidate generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

In each tree, a document's label is a sequence of its MinHash values, and the tree is represented by the sorted
labels. A bucket is a run of labels with a common prefix. Buckets are split on increasingly long prefixes until
they fit in a leaf, so the depth adapts to the local density. Candidate pairs are documents that share a leaf,
plus those adjacent in sort order, which have the longest common prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import to_binary_array, flatten_binary_array, splitmix64
from footfall.llm.batches import Columns, annotate_texts, map_arrow_batches
from footfall.llm.shingles import SimilaritySettings
from footfall.session import get_shuffle_partitions

# Number of levels in a label below its root. Each level is one byte of an additional MinHash value.
_DEEPER_LEVELS = 8
_LABELS_PER_BATCH = 250_000


@dataclass(frozen=True)
class LshForestSettings:
    """Parameters of the LSH forest.

    Documents collide in a tree only if they share a root, the first ``min_depth`` values of their labels. Leaves
    hold up to ``leaf_size`` documents. With the defaults, the probability that a pair collides in no tree is
    1 in 200,000 at similarity 0.75, and 1 in 20 million at 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    leaf_size: int = 8


def with_minhash_signatures(
    docs: DataFrame, similarity: SimilaritySettings, lsh_settings: LshForestSettings
) -> DataFrame:
    """Add ``n_shingles``, a 128-bit ``set_digest`` of the shingle set, and the ``minhashes`` as packed integers."""
    rng = np.random.default_rng(0)
    multipliers, offsets = rng.integers(
        1 << 32, size=(2, lsh_settings.trees * lsh_settings.min_depth), dtype=np.uint32
    )

    def compute_signatures(texts: pa.Array) -> Columns:
        hashes, bounds = similarity.hashed_sets(texts)
        non_empty = np.flatnonzero(np.diff(bounds))
        values = hashes.astype(np.uint32)
        starts = bounds[non_empty]
        minhashes = np.zeros((len(texts), len(multipliers)), np.uint32)
        permuted = np.empty_like(values)
        for column, (multiplier, offset) in enumerate(zip(multipliers | 1, offsets)):
            np.multiply(values, multiplier, out=permuted)
            permuted += offset
            minhashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        digests = [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, bounds[1:-1])
        ]
        return (
            np.diff(bounds),
            digests,
            to_binary_array(minhashes, np.arange(len(texts) + 1) * minhashes[0].nbytes),
        )

    return annotate_texts(
        docs,
        "n_shingles bigint, set_digest binary, minhashes binary",
        compute_signatures,
    )


def find_candidate_pairs(
    signatures: DataFrame,
    similarity: SimilaritySettings,
    lsh_settings: LshForestSettings,
) -> DataFrame:
    """Return candidate pairs ``src > dst`` from ``signatures(doc_id, n_shingles, minhashes)``, a few per label.

    ``closeness`` is the pair's common prefix length summed over the trees. A root with more than one leaf is
    crowded: not all of its documents are paired with each other. Each of them gets a row with a null ``dst``, and
    ``in_crowd`` flags the pairs generated under such a root.
    """

    def build_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            minhashes = (
                flatten_binary_array(batch["minhashes"])[0]
                .view(np.uint32)
                .reshape(len(batch), -1)
            )
            for tree in range(lsh_settings.trees):
                levels = tree * lsh_settings.min_depth + np.arange(
                    lsh_settings.min_depth + _DEEPER_LEVELS
                )
                tree_hashes = minhashes.take(levels, axis=1, mode="wrap")
                root = splitmix64(np.full(len(batch), tree + 1))
                for level in range(lsh_settings.min_depth):
                    root = splitmix64(root + tree_hashes[:, level])
                path = (
                    tree_hashes[:, lsh_settings.min_depth :]
                    .astype(np.uint8)
                    .view(">i8")
                    .ravel()
                    .astype(np.int64)
                )
                yield root.view(np.int64), path, batch["doc_id"], batch["n_shingles"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _LABELS_PER_BATCH:
                yield from _find_neighbours(
                    pa.Table.from_batches(buffer), similarity, lsh_settings
                )
                buffer = []
        if buffer:
            yield from _find_neighbours(
                pa.Table.from_batches(buffer), similarity, lsh_settings
            )

    sort_keys = "root", "path", "doc_id"
    labels = map_arrow_batches(
        signatures.select("doc_id", "n_shingles", "minhashes"),
        "root bigint, path bigint, doc_id bigint, n_shingles bigint",
        build_labels,
    )
    sorted_labels = labels.repartitionByRange(
        get_shuffle_partitions(signatures.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return (
        map_arrow_batches(
            sorted_labels,
            "src bigint, dst bigint, depth int, in_crowd boolean",
            scan_partition,
        )
        .groupBy("src", "dst")
        .agg(F.sum("depth").alias("closeness"), F.max("in_crowd").alias("in_crowd"))
    )


def _find_neighbours(
    labels: pa.Table, similarity: SimilaritySettings, lsh_settings: LshForestSettings
) -> Iterator[Columns]:
    """Yield the candidate pairs and the documents under crowded roots for one batch of sorted labels."""
    root, path, doc_id, set_size = (column.to_numpy() for column in labels.columns)
    # The first and last roots may continue in another batch, so treat them as crowded.
    is_boundary = (root == root[0]) | (root == root[-1])
    keep_mask = is_boundary | (root == np.roll(root, 1)) | (root == np.roll(root, -1))
    root, path, doc_id, set_size, is_boundary = (
        values[keep_mask] for values in (root, path, doc_id, set_size, is_boundary)
    )

    def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = (path[left] ^ path[right]).view(np.uint64)
        shared_levels = sum(
            diff_bits >> (8 * level) == 0 for level in range(_DEEPER_LEVELS)
        )
        return np.where(
            root[left] == root[right], lsh_settings.min_depth + shared_levels, 0
        )

    indices = np.arange(len(root))
    adjacent_prefix_lengths = np.concatenate(
        [[0], common_prefix_length(indices[1:], indices[:-1])]
    )
    leaf_depth = np.full(len(root), lsh_settings.min_depth)
    for depth in range(
        lsh_settings.min_depth, lsh_settings.min_depth + _DEEPER_LEVELS + 1
    ):
        bucket = np.cumsum(adjacent_prefix_lengths < depth)
        leaf_depth += np.bincount(bucket)[bucket] > lsh_settings.leaf_size
    is_crowded = is_boundary | (leaf_depth > lsh_settings.min_depth)

    for distance in range(1, lsh_settings.leaf_size):
        left, right = indices[distance:], indices[:-distance]
        depth = common_prefix_length(left, right)
        passes_size_filter = 100 * np.minimum(
            set_size[left], set_size[right]
        ) >= similarity.percent * np.maximum(set_size[left], set_size[right])
        is_candidate = passes_size_filter & (
            depth >= (lsh_settings.min_depth if distance == 1 else leaf_depth[left])
        )
        ids = doc_id[left[is_candidate]], doc_id[right[is_candidate]]
        yield np.maximum(*ids), np.minimum(*ids), depth[is_candidate], is_crowded[
            left[is_candidate]
        ]
    crowded_ids = np.unique(doc_id[is_crowded])
    yield crowded_ids, pa.nulls(len(crowded_ids), pa.int64()), np.zeros(
        len(crowded_ids), np.int32
    ), np.ones(len(crowded_ids), bool)
