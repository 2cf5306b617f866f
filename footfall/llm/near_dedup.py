"""Cluster near-duplicate documents using MinHash and an LSH forest.

1. Deduplicate documents by shingle set, so exact duplicates add no further work.
2. Generate candidate pairs with the forest (``lsh_forest.py``). For crowded roots, ``crowds.py`` runs an exact
   search to recover the pairs missed because of the adaptive depth.
3. Verify each document's top candidates on the full shingle sets, which already connects most components.
4. Verify all remaining pairs that span two components, so no edge that affects the result is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    first,
    max_by,
    when,
)

from footfall.llm import crowds, lsh_forest
from footfall.llm.batches import Columns, map_arrow_batches
from footfall.llm.columns import (
    hint_broadcast_or_hash_join,
    sanitize_text,
    exclude_doc_ids,
)
from footfall.llm.components import link_components, with_component
from footfall.llm.lsh_forest import LshForestSettings
from footfall.llm.shingles import SimilaritySettings
from footfall.operators.joins import SizedTable, skew_aware_join, measure_size
from footfall.workspace import SaveFn, scratch_space, materialize_to_parquet


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    lsh_settings: LshForestSettings = LshForestSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals ``doc_id``.

    Null and empty texts never match, and long texts are not truncated. A row with a null id never matches either;
    it is kept, with a null component. Duplicate rows each get the same result, and different texts that share an
    id are treated as one document with the union of their edges. Empty input returns no rows, and other columns
    are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    with scratch_space(docs.sparkSession) as save:
        signatures = save(
            lsh_forest.with_minhash_signatures(docs, similarity, lsh_settings).drop(
                "text"
            ),
            "signatures",
        )
        distinct_sets = save(
            signatures.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
            .groupBy("set_digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.max("doc_id").alias("last_id"),
                *[first(name).alias(name) for name in ("n_shingles", "minhashes")],
            ),
            "distinct-sets",
        )
        candidates = save(
            lsh_forest.find_candidate_pairs(distinct_sets, similarity, lsh_settings),
            "candidates",
        )
        components = _find_components(docs, candidates, similarity, save)

        set_components = with_component(
            distinct_sets, components, "doc_id", "component", spread_by="set_digest"
        )
        duplicate_sets = set_components.where(
            col("component") != col("last_id")
        ).select("set_digest", "component")
        component_id = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        is_canonical = col("component_id").eqNullSafe(col("doc_id"))
        result = skew_aware_join(
            signatures,
            measure_size(save(duplicate_sets, "grouped-sets")),
            ["set_digest"],
            spread_by=["doc_id"],
        )
        result = result.select(
            "doc_id", "n_shingles", component_id.alias("component_id")
        )
        return materialize_to_parquet(
            result.withColumn("kept", is_canonical), "near-duplicates"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows ``group_near_duplicates`` marks as kept, with all columns, deduplicated by id and text."""
    groups = group_near_duplicates(docs, **options)
    canonical_docs = exclude_doc_ids(docs, groups.where(~col("kept")))
    if groups.where("kept").groupBy("doc_id").count().where("count > 1").isEmpty():
        return canonical_docs
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def _candidate_texts(docs: DataFrame, candidates: DataFrame, save: SaveFn) -> DataFrame:
    """Return the texts of the candidate documents, deduplicated to avoid fan-out when joined to the pairs."""
    candidate_ids = save(
        candidates.select(
            explode(array_compact(array("src", "dst"))).alias("doc_id"), "in_crowd"
        )
        .groupBy("doc_id")
        .agg(F.max("in_crowd").alias("in_crowd")),
        "involved",
    )
    texts = save(
        docs.join(hint_broadcast_or_hash_join(candidate_ids), "doc_id"),
        "candidate-texts",
    )
    return (
        texts
        if texts.count() == candidate_ids.count()
        else save(texts.distinct(), "distinct-texts")
    )


def _find_components(
    docs: DataFrame, candidates: DataFrame, similarity: SimilaritySettings, save: SaveFn
) -> SizedTable:
    texts = _candidate_texts(docs, candidates, save)
    prefix_index = crowds.build_prefix_index(texts.where("in_crowd"), similarity, save)
    texts = measure_size(texts.select("doc_id", "text"))

    pairs = candidates.where(col("dst").isNotNull())
    closest_pairs = pairs.groupBy("src").agg(max_by("dst", "closeness").alias("dst"))
    top_pairs = save(
        closest_pairs.unionByName(crowds.pivot_pairs(prefix_index)).distinct(),
        "promising-pairs",
    )
    initial_components = link_components(
        save(_verify_pairs(top_pairs, texts, similarity), "links"), save
    )

    cross_pairs = pairs.where(~col("in_crowd"))
    for id_col, other_col in (("src", "dst"), ("dst", "src")):
        cross_pairs = with_component(
            cross_pairs,
            initial_components,
            id_col,
            f"{id_col}_component",
            spread_by=other_col,
        )
    cross_pairs = cross_pairs.where("src_component != dst_component").select(
        "src", "dst"
    )
    remaining_pairs = cross_pairs.unionByName(
        crowds.cross_component_pairs(prefix_index, initial_components, similarity, save)
    ).distinct()
    edges = save(
        _verify_pairs(save(remaining_pairs, "remaining-pairs"), texts, similarity),
        "links",
    )
    return link_components(edges.union(initial_components.rows), save)


def _verify_pairs(
    pairs: DataFrame, texts: SizedTable, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        get_shingles = functools.lru_cache(maxsize=3)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(
                batch["src_text"].to_pylist(), batch["dst_text"].to_pylist()
            )
            is_match = [
                similarity.links(get_shingles(src), get_shingles(dst))
                for src, dst in text_pairs
            ]
            yield batch.select(["src", "dst"]).filter(is_match).columns

    for id_col, other_col in (("src", "dst"), ("dst", "src")):
        lookup = texts.rows.select(
            col("doc_id").alias(id_col),
            col("text").cast("binary").alias(f"{id_col}_text"),
        )
        # Force a shuffle join: a broadcast would leave all the work to the few tasks that read the small pairs table.
        pairs = skew_aware_join(
            pairs,
            replace(texts, rows=lookup, fits_broadcast=False),
            [id_col],
            [other_col],
            "inner",
        )
    return map_arrow_batches(pairs, "src bigint, dst bigint", filter_matches)
