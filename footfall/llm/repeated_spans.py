"""Remove duplicate passages using a sliding window of sentences.

A span starts at every sentence. Spans are hashed and grouped across the corpus in a single shuffle, and the
sentences covered by every occurrence after the first are removed. Only hashes and offsets go through that
shuffle, and spans shared by very many documents are spread across tasks to avoid skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from footfall.llm.batches import Columns, map_arrow_batches, iter_text_chunks
from footfall.llm.columns import id_sort_key, unique_column_name, sanitize_text
from footfall.llm.words import Words, split_on_whitespace
from footfall.operators.ordered import build_ordered_groups
from footfall.workspace import scratch_space, materialize_to_parquet

_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))
_SECOND_HASH_BASE = 0xC2B2AE3D27D4EB4F


@dataclass(frozen=True)
class SpanRules:
    """Rules for splitting text into spans.

    A span is the shortest sequence of at least ``min_sentences`` sentences with at least ``min_words`` words.
    The word minimum avoids removing short phrases that repeat by chance. A sentence ends at ``.``, ``!``, ``?``
    or a line break. Sentences longer than ``max_sentence_words`` are split at content-defined boundaries, so a
    passage is detected even if it is embedded in another sentence or has no punctuation. Spans are compared by
    their words, ignoring whitespace.

    With the defaults, every duplicate passage of more than 50 words contains a duplicate span.
    """

    min_sentences: int = 2
    min_words: int = 20
    max_sentence_words: int = 16


def remove_repeated_spans(docs: DataFrame, rules: SpanRules = SpanRules()) -> DataFrame:
    """Remove duplicate spans from ``docs(doc_id, text)`` and add ``repeated_spans`` and ``removed_chars``.

    The earliest occurrence in the document with the smallest id is kept. Every row is returned, even if all of
    its text is removed, and texts without duplicates are unchanged.

    Null and empty texts have no spans, and long texts are not truncated. Null ids sort last. Rows that share an
    id, such as duplicate rows, are not deduplicated against each other. Empty input returns no rows. Other
    columns are preserved unless their names collide with the two output columns.
    """
    doc_key = struct(id_sort_key().alias("id_rank"), F.hash("text").alias("text_hash"))

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                rows, *span_columns = _extract_spans(
                    split_on_whitespace(batch["text"][chunk]), rules
                )
                yield batch["id_rank"][chunk].take(rows), batch["text_hash"][
                    chunk
                ].take(rows), *span_columns

    texts = docs.select(
        doc_key.alias("identity"), sanitize_text().alias("text")
    ).select("identity.*", "text")
    schema = "id_rank bigint, text_hash int, hash_1 bigint, hash_2 bigint, start int, size int, is_echo boolean"
    key_col, ranges_col, bytes_col = (
        unique_column_name(docs, name) for name in ("_key", "_cuts", "_data")
    )
    with scratch_space(docs.sparkSession) as save:
        spans = save(map_arrow_batches(texts, schema, find_spans), "spans")
        duplicate_spans = materialize_to_parquet(
            build_ordered_groups(
                spans.where(~col("is_echo")), ["hash_1", "hash_2"], ["id_rank"]
            )
            .with_earlier("min", first="id_rank")
            .rows.where(col("id_rank") > col("first"))
            .drop("first")
            .unionByName(spans.where("is_echo"))
            .groupBy(struct("id_rank", "text_hash").alias(key_col))
            .agg(sort_array(collect_set(struct("start", "size"))).alias(ranges_col)),
            "repeated-spans",
        )

    cleaned_col = unique_column_name(docs, "_cleaned")
    return (
        docs.withColumn(key_col, doc_key)
        .join(duplicate_spans.hint("shuffle_hash"), key_col, "left")
        .withColumn(
            bytes_col, when(col(ranges_col).isNotNull(), sanitize_text().cast("binary"))
        )
        .withColumn(cleaned_col, _remove_byte_ranges(col(bytes_col), col(ranges_col)))
        .withColumns(
            {
                "text": coalesce(cleaned_col, "text"),
                "repeated_spans": coalesce(array_size(ranges_col), lit(0)).cast(
                    "bigint"
                ),
                "removed_chars": coalesce(
                    -length(cleaned_col) + length("text"), lit(0)
                ).cast("bigint"),
            }
        )
        .drop(key_col, ranges_col, bytes_col, cleaned_col)
    )


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return the text with the byte ranges removed. Ranges must be sorted, and may overlap but not nest."""
    keep_starts = array_prepend(
        transform(ranges, lambda span: span["start"] + span["size"]), 0
    )
    keep_ends = array_append(ranges["start"], length(data))
    segments = zip_with(
        keep_starts,
        keep_ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "")


def _extract_spans(words: Words, rules: SpanRules) -> Columns:
    """Return each span's row index, two hashes, byte offset, size, and whether it occurs earlier in the same text."""
    bounds = sentence_bounds(words, rules.max_sentence_words)
    start_sentence = np.arange(len(bounds) - 1)
    end_sentence = np.maximum(
        np.searchsorted(bounds, bounds[:-1] + rules.min_words),
        start_sentence + rules.min_sentences,
    )
    start_word = bounds[start_sentence[end_sentence < len(bounds)]]
    end_word = bounds[end_sentence[end_sentence < len(bounds)]]
    rows = np.searchsorted(words.bounds, start_word, side="right") - 1
    within_text = end_word <= words.bounds[rows + 1]
    start_word = start_word[within_text]
    end_word = end_word[within_text]
    rows = rows[within_text]

    hashes = words.run_hashes(start_word, end_word).view(np.int64)
    order = np.argsort(hashes, kind="stable")
    is_duplicate_in_text = np.zeros(len(rows), bool)
    is_duplicate_in_text[order[1:]] = (np.diff(hashes[order]) == 0) & (
        np.diff(rows[order]) == 0
    )

    # Include trailing whitespace in the span.
    end_byte = np.minimum(
        np.append(words.starts, len(words.data))[end_word], words.offsets[rows + 1]
    )
    start_byte = words.starts[start_word]
    second_hashes = words.run_hashes(start_word, end_word, _SECOND_HASH_BASE).view(
        np.int64
    )
    return (
        rows,
        hashes,
        second_hashes,
        start_byte - words.offsets[rows],
        end_byte - start_byte,
        is_duplicate_in_text,
    )


def sentence_bounds(words: Words, max_words: int) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    In any window of ``max_words`` words without a sentence end, a boundary is added after the word with the
    smallest hash. This is winnowing (Schleimer, Wilkerson and Aiken, 2003): identical passages are split at the
    same positions regardless of their context.
    """
    if not len(words.hashes):
        return np.zeros(1, np.int64)
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    ends_sentence = _IS_SENTENCE_END[last_byte] | (
        _IS_CLOSING_PUNCTUATION[last_byte] & _IS_SENTENCE_END[prev_byte]
    )
    ends_sentence[
        np.searchsorted(
            words.ends, np.flatnonzero(words.data == ord("\n")), side="right"
        )
        - 1
    ] = True
    ends_sentence[words.bounds[1:] - 1] = True

    sentence_ids = np.concatenate([[0], np.cumsum(ends_sentence)])
    window_starts = np.flatnonzero(
        sentence_ids[max_words:] == sentence_ids[:-max_words]
    )
    if len(window_starts):
        ends_sentence[
            window_starts
            + sliding_window_view(words.hashes, max_words)[window_starts].argmin(axis=1)
        ] = True
    return np.concatenate([[0], np.flatnonzero(ends_sentence) + 1])
