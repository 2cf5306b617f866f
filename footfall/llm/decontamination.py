"""Detect benchmark items in a corpus, including paraphrased ones, using latent semantic retrieval.

Overlapping passages of every document, and shorter passages of every item, are projected into a latent space
(``latent_space.py``). Pairs with high cosine similarity become candidates. Each candidate is verified lexically,
using the longest common subsequence (LCS) with the item or an excerpt of it, and a search for the item's answer.
The benchmark is broadcast in blocks of bounded size, so the search neither shuffles nor copies the corpus.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from footfall.llm.batches import annotate_texts
from footfall.llm.columns import unique_column_name, sanitize_text
from footfall.llm.latent_space import (
    LatentSpace,
    LatentSpaceSettings,
    split_passages,
    fit_latent_space,
    word_buckets,
)
from footfall.llm.words import split_terms
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.workspace import scratch_space, materialize_to_parquet

_LEAK_SCHEMA = (
    "struct<item_id: bigint, cosine: double, lcs_share: double, answer_found: boolean>"
)
_SCORES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a benchmark item has leaked into a document.

    If a document passage contains all of an item's shorter passage, their cosine similarity equals the ratio of
    their norms. A pair is a candidate if its cosine reaches both ``candidate_share`` of that ratio and ``min_cosine``.

    The item is then compared with the window, up to ``stretch`` times its word count, that has most of its rare
    words. The window must cover ``min_weight_share`` of the item's IDF weight, so stop words alone cannot match.
    The LCS must cover ``min_lcs_share`` of the item, or ``min_lcs_share_with_answer`` if the answer appears verbatim
    nearby. An item without an answer is treated as a completion task whose answer is its last ``closing_words``
    words. Items shorter than ``min_item_words`` words are ignored because they can match by chance.

    An excerpt also counts as a leak, regardless of the item's length. Any ``excerpt_words`` consecutive words that
    overlap the item's matched passage are compared in the same way, against ``min_weight_share`` and ``min_lcs_share``.
    """

    candidate_share: float = 0.5
    min_cosine: float = 0.25
    stretch: float = 1.5
    min_weight_share: float = 0.45
    min_lcs_share: float = 0.6
    min_lcs_share_with_answer: float = 0.4
    closing_words: int = 5
    min_item_words: int = 5
    excerpt_words: int = 40


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    settings: LatentSpaceSettings = LatentSpaceSettings(),
    block_bytes: int = 4 << 20,
    name: str = "leaks",
) -> DataFrame:
    """Add a column ``name`` listing the items of ``benchmark(item_id, text[, answer])`` found anywhere in ``text``.

    Entries are sorted by ``item_id`` and hold the passages' ``cosine``, ``lcs_share`` and ``answer_found``.
    ``docs(doc_id, text)`` is scanned twice to fit the latent space, and once more per ``block_bytes`` of the benchmark.
    With multiple blocks, only the matches are materialized, then joined back to the documents at the end.
    ``lcs_share`` is always relative to the whole item, so it is small for an excerpt of a long one.

    Null and empty texts have no leaks, and an empty benchmark matches nothing. Null items are skipped, and matches
    are deduplicated by item id. Documents are evaluated independently, so null ids and duplicate rows get no special
    treatment, and empty input returns no rows. Other columns pass through, unless they are called ``name``.
    """
    spark = docs.sparkSession
    answer = sanitize_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    space = fit_latent_space(docs, items, settings)
    space_bc = spark.sparkContext.broadcast(vars(space))
    total_bytes = (
        items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block
        ).distinct()
        index = _index_items(block_items.toArrow(), space, settings, rules)
        index_bc = spark.sparkContext.broadcast(vars(index))

        def search_batch(texts: pa.Array) -> list:
            return [
                search_leaks(
                    texts,
                    ItemIndex(**index_bc.value),
                    LatentSpace(**space_bc.value),
                    settings,
                    rules,
                )
            ]

        return annotate_texts(docs, f"`{name}` array<{_LEAK_SCHEMA}>", search_batch)

    if num_blocks == 1:
        return search_block(0).withColumn(name, sort_array(name))
    with scratch_space(spark) as save:
        block_leaks = [
            save(
                search_block(block).select(explode(name).alias("leak"), _text_digest()),
                "block-leaks",
            )
            for block in range(num_blocks)
        ]
        leaks = (
            functools.reduce(DataFrame.union, block_leaks)
            .groupBy("digest", "leak.item_id")
            .agg(F.max("leak").alias("leak"))
            .groupBy("digest")
            .agg(sort_array(collect_list("leak")).alias("leaks"))
        )
        return _with_leaks(docs, materialize_to_parquet(leaks, "leaks"), name)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks, with their columns unchanged."""
    name = unique_column_name(docs, "_leaks")
    return (
        find_leaks(docs, benchmark, name=name, **options)
        .where(F.size(name) == 0)
        .drop(name)
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _with_leaks(docs: DataFrame, leaks: DataFrame, name: str) -> DataFrame:
    """Join ``leaks`` to the documents. The join key is the text's ``digest``, since ids may be null or duplicated."""
    keyed = docs.select(struct("*").alias("document"), "doc_id", _text_digest())
    joined = skew_aware_join(
        keyed, measure_size(leaks), ["digest"], spread_by=["doc_id"]
    )
    document = col("document").withField(
        f"`{name}`", coalesce("leaks", array().cast(f"array<{_LEAK_SCHEMA}>"))
    )
    return joined.select(document.alias("document")).select("document.*")


@dataclass(frozen=True)
class ItemIndex:
    """Search index over benchmark items.

    Holds each item's id, word hashes and answer hashes, and each passage's ``item`` index, ``first`` word offset
    and latent vector.
    """

    ids: list[int | None]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    item: np.ndarray
    first: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray


def _index_items(
    items: pa.Table, space: LatentSpace, settings: LatentSpaceSettings, rules: LeakRules
) -> ItemIndex:
    questions, answers = (
        split_terms(items[column].combine_chunks()) for column in ("text", "answer")
    )
    question_hashes, answer_hashes = (
        np.split(words.hashes, words.bounds[1:-1]) for words in (questions, answers)
    )
    # Document passages overlap by half, so an item passage of half the size always fits entirely within one.
    passages = split_passages(
        questions, settings.passage_words // 2, settings.passage_words // 2
    )
    vectors = space.project(passages)
    norms = np.linalg.norm(vectors, axis=1)
    is_valid = (np.diff(questions.bounds)[passages.text] >= rules.min_item_words) & (
        norms > 0
    )
    return ItemIndex(
        items["item_id"].to_pylist(),
        question_hashes,
        [
            answer if len(answer) else question[-rules.closing_words :]
            for question, answer in zip(question_hashes, answer_hashes)
        ],
        passages.text[is_valid],
        (passages.first - questions.bounds[passages.text])[is_valid],
        vectors[is_valid] / norms[is_valid, None],
        norms[is_valid],
    )


def search_leaks(
    texts: pa.Array,
    index: ItemIndex,
    space: LatentSpace,
    settings: LatentSpaceSettings,
    rules: LeakRules,
) -> list[list[tuple]]:
    """Return the verified leaks of each text. A full match of an item takes precedence over an excerpt match."""
    words = split_terms(texts)
    passage_size = settings.passage_words
    passages = split_passages(words, passage_size, passage_size // 2)

    def get_context(passage_idx: int, radius: int) -> np.ndarray:
        text_idx = passages.text[passage_idx]
        start = passages.first[passage_idx]
        return words.hashes[
            max(words.bounds[text_idx], start - radius) : min(
                words.bounds[text_idx + 1], start + passage_size + radius
            )
        ]

    full_matches, excerpt_matches = ([{} for _ in range(len(texts))] for _ in range(2))
    for passage_idx, item_passage_idx, cosine in _find_candidates(
        space.project(passages), index, rules
    ):
        text_idx, item_idx = passages.text[passage_idx], index.item[item_passage_idx]
        item_id = index.ids[item_idx]
        item = index.words[item_idx]
        answer = index.answers[item_idx]
        if item_id in full_matches[text_idx]:
            continue
        context = get_context(
            passage_idx, math.ceil(rules.stretch * len(item)) + len(answer)
        )
        if evidence := _verify_candidate(context, item, answer, space.idf, rules):
            full_matches[text_idx][item_id] = item_id, cosine, *evidence
        elif (
            len(item) > rules.excerpt_words and item_id not in excerpt_matches[text_idx]
        ):
            start, margin = index.first[item_passage_idx], rules.excerpt_words - 1
            item_span = item[
                max(0, start - margin) : start + passage_size // 2 + margin
            ]
            if _has_excerpt(
                get_context(
                    passage_idx, math.ceil(rules.stretch * rules.excerpt_words)
                ),
                item_span,
                space.idf,
                rules,
            ):
                lcs_share = lcs_lengths(item.tolist(), [context.tolist()])[0] / len(
                    item
                )
                excerpt_matches[text_idx][item_id] = (
                    item_id,
                    cosine,
                    lcs_share,
                    answer.tobytes() in context.tobytes(),
                )
    return [
        list((partial | full).values())
        for partial, full in zip(excerpt_matches, full_matches)
    ]


def _find_candidates(
    vectors: np.ndarray, index: ItemIndex, rules: LeakRules
) -> list[tuple[int, int, float]]:
    """Return (text passage, item passage, cosine) for each pair that meets the thresholds, highest cosine first."""
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(index.item)))
    candidates = []
    for start in range(0, len(vectors), batch_size):
        # These are cosines scaled by the passage norms, so a single threshold per column applies to every row.
        dot_products = vectors[start : start + batch_size] @ index.directions.T
        row, column = np.divmod(
            np.flatnonzero(dot_products >= rules.candidate_share * index.lengths),
            len(index.item),
        )
        cosines = dot_products[row, column] / norms[start + row]
        is_similar = cosines >= rules.min_cosine
        candidates += zip(
            (start + row[is_similar]).tolist(),
            column[is_similar].tolist(),
            cosines[is_similar].tolist(),
        )
    return sorted(candidates, key=lambda candidate: -candidate[2])


def _verify_candidate(
    context: np.ndarray,
    item: np.ndarray,
    answer: np.ndarray,
    idf: np.ndarray,
    rules: LeakRules,
) -> tuple[float, bool] | None:
    """Return ``(lcs_share, has_answer)`` if ``item`` has leaked into the candidate's ``context``, otherwise None."""
    lcs_share = _max_lcs_share(context, item, idf, rules)
    if not lcs_share:
        return None
    has_answer = answer.tobytes() in context.tobytes()
    is_leak = lcs_share >= (
        rules.min_lcs_share_with_answer if has_answer else rules.min_lcs_share
    )
    return (lcs_share, has_answer) if is_leak else None


def _has_excerpt(
    context: np.ndarray, item_span: np.ndarray, idf: np.ndarray, rules: LeakRules
) -> bool:
    """Return whether any ``excerpt_words`` consecutive words of ``item_span`` have leaked into ``context``."""
    context_words = set(context.tolist())
    size = rules.excerpt_words
    is_present = [word in context_words for word in item_span.tolist()]
    # Word overlap is an upper bound on the LCS length, which prunes most candidates cheaply.
    if sum(is_present) / size < rules.min_lcs_share:
        return False
    starts = np.flatnonzero(
        np.convolve(is_present, np.ones(size), "valid") / size >= rules.min_lcs_share
    )
    return any(
        _max_lcs_share(context, item_span[start : start + size], idf, rules)
        >= rules.min_lcs_share
        for start in starts
    )


def _max_lcs_share(
    context: np.ndarray, item: np.ndarray, idf: np.ndarray, rules: LeakRules
) -> float:
    """Return the highest LCS share of ``item`` among windows with enough of its IDF weight, or 0 if there are none."""
    weights = dict(zip(item.tolist(), idf[word_buckets(item)].tolist()))
    words = context.tolist()
    min_weight = rules.min_weight_share * sum(weights.values())
    if sum(weights[word] for word in weights.keys() & words) < min_weight:
        return 0.0
    width = min(len(words), math.ceil(rules.stretch * len(item)))
    window_weights = np.convolve(
        [weights.get(word, 0.0) for word in words], np.ones(width), "valid"
    )
    windows = {
        tuple(filter(weights.get, words[start : start + width]))
        for start in np.flatnonzero(window_weights >= min_weight)
    }
    eligible_windows = [
        window for window in windows if sum(map(weights.get, set(window))) >= min_weight
    ]
    return max(lcs_lengths(item.tolist(), eligible_windows), default=0) / len(item)


def lcs_lengths(pattern: list, sequences: list) -> list[int]:
    """Return the LCS length of ``pattern`` with each of ``sequences``, using Hyyroe's bit-parallel algorithm."""
    position_masks = {}
    full_mask = (1 << len(pattern)) - 1
    lengths = []
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    for sequence in sequences:
        unmatched = full_mask
        for word in sequence:
            matches = unmatched & position_masks.get(word, 0)
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        lengths.append(len(pattern) - unmatched.bit_count())
    return lengths
