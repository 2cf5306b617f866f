"""Score each document's similarity to a target corpus by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models share the same vocabulary, order and smoothing: one is trained on the target documents, the
other on all documents. N-grams are never pruned, so the counts grow with the corpus and stay sharded:

1. Encode texts as token ids, in chunks of a few megabytes. The ids of the most frequent words are broadcast. If
   the vocabulary is larger, each chunk resolves its rare words with a join and assigns them chunk-local ids.
2. Each chunk sends its distinct n-grams and their counts to the shards that own them. Counts are pre-aggregated,
   so a chunk sends each n-gram once, regardless of its frequency.
3. Each shard sums the counts and responds to every chunk with the totals of the requested n-grams. With very
   many chunks, requests are first merged by group to limit the fan-in of any one task.
4. Each chunk scores its documents from the responses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from footfall.llm.arrays import splitmix64, element_row_indices, row_sums, run_bounds
from footfall.llm.batches import (
    BATCH_BYTES,
    Columns,
    Layout,
    map_arrow_batches,
    iter_text_chunks,
)
from footfall.llm.columns import sanitize_text
from footfall.llm.varints import pack, unpack
from footfall.llm.words import split_terms
from footfall.operators.joins import skew_aware_join, measure_size
from footfall.session import get_shuffle_partitions
from footfall.workspace import SaveFn, scratch_space, materialize_to_parquet

# Ids start at 1, so that n-grams of different lengths never have the same key.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_NGRAMS_PER_SHARD = 2_000_000
_CHUNKS_PER_GROUP = 100_000
_HASH_BASE = 0x9E3779B97F4A7C15
_COUNTS = ("target", "others")
_CHUNK_FIELDS = "doc_ids array<bigint>, is_target array<boolean>, tokens binary, words array<bigint>, word_counts binary"
_REQUEST_FIELDS = "chunk bigint, shard int, gaps binary, target binary, others binary"
_RESPONSE_FIELDS = "chunk bigint, shard int, target binary, others binary"
_SCORE_FIELDS = "doc_id bigint, n_tokens bigint, target_bits double, background_bits double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Settings shared by the target and background models.

    Tokens are lower-cased words and runs of symbols. The vocabulary has no size limit and contains every token
    that occurs at least ``min_count`` times in the target. All others are counted and scored as the unknown token.
    ``max_words`` only limits how many words are collected and broadcast with an id; it does not change the scores.

    ``P(w | context) = (count(context, w) + prior * P(w | shorter context)) / (count(context) + prior)``, down
    to unigrams with add-one smoothing. Background counts are scaled to the size of the target, so that
    smoothing has the same weight in both models.
    """

    order: int = 2
    prior: float = 200.0
    min_count: int = 2
    max_words: int = 1_000_000

    def __post_init__(self):
        if self.order < 2 or (self.max_words + _FIRST_WORD) ** self.order >= 1 << 63:
            raise ValueError(
                "order must be at least 2, and max_words to the power of order must fit in 63 bits"
            )


@dataclass(frozen=True)
class _Vocabulary:
    """The vocabulary and its unigram counts. ``size`` includes the end-of-document and unknown tokens.

    ``common`` holds the hashes of the broadcast words, most frequent first, and ``rare(word, target, total)`` the
    rest, if any. ``unigrams`` holds the count of each broadcast id and ``totals`` the total token count, both for
    the target and for all documents.
    """

    common: np.ndarray
    rare: DataFrame | None
    unigrams: np.ndarray
    totals: np.ndarray
    size: int


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Return the cross-entropy of each row of ``docs(doc_id, text)`` under both models, in bits per token.

    ``score`` is ``target_bits - background_bits``; lower means more similar to the rows where ``is_target`` is
    true. Scoring is leave-one-out: a document's own counts are subtracted from both models to avoid leakage.

    ``n_tokens`` includes one end-of-document token, so null and empty texts are scored on that token alone. Long
    texts are not truncated. A null ``is_target`` is treated as false, and all scores are 0 if there are no target
    rows. Ids are passed through and may be null. Duplicate rows are each counted and get equal scores. Empty input
    returns no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(is_target, lit(False)).alias("is_target"),
        sanitize_text().alias("text"),
    )
    with scratch_space(spark) as save:
        vocabulary = _build_vocabulary(docs, settings, save)
        id_count = vocabulary.unigrams.shape[1]
        totals = vocabulary.totals
        vocab_size = vocabulary.size
        chunks = save(_build_token_chunks(docs, vocabulary), "token-chunks")
        if vocabulary.rare is not None:
            chunks = save(
                _resolve_rare_words(chunks, vocabulary.rare, id_count), "token-chunks"
            )
        n_shards = max(
            get_shuffle_partitions(spark),
            math.ceil((settings.order - 1) * totals[1] / _NGRAMS_PER_SHARD),
        )
        broadcast_unigrams = spark.sparkContext.broadcast(vocabulary.unigrams)
        score_layout = Layout(_SCORE_FIELDS)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for i in range(len(batch)):
                    yield _TokenChunk(
                        pa.table(batch.slice(i, 1)), settings.order, id_count, n_shards
                    ).questions()

        def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            scorer = _TokenChunk(chunk, settings.order, id_count, n_shards)
            return score_layout.table(
                scorer.scores(
                    responses,
                    broadcast_unigrams.value,
                    totals,
                    vocab_size,
                    settings.prior,
                )
            )

        responses = _lookup_ngram_counts(
            map_arrow_batches(chunks, _REQUEST_FIELDS, build_requests),
            math.ceil(chunks.count() / _CHUNKS_PER_GROUP),
        )
        scores = (
            chunks.groupBy("chunk")
            .cogroup(responses.groupBy("chunk"))
            .applyInArrow(score_chunk, score_layout.spark)
        )
        return materialize_to_parquet(scores, "entropy-scores")


def _build_vocabulary(
    docs: DataFrame, settings: ModelSettings, save: SaveFn
) -> _Vocabulary:
    """Count all words and split the vocabulary into common and rare words.

    The cutoff is the lowest log-frequency bucket that keeps the number of common words within ``max_words``.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes, lengths = _token_hashes(batch["text"])
            is_target = batch["is_target"].to_numpy(zero_copy_only=False)
            codes, unique_hashes = pd.factorize(hashes)
            target_counts = np.bincount(
                codes[np.repeat(is_target, lengths)], minlength=len(unique_hashes)
            )
            yield unique_hashes, target_counts, np.bincount(codes)
            # A null word represents the end-of-document token.
            yield [None], [is_target.sum()], [len(batch)]

    counts = save(
        map_arrow_batches(docs, "word bigint, target bigint, total bigint", count_words)
        .groupBy("word")
        .agg(F.sum("target").alias("target"), F.sum("total").alias("total")),
        "word-counts",
    )
    is_eligible = col("word").isNotNull() & (
        col("target") >= max(1, settings.min_count)
    )
    bucket = when(is_eligible, floor(8 * log2("total"))).when(
        col("word").isNotNull(), -1
    )
    bucket_stats = (
        counts.groupBy(bucket)
        .agg(count("*"), F.sum("target"), F.sum("total"))
        .collect()
    )
    cutoff, n_words = math.inf, 0
    for bucket_id, bucket_size, *_ in sorted(
        (row for row in bucket_stats if row[0] not in (None, -1)), reverse=True
    ):
        n_words += bucket_size
        cutoff = bucket_id if n_words <= settings.max_words else cutoff

    common = (
        counts.where(bucket >= cutoff)
        .toArrow()
        .sort_by([("total", "descending"), ("word", "ascending")])
    )
    rare = (
        save(counts.where(is_eligible & (bucket < cutoff)), "rare-words")
        if n_words > len(common)
        else None
    )
    unigrams = np.zeros((2, _FIRST_WORD + len(common)), np.int64)
    totals = np.zeros(2, np.int64)
    unigrams[:, _FIRST_WORD:] = common["target"].to_numpy(), common["total"].to_numpy()
    for bucket_id, _, *sums in bucket_stats:
        totals += sums
        if bucket_id in (None, -1):
            unigrams[:, _BOUNDARY if bucket_id is None else _UNKNOWN] = sums
    return _Vocabulary(
        common["word"].to_numpy(), rare, unigrams, totals, n_words + _FIRST_WORD - 1
    )


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the number of tokens in each text."""
    hashes, lengths = [], []
    for chunk in iter_text_chunks(texts):
        words = split_terms(texts[chunk], keep_symbols=True)
        hashes.append(words.hashes.view(np.int64))
        lengths.append(np.diff(words.bounds))
    return np.concatenate(hashes), np.concatenate(lengths)


def _build_token_chunks(docs: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode documents as token ids, including end-of-document tokens, with one row per chunk of documents.

    Ids above the broadcast range are chunk-local. They refer to the chunk's ``words``, which may be rare or unknown.
    """
    broadcast_words = docs.sparkSession.sparkContext.broadcast(vocabulary.common)
    has_rare_words = vocabulary.rare is not None

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        common = pd.Index(broadcast_words.value)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_text_chunks(batch["text"], BATCH_BYTES)
        ):
            hashes, lengths = _token_hashes(rows["text"])
            # get_indexer returns -1 for a missing word, which the offset maps to _UNKNOWN.
            ids = common.get_indexer(hashes) + _FIRST_WORD
            may_be_rare = (ids == _UNKNOWN) & has_rare_words
            codes, words = pd.factorize(hashes[may_be_rare])
            ids[may_be_rare] = _FIRST_WORD + len(common) + codes
            ids = np.insert(ids, np.cumsum(lengths), _BOUNDARY)
            tokens = pack(ids, np.array([0, len(ids)]))
            yield [rows["doc_id"].to_pylist()], [
                rows["is_target"].to_pylist()
            ], tokens, [words], [b""]

    return map_arrow_batches(docs, _CHUNK_FIELDS, encode).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _resolve_rare_words(
    chunks: DataFrame, rare_words: DataFrame, id_count: int
) -> DataFrame:
    """Join each chunk's ``words`` to ``rare_words`` to attach counts, and map unmatched words to the unknown token."""
    layout = Layout(f"chunk bigint, {_CHUNK_FIELDS}")

    def remap_token_ids(chunk: pa.Table, matches: pa.Table) -> pa.Table:
        matches = matches.sort_by("slot")
        id_map = np.concatenate(
            [np.arange(id_count), np.full(len(chunk["words"][0]), _UNKNOWN)]
        )
        id_map[id_count:][matches["slot"].to_numpy()] = id_count + np.arange(
            len(matches)
        )
        tokens, bounds = unpack(chunk["tokens"])
        counts = np.concatenate(
            [matches[name].to_numpy() for name in ("target", "total")]
        )
        passthrough = [
            chunk[name].combine_chunks() for name in ("chunk", "doc_ids", "is_target")
        ]
        words = [matches["word"].to_numpy()]
        word_counts = pack(counts, np.array([0, len(counts)]))
        return layout.table(
            [*passthrough, pack(id_map[tokens], bounds), words, word_counts]
        )

    chunk_words = chunks.select(
        col("chunk").alias("asker"), posexplode("words").alias("slot", "word")
    )
    matches = skew_aware_join(
        chunk_words,
        measure_size(rare_words),
        ["word"],
        spread_by=["asker"],
        how="inner",
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(matches.groupBy("asker"))
        .applyInArrow(remap_token_ids, layout.spark)
    )


def _ngram_keys(
    ngrams: list[np.ndarray], id_count: int, rare_words: np.ndarray
) -> np.ndarray:
    """Compute n-gram keys that are consistent across chunks, given one array of ids per n-gram position.

    Broadcast ids are packed as digits in base ``id_count``. An n-gram containing a rare word is keyed by a 64-bit
    hash instead, like the words themselves.
    """
    keys = sum(ids * id_count**position for position, ids in enumerate(ngrams)).view(
        np.uint64
    )
    if len(rare_words):
        token_hashes = splitmix64(np.concatenate([np.arange(id_count), rare_words]))
        rare_indices = np.flatnonzero(
            np.any([ids >= id_count for ids in ngrams], axis=0)
        )
        keys[rare_indices] = 0
        for ids in ngrams:
            keys[rare_indices] = splitmix64(
                keys[rare_indices] * _HASH_BASE + token_hashes[ids[rare_indices]]
            )
    return keys


def _lookup_ngram_counts(requests: DataFrame, n_groups: int) -> DataFrame:
    """Return the corpus-wide counts of each request's n-grams, in request order."""
    request_layout = Layout(_REQUEST_FIELDS)
    response_layout = Layout(_RESPONSE_FIELDS)

    def build_responses(rows: pa.Table) -> pa.Table:
        shard_requests = _ShardRequests(rows)
        return response_layout.table(shard_requests.answers(shard_requests.sums()))

    def merge_requests(rows: pa.Table) -> pa.Table:
        return request_layout.table(_ShardRequests(rows).as_one())

    def fan_out_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
        return response_layout.table(
            _ShardRequests(rows).answers([unpack(totals[name])[0] for name in _COUNTS])
        )

    if n_groups <= 1:
        return requests.groupBy("shard").applyInArrow(
            build_responses, response_layout.spark
        )
    grouped = requests.withColumn(
        "group", pmod(xxhash64("chunk"), lit(n_groups))
    ).groupBy("group", "shard")
    totals = _lookup_ngram_counts(
        grouped.applyInArrow(merge_requests, request_layout.spark), 1
    )
    return grouped.cogroup(totals.groupBy("chunk", "shard")).applyInArrow(
        fan_out_totals, response_layout.spark
    )


class _ShardRequests:
    """The count requests that a set of chunks sends to one shard.

    ``keys`` holds the sorted distinct n-gram keys, and ``slots`` the index into ``keys`` of each requested n-gram.
    """

    def __init__(self, rows: pa.Table):
        self.rows = rows
        deltas, self.bounds = unpack(rows["gaps"])
        keys, starts = np.cumsum(deltas), self.bounds[:-1]
        keys -= np.repeat(keys[starts] - deltas[starts], np.diff(self.bounds))
        self.keys, self.slots = np.unique(keys.view(np.uint64), return_inverse=True)

    def sums(self) -> list[np.ndarray]:
        """Sum each key's counts over these chunks, separately for target and non-target documents."""
        return [
            np.bincount(self.slots, unpack(self.rows[name])[0]).astype(np.int64)
            for name in _COUNTS
        ]

    def as_one(self) -> Columns:
        """Merge the chunks' requests into a single request for their group."""
        id_columns = [[self.rows[name][0].as_py()] for name in ("group", "shard")]
        bounds = np.array([0, len(self.keys)])
        return *id_columns, *[
            pack(values, bounds)
            for values in (np.diff(self.keys, prepend=np.uint64(0)), *self.sums())
        ]

    def answers(self, totals: list[np.ndarray]) -> Columns:
        id_columns = [self.rows[name].combine_chunks() for name in ("chunk", "shard")]
        return *id_columns, *[pack(total[self.slots], self.bounds) for total in totals]


class _TokenChunk:
    """The tokens of a chunk of documents, and its distinct n-grams in request order (by shard, then key)."""

    def __init__(self, row: pa.Table, order: int, id_count: int, n_shards: int):
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.tokens, _ = unpack(row["tokens"])
        self.rare_unigrams = unpack(row["word_counts"])[0].reshape(2, -1)
        self.bounds = np.concatenate(
            [[0], np.flatnonzero(self.tokens == _BOUNDARY) + 1]
        )
        self.doc = element_row_indices(self.bounds)
        self.is_target = row["is_target"][0].values.to_numpy(zero_copy_only=False)[
            self.doc
        ]

        # Left-pad each document's context with end-of-document tokens.
        ngrams = [self.tokens]
        keys = []
        position = np.arange(len(self.tokens)) - self.bounds[self.doc]
        for lag in range(1, order):
            ngrams.append(
                np.where(position < lag, _BOUNDARY, np.roll(self.tokens, lag))
            )
            keys.append(
                _ngram_keys(ngrams, id_count, row["words"][0].values.to_numpy())
            )
        unique_keys, slots = np.unique(np.concatenate(keys), return_inverse=True)
        shard = (splitmix64(unique_keys) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        self.asked = np.argsort(shard, kind="stable")
        self.keys, self.shard, self.slots = (
            unique_keys[self.asked],
            shard[self.asked],
            slots.reshape(order - 1, -1),
        )

    def questions(self) -> Columns:
        """Build one request per shard: delta-encoded sorted n-gram keys, with their target and non-target counts."""
        bounds = run_bounds(self.shard)
        deltas = np.diff(self.keys, prepend=np.uint64(0))
        deltas[bounds[:-1]] = self.keys[bounds[:-1]]
        counts = [
            np.bincount(self.slots[:, mask].ravel(), minlength=len(self.keys))[
                self.asked
            ]
            for mask in (self.is_target, ~self.is_target)
        ]
        shards = self.shard[bounds[:-1]]
        return (
            np.full(len(shards), self.number),
            shards,
            *[pack(values, bounds) for values in (deltas, *counts)],
        )

    def scores(
        self,
        responses: pa.Table,
        unigrams: np.ndarray,
        totals: np.ndarray,
        vocab_size: int,
        prior: float,
    ) -> Columns:
        """Compute the output columns from the shard responses and the vocabulary statistics."""
        responses = responses.sort_by("shard")
        unigrams = np.hstack([unigrams, self.rare_unigrams])
        ngrams = np.empty((2, len(self.keys)), np.int64)
        ngrams[0, self.asked], ngrams[1, self.asked] = (
            unpack(responses["target"])[0],
            unpack(responses["others"])[0],
        )
        ngrams[1] += ngrams[0]
        in_doc_counts = [
            self._own_counts(slots) for slots in (self.tokens, *self.slots)
        ]
        target = self._bits(
            unigrams[0],
            totals[0],
            vocab_size,
            ngrams[0],
            in_doc_counts,
            self.is_target,
            1.0,
            prior,
        )
        background = self._bits(
            unigrams[1],
            totals[1],
            vocab_size,
            ngrams[1],
            in_doc_counts,
            True,
            totals[0] / totals[1],
            prior,
        )
        return (
            self.doc_ids,
            np.diff(self.bounds),
            target,
            background,
            target - background,
        )

    def _own_counts(self, slots: np.ndarray) -> np.ndarray:
        """For each token, count how often its value in ``slots`` occurs within the same document."""
        pair_codes, _ = pd.factorize(self.doc * (slots.max() + 1) + slots)
        return np.bincount(pair_codes).astype(np.int32)[pair_codes]

    def _bits(
        self,
        unigrams: np.ndarray,
        total_tokens: int,
        vocab_size: int,
        ngrams: np.ndarray,
        in_doc_counts: list[np.ndarray],
        in_model: np.ndarray | bool,
        scale: float,
        prior: float,
    ) -> np.ndarray:
        """Return each document's cross-entropy under one model, leaving out ``in_doc_counts`` where ``in_model``."""
        lengths = np.diff(self.bounds)
        counts = scale * (unigrams[self.tokens] - in_model * in_doc_counts[0])
        probs = (counts + 1) / (
            scale * (total_tokens - in_model * lengths[self.doc]) + vocab_size
        )
        boundary_counts = counts[self.bounds[1:] - 1]
        for slots, in_doc_ngram_counts in zip(self.slots, in_doc_counts[1:]):
            context_counts = np.roll(counts, 1)
            context_counts[self.bounds[:-1]] = boundary_counts
            counts = scale * (ngrams[slots] - in_model * in_doc_ngram_counts)
            probs = (counts + prior * probs) / (context_counts + prior)
        return -row_sums(np.log2(probs), self.bounds) / lengths
