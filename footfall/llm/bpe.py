"""Byte-level BPE encoding and decoding with a given rank file.

Each batch of texts is pre-tokenized with a regex, and each distinct piece is encoded once. Pieces are bucketed by
length into padded matrices. At each step, every row merges its leftmost lowest-ranked pair, the matrix shrinks by
one column, and the ranks of the two new pairs are looked up in a hash table.

Token ids match tiktoken's. As in tiktoken, the pattern uses the Unicode 16 definitions of letters and digits.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.arrays import (
    lengths_to_bounds,
    flatten_binary_array,
    to_list_array,
    splitmix64,
    concat_ranges,
)
from footfall.llm.batches import (
    BATCH_BYTES,
    Columns,
    annotate_texts,
    make_arrow_udf,
    iter_text_chunks,
)
from footfall.llm.columns import with_struct_fields

# The published pre-tokenization pattern for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Code point ranges added after Unicode 16 that the ``regex`` module classifies as letters or digits.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_PATTERN = (
    "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _POST_UNICODE_16_RANGES) + "]"
)

# Matrix merging is quadratic in the width, so the rare pieces that exceed the largest width use a heap instead.
_PADDED_WIDTHS = (0, 4, 8, 12, 16, 24, 32, 64, 128, 256)
_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.int64).min


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, plus an open-addressing hash table mapping id pairs to their merged token id.

    A token's id is also its rank: lower ranks are merged first.
    """

    pattern: str
    tokens: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_RANK`` if the pair cannot be merged."""
        keys = _pair_key(left, right).ravel()
        mask = len(self.pair_keys) - 1
        slots = (splitmix64(keys) & mask).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self.pair_keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) & mask
        return self.pair_ranks[slots].reshape(left.shape)


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a rank file with one base64 token and its rank per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        .read_bytes()
        .splitlines()
    )
    token_to_id = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
    tokens = [None] * (max(token_to_id.values()) + 1)
    merges = []
    for token, rank in token_to_id.items():
        tokens[rank] = token
        splits = ((token[:pos], token[pos:]) for pos in range(1, len(token)))
        merges += [
            (token_to_id[left], token_to_id[right], rank)
            for left, right in splits
            if left in token_to_id and right in token_to_id
        ]

    left, right, ranks = np.array(merges, np.int32).reshape(-1, 3).T
    keys = _pair_key(left, right)
    capacity = 1 << (3 * len(merges)).bit_length()
    pair_keys = np.full(capacity, _EMPTY_SLOT)
    pair_ranks = np.full(capacity, _NO_RANK, np.int32)
    for key, rank, slot in zip(
        keys.tolist(), ranks.tolist(), (splitmix64(keys) % capacity).tolist()
    ):
        while pair_keys[slot] != _EMPTY_SLOT:
            slot = (slot + 1) % capacity
        pair_keys[slot], pair_ranks[slot] = key, rank
    byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(
        pattern, pa.array(tokens, pa.large_binary()), byte_ids, pair_keys, pair_ranks
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` into ``token_ids``, without truncation or special tokens. Does not shuffle.

    Null and empty texts produce an empty list. Rows are encoded independently, including duplicates and rows with
    null ids, and empty input produces no rows. Other columns pass through; an existing ``token_ids`` is replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return annotate_texts(
        docs,
        "token_ids array<int>",
        lambda texts: [encode_texts(texts, Vocabulary(**broadcast_vocab.value))],
        BATCH_BYTES,
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Does not shuffle.

    The result is null if the list is null or contains a null or unknown id. Other columns pass through; an existing
    ``decoded`` is replaced.
    """
    broadcast_tokens = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    decode_udf = make_arrow_udf(
        docs.sparkSession,
        "decoded binary",
        lambda ids: [decode_ids(ids, broadcast_tokens.value)],
    )
    return with_struct_fields(docs, decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the same rows as ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_and_decode(texts: pa.Array) -> Columns:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        token_ids = encode_texts(texts, local_vocab)
        return token_ids, decode_ids(token_ids, local_vocab.tokens)

    return annotate_texts(
        docs, "token_ids array<int>, decoded binary", encode_and_decode, BATCH_BYTES
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    pattern = regex.compile(vocabulary.pattern)
    piece_counts, piece_arrays = [], []
    for chunk in iter_text_chunks(texts):
        pieces_per_text = _pretokenize(texts[chunk], pattern)
        piece_counts += map(len, pieces_per_text)
        piece_arrays.append(
            pa.array(
                list(itertools.chain.from_iterable(pieces_per_text)), pa.large_binary()
            )
        )
    pieces = pa.concat_arrays(piece_arrays).dictionary_encode()

    ids, starts, lengths = _encode_pieces(pieces.dictionary, vocabulary)
    indices = pieces.indices.to_numpy()
    return to_list_array(
        ids[concat_ranges(starts[indices], lengths[indices])],
        lengths_to_bounds(lengths[indices])[lengths_to_bounds(piece_counts)],
    )


def decode_ids(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    ids = token_ids.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    bounds = lengths_to_bounds(token_ids.value_lengths().fill_null(0).to_numpy())
    token_bytes = tokens.take(pc.if_else(is_known, ids, None))
    decoded = pc.binary_join(
        to_list_array(token_bytes, bounds), pa.scalar(b"", tokens.type)
    )
    return pc.if_else(token_ids.is_valid(), decoded, None)


def _pretokenize(texts: pa.Array, pattern: regex.Pattern) -> list[list[str]]:
    """Split each text into pattern matches, treating characters added after Unicode 16 as symbols."""
    strings = texts.to_pylist()
    # By default, ``regex`` releases the GIL for every match, which accounts for a third of its runtime.
    pieces_per_text = [pattern.findall(text, concurrent=False) for text in strings]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN)
    ).to_pylist():
        masked = pc.replace_substring_regex(
            texts[row], _POST_UNICODE_16_PATTERN, "\ufffd"
        ).as_py()
        pieces_per_text[row] = [
            strings[row][match.start() : match.end()]
            for match in pattern.finditer(masked)
        ]
    return pieces_per_text


def _encode_pieces(
    pieces: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode the pieces and return a flat token id array, plus each piece's start offset and token count."""
    data, bounds = flatten_binary_array(pieces)
    ids = vocabulary.byte_ids[data]
    starts = bounds[:-1]
    byte_lengths = np.diff(bounds)
    token_counts = byte_lengths.copy()

    # A piece found in the vocabulary is encoded as that single token, even if no merge sequence produces it.
    exact_match_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    is_token = exact_match_ids >= 0
    ids[starts[is_token]], token_counts[is_token] = exact_match_ids[is_token], 1

    for prev_width, width in itertools.pairwise(_PADDED_WIDTHS):
        rows = np.flatnonzero(
            ~is_token & (prev_width < byte_lengths) & (byte_lengths <= width)
        )
        # Pad both ends so that every real pair has an adjacent pair on each side.
        matrix = np.full((len(rows), width + 2), _PADDING, np.int32)
        matrix[:, 1:-1][np.arange(width) < byte_lengths[rows, None]] = ids[
            concat_ranges(starts[rows], byte_lengths[rows])
        ]
        merged = _merge_rows(matrix, vocabulary)
        token_counts[rows] = (merged != _PADDING).sum(axis=1)
        ids[concat_ranges(starts[rows], token_counts[rows])] = merged[
            merged != _PADDING
        ]

    for row in np.flatnonzero(~is_token & (byte_lengths > _PADDED_WIDTHS[-1])):
        merged = _merge_long_piece(ids[bounds[row] : bounds[row + 1]], vocabulary)
        ids[starts[row] : starts[row] + len(merged)], token_counts[row] = merged, len(
            merged
        )
    return ids, starts, token_counts


def _merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row of a padded matrix until none remain. Later iterations skip finished rows."""
    result = np.full_like(ids, _PADDING)
    rows = np.arange(len(ids))
    ranks = vocabulary.ranks(ids[:, :-1], ids[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), pos]
        can_merge = min_ranks != _NO_RANK
        result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
        rows = rows[can_merge]
        ids = ids[can_merge]
        ranks = ranks[can_merge]
        pos = pos[can_merge]
        min_ranks = min_ranks[can_merge]

        prefix_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        row_idx = np.arange(len(rows))
        ids[row_idx, pos] = min_ranks
        ranks[row_idx, pos - 1] = vocabulary.ranks(ids[row_idx, pos - 1], min_ranks)
        ranks[row_idx, pos] = vocabulary.ranks(min_ranks, ids[row_idx, pos + 1])
    return result


def _merge_long_piece(piece: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to one long piece using a min-heap of pairs, in the same order as ``_merge_rows``."""
    padded = np.pad(piece, 1, constant_values=_PADDING)
    ids = padded.tolist()
    ranks = vocabulary.ranks(padded[:-1], padded[1:]).tolist()
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK)
    rank_cache = {}
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank != ranks[pos]:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = rank, _PADDING, _NO_RANK
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left in (prev_pos[pos], pos):
            pair = ids[left], ids[next_pos[left]]
            if pair not in rank_cache:
                rank_cache[pair] = vocabulary.ranks(*np.array(pair)[:, None]).item()
            ranks[left] = rank_cache[pair]
            if ranks[left] != _NO_RANK:
                heapq.heappush(heap, (ranks[left], left))
    return [token for token in ids if token != _PADDING]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right
