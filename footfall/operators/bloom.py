"""Bloom filters stored as tables, so they can scale beyond a single machine.

Each key sets a few bits in one 64-bit word. The filter is built with a grouped ``bit_or`` and probed with a join
on the word index. Only non-zero words are stored, so a filter with few keys is small regardless of its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from footfall.session import BROADCAST_BYTES, get_setting

# Allocating 16 bits per key and setting five gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# Broadcast size of one word and its index.
_BYTES_PER_WORD = 32


def _word_index(key_cols: Sequence[str], num_words: int) -> Column:
    return pmod(xxhash64(*key_cols), lit(num_words))


def _bitmask(key_cols: Sequence[str]) -> Column:
    # Each bit position comes from the next six bits of a second hash.
    second_hash = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)}, 1)"
    bits = [
        f"shiftleft(1L, int(shiftright({second_hash}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    ]
    return expr(" | ".join(bits))


def _has_all_bits(key_cols: Sequence[str]) -> Column:
    return _bitmask(key_cols).bitwiseAND(bitwise_not("bits")) == 0


def _build_filter_words(keys_df: DataFrame, num_words: int) -> DataFrame:
    key_cols = keys_df.columns
    return keys_df.groupBy(_word_index(key_cols, num_words).alias("word_no")).agg(
        bit_or(_bitmask(key_cols)).alias("bits")
    )


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a filter sized for ``keys_df``. Each row has a ``word_no``, its ``bits`` and the width in ``words``."""
    num_distinct_keys = keys_df.agg(
        approx_count_distinct(xxhash64(*keys_df.columns))
    ).first()[0]
    num_words = num_distinct_keys // _KEYS_PER_WORD + 1
    return _build_filter_words(keys_df, num_words).withColumn("words", lit(num_words))


def probe_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_known`` to rows with distinct keys. It is false only if the key is definitely not in the filter."""
    width_row = bloom_filter.select("words").first()
    return (
        df.withColumn(
            "word_no", _word_index(key_cols, width_row.words if width_row else 1)
        )
        .join(bloom_filter, "word_no", "left")
        .select(
            *df.columns,
            coalesce(_has_all_bits(key_cols), lit(False)).alias("maybe_known"),
        )
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows of ``df`` that have no match on the columns of ``keys_df``, before they are shuffled.

    This only reduces the input to a subsequent exact join: all matching rows are kept, but false positives
    may remain. The filter is sized to the broadcast limit, so it fits regardless of the size of ``keys_df``;
    more keys only raise the false positive rate.
    """
    num_words = get_setting(df.sparkSession, BROADCAST_BYTES) // _BYTES_PER_WORD
    if num_words < 1:
        return df
    key_cols = keys_df.columns
    dtypes = dict(df.dtypes)
    # Cast the keys to matching types, because equal numbers of different types hash differently.
    bloom_filter = _build_filter_words(
        keys_df.select([col(name).cast(dtypes[name]) for name in key_cols]), num_words
    )
    return df.join(
        broadcast(bloom_filter),
        (_word_index(key_cols, num_words) == col("word_no")) & _has_all_bits(key_cols),
        "left_semi",
    )
