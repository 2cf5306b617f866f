"""Sliding window indexes and their bitmap encoding.

Sliding window n covers ``[n * slide - length, n * slide)``, so each hit belongs to a contiguous range of
window indexes. For distinct counts per window, a value's windows are encoded as a bitmap of 64-bit words,
which takes one row per word instead of one row per window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, timestamp_millis


def sliding_window_range(
    ms: Column, length_ms: int, slide_ms: int
) -> dict[str, Column]:
    """Return ``first_no`` and ``last_no``, the inclusive index range of the sliding windows containing ``ms``."""
    if not 0 < slide_ms <= length_ms:
        raise ValueError("the slide must be positive and no longer than the window")
    return {
        "first_no": floor(ms / slide_ms) + 1,
        "last_no": floor((ms + length_ms) / slide_ms),
    }


def sliding_window_end(slide_ms: int) -> Column:
    """Return the end timestamp of sliding window ``window_no``."""
    return timestamp_millis(col("window_no") * slide_ms)


def explode_windows() -> Column:
    """Explode the range ``first_no`` to ``last_no`` into one ``window_no`` row per window."""
    return expr("explode(sequence(first_no, last_no)) AS window_no")


def explode_bitmap_words() -> Column:
    """Explode the range ``first_no`` to ``last_no`` into one ``word_no`` row per bitmap word it overlaps."""
    return expr(
        "explode(sequence(shiftright(first_no, 6), shiftright(last_no, 6))) AS word_no"
    )


def window_bitmask(first_no: str = "first_no", last_no: str = "last_no") -> Column:
    """Build the bitmask for windows ``first_no`` to ``last_no`` within bitmap word ``word_no``."""
    lower_bound_mask = f"shiftleft(-1L, int(greatest({first_no} - word_no * 64, 0)))"
    upper_bound_mask = (
        f"shiftrightunsigned(-1L, int(greatest(word_no * 64 + 63 - {last_no}, 0)))"
    )
    return expr(f"{lower_bound_mask} & {upper_bound_mask}")


def explode_windows_from_bitmask(bitmask: str, word_no: str = "word_no") -> Column:
    """Explode a bitmap word into one ``window_no`` row per set bit."""
    bit_positions = f"filter(sequence(0, 63), place -> getbit({bitmask}, place) = 1)"
    return expr(
        f"explode(transform({bit_positions}, place -> {word_no} * 64 + place)) AS window_no"
    )
