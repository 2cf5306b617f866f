"""Parse raw log lines into hits.

A line has at least 16 unquoted fields delimited by ``|``. Its session field has at least three parts
delimited by ``_``. In both cases, trailing empty values are ignored. Text is preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    replace,
    split,
    substring_index,
    when,
)

from footfall.functions.ids import is_time
from footfall.sources.tables import CELLS

# Zero-based positions of the fields in a line and of the parts in the session field.
URL_FIELD = 0
URLNAME_FIELD = 1
UVID_FIELD = 13
SESSION_FIELD = 14
CIP_FIELD = 15
SSID_PIECE, SSCOUNT_PIECE, SSTIME_PIECE = 0, 1, 2

# Optional fields that are not persisted in the hit store but are available to reports on raw lines.
DETAIL_FIELDS = {
    "title": 2,
    "screen": 4,
    "language": 6,
    "referrer": 11,
    "user_agent": 12,
}

# Reasons for rejecting a line, in validation order.
REJECTION_REASONS = ("too_few_fields", "bad_session_field", "bad_time")


def split_lines(lines: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
    """Parse each ``line`` into the seven hit columns, any ``detail_cols`` and a rejection ``reason`` (null if valid).

    Malformed lines never raise an error, but their parsed values are undefined.
    """
    # Each split is limited to the last required field, which holds the rest of the text. The single-element
    # explode prevents the optimizer from inlining the splits into every downstream filter.
    fields = col("_fields")
    session_parts = col("_pieces")
    tokenized = lines.withColumn(
        "_fields", explode(array(split("line", r"\|", CIP_FIELD + 1)))
    ).withColumn(
        "_pieces",
        explode(array(split(get(fields, SESSION_FIELD), "_", SSTIME_PIECE + 1))),
    )
    line_tail = get(fields, CIP_FIELD)
    session_tail = get(session_parts, SSTIME_PIECE)
    raw_time = substring_index(session_tail, "_", 1)
    too_few_fields, bad_session_field, bad_time = REJECTION_REASONS
    return tokenized.withColumns(
        {
            "url": get(fields, URL_FIELD),
            "urlname": get(fields, URLNAME_FIELD),
            "uvid": get(fields, UVID_FIELD),
            "ssid": get(session_parts, SSID_PIECE),
            "sscount": get(session_parts, SSCOUNT_PIECE),
            "sstime": raw_time.try_cast("bigint"),
            "cip": substring_index(line_tail, "|", 1),
            **{name: get(fields, DETAIL_FIELDS[name]) for name in detail_cols},
            "reason": when(_has_no_fields(line_tail, "|"), too_few_fields)
            .when(_has_no_fields(session_tail, "_"), bad_session_field)
            .when(~is_time(raw_time), bad_time),
        }
    ).drop("_fields", "_pieces")


def _has_no_fields(tail: Column, separator: str) -> Column:
    return tail.isNull() | (replace(tail, lit(separator)) == "")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.where(col("reason").isNull()).drop("reason")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation."""
    return parsed.where(col("reason").isNotNull())


def clear_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid hits to halve the shuffle size; only their parsed columns are stored."""
    return parsed.withColumn("line", when(col("reason").isNotNull(), col("line")))


def parse_hits(
    messages: DataFrame, columns: Sequence[str] = ("received_at", *CELLS)
) -> DataFrame:
    """Return one row per well-formed message, with its ``msg_id`` and the given columns.

    Redeliveries are deduplicated after parsing so that only the selected columns are shuffled.
    """
    detail_cols = [name for name in columns if name in DETAIL_FIELDS]
    return (
        filter_accepted(split_lines(messages, detail_cols))
        .select("msg_id", *columns)
        .distinct()
    )


def get_malformed_lines(messages: DataFrame) -> DataFrame:
    """Return one row per malformed message, with its rejection reason and raw line."""
    return (
        filter_rejected(split_lines(messages))
        .select("msg_id", "received_at", "reason", "line")
        .distinct()
    )
