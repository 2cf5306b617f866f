"""Format validation for ids and timestamps, and row key helpers for the hit store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    lpad,
    octet_length,
    regexp_like,
    struct,
    substring,
    substring_index,
    when,
)

# Lengths, in ASCII digits, of the fields sent by the tracking script.
VISITOR_ID_DIGITS = 20
SESSION_ID_DIGITS = 10
TIME_DIGITS = 13


def _is_digits(column: Column | str, length: int) -> Column:
    # Anchor with "\z" because "$" would accept a trailing newline.
    return regexp_like(column, lit(rf"^[0-9]{{{length}}}\z"))


def is_visitor_id(column: Column | str) -> Column:
    """Return whether the value is a well-formed visitor id."""
    return _is_digits(column, VISITOR_ID_DIGITS)


def is_session_id(column: Column | str) -> Column:
    """Return whether the value is a well-formed session id."""
    return _is_digits(column, SESSION_ID_DIGITS)


def is_time(column: Column | str) -> Column:
    """Return whether the value is in epoch milliseconds, rather than seconds, microseconds or another format."""
    # Fast path, as every scan runs this: a 13-byte string that casts to at least 10^12 is all digits, so skip the regex.
    column = col(column) if isinstance(column, str) else column
    return (
        when(octet_length(column) != TIME_DIGITS, False)
        .when(column.try_cast("bigint") >= 10 ** (TIME_DIGITS - 1), True)
        .otherwise(_is_digits(column, TIME_DIGITS))
    )


def parse_epoch_ms(column: str) -> Column:
    """Parse a string column as epoch milliseconds, returning null for invalid values."""
    return when(is_time(column), col(column).try_cast("bigint"))


def row_key(suffix: Column | str) -> Column:
    """Build the time-ordered key ``sstime_uvid_ssid_suffix``. A unique suffix stops identical hits from colliding."""
    return concat_ws("_", format_sstime(), "uvid", "ssid", suffix)


def format_sstime() -> Column:
    """Format a parsed ``sstime`` as the zero-padded string used in the hit store."""
    return lpad(col("sstime").cast("string"), TIME_DIGITS, "0")


def row_key_time() -> Column:
    """Parse the ``row_key`` prefix as epoch milliseconds, returning null if it is invalid."""
    prefix = substring("row_key", 1, TIME_DIGITS)
    return when(is_time(prefix), prefix.try_cast("bigint"))


def row_key_number(key: Column | str) -> Column:
    """Extract the numeric suffix of a row key. For a hit ingested from the queue, this is its message id."""
    return substring_index(key, "_", -1).try_cast("bigint")


def explode_ids(columns: Sequence[str]) -> Column:
    """Unpivot ``columns`` into ``(id_kind, id_value)`` rows with each column's name and value."""
    pairs = [
        struct(lit(name).alias("id_kind"), col(name).alias("id_value"))
        for name in columns
    ]
    return inline(array(*pairs))
