"""Repair quarantined lines that have an unambiguous fix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, regexp_replace, struct

from footfall.operators.parsing import (
    CIP_FIELD,
    SESSION_FIELD,
    SSTIME_PIECE,
    filter_accepted,
    split_lines,
)


def _fields(count: int) -> str:
    return rf"(?:[^|]*\|){{{count}}}"


_TIME_PREFIX_PATTERN = rf"{_fields(SESSION_FIELD)}(?:[^|_]*_){{{SSTIME_PIECE}}}"

# An extra separator could be in any field. Attribute it to the title only if the preceding page name is a path, the
# charset and screen size follow, and it is surrounded by spaces, which a URL cannot contain.
_TITLE_WITH_SEPARATOR = (
    r"^([^|]*\|/[^|]*\|(?!/)[^|]* )\|(?= [^|]*\|[A-Za-z][\w-]*\|[0-9]+x[0-9]+\|)"
)

# Maps each repair name to its regex pattern and replacement.
REPAIRS = {
    "time_in_seconds": (rf"^({_TIME_PREFIX_PATTERN}[0-9]{{10}})(?=[_|])", "$1" + "000"),
    "time_in_microseconds": (
        rf"^({_TIME_PREFIX_PATTERN}[0-9]{{13}})[0-9]{{3}}(?=[_|])",
        "$1",
    ),
    "padded_time": (rf"^({_TIME_PREFIX_PATTERN}) *([0-9]{{13}}) *(?=[_|])", "$1$2"),
    "missing_address": (rf"^({_fields(CIP_FIELD - 1)}[^|]*)\|*\z", "$1|unknown"),
    "separator_in_title": (_TITLE_WITH_SEPARATOR, "$1/"),
}


def repair_lines(quarantined: DataFrame) -> DataFrame:
    """Return quarantined messages that exactly one ``repair`` makes valid, with the repaired ``line`` for replay."""
    repair_exprs = [
        struct(lit(name).alias("repair"), regexp_replace("line", *rule).alias("line"))
        for name, rule in REPAIRS.items()
    ]
    candidates = quarantined.select(
        "msg_id", col("reason").alias("fault"), inline(array(*repair_exprs))
    )
    return (
        filter_accepted(split_lines(candidates))
        .groupBy("msg_id", col("fault").alias("reason"))
        .agg(
            F.min("repair").alias("repair"),
            F.min("line").alias("line"),
            F.max("repair").alias("other"),
        )
        .where(col("repair") == col("other"))
        .drop("other")
    )
