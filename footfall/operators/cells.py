"""Encode, decode and apply wide-column writes (puts) to the hit store. A put is a list of versioned binary cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    when,
)

from footfall.operators.bloom import bloom_prefilter
from footfall.sources.tables import CELLS

# The store's column family, and the mapping from DataFrame column names to column qualifiers.
COLUMN_FAMILY = "cf1"
QUALIFIERS = {
    "url": "url",
    "urlname": "urlname",
    "uvid": "uvId",
    "ssid": "ssid",
    "sscount": "sscount",
    "sstime": "sstime",
    "cip": "cip",
}


def _get_latest_cells(puts: DataFrame) -> DataFrame:
    """Return the latest ``written_at`` and the latest version of each cell (``new_<cell>``) per row key."""
    version = struct("written_at", "put_id", "position", "cell_value")
    latest_cells = [
        F.max(when(col("qualifier") == QUALIFIERS[cell], version)).alias(f"new_{cell}")
        for cell in CELLS
    ]
    return (
        puts.select(
            "row_key",
            "written_at",
            "put_id",
            posexplode("cells").alias("position", "cell"),
        )
        .select("row_key", "written_at", "put_id", "position", "cell.*")
        .where(col("col_family") == COLUMN_FAMILY)
        .where(
            col("qualifier").isin(*QUALIFIERS.values()) & col("cell_value").isNotNull()
        )
        .groupBy("row_key")
        .agg(*latest_cells, F.max("written_at").alias("written_at"))
    )


def _decode_new_cell(cell: str) -> Column:
    return make_valid_utf8(col(f"new_{cell}.cell_value").cast("string"))


def decode_puts(puts: DataFrame) -> DataFrame:
    """Decode puts into one store row per row key, using each cell's latest version. Invalid UTF-8 becomes U+FFFD."""
    cells = [_decode_new_cell(cell).alias(cell) for cell in CELLS]
    return _get_latest_cells(puts).select(
        "row_key", *cells, col("written_at").alias("stored_at")
    )


def encode_cells(history: DataFrame) -> DataFrame:
    """Unpivot store rows into one row per non-null cell; the flattened inverse of ``decode_puts``."""
    cell_structs = [
        struct(
            lit(QUALIFIERS[cell]).alias("qualifier"),
            col(cell).cast("binary").alias("cell_value"),
        )
        for cell in CELLS
    ]
    cells = history.select(
        "row_key",
        lit(COLUMN_FAMILY).alias("col_family"),
        inline(array(*cell_structs)),
        col("stored_at").alias("written_at"),
    )
    return cells.where(col("cell_value").isNotNull())


def apply_puts(history: DataFrame, puts: DataFrame) -> DataFrame:
    """Return the rows affected by upserting ``puts`` into ``history``, with their merged values and ``outcome``.

    An incoming cell always fills a null, and overwrites an existing value unless it is older than the stored row.
    """

    def merge_cell(cell: str) -> Column:
        should_update = col(cell).isNull() | (
            col(f"new_{cell}.written_at") >= col("stored_at")
        )
        return (
            when(should_update, _decode_new_cell(cell)).otherwise(col(cell)).alias(cell)
        )

    outcome = (
        when(col("stored_at").isNull(), "inserted")
        .when(col("merged") == struct(*CELLS), "unchanged")
        .otherwise("updated")
    )
    return (
        _get_latest_cells(puts)
        .join(bloom_prefilter(history, puts.select("row_key")), "row_key", "left")
        .withColumn("merged", struct(*[merge_cell(cell) for cell in CELLS]))
        .select(
            "row_key",
            "merged.*",
            greatest("stored_at", "written_at").alias("stored_at"),
            outcome.alias("outcome"),
        )
    )
