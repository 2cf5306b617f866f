"""Batch jobs that track all known visitor ids and IP addresses, in an exact registry or a Bloom filter."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from footfall.functions.ids import explode_ids
from footfall.operators.bloom import build_bloom_filter, probe_bloom_filter
from footfall.operators.history import LIFETIME_ID_COLUMNS
from footfall.operators.parsing import parse_hits
from footfall.sinks import FolderTable
from footfall.workspace import checkpoint_eagerly

_ID_COLUMNS = ["id_kind", "id_value"]
# Rows with this id_kind track merged messages: each holds a bitmap of 64 consecutive message ids.
_MERGED_MARKER = "merged"
# Bitmap rows are so small that Spark's size-based shuffle partitioning would assign millions of them to one task.
_MESSAGES_PER_TASK = 250_000


def _extract_ids(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select(explode_ids(LIFETIME_ID_COLUMNS), *columns).where(
        col("id_value").isNotNull()
    )


def build_registry(history: DataFrame, registry: FolderTable) -> None:
    """Rebuild the registry from all stored rows, even those whose other columns are invalid."""
    registry.replace(
        _extract_ids(history, "stored_at")
        .groupBy(_ID_COLUMNS)
        .agg(
            F.min("stored_at").alias("first_seen"),
            F.max("stored_at").alias("last_seen"),
            count("*").alias("hits"),
        )
        .withColumns({"is_new": lit(0), "merged_bits": lit(None)})
    )


def merge_into_registry(messages: DataFrame, registry: FolderTable) -> None:
    """Upsert the ids of the messages' hits. Ids absent from the initial registry build are flagged ``is_new``.

    The same write records which messages were merged, and later merges skip exactly those. Merges are therefore
    idempotent, and may overlap or run in any order.
    """
    registry_df = registry.read()
    merged_bitmaps = registry_df.where(col("id_kind") == _MERGED_MARKER).selectExpr(
        "id_value AS word", "merged_bits"
    )
    new_hits = checkpoint_eagerly(
        parse_hits(messages, ["received_at", *LIFETIME_ID_COLUMNS])
        .selectExpr(
            "*",
            "string(shiftright(msg_id, 6)) AS word",
            "shiftleft(1L, int(msg_id & 63)) AS bit",
        )
        .join(merged_bitmaps, "word", "left")
        .fillna({"merged_bits": 0})
        .where("bit & merged_bits = 0")
    )
    updated_bitmaps = (
        new_hits.repartition(
            max(1, math.ceil(new_hits.count() / _MESSAGES_PER_TASK)), "word"
        )
        .groupBy(lit(_MERGED_MARKER).alias("id_kind"), col("word").alias("id_value"))
        .agg(bit_or(expr("bit | merged_bits")).alias("merged_bits"))
    )
    id_stats = (
        _extract_ids(new_hits, "received_at")
        .groupBy(_ID_COLUMNS)
        .agg(
            F.min("received_at").alias("first_now"),
            F.max("received_at").alias("last_now"),
            count("*").alias("hits_now"),
        )
    )
    updated_ids = id_stats.join(registry_df, _ID_COLUMNS, "left").withColumns(
        {
            "first_seen": least("first_seen", "first_now"),
            "last_seen": greatest("last_seen", "last_now"),
            "hits": coalesce("hits", lit(0)) + col("hits_now"),
            "is_new": coalesce("is_new", lit(1)),
        }
    )
    registry.upsert(updated_ids.unionByName(updated_bitmaps, allowMissingColumns=True))


def read_registered_ids(registry: FolderTable) -> DataFrame:
    """Return the registered visitor ids and IP addresses, excluding the merged-message bitmaps."""
    return registry.read().where(col("id_kind") != _MERGED_MARKER).drop("merged_bits")


def build_id_filter(history: DataFrame, id_filter: FolderTable) -> None:
    """Build a Bloom filter of the stored visitor ids and IP addresses: about two bytes per id, with no raw values."""
    id_filter.replace(build_bloom_filter(_extract_ids(history)))


def probe_id_filter(messages: DataFrame, id_filter: FolderTable) -> DataFrame:
    """Return ``hits`` per visitor id and IP address in the messages. Only ``maybe_known`` ids need an exact lookup."""
    id_counts = (
        _extract_ids(parse_hits(messages, LIFETIME_ID_COLUMNS))
        .groupBy(_ID_COLUMNS)
        .agg(count("*").alias("hits"))
    )
    return probe_bloom_filter(id_counts, _ID_COLUMNS, id_filter.read())
