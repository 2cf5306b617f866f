"""Column expressions and row filters shared by the operators."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, make_valid_utf8

from footfall.operators.joins import measure_size

_MAX_ID = 2**63 - 1


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def id_sort_key(name: str = "doc_id") -> Column:
    """Return a sort key for an id column that treats null as the largest id."""
    return coalesce(col(name).cast("bigint"), lit(_MAX_ID))


def array_literal(values: list, element_type: str) -> Column:
    """Encode a long list as a single constant, since ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns of the same name."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def hint_broadcast_or_hash_join(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized ``df`` fits, else a shuffle hash join, to avoid sorting the texts."""
    return df.hint("broadcast" if measure_size(df).fits_broadcast else "shuffle_hash")


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``, which must be materialized."""
    excluded_id_col = unique_column_name(docs, "_unwanted")
    ids = hint_broadcast_or_hash_join(ids.select(col("doc_id").alias(excluded_id_col)))
    return docs.join(ids, col("doc_id") == col(excluded_id_col), "left_anti")
