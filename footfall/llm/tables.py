"""Corpus table schemas, loading and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from footfall.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string, answer string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``. Columns missing from the files, such as ``answer``, are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents in the holdout set, which must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
