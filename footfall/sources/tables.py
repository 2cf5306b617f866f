"""The input tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven string fields of a hit.
CELLS = ("url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip")

SCHEMAS = {
    "hit_history": (
        "row_key string, url string, urlname string, uvid string, ssid string, sscount string, "
        "sstime string, cip string, stored_at timestamp"
    ),
    "hit_messages": "msg_id bigint, received_at timestamp, line string",
    "history_puts": (
        "put_id bigint, row_key string, written_at timestamp, "
        "cells array<struct<col_family: string, qualifier: string, cell_value: binary>>"
    ),
    "scan_requests": "request_id bigint, id_kind string, id_value string, end_time string",
    "lookup_requests": "lookup_id bigint, qualifier string, wanted string",
    "visitor_labels": "uvid string, is_robot boolean, labeled_at timestamp",
    "kpi_runs": "run_id bigint, due_at timestamp, fired_at timestamp",
}


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of the input table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_parquet(spark, get_table_path(data_dir, table_name), table_name)
