"""Parquet and SQL output tables with atomic, idempotent writes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from footfall.folders import Folder
from footfall.sinks.folder import FolderTable
from footfall.sinks.layouts import FACTS, KEYLESS_FACTS, Layout
from footfall.sinks.sql import SqlTable
from footfall.workspace import new_temp_path

Table = FolderTable | SqlTable

__all__ = [
    "FolderTable",
    "Layout",
    "SqlTable",
    "Table",
    "new_table",
    "open_facts",
    "open_table",
]


def open_table(
    spark: SparkSession,
    location: str,
    layout: Layout,
    jdbc_options: Mapping[str, str] | None = None,
) -> Table:
    """Open the table at ``location``, which is either a folder path or ``<JDBC URL>#<table>``."""
    if not location.startswith("jdbc:"):
        return FolderTable(spark, location, layout)
    url, separator, table_name = location.rpartition("#")
    if not separator:
        raise ValueError("name a SQL table as <JDBC URL>#<table>")
    return SqlTable(spark, url, table_name, layout, jdbc_options)


def open_facts(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Table:
    """Open the fact table at ``location``. An existing table with the six-column keyless layout is used as is."""
    table = open_table(spark, location, FACTS, jdbc_options)
    if isinstance(table, SqlTable):
        is_keyless = set(table.spelling) == set(KEYLESS_FACTS.columns)
    else:
        is_keyless = Folder(spark, location).exists(
            f"layout={KEYLESS_FACTS.fingerprint}"
        )
    return (
        open_table(spark, location, KEYLESS_FACTS, jdbc_options)
        if is_keyless
        else table
    )


def new_table(spark: SparkSession, purpose: str, layout: Layout) -> FolderTable:
    """Return an empty temporary table in the shared folder, for runs with no output location."""
    return FolderTable(spark, new_temp_path(spark, purpose), layout)
