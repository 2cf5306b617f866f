"""Raw text log source: plain or compressed UTF-8 files, partitioned by day into ``log_date=YYYY-MM-DD`` folders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.folders import Folder


def read_log_files(
    spark: SparkSession, root: str, dates: Sequence[date] = ()
) -> DataFrame:
    """Read each ``line`` with its ``log_date`` and ``file`` from the given date partitions (all by default)."""
    log_folder = Folder(spark, root)
    if not log_folder.exists():
        raise FileNotFoundError(f"there is no log folder {root}")
    partitions = [
        name
        for day in sorted(set(dates)) or ["*"]
        for name in log_folder.names(f"log_date={day}")
    ]
    lines_df = spark.read.option("basePath", log_folder.path).text(
        [f"{log_folder.path}/{name}" for name in partitions]
    )
    # Spark cannot infer the partition column when there are no files.
    log_date = col("log_date") if "log_date" in lines_df.columns else lit(None)
    file_path = col("_metadata.file_path").alias("file")
    return lines_df.select(
        log_date.cast("date").alias("log_date"), file_path, col("value").alias("line")
    )
