"""Loading daily folders of raw text logs into the hit store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
    sha2,
    substring,
    timestamp_millis,
    unix_date,
)

from footfall.functions.clock import DAY_MS
from footfall.operators.history import history_rows
from footfall.operators.parsing import filter_accepted, filter_rejected, split_lines
from footfall.operators.sketches import DISTINCT_COUNTS
from footfall.session import get_shuffle_partitions, run_concurrently
from footfall.sinks import FolderTable
from footfall.sources.tables import CELLS
from footfall.workspace import materialize_to_parquet

# A hit with more copies than this has them numbered by several tasks.
_COPIES_PER_TASK = 10_000


def load_lines(
    lines: DataFrame,
    history: FolderTable,
    quarantine: FolderTable,
    since: date | None = None,
) -> DataFrame:
    """Store the hits among ``lines`` and quarantine the rest. Returns what was added, by folder and hit date.

    A line has no id, so its row key is made of its folder, its content and its number among equal hits.
    Loading a folder again therefore adds only what it has gained, however its files are cut or named.
    If no folder is from before ``since``, saying so spares comparing with all older rows.
    """
    split = split_lines(lines)
    malformed = (
        filter_rejected(split)
        .groupBy("log_date", "file", "reason", "line")
        .agg(count("*").alias("copies"))
    )
    hits = _number_duplicates(filter_accepted(split)).withColumn(
        "logged_at", _day_start_timestamp("log_date")
    )
    rows = history_rows(hits, _key_suffix(), stored_at="logged_at")
    among = (
        None if since is None else col("stored_at") >= _day_start_timestamp(lit(since))
    )

    def store() -> DataFrame:
        added = materialize_to_parquet(history.missing(rows, among), "added-rows")
        history.append(added)
        return added

    added, _ = run_concurrently(
        lines.sparkSession, store, lambda: quarantine.append_missing(malformed)
    )
    distinct_counts = [
        count_distinct(column).alias(name) for name, column in DISTINCT_COUNTS.items()
    ]
    return added.groupBy("log_date", "hit_date").agg(
        count("*").alias("hits"), *distinct_counts
    )


def _number_duplicates(hits: DataFrame) -> DataFrame:
    """All hits, with ``copy_no`` telling apart the equal ones of a folder. Copies are shuffled as one count."""
    counted = hits.groupBy("log_date", *CELLS).count()
    copies = col("count")
    few = counted.where(copies <= _COPIES_PER_TASK).withColumn("first_no", lit(1))
    many = (
        counted.where(copies > _COPIES_PER_TASK)
        .withColumn(
            "first_no", explode(sequence(lit(1), copies, lit(_COPIES_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(hits.sparkSession), "first_no", "uvid")
    )
    last_no = least(col("first_no") + _COPIES_PER_TASK - 1, copies)
    return few.unionByName(many).withColumn(
        "copy_no", explode(sequence("first_no", last_no))
    )


def _day_start_timestamp(day: Column | str) -> Column:
    return timestamp_millis(unix_date(day).cast("bigint") * DAY_MS)


def _key_suffix() -> Column:
    content = substring(sha2(concat_ws("|", *CELLS), 256), 1, 24)
    return concat_ws("-", "log_date", content, "copy_no")
