"""Batch jobs that load and maintain the hit store."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    timestamp_millis,
)

from footfall.functions.clock import Instant, epoch_ms
from footfall.operators.bloom import bloom_prefilter
from footfall.operators.cells import apply_puts, encode_cells
from footfall.operators.history import (
    find_expired_ids,
    filter_invalid_rows,
    filter_valid_rows,
    with_hit_date,
    deduplicate_hits,
)
from footfall.operators.parsing import get_malformed_lines
from footfall.operators.sessions import sample_sessions
from footfall.session import run_concurrently
from footfall.sinks import FolderTable
from footfall.sources.tables import CELLS
from footfall.workspace import materialize_to_parquet

EXPORT_FILE_BYTES = 512 << 20


def import_rows(export_df: DataFrame, history: FolderTable) -> None:
    """Import a store export, including invalid rows, into a date-partitioned history table."""
    dated_df = with_hit_date(export_df)
    existing_keys = history.read().select("row_key")
    # A key-only check usually shows that all rows are new, which avoids joining the full rows.
    if (
        existing_keys.isEmpty()
        or bloom_prefilter(export_df.select("row_key"), existing_keys)
        .join(existing_keys, "row_key", "left_semi")
        .isEmpty()
    ):
        history.append(dated_df, is_scan=bool(export_df.inputFiles()))
    else:
        history.append_missing(dated_df)


def import_hits(
    export_df: DataFrame, history: FolderTable, invalid_table: FolderTable
) -> None:
    """Like ``import_rows``, but route invalid rows, which no report can use, to a separate table."""
    run_concurrently(
        export_df.sparkSession,
        lambda: import_rows(filter_valid_rows(export_df), history),
        lambda: invalid_table.append_missing(filter_invalid_rows(export_df)),
    )


def quarantine_malformed(messages: DataFrame, quarantine: FolderTable) -> None:
    """Quarantine each malformed line with its rejection reason, so it can be fixed and replayed."""
    quarantine.append_missing(get_malformed_lines(messages))


def merge_puts(puts: DataFrame, history: FolderTable) -> DataFrame:
    """Upsert pending cell writes into the store. Return the affected rows, each with its ``outcome``."""
    affected_rows = materialize_to_parquet(
        apply_puts(history.read(), puts), "merged-rows"
    )
    history.upsert(with_hit_date(affected_rows))
    return affected_rows


def export_cells(
    df: DataFrame, target: FolderTable, file_bytes: int = EXPORT_FILE_BYTES
) -> None:
    """Overwrite ``target`` with the rows as binary cells, in sorted files with disjoint key ranges for bulk loading.

    Each file holds about ``file_bytes`` of keys and values. Rows are shuffled before being exploded into cells.
    """
    cell_bytes = [
        coalesce(octet_length(cell) + octet_length("row_key"), lit(0)) for cell in CELLS
    ]
    num_files = math.ceil((df.agg(F.sum(sum(cell_bytes))).first()[0] or 1) / file_bytes)
    partitioned_df = df.where(coalesce(*CELLS).isNotNull()).repartitionByRange(
        num_files, "row_key"
    )
    cells = encode_cells(partitioned_df).withColumn("file_no", spark_partition_id())
    target.replace(cells.sortWithinPartitions("row_key", "qualifier"))


def deduplicate_resends(df: DataFrame, target: FolderTable) -> None:
    """Overwrite ``target`` with one row per duplicate group, plus the group size if it has a ``copies`` column."""
    target.replace(with_hit_date(deduplicate_hits(df)))


def expire_rows(
    df: DataFrame, cutoff: Instant, target: FolderTable, expired_ids: FolderTable
) -> None:
    """Overwrite ``target``, which may be the source table of ``df``, with the rows stored at or after ``cutoff``.

    Visitor ids and IP addresses with no remaining rows are saved first, so they are never counted as new again,
    even if the job fails partway through.
    """
    expired_ids.upsert(find_expired_ids(df, cutoff))
    target.replace(
        with_hit_date(
            df.where(col("stored_at") >= timestamp_millis(lit(epoch_ms(cutoff))))
        )
    )


def write_session_sample(
    df: DataFrame, target: FolderTable, fraction: float = 0.1, seed: int = 0
) -> None:
    """Overwrite ``target`` with a deterministic sample of complete sessions, on which every report can run."""
    target.replace(
        with_hit_date(sample_sessions(filter_valid_rows(df), fraction, seed))
    )
