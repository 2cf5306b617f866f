"""Storage for a folder table's appended rows, organized by partition and then by load::

    rows/hit_date=2024-03-08/load=<name>/part-...parquet
    pending/<name>/...   an uncommitted load whose folders are being moved into place; readers skip it
    done/<name>/...      the commit marker: the empty partition folders left after the move

Readers list only the partitions they request. Within a partition, a compacted load ``merged-<number>`` supersedes
the loads listed in its ``_replaces`` manifest. It is committed by a single rename, so concurrent appends are safe.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from footfall.folders import Folder, ManagedFolder
from footfall.session import defaults, get_parquet_codec, run_concurrently
from footfall.sinks.layouts import Layout

# Minimum number of rows per partition and task that justifies a separate file.
MIN_FILE_ROWS = 10_000
_GATHERED_ROWS_PER_TASK = 1_000_000

_MERGED = "load=merged-"
_REPLACES = "_replaces"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# By default, Spark launches a job to list more than 32 folders, which is only worthwhile for far larger listings.
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"
}
# By default, the listing job runs one task per folder.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Clock skew can spread a large load over thousands of date partitions, so their folders are moved in parallel.
_FOLDERS_PER_MOVE_WORKER = 50
_MAX_MOVE_WORKERS = 8

# Load folders written by this run. Only these are ever deleted.
_own_paths: set[str] = set()

Partitions = Mapping[str, Collection]


class ConcurrentRewriteError(OSError):
    """Raised when another job has already rewritten loads in the same partition."""


def register_owned_loads(parent: Folder, paths: Sequence[str]) -> None:
    """Register the load folders as written by this run."""
    _own_paths.update(f"{parent.path}/{path}" for path in paths)


def remove_owned_loads(parent: Folder, paths: Sequence[str]) -> list[str]:
    """Delete the given load folders if this run wrote them, and return the full paths of those that remain."""
    unowned_paths = []
    for path in paths:
        if f"{parent.path}/{path}" in _own_paths:
            ManagedFolder(parent, path).remove()
            _own_paths.discard(f"{parent.path}/{path}")
        elif parent.exists(path):
            unowned_paths.append(f"{parent.path}/{path}")
    return unowned_paths


def partition_of(path: str) -> str:
    return path.rpartition("/")[0]


def is_merged(path: str) -> bool:
    return path.rpartition("/")[2].startswith(_MERGED)


class Loads:
    """Manages the loads in one table version. Load paths are relative to that version's ``folder``."""

    def __init__(self, folder: Folder, layout: Layout):
        self.folder = folder
        self.layout = layout

    def current(self, partitions: Partitions) -> dict[str, list[str]]:
        """Return the active load paths in the selected partitions, grouped by partition."""
        pattern = f"rows/{self._pattern(partitions)}load=*"
        uncommitted = set(self.folder.names("pending/*"))
        paths = self.folder.names(pattern)
        uncommitted.update(self.folder.names("pending/*"))
        if merged := list(filter(is_merged, paths)):
            superseded = {
                old_path for path in merged for old_path in self._replaced_by(path)
            }
            # List again: a sweep may have deleted a manifest since, but only after deleting the loads it references.
            paths = sorted(
                set(paths).intersection(self.folder.names(pattern)) - superseded
            )
        committed = [
            path
            for path in paths
            if f"pending/{path.rpartition('=')[2]}" not in uncommitted
        ]
        return {
            partition: list(loads)
            for partition, loads in itertools.groupby(committed, partition_of)
        }

    def holding(self, names: Collection[str]) -> set[str]:
        """Return the paths of the given committed loads, falling back to the whole partition for deleted paths."""
        paths = {
            f"{partition}/load={name}"
            for name in names
            for partition in self.partitions_of(name)
        }
        merged = {partition_of(path) for path in paths if not self.folder.exists(path)}
        active = self.current({}) if merged else {}
        return {path for path in paths if partition_of(path) not in merged}.union(
            *[active.get(p, ()) for p in merged]
        )

    def partitions_of(self, name: str) -> list[str]:
        """Return the partitions that a committed load wrote to."""
        return (self.folder / f"done/{name}").names(f"rows/{self._pattern({})}")

    def forget(self, names: Sequence[str]) -> None:
        """Merge this run's commit markers for ``names`` into one, so incremental consumers can still find the rows."""
        for partition in {
            partition for name in names for partition in self.partitions_of(name)
        }:
            self.folder.create(f"done/{names[0]}-and-later/{partition}")
        remove_owned_loads(self.folder, [f"done/{name}" for name in names])

    def scan(self, paths: Collection[str]) -> DataFrame:
        """Read the rows in the given load folders."""
        if not paths:
            return self.layout.no_rows(self.folder.spark)
        reader = self.folder.spark.read.schema(self.layout.schema).option(
            "basePath", f"{self.folder.path}/rows"
        )
        cores = self.folder.spark.sparkContext.defaultParallelism
        with defaults(
            self.folder.spark,
            {**_DRIVER_LISTING_CONF, _LISTING_PARALLELISM_KEY: str(cores)},
        ):
            return reader.parquet(
                *[f"{self.folder.path}/{path}" for path in paths]
            ).select(self.layout.columns)

    def add(self, rows: DataFrame, name: str, is_scan: bool = False) -> list[str]:
        """Write a load and return its paths. If an earlier attempt left it pending, complete that commit instead."""
        pending_path = f"pending/{name}"
        pattern = f"rows/{self._pattern({})}load=*"
        is_new_load = not self.folder.exists(pending_path)
        if is_new_load:
            rows = self.layout.filed(rows)
            if self.layout.partition_by:
                rows = self._gathered(rows) if is_scan else self._in_ranges(rows)
                # Sort by key so that scans can skip files and Parquet pages.
                rows = rows.sortWithinPartitions(*self.layout.file_order)
            with self.folder.temporary() as staging:
                self._write(rows, name, staging)
                if not staging.count(pattern):
                    return []
                self.folder.rename(staging.name, pending_path)
        paths = (self.folder / pending_path).names(pattern)
        self._move_into_place(pending_path, paths)
        self.folder.rename(pending_path, f"done/{name}")
        register_owned_loads(
            self.folder, [*paths, f"done/{name}"] if is_new_load else []
        )
        return paths

    def swap(
        self,
        old_loads: Mapping[str, Sequence[str]],
        rows: DataFrame,
        rows_per_file: int,
    ) -> None:
        """Replace each partition's ``old_loads`` with its subset of ``rows``, targeting ``rows_per_file`` per file.

        If two jobs rewrite the same partition concurrently, the later commit fails without modifying that partition.
        """
        merged_paths = self.folder.names(f"rows/{self._pattern({})}{_MERGED}*")
        last_merged = {
            partition: max(paths)
            for partition, paths in itertools.groupby(merged_paths, partition_of)
        }
        for partition in old_loads.keys() & last_merged.keys():
            self._require_untouched(
                partition, old_loads[partition], last_merged[partition]
            )
        with self.folder.temporary() as staging:
            self._write(
                self._in_large_files(self.layout.filed(rows), rows_per_file),
                "draft",
                staging,
            )
            staged_partitions = map(
                partition_of, staging.names(f"rows/{self._pattern({})}load=*")
            )
            for partition in sorted({*old_loads, *staged_partitions}):
                staged_path = f"{partition}/load=draft"
                # Inherit the manifests of replaced compacted loads so that the loads they superseded do not reappear.
                superseded = old_loads.get(partition, [])
                inherited = [
                    path
                    for load in filter(is_merged, superseded)
                    for path in self._replaced_by(load)
                ]
                manifest = "\n".join(
                    [*superseded, *filter(self.folder.exists, inherited)]
                )
                staging.write_text(f"{staged_path}/{_REPLACES}", manifest)
                self._require_untouched(partition, (), last_merged.get(partition))
                sequence_number = (
                    int(last_merged[partition].rpartition("-")[2]) + 1
                    if partition in last_merged
                    else 1
                )
                target_path = f"{partition}/{_MERGED}{sequence_number:06d}"
                self.folder.rename(f"{staging.name}/{staged_path}", target_path)
                register_owned_loads(
                    self.folder, [target_path, f"{target_path}/{_REPLACES}"]
                )

    def sweep(self) -> list[str]:
        """Delete superseded loads written by this run, and return the full paths of those written by other runs."""
        unowned_paths = []
        for manifest_path in self.folder.names(
            f"rows/{self._pattern({})}{_MERGED}*/{_REPLACES}"
        ):
            remaining = remove_owned_loads(
                self.folder, self._replaced_by(partition_of(manifest_path))
            )
            if not remaining:
                remove_owned_loads(self.folder, [manifest_path])
            unowned_paths += remaining
        return sorted(set(unowned_paths))

    def _require_untouched(
        self, partition: str, loads: Sequence[str], last: str | None
    ) -> None:
        merged = self.folder.names(f"{partition}/{_MERGED}*")
        if (
            max(merged, default=None) != last
            or loads
            and any(set(loads) & set(self._replaced_by(m)) for m in merged)
        ):
            raise ConcurrentRewriteError(
                f"another job has rewritten {self.folder.path}/{partition} meanwhile"
            )

    def _replaced_by(self, path: str) -> list[str]:
        manifest_path = f"{path}/{_REPLACES}"
        return (
            self.folder.read_text(manifest_path).splitlines()
            if self.folder.exists(manifest_path)
            else []
        )

    def _pattern(self, partitions: Partitions) -> str:
        def build_value_glob(column: str) -> str:
            if column not in partitions:
                return "*"
            return f"{{{','.join(_NULL_PARTITION if value is None else str(value) for value in partitions[column])}}}"

        return "".join(
            f"{column}={build_value_glob(column)}/"
            for column in self.layout.partition_by
        )

    def _move_into_place(self, pending_path: str, paths: Sequence[str]) -> None:
        def move(batch: Sequence[str]) -> None:
            for path in batch:
                self.folder.rename(f"{pending_path}/{path}", path)

        num_workers = min(len(paths) // _FOLDERS_PER_MOVE_WORKER, _MAX_MOVE_WORKERS)
        if num_workers > 1:
            run_concurrently(
                self.folder.spark,
                *[lambda n=n: move(paths[n::num_workers]) for n in range(num_workers)],
            )
        else:
            move(paths)

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Repartition by range to write few files per partition and split skewed partitions across tasks.

        Partitions are ordered by hash so that a long run of nearly empty ones is not assigned to a single task.
        """
        return rows.repartitionByRange(
            xxhash64(*self.layout.partition_by), *self.layout.file_order
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Shuffle only the sparse partitions, which have too few rows per task and would produce small files.

        Collects one row per partition to the driver. Falls back to range partitioning if most rows need shuffling
        or a sparse partition is too large for one task.
        """
        part_hash = xxhash64(*self.layout.partition_by)
        grouped = rows.select(
            part_hash.alias("part"), spark_partition_id().alias("task")
        ).groupBy("part", "task")
        stats = (
            grouped.count()
            .groupBy("part")
            .agg(F.sum("count"), avg("count") >= MIN_FILE_ROWS)
            .collect()
        )
        dense = {part: row_count for part, row_count, is_dense in stats if is_dense}
        sparse = [row_count for _, row_count, is_dense in stats if not is_dense]
        if not sparse:
            return rows
        if sum(sparse) > sum(dense.values()) or max(sparse) > _GATHERED_ROWS_PER_TASK:
            return self._in_ranges(rows)
        tasks = max(
            self.folder.spark.sparkContext.defaultParallelism,
            math.ceil(sum(sparse) / _GATHERED_ROWS_PER_TASK),
        )
        is_dense_row = part_hash.isin(*dense)
        return rows.where(is_dense_row).union(
            rows.where(~is_dense_row).repartition(tasks, *self.layout.partition_by)
        )

    def _in_large_files(self, rows: DataFrame, rows_per_file: int) -> DataFrame:
        """Hash each partition's rows into one bucket per target file. Broadcasts one row per partition."""
        rows = rows.withColumn("_partition", struct(lit(0), *self.layout.partition_by))
        num_files = greatest(floor(count("*") / rows_per_file), lit(1))
        return (
            rows.join(
                broadcast(rows.groupBy("_partition").agg(num_files.alias("_files"))),
                "_partition",
            )
            .repartition(
                "_partition", pmod(xxhash64(*self.layout.file_order), "_files")
            )
            .drop("_partition", "_files")
            .sortWithinPartitions(*self.layout.file_order)
        )

    def _write(self, rows: DataFrame, name: str, staging: Folder) -> None:
        writer = rows.withColumn("load", lit(name)).write.option(
            "compression", get_parquet_codec(self.folder.spark)
        )
        writer.partitionBy(*self.layout.partition_by, "load").parquet(
            f"{staging.path}/rows"
        )
