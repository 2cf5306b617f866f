"""Output tables backed by Parquet folders.

A table is stored as plain Parquet in immutable folders::

    <table>/version=000001/rows/<partition>/load=<name>/...   appended rows; see ``loads.py``
    <table>/version=000001/changes/load=<name>/...            upserted rows, which supersede older rows by key

Each write is committed by a rename, so a job that fails midway leaves the table unchanged, and a job can read the
table it is overwriting. Write cost depends on the rows written, not on the table size. Overwriting a table creates
a new version. Concurrent appends are supported, but a job that upserts or overwrites must be the only writer.
"""

from __future__ import annotations

import itertools
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from footfall.folders import Folder
from footfall.sinks.layouts import Layout
from footfall.sinks.loads import (
    Loads,
    ConcurrentRewriteError,
    register_owned_loads,
    is_merged,
    partition_of,
    remove_owned_loads,
)

# After every this many upserts, compact them into a new version if they are larger than the base data.
# This keeps reads cheap without rewriting a large table for a few small changes.
MAX_PENDING_CHANGES = 500
# After every LOADS_PER_MERGE appends, a writer compacts loads up to SMALL_LOAD_BYTES in the partitions it wrote to.
LOADS_PER_MERGE = 100
SMALL_LOAD_BYTES = 128 << 20
ROWS_PER_FILE = 1_000_000

# Maximum depth of a load below its version folder, including loads of tables nested inside that version.
_MAX_LOAD_DEPTH = 5

log = logging.getLogger(__name__)


class FolderTable:
    """A table stored in a folder. A write with a ``load`` name is applied at most once, even if retried.

    A writer retains each load name for at least ``LOADS_PER_MERGE`` further appends.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.root = Folder(spark, path)
        self._appended: list[str] = []
        self._touched: set[str] = set()
        self._is_checked = False

    @classmethod
    def recognize(
        cls, spark: SparkSession, path: str, candidates: Iterable[Layout]
    ) -> FolderTable:
        """Open an existing table using the candidate layout that matches its stored fingerprint."""
        markers = Folder(spark, path).names("layout=*")
        for layout in candidates:
            if markers == [f"layout={layout.fingerprint}"]:
                return cls(spark, path, layout)
        raise ValueError(f"{path} holds no table of a known layout")

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self, **partitions: Collection) -> DataFrame:
        """Read the current snapshot. If partition values are given, only those partitions are listed."""
        loads, key = self._loads(), list(self.layout.key)
        base_df = loads.scan(_flatten_loads(loads.current(partitions)))
        if not loads.folder.exists("changes"):
            return base_df
        changes_df = self._changes(loads.folder, ["changes"])
        value_columns = [name for name in self.layout.columns if name not in key]
        latest_df = self.layout.filed(
            changes_df.groupBy(key)
            .agg(
                *[
                    max_by(name, "change_no").alias(name)
                    for name in (*value_columns, "deleted")
                ]
            )
            .where(~col("deleted"))
        )
        for column, values in partitions.items():
            latest_df = latest_df.where(
                col(column).isin(*values) | (col(column).isNull() & lit(None in values))
            )
        unchanged_df = base_df.join(changes_df.select(key), key, "left_anti")
        return unchanged_df.select(self.layout.columns).union(
            latest_df.select(self.layout.columns)
        )

    def writes(self) -> list[str]:
        """Return an ID for each append and upsert in the current version, for incremental reads."""
        version = self.current_version()
        return [
            f"{version.path.rpartition('/')[2]}/{name}"
            for name in version.names("{done,changes}/[^_]*")
        ]

    def read_written(self, write_ids: Sequence[str]) -> DataFrame:
        """Read the rows from the given writes. May include extra rows if their loads have since been compacted."""
        df = self.layout.no_rows(self.spark)
        for version, entries in itertools.groupby(
            sorted(write_ids), lambda write_id: write_id.partition("/")[0]
        ):
            loads, entries = Loads(self.root / version, self.layout), [
                write_id.split("/")[1:] for write_id in entries
            ]
            df = df.union(
                loads.scan(
                    loads.holding([name for kind, name in entries if kind == "done"])
                )
            )
            if upserts := [
                f"{kind}/{name}" for kind, name in entries if kind == "changes"
            ]:
                df = df.union(
                    self._changes(loads.folder, upserts)
                    .where("NOT deleted")
                    .select(self.layout.columns)
                )
        return df

    def append(
        self, rows: DataFrame, load: str | None = None, is_scan: bool = False
    ) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table.

        Set ``is_scan`` if the rows come directly from a file scan. This uses an extra pass to avoid most of a shuffle.
        """
        if self._has_load(load):
            return
        load = load or uuid.uuid4().hex
        loads = self._loads(to_write=True)
        if paths := loads.add(rows, load, is_scan):
            log.info("wrote load %s of %s", load, self.root.path)
            self._appended.append(load)
            self._touched.update(map(partition_of, paths))
            if len(self._appended) % LOADS_PER_MERGE == 0:
                self._tidy(loads)

    def append_missing(
        self, rows: DataFrame, among: Column | None = None, **partitions: Collection
    ) -> None:
        """Append only the rows whose keys are not yet in the table. See ``missing``."""
        self.append(self.missing(rows, among, **partitions))

    def missing(
        self, rows: DataFrame, among: Column | None = None, **partitions: Collection
    ) -> DataFrame:
        """Return the rows whose keys are not yet in the table.

        Any stored row with a matching key must satisfy the predicate ``among`` and be in ``partitions``. These
        filters prune most of a large table and usually leave no rows, in which case the anti join is skipped.
        """
        key = self.layout.required_key()
        existing_df = self.read(**partitions)
        existing_df = (
            existing_df if among is None else existing_df.where(among)
        ).select(key)
        return (
            rows if existing_df.isEmpty() else rows.join(existing_df, key, "left_anti")
        )

    def upsert(
        self, rows: DataFrame, load: str | None = None, delete: DataFrame | None = None
    ) -> None:
        """Atomically upsert rows by key and delete the keys in ``delete``, which must not overlap with ``rows``."""
        if self._has_load(load):
            return
        key = self.layout.required_key()
        version = self._loads(to_write=True).folder
        pending = version.count("changes/load=*")
        if (
            pending
            and pending % MAX_PENDING_CHANGES == 0
            and (version / "changes").size() > (version / "rows").size()
        ):
            self.compact()
            version, pending = self.current_version(), 0
        changes = self.layout.conform(rows).withColumn("deleted", lit(False))
        if delete is not None:
            changes = changes.unionByName(
                delete.select(*key, lit(True).alias("deleted")),
                allowMissingColumns=True,
            )
        changes = changes.withColumn("change_no", lit(pending).cast("bigint"))
        if published := (version / "changes").publish(
            changes, load or uuid.uuid4().hex
        ):
            register_owned_loads(version, [f"changes/{published.name}"])
            log.info("wrote %s", published.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. The previous version's files remain until ``sweep`` is called."""
        self._loads(to_write=True)
        with self.root.temporary() as staging:
            staging.create()
            paths = Loads(staging, self.layout).add(rows, uuid.uuid4().hex)
            version = _format_version_name(max(self._versions(), default=0) + 1)
            self.root.rename(staging.name, version)
        register_owned_loads(self.root / version, paths)
        log.info("%s is now at %s", self.root.path, version)

    def replace_partitions(self, rows: DataFrame, **partitions: Collection) -> None:
        """Overwrite the given partitions with ``rows``, atomically per partition. The table must have no upserts."""
        loads = self._loads(to_write=True)
        loads.swap(loads.current(partitions), rows, ROWS_PER_FILE)

    def scattered(self, **partitions: Collection) -> dict[str, list[str]]:
        """Return the active load paths of each selected partition that is not already a single compacted load."""
        active = self._loads().current(partitions)
        return {
            partition: paths
            for partition, paths in active.items()
            if len(paths) > 1 or not is_merged(paths[0])
        }

    def merge(
        self,
        loads_by_partition: Mapping[str, Sequence[str]],
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Compact each partition's loads into a single load of large files. Safe to run during concurrent appends."""
        if loads_by_partition:
            loads = self._loads()
            loads.swap(
                loads_by_partition,
                loads.scan(_flatten_loads(loads_by_partition)),
                rows_per_file,
            )
            log.info(
                "merged %d partitions of %s", len(loads_by_partition), self.root.path
            )

    def partition_values(self) -> list[str]:
        """Return the values of the first partition column as strings."""
        folders = self.current_version().names(f"rows/{self.layout.partition_by[0]}=*")
        return [path.partition("=")[2] for path in folders]

    def compact(self) -> None:
        """Rewrite the whole table, including pending upserts, as a new version with large files."""
        df = self.read()
        self.replace(
            df
            if self.layout.partition_by
            else df.repartitionByRange(*self.layout.file_order)
        )

    def sweep(self) -> list[str]:
        """Delete superseded loads written by this run, and return the paths of those written by other runs.

        Readers that started before the loads were superseded may fail.
        """
        unowned_paths = self._loads().sweep()
        for number in self._versions()[:-1]:
            version = self.root / _format_version_name(number)
            for depth in range(1, _MAX_LOAD_DEPTH + 1):
                unowned_paths += remove_owned_loads(
                    version, version.names(f"{'*/' * depth}load=*")
                )
        return unowned_paths

    def current_version(self) -> Folder:
        return self.root / _format_version_name(max(self._versions(), default=1))

    def _versions(self) -> list[int]:
        return [int(name.partition("=")[2]) for name in self.root.names("version=*")]

    def _loads(self, to_write: bool = False) -> Loads:
        """The current version's loads, after making sure that the folder holds no table of another layout."""
        if not self._is_checked:
            expected_marker = f"layout={self.layout.fingerprint}"
            markers = self.root.names("layout=*")
            if markers != [expected_marker] and (markers or self.exists()):
                raise ValueError(
                    f"{self.root.path} holds a table of another layout than ({self.layout.schema})"
                )
            if to_write:
                self.root.create(expected_marker)
            self._is_checked = bool(markers) or to_write
        return Loads(self.current_version(), self.layout)

    def _has_load(self, load: str | None) -> bool:
        return (
            load is not None
            and self.root.count(f"version=*/{{done/{load},changes/load={load}}}") > 0
        )

    def _changes(self, version: Folder, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.layout.schema}, change_no bigint, deleted boolean"
        )
        return reader.parquet(*[f"{version.path}/{path}" for path in paths])

    def _tidy(self, loads: Loads) -> None:
        """Compact small loads, and delete those superseded by the previous compaction, which readers no longer need."""
        loads.sweep()
        loads.forget(self._appended[:-LOADS_PER_MERGE])
        del self._appended[:-LOADS_PER_MERGE]
        active = loads.current({})
        small_loads = {
            partition: _select_loads_to_compact(loads.folder, active.get(partition, ()))
            for partition in self._touched
        }
        self._touched.clear()
        with suppress(ConcurrentRewriteError):
            self.merge(
                {
                    partition: paths
                    for partition, paths in small_loads.items()
                    if len(paths) > 1
                }
            )


def _select_loads_to_compact(version: Folder, paths: Sequence[str]) -> list[str]:
    """Select small loads in size order, up to the last one that is no larger than all preceding loads combined.

    This limits write amplification.
    """
    loads_by_size = sorted(((version / path).size(), path) for path in paths)
    num_selected = cumulative_size = 0
    for position, (size, _) in enumerate(loads_by_size, 1):
        if size <= min(cumulative_size, SMALL_LOAD_BYTES):
            num_selected = position
        cumulative_size += size
    return [path for _, path in loads_by_size[:num_selected]]


def _flatten_loads(loads_by_partition: Mapping[str, Sequence[str]]) -> list[str]:
    return list(itertools.chain.from_iterable(loads_by_partition.values()))


def _format_version_name(number: int) -> str:
    return f"version={number:06d}"
