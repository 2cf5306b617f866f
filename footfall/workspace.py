"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.folders import Folder, ManagedFolder
from footfall.session import defaults

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Once a result is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RUN_ID = f"footfall-{uuid.uuid4().hex}"

SaveFn = Callable[[DataFrame, str], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a folder that goes when the application ends.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = _get_run_dir(spark, tempfile.gettempdir()).path
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on application exit."""
    return (
        f"{_get_run_dir(spark, get_shared_dir(spark)).path}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` eagerly, computing it once and truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like ``checkpoint_eagerly``, but uses Parquet, which is compressed and gives the optimizer size statistics.

    The files are kept until application exit, so use this for data that a returned DataFrame still depends on.
    """
    return _parquet_round_trip(
        df.sparkSession, df, new_temp_path(df.sparkSession, prefix)
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function like ``materialize_to_parquet`` for large intermediates, which are deleted when the context exits."""
    counter = itertools.count()
    with Folder(spark, get_shared_dir(spark)).temporary() as temp_dir:
        yield lambda df, prefix: _parquet_round_trip(
            spark, df, f"{temp_dir.path}/{prefix}-{next(counter)}"
        )


def _get_run_dir(spark: SparkSession, parent_dir: str) -> ManagedFolder:
    run_dir = ManagedFolder(Folder(spark, parent_dir), _RUN_ID)
    run_dir.create()
    run_dir.remove_at_exit()
    return run_dir


def _parquet_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
