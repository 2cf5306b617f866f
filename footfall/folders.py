"""Thin wrapper around the Hadoop FileSystem API, for any storage that Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def is_mounted(self) -> bool:
        """Return whether the folder is on a local disk or network mount rather than HDFS or an object store."""
        return self._fs.getUri().getScheme() == "file"

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which resolves the same way on every machine."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the relative path ``name`` if given, exists."""
        return self._fs.exists(self._child(name))

    def create(self, name: str = "") -> None:
        """Create the folder, or the subfolder ``name`` if given."""
        self._fs.mkdirs(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def count(self, pattern: str) -> int:
        """Count the paths under the folder that match a glob pattern."""
        return len(self._fs.globStatus(self._child(pattern)) or [])

    def names(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, sorted and relative to the folder."""
        matches = self._fs.globStatus(self._child(pattern))
        if not matches:
            return []
        # Fetch all paths as one string: a JVM round trip per path would take longer than the listing itself.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = f"{self._fs.makeQualified(self._path).toString()}/"
        return sorted(joined_paths[1 + len(prefix) : -1].split(f",{prefix}"))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time. Raise ``OSError`` if the request is ignored, as it is by object stores."""
        file_path = self._child(name)
        self._fs.setTimes(file_path, mtime_ms, -1)
        if self._fs.getFileStatus(file_path).getModificationTime() != mtime_ms:
            raise OSError(
                f"the storage of {self.path} does not let modification times be set"
            )

    def rename(self, src: str, dst: str) -> None:
        """Rename a path under the folder. The destination must not exist."""
        dst_path = self._child(dst)
        self._fs.mkdirs(dst_path.getParent())
        if self._fs.exists(dst_path) or not self._fs.rename(self._child(src), dst_path):
            raise OSError(
                f"could not publish {self.path}/{dst}; is another job writing there?"
            )

    @contextmanager
    def temporary(self) -> Iterator[ManagedFolder]:
        """Yield a temporary subfolder that Spark readers ignore, and delete it when the context exits."""
        folder = ManagedFolder(self, f"_work-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            folder.remove()

    def publish(self, df: DataFrame, load_id: str) -> ManagedFolder | None:
        """Atomically write ``df`` as Parquet to the new partition ``load=<load_id>`` and return its folder.

        Files are staged in a hidden folder and committed with a single rename. If ``df`` is empty or the
        partition already exists, nothing is published and ``None`` is returned.
        """
        name = f"load={load_id}"
        if self.exists(name):
            return None
        with self.temporary() as staging:
            df.withColumn("load", lit(load_id)).write.partitionBy("load").parquet(
                staging.path
            )
            if not staging.exists(name):
                return None
            self.rename(f"{staging.name}/{name}", name)
        return ManagedFolder(self, name)


class ManagedFolder(Folder):
    """A subfolder created by the current run, and therefore the only kind of folder the library deletes."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent.spark, f"{parent.path}/{name}")
        self.name = name

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
