"""Paths on any file system Spark is configured for (HDFS, an object store, a local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Paths reserved by this run. The library deletes only these and its own temporary directories.
_reserved_paths: set[str] = set()


class Location:
    """A file or directory path, for the few file system operations that DataFrame readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def reserve(self) -> None:
        """Mark this path as owned by the current run before creating it. No-op if it already exists."""
        if not self.exists():
            _reserved_paths.add(self.path)

    def release(self) -> None:
        """Delete this path if the current run has reserved it or its parent directory."""
        if (
            self.path in _reserved_paths
            or self.path.rpartition("/")[0] in _reserved_paths
        ):
            self._fs.delete(self._path, True)
            _reserved_paths.discard(self.path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Never overwrites an existing file."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A new, uniquely named directory, deleted when its ``with`` block ends or otherwise on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/tapemill-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
