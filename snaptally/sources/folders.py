"""Read and write small files on any file system configured for Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared disk, accessed via Hadoop's FileSystem."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named file exists in the directory."""
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_type(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer has just published {target_path.toString()}"
            )
