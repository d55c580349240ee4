"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._to_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def subfolder_sizes(self) -> dict[str, int]:
        entries = self._files.listStatus(self._to_path(self.path))
        paths = [entry.getPath() for entry in entries if entry.isDirectory()]
        return {
            path.getName(): self._files.getContentSummary(path).getLength()
            for path in paths
        }

    def create(self) -> None:
        self._files.mkdirs(self._to_path(self.path))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self.path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temp file. Raise FileExistsError if it exists."""
        temp_path = self._to_path(self.path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._to_path(self.path, name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
