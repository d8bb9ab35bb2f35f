"""Directory operations on any file system, through the session's Hadoop FileSystem API."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Metadata only; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def arrow_uri(self) -> str:
        """Return the fully qualified URI that tasks use to access the directory with PyArrow."""
        uri = self._fs.makeQualified(self._root).toUri().toASCIIString()
        return re.sub(r"\As3[an]:", "s3:", uri)

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file atomically; raise `FileExistsError` if it already exists."""
        if self._fs.exists(self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created earlier in this run."""
        self._fs.delete(self._child(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark an entry the caller just created for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._child(name))
