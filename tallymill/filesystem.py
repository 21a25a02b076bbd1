"""Directory operations on any Hadoop-compatible file system: HDFS, object store or local disk."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under the directory."""
        return self._fs.exists(self._hadoop_path(self._path, relative_path))

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self.create()
        try:
            yield
        finally:
            self._fs.delete(self._path, True)
