"""Read and write small metadata files on any file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``. File names are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.root}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of ``root``, which resolves the same way on every node."""
        return self._system.makeQualified(self._path("")).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the lexicographically last file matching a glob pattern, if any."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.root}/{name}")
