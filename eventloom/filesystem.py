"""Path operations on the Hadoop file systems configured for the Spark session."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching ``pattern`` in this directory, if any."""
        matches = self._fs.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically so readers never see a partial write."""
        temp_path = SharedPath(self._spark, f"{self.location}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.publish_as(self)

    def publish_as(self, destination: SharedPath) -> None:
        """Commit this path by renaming it to ``destination``. Never overwrites an existing path."""
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise FileExistsError(f"another writer has created {destination.location}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
