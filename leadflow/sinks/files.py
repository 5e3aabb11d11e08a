"""File operations for sinks, on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class SharedFiles:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def create_empty(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a directory, failing if the target already exists."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def remove(self, folder: str) -> None:
        self._files.delete(self._path(folder), True)
