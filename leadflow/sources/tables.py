"""Batch and streaming readers for Parquet input tables."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from leadflow.schemas import TABLES
from leadflow.session import apply_defaults


class Tables(Protocol):
    """Provides input tables by name, backed by a folder, a database or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ParquetTables:
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files.

    Tables are opened lazily with their declared schema, which avoids a schema inference job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_defaults(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(TABLES[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read any table in the folder, inferring the schema from its files."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        # By default Spark ignores files that are more than a week older than the newest file.
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob pattern; a plain path would have to be a folder.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
