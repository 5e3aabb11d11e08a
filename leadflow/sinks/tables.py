"""Parquet tables with atomic writes on a shared file system.

Spark cannot overwrite Parquet that it is reading, and a failed overwrite loses the existing data. Each
write therefore goes to a new numbered folder and is committed by a marker file. Nothing is renamed,
so writes are atomic on object stores too. A table supports only one writer at a time.
"""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators.conform import union_by_name
from leadflow.operators.dedup import last_per_key
from leadflow.operators.joins import lookup_join
from leadflow.sinks.files import SharedFiles

_PUBLISH_MARKER = "_PUBLISHED"
_PUBLISHED_PART_PATTERN = re.compile(rf"/(\d+)-(\w+)-(\w+)/{_PUBLISH_MARKER}")
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_ROWS = "rows"


class ConcurrentWriteError(RuntimeError):
    """Another writer published to the table while this one was writing."""


class _Part(NamedTuple):
    number: int
    kind: str
    attempt: str


class _PartFolders:
    """Manages the numbered part folders of a table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._files = SharedFiles(spark, path)
        self._written: dict[_Part, StructType] = {}

    def location(self, part: _Part) -> str:
        return f"{self._path}/{part.number:010d}-{part.kind}-{part.attempt}"

    def published(self) -> list[_Part]:
        markers = self._files.matching(f"{self._path}/*/{_PUBLISH_MARKER}")
        matches = (
            groups
            for marker in markers
            for groups in _PUBLISHED_PART_PATTERN.findall(marker)
        )
        return sorted(
            _Part(int(number), kind, attempt) for number, kind, attempt in matches
        )

    def write(self, df: DataFrame, number: int, kind: str) -> _Part:
        part = _Part(number, kind, uuid.uuid4().hex[:12])
        df.write.parquet(self.location(part))
        if any(other.number >= number for other in self.published()):
            raise ConcurrentWriteError(
                f"{self._path} changed during the write; nothing was published."
            )
        self._files.create_empty(f"{self.location(part)}/{_PUBLISH_MARKER}")
        self._written[part] = df.schema
        return part

    def read(self, *parts: _Part, streaming: bool = False) -> DataFrame:
        locations = [self.location(part) for part in parts]
        schema = self._schema or self._written.get(parts[-1])
        df = self._spark.read.load(locations, "parquet", schema)
        return (
            self._spark.readStream.load(*locations, "parquet", df.schema)
            if streaming
            else df
        )

    def remove_own_before(self, number: int) -> None:
        for part in [part for part in self._written if part.number < number]:
            self._files.remove(self.location(part))
            del self._written[part]


class StoredTable:
    """A table that supports full overwrites and, if it has a ``key``, row-level upserts.

    Before the first write, reads return ``initial``, so an existing table can be used without being
    copied, or else an empty DataFrame. Each instance retains the last two snapshots it wrote.
    Folders from other runs are never removed; ``superseded`` lists those that can be deleted.
    """

    # Maximum number of change sets merged on read; the next upsert first compacts them into a new snapshot.
    MAX_PENDING_CHANGES = 12

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        key: tuple[str, ...] = (),
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.key = key
        self._schema, self._initial = schema, initial
        self._parts = _PartFolders(spark, self.path, schema)

    def exists(self) -> bool:
        """Return whether any part has been published."""
        return bool(self._parts.published())

    def create(self) -> "StoredTable":
        """Publish the initial rows if the table does not exist."""
        if not self.exists():
            self.publish(self._unwritten())
        return self

    def read(self) -> DataFrame:
        """Read the current rows; later writes do not change the returned DataFrame."""
        current_parts = self._current()
        if not current_parts:
            return self._unwritten()
        base_df, *change_dfs = (self._parts.read(part) for part in current_parts)
        return self._overlay(base_df, change_dfs) if change_dfs else base_df

    def stream(self) -> DataFrame:
        """Read the latest snapshot as a stream that emits each row once."""
        return self._parts.read(self._current()[0], streaming=True)

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may read from it, and return the written rows."""
        previous_parts = self._current()
        part = self._parts.write(
            df, previous_parts[-1].number + 1 if previous_parts else 1, _SNAPSHOT
        )
        if previous_parts:
            self._parts.remove_own_before(previous_parts[0].number)
        return self._parts.read(part)

    def amend(self, changes_df: DataFrame) -> None:
        """Upsert rows by key, writing only those rows. This operation is idempotent."""
        self._require_key()
        if self._initial is not None:
            self.create()
        current_parts = self._current()
        if (
            sum(part.kind == _CHANGES for part in current_parts)
            >= self.MAX_PENDING_CHANGES
        ):
            self.publish(self.read())
            current_parts = self._current()
        self._parts.write(
            changes_df, current_parts[-1].number + 1 if current_parts else 1, _CHANGES
        )

    def folders(self) -> list[str]:
        """Return the paths of the latest snapshot and any subsequent change sets, in order."""
        return [self._parts.location(part) for part in self._current()]

    def superseded(self) -> list[str]:
        """Return the published folders that new readers no longer need."""
        current_parts = self._current()
        return [
            self._parts.location(part)
            for part in self._parts.published()
            if part not in current_parts
        ]

    def _current(self) -> list[_Part]:
        """Return the latest snapshot and any subsequent change sets."""
        parts = self._parts.published()
        return parts[
            max(
                (i for i, part in enumerate(parts) if part.kind == _SNAPSHOT), default=0
            ) :
        ]

    def _unwritten(self) -> DataFrame:
        if self._initial is not None:
            return self._initial
        if self._schema is None:
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return _create_empty_df(self.spark, self._schema)

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"The table at {self.path} is amended row by row; give its key."
            )

    def _overlay(self, base_df: DataFrame, change_dfs: list[DataFrame]) -> DataFrame:
        self._require_key()
        latest_df = change_dfs[0]
        if len(change_dfs) > 1:
            versioned_df = union_by_name(
                *(df.withColumn("_part", F.lit(i)) for i, df in enumerate(change_dfs))
            )
            latest_df = last_per_key(versioned_df, self.key, ["_part"]).drop("_part")
        return lookup_join(
            base_df, latest_df.select(*self.key), self.key, "left_anti"
        ).unionByName(latest_df)


class AppendTable:
    """An append-only table with one part per batch ID; a replayed batch is written only once."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self._schema = spark, schema
        self._parts = _PartFolders(spark, str(path), schema)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch unless it already exists, and return its stored rows."""
        existing_parts = [
            part for part in self._parts.published() if part.number == batch_id
        ]
        return self._parts.read(
            *existing_parts or [self._parts.write(df, batch_id, _ROWS)]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        parts = [
            part
            for part in self._parts.published()
            if before is None or part.number < before
        ]
        return (
            self._parts.read(*parts)
            if parts
            else _create_empty_df(self.spark, self._schema)
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
