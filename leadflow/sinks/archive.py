"""Archive of historical stream records, partitioned by period."""

from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.schemas import BIGINT, schema
from leadflow.sinks.files import SharedFiles
from leadflow.sources.frames import from_records


class PeriodArchive:
    """Parquet archive of distinct rows, partitioned by an integer ``period``. Reads scan only the requested partitions."""

    def __init__(self, spark: SparkSession, path: str, row: StructType):
        self.spark = spark
        self.path = path
        self._row = row

    def add(self, df: DataFrame, batch_id: int) -> set[int]:
        """Append a batch and return its periods. Replayed batches are deduplicated on read."""
        batch_df = df.withColumn("batch_id", F.lit(batch_id).cast(BIGINT))
        batch_df.hint("rebalance", "period").write.partitionBy("period").mode(
            "append"
        ).parquet(self.path)
        return {period for (period,) in df.select("period").distinct().collect()}

    def read(self, periods: Set[int], before: int) -> DataFrame:
        """Return the distinct rows in ``periods`` with a batch ID less than ``before``."""
        partition_paths = (
            SharedFiles(self.spark, self.path).matching(f"{self.path}/period=*")
            if before
            else []
        )
        selected_paths = [
            path for path in partition_paths if int(path.rpartition("=")[2]) in periods
        ]
        if not selected_paths:
            return from_records(self.spark, [], self._row)
        reader = self.spark.read.schema(
            StructType([*self._row, *schema(batch_id=BIGINT)])
        )
        archived_df = reader.option("basePath", self.path).parquet(*selected_paths)
        return (
            archived_df.filter(f"batch_id < {before}")
            .select(*self._row.names)
            .distinct()
        )
