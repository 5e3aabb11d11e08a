"""Quarantine table for rejected records from all runs."""

from pyspark.sql import DataFrame, SparkSession

from leadflow.sinks.tables import StoredTable

_KEY = "refusal_id"
_JSON_TIMESTAMP_OPTIONS = (
    """map('timestampNTZFormat', "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")"""
)


class Quarantine:
    """Append-only table keyed by a hash of the full record, so replays are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=(_KEY,))

    def add(self, rejected_df: DataFrame) -> None:
        """Quarantine rejected records. Input rows must be distinct, e.g. by including a sequence number."""
        self._table.amend(
            rejected_df.selectExpr(
                f"sha2(to_json(struct(*), {_JSON_TIMESTAMP_OPTIONS}), 256) AS {_KEY}",
                "*",
            )
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(_KEY)
