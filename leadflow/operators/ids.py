"""Surrogate id generation without a global sort or counter.

Keys are hashed into buckets, and bucket ``b`` of ``n`` assigns the ids ``b + 1``, ``b + 1 + n`` and so on.
Buckets fill evenly, so large loads leave few gaps, and ids are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.rules import TableSpec
from leadflow.session import get_shuffle_partitions

BUCKET_COL = "_lane"
# Buckets are hash-partitioned across tasks; this many per task keeps the load roughly balanced.
_BUCKETS_PER_TASK = 32


def get_bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_TASK * get_shuffle_partitions(spark)


def lane(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def id_offset(key: str, num_buckets: int, within: Sequence[str] = ()) -> Column:
    """Return a positive offset that is unique in each ``within`` group. Requires the ``BUCKET_COL`` column."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy(BUCKET_COL, *within).orderBy(key))
        .cast("bigint")
    )
    return (row_number - 1) * num_buckets + F.col(BUCKET_COL) + 1


def highest_id(existing: DataFrame, spec: TableSpec) -> Column:
    """Return the highest id currently or previously in use, as a scalar subquery."""
    return existing.selectExpr(
        f"greatest(max({spec.id_column}), {spec.id_floor})"
    ).scalar()


def assign_ids(new_rows: DataFrame, existing: DataFrame, spec: TableSpec) -> DataFrame:
    """Assign unique ids greater than any in ``existing``. The new rows must have distinct keys."""
    num_buckets = get_bucket_count(new_rows.sparkSession)
    return (
        new_rows.withColumn(BUCKET_COL, lane(spec.key, num_buckets))
        .withColumn(spec.id_column, id_offset(spec.key, num_buckets))
        .withColumn(spec.id_column, highest_id(existing, spec) + F.col(spec.id_column))
        .drop(BUCKET_COL)
    )
