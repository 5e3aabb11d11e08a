"""Skew-resistant running aggregates over the ordered rows of each key.

A window sends all rows of a key to one task. To avoid this, skewed keys are detected first and
range-partitioned by the sort order. Each range is windowed independently, then combined with a one-row
summary of each preceding range. Other keys use a plain window. Both paths give exact results.

The input is read more than once; checkpoint it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadflow.functions.text import ColumnOrName
from leadflow.operators.joins import Keys, as_key_list, lookup_join
from leadflow.session import get_shuffle_partitions
from leadflow.workspace import checkpoint

# Keys with at most this many rows are processed in a single task.
SKEW_THRESHOLD_ROWS = 100_000


class _Fold(NamedTuple):
    """An associative operation expressed as a window function, an aggregate and a binary combiner."""

    over: Callable[[str], Column]
    summarise: Callable[[str, Column], Column]
    combine: Callable[[Column, Column], Column]


_LAST = _Fold(
    over=lambda value_col: F.last(value_col, ignorenulls=True),
    summarise=lambda value_col, sort_key: F.max_by(
        value_col, F.when(F.isnotnull(value_col), sort_key)
    ),
    combine=lambda previous, current: F.coalesce(current, previous),
)
_SUM = _Fold(
    over=F.sum,
    summarise=lambda value_col, sort_key: F.sum(value_col),
    combine=lambda previous, current: F.zeroifnull(previous) + F.zeroifnull(current),
)


def carry_forward(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value_col`` among the key's strictly preceding rows."""
    return _fold_preceding(
        df, as_key_list(keys), order_by, value_col, output_col, _LAST, crowded_rows
    )


def with_row_number(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``output_col`` with a consecutive, 1-based row number within each key."""
    with_ones = df.withColumn("_one", F.lit(1))
    counted = _fold_preceding(
        with_ones, as_key_list(keys), order_by, "_one", output_col, _SUM, crowded_rows
    )
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1).drop("_one")


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _fold_preceding(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[ColumnOrName],
    value_col: str,
    output_col: str,
    fold: _Fold,
    crowded_rows: int,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Keys are compared by hash; a collision only routes a small key through the skew path, which is also exact.
    key_hash = F.xxhash64(*keys)
    # Only the `num_partitions` largest keys can exceed the average partition size.
    key_counts = df.groupBy(key_hash).count().filter(f"count > {crowded_rows}")
    skewed_hashes = [
        row[0] for row in key_counts.orderBy(F.desc("count")).take(num_partitions)
    ]

    window_expr = fold.over(value_col).over(_preceding_window(keys, order_by))
    if not skewed_hashes:
        return df.withColumn(output_col, window_expr)

    partitioned = checkpoint(
        df.filter(key_hash.isin(skewed_hashes))
        .repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*keys, "_range"]
    # Small enough to broadcast: at most one row per range plus one per skewed key, or 2 * `num_partitions` in total.
    prefix_aggregates = (
        partitioned.groupBy(*range_keys)
        .agg(fold.summarise(value_col, F.struct(*order_by)).alias("_summary"))
        .select(
            *range_keys,
            fold.over("_summary")
            .over(_preceding_window(keys, ["_range"]))
            .alias("_before"),
        )
    )
    partial_results = partitioned.repartitionById(num_partitions, "_range").withColumn(
        output_col, fold.over(value_col).over(_preceding_window(range_keys, order_by))
    )
    skewed_results = (
        lookup_join(partial_results, F.broadcast(prefix_aggregates), range_keys)
        .withColumn(output_col, fold.combine(F.col("_before"), F.col(output_col)))
        .drop("_range", "_before")
    )
    return (
        df.filter(~key_hash.isin(skewed_hashes))
        .withColumn(output_col, window_expr)
        .unionByName(skewed_results)
    )
