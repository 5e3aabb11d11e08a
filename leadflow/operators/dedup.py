"""Duplicate detection and deduplication by key.

All operators reduce rows map-side before the shuffle, so a hot key, such as a placeholder email in a
third of the table, shuffles only one row per input task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.text import ColumnOrName, quoted
from leadflow.operators.joins import Keys, as_key_list, lookup_join


def first_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[ColumnOrName],
    *,
    by_window: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any per-key ``aggregates``.

    Aggregation shuffles every column, and the ``order_by`` columns twice. With ``by_window``, only the columns
    in use are shuffled, once each. ``by_window`` is ignored for streaming input or when ``aggregates`` are given.
    """
    if by_window and not (aggregates or df.isStreaming):
        return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
    return _select_row_per_key(F.min_by, df, as_key_list(keys), order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), plus any per-key ``aggregates``."""
    return _select_row_per_key(F.max_by, df, as_key_list(keys), order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    payload = F.expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    extra_aggs = [value.alias(name) for name, value in aggregates.items()]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_row"), *extra_aggs
    )
    columns = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return deduplicated.selectExpr(*columns, *aggregates)


def top_n_per_group(
    df: DataFrame, keys: Keys, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    window = Window.partitionBy(*map(quoted, as_key_list(keys))).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def count_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Count the ``occurrences`` of each key, grouping nulls together."""
    return df.groupBy(*map(quoted, as_key_list(keys))).agg(
        F.expr("count(*) AS occurrences")
    )


def find_duplicate_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the keys that occur more than once, with their ``occurrences``."""
    return count_keys(df, keys).filter("occurrences > 1")


def flag_duplicates(df: DataFrame, keys: Keys, order_col: str) -> DataFrame:
    """Add ``occurrences``, ``is_duplicate`` and ``is_surplus`` (not first per key by the unique ``order_col``)."""
    duplicate_keys = (
        df.groupBy(*as_key_list(keys))
        .agg(F.expr("count(*) AS occurrences"), F.min(order_col).alias("_first"))
        .filter("occurrences > 1")
    )
    return lookup_join(df, duplicate_keys, keys).selectExpr(
        *map(quoted, df.columns),
        "coalesce(occurrences, 1) AS occurrences",
        "occurrences IS NOT NULL AS is_duplicate",
        f"coalesce({quoted(order_col)} > _first, false) AS is_surplus",
    )
