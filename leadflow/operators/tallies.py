"""Reporting aggregations: zero-filled category counts, rollups and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.conform import union_by_name
from leadflow.operators.dedup import count_keys


def pad_categories(
    df: DataFrame, column: str, categories: Sequence[object]
) -> DataFrame:
    """Add one row of nulls per category, so that grouping by ``column`` yields every category."""
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(categories))).alias(column)
    )
    return union_by_name(df, placeholders)


def count_by_category(
    df: DataFrame,
    column: str,
    categories: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the rows matching each condition per category, including categories with no rows."""
    flagged = df.select(
        column, *(condition.alias(name) for name, condition in conditions.items())
    )
    counts = (F.expr(f"count_if({name}) AS {name}") for name in conditions)
    return pad_categories(flagged, column, categories).groupBy(column).agg(*counts)


def roll_up(
    df: DataFrame, levels: Mapping[str, str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by each prefix of the columns in ``levels``, a mapping of column to ``level`` name.

    The ``total`` row is returned even if ``df`` is empty.
    """
    columns = list(levels)
    level_names = ["total", *levels.values()]
    grouping_sets = (
        F.struct(
            F.lit(name).alias("level"),
            *(
                F.when(F.lit(index < depth), F.col(column)).alias(column)
                for index, column in enumerate(columns)
            ),
        )
        for depth, name in enumerate(level_names)
    )
    measures = [name for name in df.columns if name not in levels]
    expanded = df.select(F.inline(F.array(*grouping_sets)), *measures)
    return (
        pad_categories(expanded, "level", ["total"])
        .groupBy("level", *columns)
        .agg(*aggregates)
    )


def cumulative_histogram(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's values with their ``occurrences``, cumulative count (``up_to_here``) and group ``total``.

    Intended for low-cardinality values, where it gives exact ranks without sorting the input rows.
    """
    return count_keys(df, [group_col, value_col]).selectExpr(
        "*",
        f"sum(occurrences) OVER (PARTITION BY {group_col} ORDER BY {value_col}) AS up_to_here",
        f"sum(occurrences) OVER (PARTITION BY {group_col}) AS total",
    )


def with_rank_scores(
    df: DataFrame, metrics: Mapping[str, Column], max_score: int
) -> DataFrame:
    """Add a score from 1 to ``max_score`` per metric, based on the fraction of rows with a strictly lower value.

    ``df`` is read twice. Only the minimum metric value for each score is collected to the driver.
    """
    metric_values = df.select(
        *(metric.alias(name) for name, metric in metrics.items())
    ).unpivot([], None, "name", "merit")
    score_expr = F.expr(f"1 + {max_score} * (up_to_here - occurrences) DIV total")
    scores = dict.fromkeys(metrics, F.lit(1))
    thresholds = (
        cumulative_histogram(metric_values, "name", "merit")
        .groupBy("name", score_expr)
        .min("merit")
        .collect()
    )
    for name, score, threshold in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return df.withColumns(scores)
