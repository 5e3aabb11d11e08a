"""Projections and filters that conform source data to the lead schema."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from leadflow.functions.text import clean, is_not_blank, quoted
from leadflow.functions.times import timestamp_literal, format_timestamp
from leadflow.rules import CRM, CRM_FLAG, ERP, ERP_FLAG


def find_column(columns: Iterable[str], *names: str) -> str | None:
    """Return the first column whose lowercased name is in ``names``, or None."""
    return next((column for column in columns if column.lower() in names), None)


def select_fields(df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Select the given columns in order, treating their names as literal identifiers."""
    return df.selectExpr(*map(quoted, fields))


def drop_metadata(df: DataFrame) -> DataFrame:
    """Drop the CRM's ``attributes`` metadata column, if present."""
    return df.drop("attributes")


def drop_opt_outs(df: DataFrame) -> DataFrame:
    """Drop rows where ``donotcall`` is true. Rows are kept if the flag is null or the column is missing."""
    return (
        df.filter("NOT donotcall <=> true")
        if find_column(df.columns, "donotcall")
        else df
    )


def drop_blank_keys(df: DataFrame, key: str = "email") -> DataFrame:
    """Drop rows whose key is null or blank, without trimming the remaining keys."""
    return df.filter(is_not_blank(key))


def with_email_key(df: DataFrame, column: str = "email") -> DataFrame:
    """Drop rows with a blank email and store the normalized address in ``email``."""
    return drop_blank_keys(df, column).withColumn("email", clean(column))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Filter out nulls in an expensive derived column without evaluating it twice.

    Predicate pushdown would duplicate the column's expression in a plain filter; the explode blocks the pushdown.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(F.isnotnull(column))


def resolve_key(
    df: DataFrame, aliases: Sequence[str], key: str = "email"
) -> DataFrame | None:
    """Rename the first column matching one of ``aliases`` to ``key``. Return None if no column matches."""
    key_column = find_column(df.columns, *aliases)
    if key_column is None:
        return None
    return (df if key_column.lower() == key else df.drop(key)).withColumnRenamed(
        key_column, key
    )


def map_fields(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Lowercase the source column names and map them to their canonical names.

    Mappings for missing columns are ignored. Unmapped columns pass through unless they collide
    with a renamed column.
    """
    renames = {old.lower(): new for old, new in renames.items()}
    input_names = [name.lower() for name in df.columns]
    shadowed = {renames[name] for name in input_names if name in renames}.intersection(
        input_names
    ) - set(renames)
    output_names = [
        renames.get(name, name) for name in input_names if name not in shadowed
    ]
    return (df.drop(*shadowed) if shadowed else df).toDF(*output_names)


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Add the source flags and source label to every row."""
    return df.withColumns(
        {
            CRM_FLAG: F.lit(label == CRM),
            ERP_FLAG: F.lit(label == ERP),
            "source": F.lit(label),
        }
    )


def stamp_run_time(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set ``createddate`` and ``modifieddate`` to the run time, truncated to seconds."""
    run_timestamp = timestamp_literal(run_time.replace(microsecond=0))
    return df.withColumns({"createddate": run_timestamp, "modifieddate": run_timestamp})


def format_timestamps(df: DataFrame) -> DataFrame:
    """Format every timestamp column as a string."""
    names = _columns_of_type(df, TimestampNTZType, TimestampType)
    return df.withColumns({name: format_timestamp(quoted(name)) for name in names})


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns so missing values are represented consistently."""
    columns = {
        name: F.col(quoted(name))
        for name in _columns_of_type(df, FloatType, DoubleType)
    }
    return df.withColumns(
        {name: F.when(~F.isnan(value), value) for name, value in columns.items()}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]
