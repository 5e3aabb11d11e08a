"""Individual data quality checks on the pending batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import is_true
from leadflow.operators import validation
from leadflow.operators.constraints import BATCH_COL
from leadflow.operators.dedup import count_keys, find_duplicate_keys
from leadflow.rules import CRM_FLAG, ERP_FLAG
from leadflow.sources.tables import ParquetTables


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["lead_batches"]


def _count_checks_per_batch(
    batches: DataFrame,
    build_checks: Callable[[validation.ColumnRoles], dict[str, Column]],
) -> DataFrame:
    return validation.count_checks(
        batches,
        build_checks(validation.infer_column_roles(batches.columns)),
        [BATCH_COL],
    )


def discover_role_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns inferred for the five validation roles, aliased to their role names."""
    batches = _read_batches(spark, data_dir)
    roles = validation.infer_column_roles(batches.columns)._asdict()
    return batches.select(
        "seq", *(F.col(column).alias(role) for role, column in roles.items() if column)
    )


def coerce_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each record's source flags to non-null booleans, as validation does."""
    return _read_batches(spark, data_dir).select(
        "seq", *(is_true(flag).alias(flag) for flag in (CRM_FLAG, ERP_FLAG))
    )


def source_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and percentage for each source label in each batch."""
    return validation.label_distribution(
        _read_batches(spark, data_dir), "source", [BATCH_COL]
    )


def duplicate_surplus_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records per batch, excluding the first occurrence of each email."""
    email_counts = count_keys(_read_batches(spark, data_dir), [BATCH_COL, "email"])
    return email_counts.groupBy(BATCH_COL).agg(
        F.expr("sum(occurrences - 1) AS duplicate_emails")
    )


def critical_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the email column and both source flags per batch."""
    return _count_checks_per_batch(
        _read_batches(spark, data_dir), validation.null_checks
    )


def opt_out_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opted-out records remaining in each batch."""
    return _count_checks_per_batch(
        _read_batches(spark, data_dir), validation.opt_out_checks
    )


def flag_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per batch by source flags: both sources, CRM only and ERP only."""
    return _count_checks_per_batch(
        _read_batches(spark, data_dir), validation.flag_checks
    ).drop("inconsistent")


def flag_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per batch whose source label does not match their flags."""
    return _count_checks_per_batch(
        _read_batches(spark, data_dir), validation.flag_checks
    ).select(BATCH_COL, "inconsistent")


def sample_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five duplicate emails in each batch."""
    return validation.first_duplicate_emails(
        find_duplicate_keys(_read_batches(spark, data_dir), [BATCH_COL, "email"]),
        "email",
        [BATCH_COL],
    )


def sample_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two sample records for each of the first five duplicate emails across all batches."""
    batches = _read_batches(spark, data_dir)
    return validation.sample_duplicates(
        batches, find_duplicate_keys(batches, "email"), "email"
    )
