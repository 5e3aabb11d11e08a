"""Pre-load data quality checks on batches of merged leads."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_rank
from leadflow.functions.text import is_not_blank
from leadflow.operators import constraints, validation
from leadflow.operators.conform import union_by_name
from leadflow.operators.constraints import BATCH_COL
from leadflow.operators.dedup import first_per_key, flag_duplicates, find_duplicate_keys
from leadflow.operators.ordered import with_row_number
from leadflow.rules import CRM_FLAG, ERP_FLAG, LEAD_FIELDS, LEADS_TABLE
from leadflow.sinks.reports import read_verdict, store_validation
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import (
    checkpoint,
    run_concurrently,
    observe_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

BATCH_EMAIL_KEY = [BATCH_COL, "email"]
ROLE_CHECK_TABLES = (
    "crm_contacts",
    "erp_emails",
    "erp_persons",
    "leads",
    "lead_batches",
)
VERDICT_TABLES = ("lead_batches", "leads", "crm_contacts", "erp_persons")


def _read_lead_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["lead_batches"]


def validation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all quality checks on each batch and write the results. Failures never block a load."""
    results = validation.validate(_read_lead_batches(spark, data_dir), by=[BATCH_COL])
    return store_validation(
        results, f"{resolve_output_folder(spark, out_dir)}/validation"
    )


def validation_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_names: tuple[str, ...] = VERDICT_TABLES,
) -> DataFrame:
    """Write the pass/fail status, warnings and skipped checks for each table, per batch where applicable."""
    tables = ParquetTables(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir)

    def validate_table(name: str) -> DataFrame:
        df = tables.as_stored(name)
        results_dir = f"{output_folder}/table_validation/{name}"
        store_validation(
            validation.validate(df, by=[BATCH_COL] if BATCH_COL in df.columns else []),
            results_dir,
        )
        return read_verdict(spark, results_dir).select(
            F.lit(name).alias("tablename"), "*"
        )

    return union_by_name(
        *run_concurrently(
            spark, *(partial(validate_table, name) for name in table_names)
        )
    )


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every record whose email occurs more than once in its batch."""
    return flag_duplicates(
        _read_lead_batches(spark, data_dir).select("seq", *BATCH_EMAIL_KEY),
        BATCH_EMAIL_KEY,
        "seq",
    )


def priority_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by batch and email, preferring records from both sources, then the CRM, then the earliest."""
    batches = _read_lead_batches(spark, data_dir)
    duplicate_keys, observation = observe_metrics(
        find_duplicate_keys(batches, BATCH_EMAIL_KEY),
        rows=F.expr("zeroifnull(sum(occurrences))"),
    )
    if examples := validation.first_duplicate_emails(duplicate_keys, "email").collect():
        log.warning(
            "%d rows share an email, such as %s.",
            observation.get["rows"],
            [row.email for row in examples],
        )
    return first_per_key(batches, BATCH_EMAIL_KEY, [source_rank("source"), "seq"])


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's duplicate emails with their counts, numbered in key order with nulls last."""
    duplicate_keys = find_duplicate_keys(
        _read_lead_batches(spark, data_dir), BATCH_EMAIL_KEY
    )
    return with_row_number(
        checkpoint(duplicate_keys), BATCH_COL, [F.isnull("email"), "email"], "place"
    )


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two sample records for each of the first five duplicate emails per batch."""
    batches = _read_lead_batches(spark, data_dir)
    return validation.sample_duplicates(
        batches, find_duplicate_keys(batches, BATCH_EMAIL_KEY), "email", [BATCH_COL]
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record and column that violates a warehouse key or length constraint."""
    return constraints.find_violations(_read_lead_batches(spark, data_dir), LEADS_TABLE)


def flag_label_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose source label does not match their flags, with the expected label."""
    batches = _read_lead_batches(spark, data_dir).select(
        "seq", *BATCH_EMAIL_KEY, CRM_FLAG, ERP_FLAG, "source"
    )
    return validation.find_label_mismatches(
        batches, validation.infer_column_roles(batches.columns)
    )


def role_column_checks(
    spark: SparkSession, data_dir: str, table_names: tuple[str, ...] = ROLE_CHECK_TABLES
) -> DataFrame:
    """Infer the email, flag, opt-out and label columns of tables with any schema, and count their nulls."""
    tables = ParquetTables(spark, data_dir)
    dfs = run_concurrently(
        spark, *(partial(tables.as_stored, name) for name in table_names)
    )
    return union_by_name(
        *(
            validation.count_role_nulls(df).select(F.lit(name).alias("tablename"), "*")
            for name, df in zip(table_names, dfs)
        )
    )


def batch_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each field's fill rate across batches to detect upstream data loss."""
    not_blank_checks = {name: is_not_blank(name) for name in ("email", *LEAD_FIELDS)}
    counts = validation.count_checks(
        _read_lead_batches(spark, data_dir),
        {"total_rows": F.lit(True), **not_blank_checks},
        [BATCH_COL],
    )
    # The windows run on aggregated data, with only one row per batch and field.
    window_spec = f"PARTITION BY field ORDER BY {BATCH_COL}"
    over_prior_batches = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return counts.unpivot(
        [BATCH_COL, "total_rows"], None, "field", "filled_rows"
    ).selectExpr(
        BATCH_COL,
        "field",
        "total_rows",
        "filled_rows",
        "filled_rows / total_rows AS fill_rate",
        f"lag(filled_rows / total_rows) OVER ({window_spec}) AS previous_rate",
        f"sum(filled_rows) {over_prior_batches} / sum(total_rows) {over_prior_batches} AS baseline_rate",
    )
