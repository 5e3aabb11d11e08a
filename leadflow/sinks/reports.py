"""Persist validation reports and load results."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.validation import Validation
from leadflow.rules import BOTH, CRM, ERP
from leadflow.schemas import BIGINT, INT, TEXT, schema
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import LoadResult
from leadflow.sources.frames import from_records
from leadflow.workspace import run_concurrently

log = logging.getLogger(__name__)

VALIDATION_OUTPUTS = ("report", "verdict", "repeated_emails", "samples")

LOAD_REPORT = schema(
    batchno=INT,
    status=TEXT,
    records_processed=BIGINT,
    records_skipped=BIGINT,
    inserted=BIGINT,
    updated=BIGINT,
    records_affected=BIGINT,
    total_leads=BIGINT,
    both_leads=BIGINT,
    crm_leads=BIGINT,
    erp_leads=BIGINT,
    reason=TEXT,
)
_LABEL_COLUMNS = {BOTH: "both_leads", CRM: "crm_leads", ERP: "erp_leads"}


def store_validation(validation: Validation, folder: str) -> DataFrame:
    """Write the report, verdict, duplicate emails and samples, and return the stored report."""
    spark = validation.report.sparkSession
    outputs = {
        name: df
        for name in VALIDATION_OUTPUTS
        if (df := getattr(validation, name)) is not None
    }
    write_tasks = (
        partial(StoredTable(spark, f"{folder}/{name}").publish, df)
        for name, df in outputs.items()
    )
    report_df, *_ = run_concurrently(spark, *write_tasks)
    log.info(
        "Validation %s; the findings are in %s.",
        "passed" if validation.passed else "failed",
        folder,
    )
    return report_df


def read_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Read the verdict written to ``folder`` by ``store_validation``."""
    return StoredTable(spark, f"{folder}/verdict").read()


def store_load_results(results: Sequence[LoadResult], table: StoredTable) -> DataFrame:
    """Write load results as one row per batch, and return those rows."""
    records = [
        {
            **asdict(result),
            "records_affected": result.records_affected,
            **{
                column: result.source_counts[label]
                for label, column in _LABEL_COLUMNS.items()
            },
        }
        for result in results
    ]
    return table.publish(from_records(table.spark, records, LOAD_REPORT).coalesce(1))


def read_load_results(table: StoredTable) -> list[LoadResult]:
    """Read the results written by ``store_load_results``."""
    results = []
    for row in table.read().drop("records_affected").collect():
        fields = row.asDict()
        source_counts = {
            label: fields.pop(column) for label, column in _LABEL_COLUMNS.items()
        }
        results.append(LoadResult(**fields, source_counts=source_counts))
    return results
