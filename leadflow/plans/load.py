"""Jobs that load lead records into the warehouse table and maintain it.

Jobs use the read-only ``leads`` table in the input folder as their initial state and write under
``out_dir``. Rerunning with the same ``out_dir`` continues from the previously written table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import history, repair
from leadflow.operators.conform import drop_blank_keys, union_by_name
from leadflow.operators.consolidate import consolidate_leads
from leadflow.operators.constraints import BATCH_COL, with_rejection_reason
from leadflow.operators.dedup import last_per_key
from leadflow.operators.profile import build_first_profiles
from leadflow.operators.upsert import (
    get_latest_records,
    preview_changes,
    upsert_preserving,
)
from leadflow.rules import ADDRESS_FIELDS, LEAD_FIELDS, PROVENANCE_COLUMNS, RUN_TIME
from leadflow.sinks.export import export_json
from leadflow.sinks.quarantine import Quarantine
from leadflow.sinks.reports import store_load_results
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import run_concurrently, resolve_output_folder

# A change in any of these fields creates a new version of a lead.
TRACKED_FIELDS = ("fullname", "phone", *ADDRESS_FIELDS, "source")


def open_warehouse(tables: ParquetTables, folder: str) -> Warehouse:
    """Open the warehouse in ``folder``, seeded from the input ``leads`` if its table does not exist yet."""
    return Warehouse(tables.spark, folder, initial=tables["leads"])


def load_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each batch atomically by email and return the table, preserving existing lead IDs."""
    tables = ParquetTables(spark, data_dir)
    warehouse = open_warehouse(tables, resolve_output_folder(spark, out_dir))
    warehouse.load(tables["lead_batches"])
    return warehouse.read()


def leads_first_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Create the warehouse table and load it from both sources; a rejected batch leaves it empty."""
    tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse(spark, resolve_output_folder(spark, out_dir))
    warehouse.table.create()
    warehouse.load(
        consolidate_leads(
            spark,
            tables["crm_contacts"],
            build_first_profiles(tables),
            run_time=run_time,
        )
    )
    return warehouse.read()


def load_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the batches and report the status, row counts and post-load table totals for each.

    The stored report also includes the reason for every warning and failure.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    results = open_warehouse(tables, folder).load(tables["lead_batches"])
    return store_load_results(
        results, StoredTable(spark, f"{folder}/load_report")
    ).drop("reason")


def load_with_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid records of every batch, quarantine the rest, and return each record's outcome."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    warehouse = open_warehouse(tables, folder)
    existing_emails = warehouse.read().select("email")

    staged = warehouse.staging.publish(
        with_rejection_reason(tables["lead_batches"], warehouse.spec)
    )
    accepted = staged.filter("reason IS NULL")
    rejected = staged.filter("reason IS NOT NULL")
    quarantine = Quarantine(spark, f"{folder}/quarantine")
    run_concurrently(
        spark, lambda: quarantine.add(rejected), lambda: warehouse.publish(accepted)
    )

    # Each email has at most one existing row and at most one accepted record per batch.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY email ORDER BY {BATCH_COL} NULLS FIRST)"
    )
    loaded = union_by_name(
        accepted.select("seq", BATCH_COL, "email"), existing_emails
    ).selectExpr("*", f"IF({row_number_expr} = 1, 'inserted', 'updated') AS outcome")
    return loaded.filter("seq IS NOT NULL").union(
        rejected.select("seq", BATCH_COL, "email", "reason")
    )


def preserving_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert without overwriting values with blanks, clearing source flags or changing creation dates."""
    tables = ParquetTables(spark, data_dir)
    warehouse = open_warehouse(tables, resolve_output_folder(spark, out_dir))
    return warehouse.table.publish(
        upsert_preserving(warehouse.read(), tables["lead_batches"], warehouse.spec)
    )


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns the latest pending record per email would change or clear (dry run)."""
    tables = ParquetTables(spark, data_dir)
    compared_columns = (*LEAD_FIELDS, *PROVENANCE_COLUMNS)
    pending = get_latest_records(
        tables["lead_batches"].selectExpr("seq", "email", *compared_columns)
    )
    return preview_changes(tables["leads"], pending, compared_columns)


def lead_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each lead, with validity ranges expressed as batch numbers."""
    tables = ParquetTables(spark, data_dir)
    records = drop_blank_keys(tables["lead_batches"]).selectExpr(
        "seq", BATCH_COL, "email", *TRACKED_FIELDS
    )
    states = union_by_name(
        last_per_key(records, [BATCH_COL, "email"], ["seq"]).drop("seq"),
        tables["leads"].selectExpr("email", *TRACKED_FIELDS),
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/lead_history")
    return table.publish(history.build_version_ranges(states, "email", TRACKED_FIELDS))


def merge_case_variant_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge leads whose emails differ only in case or padding, and map retired IDs to surviving IDs."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    warehouse = open_warehouse(tables, folder)
    leads = warehouse.read()
    # Write the ID mapping first and never remove entries, so every retired ID stays traceable.
    StoredTable(spark, f"{folder}/retired_ids", key=("retired_leadid",)).amend(
        repair.retired_ids(leads)
    )
    return warehouse.keep_only(repair.merge_email_variants(leads))


def leads_text_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the leads as JSON Lines with string timestamps, and return the export as read back."""
    return export_json(
        ParquetTables(spark, data_dir)["leads"],
        f"{resolve_output_folder(spark, out_dir)}/export",
    )
