"""Individual load steps for the pending batches."""

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.conform import drop_blank_keys
from leadflow.operators.consolidate import source_count_aggregates
from leadflow.operators.constraints import BATCH_COL, count_batch_violations
from leadflow.operators.ids import assign_ids
from leadflow.operators.upsert import get_latest_records, upsert
from leadflow.plans.load import open_warehouse
from leadflow.rules import LEADS_TABLE
from leadflow.sinks.warehouse import select_load_columns
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import resolve_output_folder


def valid_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out records with a null or blank email key."""
    return drop_blank_keys(ParquetTables(spark, data_dir)["lead_batches"])


def project_load_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loadable columns in warehouse schema order."""
    return select_load_columns(ParquetTables(spark, data_dir)["lead_batches"])


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per batch that would be skipped or would cause the batch to be rejected."""
    return count_batch_violations(
        ParquetTables(spark, data_dir)["lead_batches"], LEADS_TABLE
    ).drop("id_span")


def create_target_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the warehouse table from the stored leads if it does not exist, and return its rows."""
    return (
        open_warehouse(
            ParquetTables(spark, data_dir), resolve_output_folder(spark, out_dir)
        )
        .table.create()
        .read()
    )


def staging_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the pending batches and return its rows."""
    tables = ParquetTables(spark, data_dir)
    return open_warehouse(tables, resolve_output_folder(spark, out_dir)).stage(
        tables["lead_batches"]
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new pending email a unique surrogate key greater than all existing IDs."""
    tables = ParquetTables(spark, data_dir)
    pending_emails = drop_blank_keys(tables["lead_batches"]).select("email").distinct()
    return assign_ids(
        pending_emails.join(tables["leads"], "email", "left_anti"),
        tables["leads"],
        LEADS_TABLE,
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the latest record per email, without writing it."""
    tables = ParquetTables(spark, data_dir)
    return upsert(tables["leads"], get_latest_records(tables["lead_batches"]))


def atomic_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each pending batch atomically, in order, rejecting any batch with an invalid value."""
    tables = ParquetTables(spark, data_dir)
    warehouse = open_warehouse(tables, resolve_output_folder(spark, out_dir))
    staged = warehouse.stage(tables["lead_batches"])
    for (batch_number,) in sorted(staged.select(BATCH_COL).distinct().collect()):
        warehouse.publish(staged.filter(f"{BATCH_COL} = {batch_number}"))
    return warehouse.read()


def target_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored leads, in total and per source label."""
    return ParquetTables(spark, data_dir)["leads"].agg(
        *(agg_expr.alias(name) for name, agg_expr in source_count_aggregates().items())
    )
