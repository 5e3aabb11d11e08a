"""Steps that read source data and conform it to the lead schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.text import clean
from leadflow.operators import conform
from leadflow.operators.consolidate import ERP_KEY_NAMES
from leadflow.rules import CRM, FIELD_MAPPING, RUN_TIME
from leadflow.sources.crm import extract_response_records
from leadflow.sources.tables import ParquetTables


def crm_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the record arrays of valid CRM responses into rows, including opt-outs."""
    return extract_response_records(ParquetTables(spark, data_dir)["crm_responses"])


def select_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("seq", "id", "name", "email", "phone"),
) -> DataFrame:
    """Select the requested contact fields."""
    return conform.select_fields(ParquetTables(spark, data_dir)["crm_contacts"], fields)


def drop_metadata(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = ("attributes", "Id", "Name"),
) -> DataFrame:
    """Extract the requested fields from CRM records and drop any API metadata fields."""
    return conform.drop_metadata(
        extract_response_records(
            ParquetTables(spark, data_dir)["crm_responses"], fields
        )
    )


def opt_out_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out opted-out contacts, keeping those with a null opt-out flag."""
    return conform.drop_opt_outs(ParquetTables(spark, data_dir)["crm_contacts"])


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each contact with the CRM source flags and label."""
    return conform.tag_source(ParquetTables(spark, data_dir)["crm_contacts"], CRM)


def resolve_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the email column in the ERP email table and rename it to the merge's join key."""
    return conform.resolve_key(
        ParquetTables(spark, data_dir)["erp_emails"], ERP_KEY_NAMES
    )


def map_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename contact columns to match the lead schema."""
    renames = {field.crm: field.name for field in FIELD_MAPPING}
    return conform.map_fields(ParquetTables(spark, data_dir)["crm_contacts"], renames)


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's raw email and the normalized value used for matching."""
    return ParquetTables(spark, data_dir)["crm_contacts"].select(
        "seq", "email", clean("email").alias("cleaned")
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union existing leads and pending records by column name, filling missing columns with nulls."""
    tables = ParquetTables(spark, data_dir)
    return conform.union_by_name(tables["leads"], tables["lead_batches"])


def audit_timestamps(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Set the audit timestamps of pending records to the run time."""
    return conform.stamp_run_time(
        ParquetTables(spark, data_dir)["lead_batches"], run_time
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the timestamps of pending records as strings with second precision."""
    return conform.format_timestamps(ParquetTables(spark, data_dir)["lead_batches"])
