"""Streaming jobs for CRM responses and contacts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import is_blank, match_key
from leadflow.functions.times import crm_instant
from leadflow.operators.consent import consent_register
from leadflow.operators.dedup import first_per_key
from leadflow.operators.validation import count_checks
from leadflow.sinks.tables import AppendTable, StoredTable
from leadflow.sources.crm import classify_records
from leadflow.sources.tables import ParquetTables
from leadflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    follow,
    materialize_aggregate,
    await_queries,
)
from leadflow.workspace import checkpoint, resolve_output_folder

QUALITY_WINDOW_DAYS = 7


def stream_crm_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CRM responses into a deduplicated table of contact versions.

    A version is keyed by ID and modification time. If an earlier response arrives late, its record
    is upserted over the one from the later response. Rejected rows go to a quarantine table.
    """
    folder = resolve_output_folder(spark, out_dir)
    responses_df = ParquetTables(spark, data_dir).stream(
        "crm_responses", pace.files_per_batch
    )

    records_df = classify_records(responses_df)
    version_key = ("id", "lastmodifieddate")
    order_cols = ("responseno", "recordno")
    versions_table = StoredTable(
        spark,
        f"{folder}/contact_versions",
        records_df.drop("reason", "body").schema,
        key=version_key,
    )
    quarantine_table = AppendTable(
        spark, f"{folder}/ingest_quarantine", records_df.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = checkpoint(batch_df)
        versions_table.amend(changes_df.filter("reason IS NULL").drop("reason", "body"))
        quarantine_table.append(changes_df.filter("reason IS NOT NULL"), batch_id)

    # Give each rejected row a unique key, so that one stream feeds both tables and parses each body once.
    keyed_df = records_df.withColumn(
        "refusal", F.when(F.isnotnull("reason"), F.struct(*order_cols))
    )
    deduplicated_df = first_per_key(
        keyed_df, [*version_key, "refusal"], order_cols
    ).drop("refusal")
    await_queries(
        follow(deduplicated_df, write_batch, f"{versions_table.path}_progress", pace)
    )
    return versions_table.read()


def stream_consent_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a do-not-call register in which a late row never overwrites a newer consent status."""
    contacts_df = ParquetTables(spark, data_dir).stream(
        "crm_contacts", pace.files_per_batch
    )
    return materialize_aggregate(
        consent_register(contacts_df),
        ("email",),
        f"{resolve_output_folder(spark, out_dir)}/consent_register",
        pace,
    )


def stream_contact_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count missing values, unnormalized emails and opt-outs over a seven-day sliding window of contact updates.

    Rows without a parseable timestamp are counted once, under a null window.
    """
    checks = {
        "contacts": F.lit(True),
        "no_email": is_blank("email"),
        "no_phone": is_blank("phone"),
        "unclean_email": match_key("email") != F.col("email"),
        "opted_out": F.col("donotcall"),
    }
    contacts_df = ParquetTables(spark, data_dir).stream(
        "crm_contacts", pace.files_per_batch
    )
    # Build the windows manually because F.window would drop rows with a null timestamp.
    window_starts_sql = ", ".join(
        f"date_sub(day, {days})" for days in range(QUALITY_WINDOW_DAYS)
    )
    windowed_df = contacts_df.withColumns(
        {**checks, "day": F.to_date(crm_instant())}
    ).selectExpr(
        f"explode_outer(IF(day IS NULL, NULL, array({window_starts_sql}))) AS window_start",
        *checks,
    )
    metrics_df = count_checks(
        windowed_df, {name: F.col(name) for name in checks}, ["window_start"]
    )
    return materialize_aggregate(
        metrics_df,
        ("window_start",),
        f"{resolve_output_folder(spark, out_dir)}/contact_quality",
        pace,
    )
