"""Streaming jobs that maintain lead tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import null_if_blank
from leadflow.operators.conform import select_fields
from leadflow.operators.consolidate import MergeRules, match_sources, merge_matched
from leadflow.operators.dedup import last_per_key
from leadflow.operators.profile import build_first_profiles
from leadflow.operators.upsert import drop_stale_records
from leadflow.plans.load import open_warehouse
from leadflow.rules import LEAD_COLUMNS, LEADS_TABLE, TableSpec
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables
from leadflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    follow,
    materialize_aggregate,
    await_queries,
)
from leadflow.workspace import checkpoint, resolve_output_folder


def stream_unified_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally merge incoming contacts into a leads table seeded with the ERP leads.

    The ERP profiles are streamed once and kept in the state store, so the cost of a micro-batch
    depends only on the contacts in it.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    rules = MergeRules(drop_blank_emails=True)
    profiles_df = build_first_profiles(tables)
    projected_df = select_fields(profiles_df, rules.erp_columns(profiles_df.columns))
    profiles_table = StoredTable(
        spark, f"{folder}/standing_profiles", initial=projected_df
    ).create()
    contacts_df = tables.stream("crm_contacts", pace.files_per_batch)
    leads_df = merge_matched(
        match_sources(spark, contacts_df, profiles_table.stream(), rules)
    )
    return materialize_aggregate(
        select_fields(leads_df, LEAD_COLUMNS), ("email",), f"{folder}/live_leads", pace
    )


def stream_lead_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert a feed of lead records so that a late record never overwrites a newer one.

    The running count of records skipped for a blank email is stored in the ``skipped_records`` table.
    """
    tables, folder = ParquetTables(spark, data_dir), resolve_output_folder(
        spark, out_dir
    )
    warehouse = open_warehouse(tables, folder)
    skipped_table = StoredTable(spark, f"{folder}/skipped_records", key=("reason",))

    def advance_id_floor(spec: TableSpec, leads_df: DataFrame) -> TableSpec:
        return replace(
            spec,
            id_floor=leads_df.selectExpr(
                f"greatest(max({spec.id_column}), {spec.id_floor})"
            ).first()[0],
        )

    # The stream is the table's only writer, so scan for the maximum ID once and then track it incrementally.
    spec = advance_id_floor(warehouse.spec, warehouse.read())

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal spec
        checkpointed_df = checkpoint(batch_df)
        skipped_table.amend(
            checkpointed_df.filter("email IS NULL").selectExpr(
                "'no_email' AS reason", "arrivals AS records"
            )
        )
        changes_df = drop_stale_records(
            warehouse.read(), checkpointed_df.filter("email IS NOT NULL"), spec
        )
        warehouse.table.amend(changes_df)
        spec = advance_id_floor(spec, changes_df)

    feed_df = tables.stream("lead_batches", pace.files_per_batch)
    # All blank emails share the null key, whose aggregation state counts them exactly once across restarts.
    records_df = select_fields(
        feed_df, ["seq", *LEADS_TABLE.loadable(feed_df.columns)]
    ).withColumn("email", null_if_blank("email"))
    latest_df = last_per_key(
        records_df, "email", ["modifieddate", "seq"], arrivals=F.count("*")
    )
    await_queries(follow(latest_df, upsert_batch, f"{folder}/leads_progress", pace))
    return warehouse.read()
