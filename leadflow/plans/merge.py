"""Jobs that merge CRM and ERP records into leads and report on source overlap, lineage and conflicts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_label
from leadflow.functions.text import clean
from leadflow.operators import survivorship
from leadflow.operators.conform import (
    drop_opt_outs,
    format_timestamps,
    select_fields,
    union_by_name,
)
from leadflow.operators.consolidate import (
    DEFAULT_RULES,
    MergeRules,
    match_sources,
    merge_matched,
    source_count_aggregates,
    union_sources,
    consolidate_leads,
)
from leadflow.operators.profile import (
    customer_email_counts,
    build_customer_profiles,
    build_first_profiles,
)
from leadflow.operators.tallies import count_by_category
from leadflow.rules import CRM_FLAG, ERP_FLAG, LEAD_COLUMNS, LEAD_FIELDS, RUN_TIME
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import observe_metrics, resolve_output_folder

log = logging.getLogger(__name__)


def store_leads(leads: DataFrame, table: StoredTable) -> DataFrame:
    """Write merged leads and log how many came from both sources, the CRM only and the ERP only."""
    observed_leads, source_counts = observe_metrics(leads, **source_count_aggregates())
    stored = table.publish(observed_leads)
    log.info("Merged leads: %s", source_counts.get)
    return stored


def match_contacts_to_profiles(
    tables: ParquetTables, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Match the stored CRM contacts to ERP profiles using ``match_sources``."""
    return match_sources(
        tables.spark, tables["crm_contacts"], build_first_profiles(tables), rules
    )


def count_keys_by_source(tables: Tables) -> DataFrame:
    """Count contactable ``crm_rows`` and ERP ``customers`` for each match key."""
    contacts = drop_opt_outs(tables["crm_contacts"]).select(
        clean("email").alias("email"), F.lit(1).alias("contact")
    )
    return (
        union_by_name(contacts, customer_email_counts(tables))
        .groupBy("email")
        .agg(
            F.expr("count(contact) AS crm_rows"),
            F.expr("zeroifnull(sum(customers)) AS customers"),
        )
    )


def unified_leads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge contacts and customers into one lead per email, preferring CRM values and falling back to the ERP."""
    tables = ParquetTables(spark, data_dir)
    profiles = build_first_profiles(tables, run_time, with_orders=True)
    leads = consolidate_leads(
        spark, tables["crm_contacts"], profiles, MergeRules(fields=None), run_time
    )
    return store_leads(
        format_timestamps(leads),
        StoredTable(spark, f"{resolve_output_folder(spark, out_dir)}/merged"),
    )


def consent_safe_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge on normalised emails and suppress opted-out contacts from both sources."""
    rules = MergeRules(
        clean_erp_emails=True, suppress_opt_outs=True, drop_blank_emails=True
    )
    return select_fields(
        merge_matched(
            match_contacts_to_profiles(ParquetTables(spark, data_dir), rules)
        ),
        LEAD_COLUMNS,
    )


def stacked_sources(
    spark: SparkSession, data_dir: str, rules: MergeRules = DEFAULT_RULES
) -> DataFrame:
    """Union all rows of both sources under the shared column names, before any filtering or merging."""
    tables = ParquetTables(spark, data_dir)
    shared_columns = ["source", CRM_FLAG, ERP_FLAG, "email", *LEAD_FIELDS, "title"]
    source_specific_columns = [
        "seq",
        "id",
        "donotcall",
        "customerid",
        "phonetype",
        "territory",
        "totalorders",
    ]
    unioned = union_sources(
        spark, tables["crm_contacts"], build_customer_profiles(tables), rules
    )
    return select_fields(
        unioned,
        [
            name
            for name in shared_columns + source_specific_columns
            if name in unioned.columns
        ],
    )


def email_source_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each email by whether the merge finds it in both sources, the CRM only or the ERP only."""
    found_in = source_label(F.expr("crm_rows > 0"), F.expr("customers > 0"))
    membership = count_keys_by_source(ParquetTables(spark, data_dir))
    return membership.select(
        "email", found_in.alias("found_in"), "crm_rows", "customers"
    )


def key_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email overlap between the sources, using raw ERP emails (the default) and normalised ones."""
    key_variants = ("raw", "cleaned")
    conditions = {
        "in_both": "in_crm AND in_erp",
        "crm_only": "NOT in_erp",
        "erp_only": "NOT in_crm",
    }
    # CRM keys are already normalised, so normalising all keys only affects the ERP keys.
    keys = (
        count_keys_by_source(ParquetTables(spark, data_dir))
        .withColumns({"raw": F.col("email"), "cleaned": clean("email")})
        .unpivot(["crm_rows", "customers"], list(key_variants), "erp_keys", "key")
        .groupBy("erp_keys", "key")
        .agg(
            F.expr("max(crm_rows) > 0 AS in_crm"),
            F.expr("max(customers) > 0 AS in_erp"),
        )
    )
    return count_by_category(
        keys,
        "erp_keys",
        key_variants,
        {name: F.expr(condition) for name, condition in conditions.items()},
    )


def field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the CRM value, ERP value and selected source for each field of leads found in both sources."""
    fields = (*LEAD_FIELDS, "title")
    return survivorship.build_field_lineage(
        match_contacts_to_profiles(
            ParquetTables(spark, data_dir), MergeRules(fields=fields)
        ),
        fields,
    )


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per field how often the sources match, differ only in case or whitespace, or conflict."""
    matched = match_contacts_to_profiles(
        ParquetTables(spark, data_dir), MergeRules(drop_blank_emails=True)
    )
    return survivorship.count_field_conflicts(matched, LEAD_FIELDS)


def whole_address_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most complete address for each lead, taking all address fields from a single source."""
    return survivorship.select_most_complete_address(
        match_contacts_to_profiles(
            ParquetTables(spark, data_dir), MergeRules(drop_blank_emails=True)
        )
    )
