"""Steps that match and merge CRM and ERP records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_label
from leadflow.operators import consolidate, dedup
from leadflow.operators.conform import drop_opt_outs, select_fields
from leadflow.operators.consolidate import MergeRules, merge_matched
from leadflow.operators.profile import get_first_profile_keys, build_first_profiles
from leadflow.plans.merge import count_keys_by_source, match_contacts_to_profiles
from leadflow.rules import CRM_FLAG, ERP_FLAG, LEAD_COLUMNS, LEAD_FIELDS
from leadflow.sources.tables import ParquetTables


def _match_source_ids(tables: ParquetTables) -> DataFrame:
    contacts = tables["crm_contacts"]
    customers = get_first_profile_keys(tables)
    return consolidate.match_sources(
        tables.spark, contacts, customers, MergeRules(fields=())
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop opt-outs and deduplicate contacts by normalized email, keeping the entire first row."""
    contacts = consolidate.conform_contacts(
        spark, ParquetTables(spark, data_dir)["crm_contacts"]
    )
    return dedup.first_per_key(drop_opt_outs(contacts), "email", ["seq"])


def keys_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails present in both sources."""
    return (
        count_keys_by_source(ParquetTables(spark, data_dir))
        .filter("crm_rows > 0 AND customers > 0")
        .select("email")
    )


def keys_in_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails present in only one source, with that source's label."""
    found_in = source_label(F.expr("crm_rows > 0"), F.expr("customers > 0"))
    unmatched_keys = count_keys_by_source(ParquetTables(spark, data_dir)).filter(
        "crm_rows = 0 OR customers = 0"
    )
    return unmatched_keys.select("email", found_in.alias("found_in"))


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM contact ID and ERP customer ID matched for each email."""
    return _match_source_ids(ParquetTables(spark, data_dir)).select(
        "email", "crm.id", "erp.customerid"
    )


def field_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared fields for each email after applying the survivorship rules."""
    return select_fields(
        merge_matched(match_contacts_to_profiles(ParquetTables(spark, data_dir))),
        ["email", *LEAD_FIELDS],
    )


def provenance_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both source flags and the source label for each email."""
    merged = merge_matched(_match_source_ids(ParquetTables(spark, data_dir)))
    return merged.select("email", CRM_FLAG, ERP_FLAG, "source")


def source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source record ID for each email."""
    return merge_matched(_match_source_ids(ParquetTables(spark, data_dir))).select(
        "email", "sourceid"
    )


def optional_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build leads from ERP data only, simulating an unavailable CRM."""
    return select_fields(
        consolidate.consolidate_leads(
            spark, None, build_first_profiles(ParquetTables(spark, data_dir))
        ),
        LEAD_COLUMNS,
    )


def missing_key_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contacts with an ERP table that has no email column, falling back to CRM-only leads."""
    tables = ParquetTables(spark, data_dir)
    return select_fields(
        consolidate.consolidate_leads(
            spark, tables["crm_contacts"], tables["erp_persons"]
        ),
        LEAD_COLUMNS,
    )
