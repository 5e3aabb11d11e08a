"""CRM contact versions: consolidation, incremental merges and change tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import clean
from leadflow.operators import history
from leadflow.operators.conform import select_fields, union_by_name
from leadflow.operators.consolidate import MergeRules, match_sources, merge_matched
from leadflow.operators.joins import lookup_join
from leadflow.operators.profile import build_first_profiles
from leadflow.rules import LEAD_COLUMNS
from leadflow.schemas import CONTACT_COLUMNS
from leadflow.sinks.quarantine import Quarantine
from leadflow.sinks.tables import StoredTable
from leadflow.sources.crm import classify_records
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint, run_concurrently, resolve_output_folder

MAILING_COLUMNS = (
    "mailingstreet",
    "mailingcity",
    "mailingstate",
    "mailingpostalcode",
    "mailingcountry",
)


def best_value_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate contacts into one row per email with the latest non-blank value of each field."""
    fields = ("firstname", "lastname", "phone", "title", *MAILING_COLUMNS)
    return history.get_latest_field_values(
        ParquetTables(spark, data_dir)["crm_contacts"], fields
    )


def contact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes between consecutive versions of each contact."""
    fields = (
        "firstname",
        "lastname",
        "email",
        "phone",
        "title",
        "donotcall",
        *MAILING_COLUMNS,
    )
    return history.get_field_changes(
        ParquetTables(spark, data_dir)["crm_contacts"], fields
    )


def crm_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert an incremental CRM batch into the stored contacts, keeping the latest version of each id.

    Invalid responses and versions without an id are written to a quarantine table.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    contacts = StoredTable(
        spark, f"{folder}/current_contacts", initial=tables["crm_contacts"]
    )
    existing = contacts.read()
    incoming = checkpoint(classify_records(tables["crm_responses"]))
    merged, _ = run_concurrently(
        spark,
        lambda: contacts.publish(
            history.merge_contact_versions(existing, incoming.filter("reason IS NULL"))
        ),
        lambda: _quarantine_invalid_records(existing, incoming, folder),
    )
    return merged


def leads_incremental_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply an incremental CRM batch to the stored merged leads, and return the inserts, updates and deletes.

    Only the previous and current emails of changed contacts are re-merged, so ERP-only changes
    are picked up by the next full merge. The contacts are written last so that a retry after an
    interrupted refresh detects the same affected emails.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    incoming = checkpoint(classify_records(tables["crm_responses"]))
    profiles = build_first_profiles(tables)
    valid_incoming = incoming.filter("reason IS NULL")
    existing = tables["crm_contacts"]
    _quarantine_invalid_records(existing, incoming, folder)

    latest_existing = history.merge_contact_versions(
        existing, valid_incoming.limit(0)
    ).drop("outcome")
    contacts = StoredTable(
        spark, f"{folder}/refreshed_contacts", initial=latest_existing
    ).create()
    old_contacts = contacts.read()
    leads = StoredTable(
        spark,
        f"{folder}/refreshed_leads",
        initial=_merge_leads_by_lowest_id(old_contacts, profiles),
    ).create()

    new_contacts = checkpoint(
        history.merge_contact_versions(old_contacts, valid_incoming).drop("outcome")
    )
    affected_emails = checkpoint(
        history.get_affected_emails(old_contacts, new_contacts)
    )
    recomputed_leads = _merge_leads_by_lowest_id(
        lookup_join(
            new_contacts.withColumn("email", clean("email")),
            affected_emails,
            "email",
            "left_semi",
        ),
        lookup_join(
            profiles, affected_emails.toDF("emailaddress"), "emailaddress", "left_semi"
        ),
    )
    changes = StoredTable(spark, f"{folder}/lead_changes").publish(
        history.lead_changes(
            leads.read().join(affected_emails, "email", "left_semi"), recomputed_leads
        )
    )
    upserts = select_fields(changes.filter("action != 'delete'"), LEAD_COLUMNS)
    leads.publish(leads.read().join(changes, "email", "left_anti").unionByName(upserts))
    contacts.publish(new_contacts)
    return changes


def _merge_leads_by_lowest_id(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    rules = MergeRules(crm_order=("rank",), drop_blank_emails=True)
    matched = match_sources(
        contacts.sparkSession, contacts.withColumn("rank", F.col("id")), profiles, rules
    )
    return select_fields(merge_matched(matched), LEAD_COLUMNS)


def _quarantine_invalid_records(
    existing: DataFrame, incoming: DataFrame, folder: str
) -> None:
    """Quarantine invalid responses and any existing or incoming contact versions without an id."""
    seq_expr = "seq" if "seq" in existing.columns else "bigint(NULL) AS seq"
    without_id = existing.filter("id IS NULL OR id = ''").selectExpr(
        seq_expr, *CONTACT_COLUMNS, "'no_id' AS reason"
    )
    rejected = union_by_name(incoming.filter("reason IS NOT NULL"), without_id)
    Quarantine(existing.sparkSession, f"{folder}/quarantined_contacts").add(rejected)
