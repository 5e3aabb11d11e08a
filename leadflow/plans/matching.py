"""Record linkage beyond exact emails: fallback keys, email typos and fuzzy name and address matching."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import (
    clean,
    is_not_blank,
    concat_null_safe,
    match_key,
    phone_key,
    squeeze,
)
from leadflow.operators.conform import union_by_name, with_email_key
from leadflow.operators.dedup import find_duplicate_keys
from leadflow.operators.joins import lookup_join
from leadflow.operators.profile import PERSON_ID_COL, linked_addresses
from leadflow.operators.similarity import (
    find_one_edit_pairs,
    cluster_similar_texts,
    find_similar_pairs,
)
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint

MATCH_RULES = ("email", "phone", "name_postal")


def _name_postal_key(postal_code_col: str) -> Column:
    key_columns = ("firstname", "lastname", postal_code_col)
    is_complete = (
        is_not_blank("firstname")
        & is_not_blank("lastname")
        & is_not_blank(postal_code_col)
    )
    return F.when(is_complete, F.array(*map(clean, key_columns)))


def _build_person_match_keys(erp: Tables) -> dict[str, DataFrame]:
    """Return ERP person IDs and match keys for each rule, with the key column named after the rule."""
    persons = erp["erp_persons"]
    key_sources = {
        "email": (erp["erp_emails"], match_key("emailaddress")),
        "phone": (erp["erp_phones"], phone_key("phonenumber")),
        "name_postal": (linked_addresses(erp), _name_postal_key("postalcode")),
    }
    return {
        rule: df.join(persons, PERSON_ID_COL).select(PERSON_ID_COL, key.alias(rule))
        for rule, (df, key) in key_sources.items()
    }


def fallback_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each contact to an ERP person by email, falling back to phone, then name and postal code.

    A rule applies only if it matches exactly one person. Each key is aggregated to its min and max
    person ID before the join, so a key shared by many persons does not cause fan-out.
    """
    tables = ParquetTables(spark, data_dir)
    contacts = tables["crm_contacts"].select(
        "seq",
        match_key("email").alias("email"),
        phone_key("phone").alias("phone"),
        _name_postal_key("mailingpostalcode").alias("name_postal"),
    )
    for rule, keys in _build_person_match_keys(tables).items():
        person_lookup = (
            keys.filter(F.isnotnull(rule))
            .groupBy(rule)
            .agg(
                F.min(PERSON_ID_COL).alias(f"{rule}_person"),
                (F.min(PERSON_ID_COL) == F.max(PERSON_ID_COL)).alias(f"{rule}_unique"),
            )
        )
        contacts = lookup_join(contacts, person_lookup, rule)

    rule_cases = " ".join(f"WHEN {rule}_unique THEN '{rule}'" for rule in MATCH_RULES)
    person_id_cases = " ".join(
        f"WHEN {rule}_unique THEN {rule}_person" for rule in MATCH_RULES
    )
    is_ambiguous = " OR ".join(f"NOT {rule}_unique" for rule in MATCH_RULES)
    return contacts.selectExpr(
        "seq",
        f"CASE {rule_cases} WHEN {is_ambiguous} THEN 'ambiguous' ELSE 'none' END AS matched_by",
        f"CASE {person_id_cases} END AS {PERSON_ID_COL}",
    )


def email_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each CRM email missing from the ERP, list the ERP emails at edit distance 1 (including transpositions)."""
    tables = ParquetTables(spark, data_dir)
    raw_emails = union_by_name(
        tables["crm_contacts"].selectExpr("email", "false AS in_erp"),
        tables["erp_emails"].selectExpr("emailaddress AS email", "true AS in_erp"),
    )
    emails = checkpoint(
        with_email_key(raw_emails)
        .groupBy("email")
        .agg(F.expr("bool_or(in_erp) AS in_erp"))
    )
    pairs = find_one_edit_pairs(
        emails.filter("NOT in_erp").selectExpr("email AS crm_email"),
        emails.filter("in_erp").selectExpr("email AS erp_email"),
    )
    # Window partitions stay small: candidates per email are bounded by email length times alphabet size.
    return pairs.withColumn(
        "candidates", F.expr("count(*) OVER (PARTITION BY crm_email)")
    )


def _build_lead_texts(leads: DataFrame) -> DataFrame:
    """Concatenate name, address and city into a normalised string for leads with a name and an address."""
    text = squeeze(concat_null_safe(" ", "fullname", "address", "city"))
    eligible_leads = leads.filter(is_not_blank("fullname") & is_not_blank("address"))
    return eligible_leads.select(F.col("leadid").alias("id"), text.alias("text"))


def approx_similar_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate lead pairs by fuzzy matching on name, address and city."""
    pairs = find_similar_pairs(
        _build_lead_texts(ParquetTables(spark, data_dir)["leads"])
    )
    return pairs.toDF("leadid_a", "leadid_b", "similarity")


def similar_lead_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate leads, returning one row per lead regardless of how many duplicates it has."""
    members = checkpoint(
        cluster_similar_texts(
            _build_lead_texts(ParquetTables(spark, data_dir)["leads"])
        )
    )
    members_with_size = lookup_join(
        members, find_duplicate_keys(members, "group_id"), "group_id", "inner"
    )
    return members_with_size.selectExpr(
        "id AS leadid", "group_id", "occurrences AS group_size"
    )
