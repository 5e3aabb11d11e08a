"""Deduplicate stored leads whose emails are equal after cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_label, source_rank
from leadflow.functions.text import clean
from leadflow.operators.conform import select_fields
from leadflow.operators.joins import lookup_join
from leadflow.rules import CRM_FLAG, ERP_FLAG, LEAD_FIELDS, LEADS_TABLE


def merge_email_variants(leads: DataFrame) -> DataFrame:
    """Merge leads into one row per cleaned email, keeping the lowest id and adding a ``merged_leads`` count.

    Each field takes its first non-empty value, ordered by source rank and then by id.
    """
    source_flags = (CRM_FLAG, ERP_FLAG)
    merged = (
        leads.withColumns(
            {"email": clean("email"), "rank": F.struct(source_rank("source"), "leadid")}
        )
        .groupBy("email")
        .agg(
            F.expr("min(leadid) AS leadid"),
            *(
                F.expr(f"min_by({name}, IF({name} != '', rank, NULL)) AS {name}")
                for name in (*LEAD_FIELDS, "sourceid")
            ),
            *(F.expr(f"bool_or({flag}) IS TRUE AS {flag}") for flag in source_flags),
            F.expr("min(createddate) AS createddate"),
            F.expr("max(modifieddate) AS modifieddate"),
            F.expr("count(*) AS merged_leads"),
        )
        .withColumn("source", source_label(*source_flags))
    )
    return select_fields(merged, [*LEADS_TABLE.schema.names, "merged_leads"])


def retired_ids(leads: DataFrame) -> DataFrame:
    """Map each ``retired_leadid`` removed by ``merge_email_variants`` to its surviving ``leadid``."""
    lead_emails = leads.select(
        clean("email").alias("email"), F.col("leadid").alias("retired_leadid")
    )
    survivors = (
        lead_emails.groupBy("email")
        .agg(F.expr("min(retired_leadid) AS leadid"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    id_mapping = lookup_join(lead_emails, survivors, "email", "inner")
    return id_mapping.filter("retired_leadid != leadid").select(
        "retired_leadid", "leadid"
    )
