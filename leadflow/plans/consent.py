"""Opt-out compliance: leak detection, lead purging and suppression screening."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import match_key
from leadflow.functions.times import month_start
from leadflow.operators.bloom import BloomFilter
from leadflow.operators.conform import drop_blank_keys, with_email_key
from leadflow.operators.consent import (
    consent_register,
    opted_out_emails,
    orders_with_consent,
)
from leadflow.operators.joins import flag_members, lookup_join, tiled_join
from leadflow.operators.profile import (
    PERSON_ID_COL,
    person_accounts,
    person_email_keys,
    select_person_ids,
)
from leadflow.plans.load import open_warehouse
from leadflow.sinks.tables import StoredTable
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint_with_metrics, resolve_output_folder

log = logging.getLogger(__name__)


def opt_out_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who opted out in the CRM but could be reloaded as leads through an ERP account."""
    tables = ParquetTables(spark, data_dir)
    opted_out = (
        with_email_key(tables["crm_contacts"])
        .groupBy("email")
        .agg(
            F.expr("count_if(donotcall) AS opt_out_rows"),
            F.expr("count_if(donotcall IS NOT TRUE) AS other_crm_rows"),
        )
        .filter("opt_out_rows > 0")
    )
    emails = flag_members(
        opted_out, with_email_key(tables["leads"]), "email", "in_leads"
    )
    persons = lookup_join(
        person_email_keys(tables["erp_emails"]), emails, "email", "inner"
    )
    flagged_persons = flag_members(
        persons,
        drop_blank_keys(tables["erp_phones"], "phonenumber"),
        PERSON_ID_COL,
        "has_phone",
    )
    person_ids = select_person_ids(tables, "erp_emails", "erp_customers")
    leaks = tiled_join(
        [flagged_persons, person_accounts(tables)], PERSON_ID_COL, sized_by=person_ids
    )
    return leaks.select(
        "email", "customerid", "opt_out_rows", "other_crm_rows", "has_phone", "in_leads"
    )


def purge_opted_out_leads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete leads whose latest consent status is opted out, matching on normalized email, and return the rest."""
    tables = ParquetTables(spark, data_dir)
    warehouse = open_warehouse(tables, resolve_output_folder(spark, out_dir))
    opt_outs = (
        consent_register(tables["crm_contacts"])
        .filter("donotcall")
        .selectExpr("email AS key")
    )
    remaining = lookup_join(
        warehouse.read().withColumn("key", match_key("email")),
        opt_outs,
        "key",
        "left_anti",
    )
    return warehouse.keep_only(remaining.drop("key"))


def consent_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly orders and customers by consent status as of the order time."""
    consent = "CASE donotcall WHEN true THEN 'opted_out' WHEN false THEN 'contactable' ELSE 'unknown' END AS consent"
    return (
        orders_with_consent(ParquetTables(spark, data_dir))
        .groupBy(month_start("orderdate").alias("order_month"), F.expr(consent))
        .agg(
            F.expr("count(*) AS totalorders"),
            F.expr("count(DISTINCT customerid) AS customers"),
        )
    )


def approx_suppression_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the opt-out list as a Bloom filter with no plaintext emails, and screen the leads against it.

    There are no false negatives; rare false positives suppress leads that have not opted out.
    """
    tables = ParquetTables(spark, data_dir)
    opt_outs, metrics = checkpoint_with_metrics(
        opted_out_emails(tables["crm_contacts"]), emails=F.count("*")
    )
    bloom = BloomFilter.build(opt_outs, "email", metrics["emails"])
    stored_blocks = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/suppression_filter"
    ).publish(bloom.blocks)
    log.info(
        "The suppression filter holds %d emails in %d bytes.",
        metrics["emails"],
        bloom.size_bytes,
    )

    leads = tables["leads"].select("leadid", "email", match_key("email").alias("key"))
    return (
        BloomFilter(stored_blocks, bloom.block_count)
        .screen(leads, "key", "suppressed")
        .drop("key")
    )
