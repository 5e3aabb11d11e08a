"""Campaign target lists and metrics built from leads and their order history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_rank
from leadflow.functions.text import is_not_blank, match_key, phone_key, squeeze
from leadflow.functions.times import month_start, months_between, timestamp_literal
from leadflow.operators.consent import get_person_consent_flags
from leadflow.operators.dedup import first_per_key, top_n_per_group
from leadflow.operators.joins import lookup_join
from leadflow.operators.orders import (
    compute_order_metrics,
    order_summary,
    with_order_summary,
)
from leadflow.operators.profile import PERSON_ID_COL, person_email_keys, with_territory
from leadflow.operators.tallies import roll_up, with_rank_scores
from leadflow.rules import RUN_TIME
from leadflow.sources.tables import ParquetTables
from leadflow.workspace import checkpoint

TODAY = RUN_TIME.date()
MAX_SCORE = 5


def lead_order_activity(
    spark: SparkSession, data_dir: str, year: int = TODAY.year - 1
) -> DataFrame:
    """Enrich each lead with order metrics aggregated over all ERP accounts that share its email."""
    tables = ParquetTables(spark, data_dir)
    year_orders_col = f"orders_{year}"
    count_cols = ["accounts", "totalorders", year_orders_col]
    agg_exprs = [
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols),
        F.expr("min(firstorderdate) AS firstorderdate"),
        F.expr("max(lastorderdate) AS lastorderdate"),
    ]
    accounts = tables["erp_customers"].selectExpr(
        "customerid", f"personid AS {PERSON_ID_COL}", "1 AS accounts"
    )
    year_aggs = {year_orders_col: F.expr(f"count_if(year(orderdate) = {year})")}
    per_person = (
        with_order_summary(accounts, tables["erp_orders"], **year_aggs)
        .groupBy(PERSON_ID_COL)
        .agg(*agg_exprs)
    )
    per_email = (
        lookup_join(
            person_email_keys(tables["erp_emails"]), per_person, PERSON_ID_COL, "inner"
        )
        .groupBy(F.col("email").alias("key"))
        .agg(*agg_exprs)
    )
    leads = tables["leads"].select(
        "leadid", "email", "source", match_key("email").alias("key")
    )
    return lookup_join(leads, per_email, "key").drop("key").fillna(0, count_cols)


def territory_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with an email, in the CRM and opted out, rolled up by territory, country and grand total."""
    tables = ParquetTables(spark, data_dir)
    customers = with_territory(
        with_order_summary(tables["erp_customers"], tables["erp_orders"]),
        tables["erp_lookups"],
    )
    return roll_up(
        lookup_join(customers, get_person_consent_flags(tables), "personid"),
        {"countryregioncode": "country", "territory": "territory"},
        [
            F.expr("count(customerid) AS customers"),
            F.expr("count(in_crm) AS with_email"),
            F.expr("count_if(in_crm) AS in_crm"),
            F.expr("count_if(opted_out) AS opted_out"),
            F.expr("zeroifnull(sum(totalorders)) AS totalorders"),
        ],
    )


def recency_frequency_scores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Score customers from 1 to 5 on order recency and frequency; ties get the same score."""
    tables = ParquetTables(spark, data_dir)
    customers = checkpoint(
        compute_order_metrics(tables["erp_customers"], tables["erp_orders"], today)
    )
    rank_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
    }
    # Both have low cardinality: days are bounded by the date range, and n orders yield < sqrt(2n) distinct counts.
    return with_rank_scores(
        customers.select("customerid", "recency_days", "frequency"),
        rank_exprs,
        MAX_SCORE,
    )


def win_back_call_list(
    spark: SparkSession,
    data_dir: str,
    lapsed_before: date = date(TODAY.year - 1, 1, 1),
    per_territory: int = 100,
) -> DataFrame:
    """Return each territory's top lapsed customers by order count who have a valid phone and have not opted out."""
    tables = ParquetTables(spark, data_dir)
    lapsed = order_summary(tables["erp_orders"]).filter(
        F.col("lastorderdate") < timestamp_literal(lapsed_before)
    )
    phones = (
        tables["erp_phones"]
        .filter(F.isnotnull(phone_key("phonenumber")))
        .groupBy(PERSON_ID_COL)
        .agg(F.expr("min(phonenumber) AS phonenumber"))
    )
    contactable = (
        tables["erp_persons"]
        .join(phones, PERSON_ID_COL)
        .selectExpr(
            f"{PERSON_ID_COL} AS personid", "firstname", "lastname", "phonenumber"
        )
        .join(
            get_person_consent_flags(tables).filter("opted_out"),
            "personid",
            "left_anti",
        )
    )
    candidates = lookup_join(
        tables["erp_customers"].join(lapsed, "customerid"),
        contactable,
        "personid",
        "inner",
    )
    order_by = [F.desc("totalorders"), F.desc("lastorderdate"), "customerid"]
    return top_n_per_group(
        candidates, "territoryid", order_by, per_territory, "place"
    ).select(
        "territoryid",
        "place",
        "customerid",
        "firstname",
        "lastname",
        "phonenumber",
        "totalorders",
        "lastorderdate",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention per first-order cohort, segmented by whether the customer is in the CRM."""
    tables = ParquetTables(spark, data_dir)
    customers = lookup_join(
        tables["erp_customers"], get_person_consent_flags(tables), "personid"
    ).selectExpr("customerid", "in_crm IS TRUE AS in_crm")
    # In both windows, each partition has at most one row per month.
    return (
        tables["erp_orders"]
        .filter("orderdate IS NOT NULL")
        .select("customerid", month_start("orderdate").alias("month"))
        .distinct()
        .join(customers, "customerid")
        .withColumn("cohort", F.expr("min(month) OVER (PARTITION BY customerid)"))
        .groupBy(
            "cohort", "in_crm", months_between("cohort", "month").alias("months_since")
        )
        .agg(F.expr("count(*) AS active_customers"))
        .withColumn(
            "cohort_size",
            F.expr("max(active_customers) OVER (PARTITION BY cohort, in_crm)"),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
    )


def household_mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate leads by postal address so that each household gets one letter."""
    household_key = ["address", "postalcode", "country"]
    addressee_cols = ["leadid", "email", "fullname", "city"]
    mailable_leads = (
        ParquetTables(spark, data_dir)["leads"]
        .filter(is_not_blank("address") & is_not_blank("postalcode"))
        .select(
            *(squeeze(name).alias(name) for name in household_key),
            *addressee_cols,
            "source",
        )
        .fillna("", "country")
    )
    deduplicated = first_per_key(
        mailable_leads,
        household_key,
        [source_rank("source"), "leadid"],
        members=F.count("*"),
    )
    return deduplicated.select(*household_key, "members", *addressee_cols)
