"""Source audits that report data quality issues and records dropped before the warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_label
from leadflow.functions.text import email_domain, match_key, null_if_blank
from leadflow.operators.conform import (
    drop_blank_keys,
    drop_opt_outs,
    union_by_name,
    with_email_key,
)
from leadflow.operators.dedup import count_keys
from leadflow.operators.joins import flag_members, lookup_join
from leadflow.operators.orders import order_summary
from leadflow.operators.profile import (
    PERSON_ID_COL,
    get_code_lookup,
    compute_profile_stats,
    person_accounts,
    person_email_keys,
)
from leadflow.operators.tallies import pad_categories
from leadflow.sinks.quarantine import Quarantine
from leadflow.sources.crm import (
    UNUSABLE_OUTCOMES,
    parse_responses,
    build_record_count_columns,
)
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import checkpoint, resolve_output_folder

# Maps each ERP foreign key to the table or code lookup it references.
FOREIGN_KEYS = {
    "erp_customers.personid": "erp_persons",
    "erp_emails.businessentityid": "erp_persons",
    "erp_phones.businessentityid": "erp_persons",
    "erp_address_links.businessentityid": "erp_persons",
    "erp_address_links.addressid": "erp_addresses",
    "erp_orders.customerid": "erp_customers",
    "erp_customers.territoryid": "territory",
    "erp_phones.phonenumbertypeid": "phonetype",
    "erp_addresses.stateprovinceid": "state",
}
PRIMARY_KEYS = {
    "erp_persons": PERSON_ID_COL,
    "erp_addresses": "addressid",
    "erp_customers": "customerid",
}


def crm_response_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the outcome of every CRM response, flag duplicate bodies and quarantine unusable responses."""
    is_unusable = F.col("outcome").isin(*UNUSABLE_OUTCOMES)
    count_cols = build_record_count_columns()
    # Replace usable bodies with a digest so bodies are parsed once and never shuffled.
    audited = checkpoint(
        parse_responses(
            ParquetTables(spark, data_dir)["crm_responses"], ("Email", "DoNotCall")
        )
        .withColumns(
            {
                **count_cols,
                "digest": F.expr("IF(outcome = 'ok', unhex(sha2(body, 256)), NULL)"),
            }
        )
        .withColumn("body", F.when(is_unusable, F.col("body")))
        .drop("records")
    )
    Quarantine(
        spark, f"{resolve_output_folder(spark, out_dir)}/quarantined_responses"
    ).add(
        audited.filter(is_unusable).selectExpr(
            "responseno", "fetchedat", "statuscode", "body", "outcome AS reason"
        )
    )
    first_responses = (
        audited.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.expr("min(responseno) AS first_sent"))
    )
    return lookup_join(audited.drop("body"), first_responses, "digest").selectExpr(
        "responseno",
        "outcome",
        *count_cols,
        "nullif(first_sent, responseno) AS repeat_of",
    )


def _count_contact_outcomes(contacts: DataFrame) -> DataFrame:
    email_counts = contacts.groupBy(match_key("email").alias("email")).agg(
        F.expr("count_if(donotcall) AS opted_out"),
        F.expr("count_if(donotcall IS NOT TRUE) AS others"),
    )
    return email_counts.selectExpr(
        "sum(opted_out) AS opted_out",
        "sum(IF(email IS NULL, others, 0)) AS no_email",
        "sum(IF(email IS NULL, 0, greatest(others - 1, 0))) AS duplicate",
        "count_if(email IS NOT NULL AND others > 0) AS kept",
    )


def _count_customer_outcomes(tables: Tables) -> DataFrame:
    """Count customer outcomes at person grain, since only a person's lowest customer ID can survive deduplication."""
    persons = (
        tables["erp_customers"]
        .groupBy(F.col("personid").alias(PERSON_ID_COL))
        .agg(F.expr("count(*) AS accounts"), F.expr("min(customerid) AS lowest"))
        .join(
            tables["erp_persons"].selectExpr(PERSON_ID_COL, "true AS known"),
            PERSON_ID_COL,
            "left",
        )
    )
    emails = drop_blank_keys(tables["erp_emails"], "emailaddress")
    surviving_persons = (
        lookup_join(emails, persons.filter("known"), PERSON_ID_COL, "inner")
        .groupBy("emailaddress")
        .agg(F.expr(f"min_by({PERSON_ID_COL}, lowest) AS {PERSON_ID_COL}"))
    )
    flagged = flag_members(
        flag_members(persons, emails, PERSON_ID_COL, "has_email"),
        surviving_persons,
        PERSON_ID_COL,
        "is_first",
    )
    return flagged.selectExpr(
        "sum(IF(known, 0, accounts)) AS no_person",
        "sum(IF(known AND NOT has_email, accounts, 0)) AS no_email",
        "sum(IF(known AND has_email, accounts - int(is_first), 0)) AS duplicate",
        "count_if(is_first) AS kept",
    )


def source_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's retained records and those dropped as opt-outs, incomplete or duplicates."""
    tables = ParquetTables(spark, data_dir)
    outcomes = {
        "crm": _count_contact_outcomes(tables["crm_contacts"]),
        "erp": _count_customer_outcomes(tables),
    }
    return union_by_name(
        *(
            counts.unpivot([], None, "fate", "n").selectExpr(
                f"'{origin}' AS origin", "fate", "zeroifnull(n) AS n"
            )
            for origin, counts in outcomes.items()
        )
    )


def erp_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key, which profiles would show only as missing data."""
    tables = ParquetTables(spark, data_dir)
    foreign_keys = list(FOREIGN_KEYS)
    targets = list(dict.fromkeys(FOREIGN_KEYS.values()))

    def select_foreign_key_values(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        target_index = targets.index(FOREIGN_KEYS[foreign_key])
        return tables[table].selectExpr(
            f"{foreign_keys.index(foreign_key)} AS link",
            f"{target_index} AS target",
            f"{column} AS value",
        )

    def select_primary_key_values(target: str) -> DataFrame:
        df = (
            tables[target]
            if target in PRIMARY_KEYS
            else get_code_lookup(tables["erp_lookups"], target)
        )
        key = PRIMARY_KEYS.get(target, "lookupid")
        return df.selectExpr(
            f"{targets.index(target)} AS target", f"{key} AS value", "true AS found"
        )

    # All nine foreign keys share one aggregation and one join, encoded as integer indexes to keep the shuffle small.
    value_counts = count_keys(
        union_by_name(*map(select_foreign_key_values, foreign_keys)),
        ["link", "target", "value"],
    )
    checked = value_counts.join(
        union_by_name(*map(select_primary_key_values, targets)),
        ["target", "value"],
        "left",
    ).withColumn("orphan", F.expr("IF(found, NULL, value)"))
    return (
        pad_categories(checked, "link", range(len(foreign_keys)))
        .groupBy("link")
        .agg(
            F.expr("zeroifnull(sum(occurrences)) AS total_rows"),
            F.expr(
                "zeroifnull(sum(occurrences) FILTER (WHERE value IS NULL)) AS null_rows"
            ),
            F.expr(
                "zeroifnull(sum(occurrences) FILTER (WHERE orphan IS NOT NULL)) AS orphan_rows"
            ),
            F.expr("count(orphan) AS orphan_values"),
            F.expr("min(orphan) AS lowest_orphan"),
        )
        .withColumn("link", F.get(F.lit(foreign_keys), "link"))
    )


def inflated_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose profile order count is inflated by duplicate contact rows."""
    tables = ParquetTables(spark, data_dir)
    inflated = compute_profile_stats(tables).filter("inflated_rows > 0")
    return (
        lookup_join(person_accounts(tables), inflated, PERSON_ID_COL, "inner")
        .join(order_summary(tables["erp_orders"]), "customerid")
        .selectExpr(
            "customerid",
            "totalorders AS true_orders",
            "total_records AS profile_rows",
            "inflated_rows",
            "totalorders * most_copies AS highest_reported",
        )
    )


def contact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the contacts: missing and distinct counts, maximum length and top value."""
    contacts = ParquetTables(spark, data_dir)["crm_contacts"]
    string_cols = [name for name, dtype in contacts.dtypes if dtype == "string"]
    value_counts = count_keys(
        contacts.unpivot([], string_cols, "columnname", "value"),
        ["columnname", "value"],
    )
    conditions = {
        "null_rows": "value IS NULL",
        "empty_rows": "value = ''",
        "space_rows": "value != '' AND filled IS NULL",
        "filled_rows": "filled IS NOT NULL",
    }
    return (
        pad_categories(
            value_counts.withColumn("filled", null_if_blank("value")),
            "columnname",
            string_cols,
        )
        .groupBy("columnname")
        .agg(
            *(
                F.expr(f"zeroifnull(sum(IF({condition}, occurrences, 0))) AS {name}")
                for name, condition in conditions.items()
            ),
            F.expr("count(filled) AS distinct_values"),
            F.expr("max(length(filled)) AS max_chars"),
            F.expr(
                "min_by(filled, IF(filled IS NULL, NULL, struct(-occurrences, filled))) AS top_value"
            ),
            F.expr("max(IF(filled IS NULL, NULL, occurrences)) AS top_rows"),
        )
    )


def email_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct and uncleaned emails per source and domain. Malformed emails have a null domain."""
    tables = ParquetTables(spark, data_dir)
    emails = union_by_name(
        tables["crm_contacts"].selectExpr("'crm' AS origin", "email AS stored"),
        tables["erp_emails"].selectExpr("'erp' AS origin", "emailaddress AS stored"),
    )
    return (
        with_email_key(emails, "stored")
        .groupBy("origin", "email")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(stored != email) AS uncleaned"))
        .groupBy("origin", email_domain("email").alias("domain"))
        .agg(
            F.expr("sum(n) AS email_rows"),
            F.expr("count(*) AS distinct_emails"),
            F.expr("sum(uncleaned) AS uncleaned_rows"),
        )
    )


def stale_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads that no longer match an eligible source record, or whose source label is out of date."""
    tables = ParquetTables(spark, data_dir)
    customers = person_accounts(tables).select(PERSON_ID_COL).distinct()
    source_keys = union_by_name(
        with_email_key(drop_opt_outs(tables["crm_contacts"])).selectExpr(
            "email AS key", "true AS from_crm"
        ),
        lookup_join(
            person_email_keys(tables["erp_emails"]),
            customers,
            PERSON_ID_COL,
            "left_semi",
        ).selectExpr("email AS key", "false AS from_crm"),
    )
    current_labels = source_keys.groupBy("key").agg(
        source_label(F.max("from_crm"), ~F.min("from_crm")).alias("label")
    )
    return (
        lookup_join(
            tables["leads"].withColumn("key", match_key("email")), current_labels, "key"
        )
        .filter("(source = label) IS NOT TRUE")
        .selectExpr(
            "leadid",
            "email",
            "source",
            "coalesce(label, 'Gone') AS current_source",
            "modifieddate",
        )
    )
