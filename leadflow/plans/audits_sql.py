"""DuckDB reference queries for the source audits."""

from leadflow.functions.text_sql import (
    SPACE,
    clean,
    render_for_each,
    filled,
    key,
    label,
)
from leadflow.plans.extract_sql import CRM_RECORDS, CUSTOMER_PROFILE, USABLE_BODY
from leadflow.schemas import CONTACT_COLUMNS

CRM_RESPONSE_AUDIT = f"""
WITH audited AS (
    SELECT responseno, body, CASE
            WHEN statuscode IS DISTINCT FROM 200 THEN 'failed' WHEN NOT {USABLE_BODY} THEN 'unreadable'
            WHEN count(recordno) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
        count(recordno) AS record_count, count(*) FILTER (donotcall) AS opted_out,
        count(recordno) FILTER (NOT {filled("email")}) AS without_email
    FROM crm_responses LEFT JOIN ({CRM_RECORDS}) USING (responseno) GROUP BY responseno, statuscode, body)
SELECT * EXCLUDE (body),
    if(outcome = 'ok', nullif(min(responseno) OVER (PARTITION BY outcome, body), responseno), NULL) AS repeat_of
FROM audited"""

SOURCE_ROW_FUNNEL = f"""
WITH held AS (
    SELECT customerid, min(customerid) OVER (PARTITION BY emailaddress) AS first_holder
    FROM erp_persons JOIN erp_emails USING (businessentityid) JOIN erp_customers ON personid = businessentityid
    WHERE {filled("emailaddress")}),
fates AS (
    SELECT 'crm' AS origin, CASE WHEN donotcall THEN 'opted_out' WHEN NOT {filled("email")} THEN 'no_email'
        WHEN seq > min(seq) OVER (PARTITION BY donotcall IS TRUE, {clean("email")}) THEN 'duplicate'
        ELSE 'kept' END AS fate, seq AS record
    FROM crm_contacts
    UNION ALL
    SELECT 'erp', CASE WHEN NOT EXISTS (FROM erp_persons WHERE businessentityid = personid) THEN 'no_person'
        WHEN customerid NOT IN (SELECT customerid FROM held) THEN 'no_email'
        WHEN customerid NOT IN (SELECT first_holder FROM held) THEN 'duplicate' ELSE 'kept' END, customerid
    FROM erp_customers)
SELECT origin, fate, count(record) AS n
FROM (VALUES ('crm', 'opted_out'), ('erp', 'no_person'),
      {render_for_each("('crm', '#'), ('erp', '#')", ("no_email", "duplicate", "kept"))}) wanted(origin, fate)
LEFT JOIN fates USING (origin, fate) GROUP BY ALL"""

_PERSON_IDS = "SELECT businessentityid FROM erp_persons"
_FOREIGN_KEY_QUERIES = {
    "erp_customers.personid": _PERSON_IDS,
    "erp_emails.businessentityid": _PERSON_IDS,
    "erp_phones.businessentityid": _PERSON_IDS,
    "erp_address_links.businessentityid": _PERSON_IDS,
    "erp_address_links.addressid": "SELECT addressid FROM erp_addresses",
    "erp_orders.customerid": "SELECT customerid FROM erp_customers",
    "erp_customers.territoryid": "SELECT lookupid FROM erp_lookups WHERE kind = 'territory'",
    "erp_phones.phonenumbertypeid": "SELECT lookupid FROM erp_lookups WHERE kind = 'phonetype'",
    "erp_addresses.stateprovinceid": "SELECT lookupid FROM erp_lookups WHERE kind = 'state'",
}

ERP_ORPHAN_AUDIT = " UNION ALL ".join(
    f"""SELECT '{foreign_key}' AS link, count(*) AS total_rows, count(*) - count(pointer) AS null_rows,
            count(orphan) AS orphan_rows, count(DISTINCT orphan) AS orphan_values, min(orphan) AS lowest_orphan
        FROM (SELECT {foreign_key} AS pointer, if({foreign_key} IN ({parent_query}), NULL, {foreign_key}) AS orphan FROM {foreign_key.split(".")[0]})"""
    for foreign_key, parent_query in _FOREIGN_KEY_QUERIES.items()
)

INFLATED_ORDER_COUNTS = f"""
SELECT customerid, true_orders, count(*) AS profile_rows, count(*) FILTER (totalorders > true_orders) AS inflated_rows,
    max(totalorders) AS highest_reported
FROM ({CUSTOMER_PROFILE})
JOIN (SELECT customerid, count(*) AS true_orders FROM erp_orders GROUP BY 1) USING (customerid)
GROUP BY customerid, true_orders HAVING inflated_rows > 0"""

_COLUMN_PROFILE = f"""
SELECT '#' AS columnname, count(*) - count(#) AS null_rows, count(*) FILTER (# = '') AS empty_rows,
    count(*) FILTER (# <> '' AND value IS NULL) AS space_rows, count(value) AS filled_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_chars,
    first(value ORDER BY n DESC, value) AS top_value, nullif(max(n), 0) AS top_rows
FROM (SELECT *, count(value) OVER (PARTITION BY value) AS n
      FROM (SELECT #, if({filled("#")}, #, NULL) AS value FROM crm_contacts))"""

CONTACT_COLUMN_PROFILE = render_for_each(
    _COLUMN_PROFILE,
    tuple(name for name in CONTACT_COLUMNS if name != "donotcall"),
    " UNION ALL ",
)

EMAIL_DOMAIN_QUALITY = f"""
WITH emails AS (
    SELECT origin, email, {key("email")} AS cleaned, string_split(cleaned, '@') AS parts,
        string_split(parts[2], '.') AS labels
    FROM (SELECT 'crm' AS origin, email FROM crm_contacts UNION ALL SELECT 'erp', emailaddress FROM erp_emails))
SELECT origin,
    if(NOT regexp_matches(cleaned, '{SPACE}') AND len(parts) = 2 AND parts[1] <> '' AND len(labels) > 1
       AND NOT list_contains(labels, ''), parts[2], NULL) AS domain,
    count(*) AS email_rows, count(DISTINCT cleaned) AS distinct_emails,
    count(*) FILTER (email <> cleaned) AS uncleaned_rows
FROM emails WHERE cleaned IS NOT NULL GROUP BY 1, 2"""

STALE_LEADS = f"""
WITH checked AS (
    SELECT *,
        EXISTS (FROM crm_contacts c WHERE donotcall IS NOT TRUE AND {key("c.email")} = {key("l.email")}) AS in_crm,
        EXISTS (FROM erp_emails JOIN erp_persons USING (businessentityid)
                JOIN erp_customers ON personid = businessentityid
                WHERE {key("emailaddress")} = {key("l.email")}) AS in_erp
    FROM leads l)
SELECT leadid, email, source, coalesce({label("in_crm", "in_erp")}, 'Gone') AS current_source, modifieddate
FROM checked WHERE current_source = 'Gone' OR source IS DISTINCT FROM current_source"""
