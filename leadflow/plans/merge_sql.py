"""DuckDB reference queries for the merge jobs and their reports."""

from leadflow.functions.text_sql import (
    SPACE,
    format_timestamp,
    clean,
    render_for_each,
    filled,
    key,
    label,
)
from leadflow.plans.extract_sql import CUSTOMER_PROFILE

FIELDS = (
    "firstname",
    "lastname",
    "fullname",
    "phone",
    "address",
    "city",
    "state",
    "postalcode",
    "country",
)
ADDRESS_FIELDS = FIELDS[4:]
LEAD_COLUMNS_SQL = (
    f"email, {render_for_each('#', FIELDS)}, issalesforce, issaleslt, source, sourceid"
)

CRM_RENAME_CLAUSE = """RENAME (name AS fullname, mailingstreet AS address, mailingcity AS city, mailingstate AS state,
    mailingpostalcode AS postalcode, mailingcountry AS country)"""
_ERP_RENAME_CLAUSE = (
    "RENAME (phonenumber AS phone, addressline1 AS address, stateprovince AS state)"
)
_ERP_ORDER = render_for_each(
    "# NULLS FIRST",
    ("customerid", "phone", "phonetype", "address", "city", "state", "country"),
)


def crm_rows(contacts: str = "FROM crm_contacts") -> str:
    return f"SELECT * REPLACE ({clean('email')} AS email) {CRM_RENAME_CLAUSE} FROM ({contacts})"


def first_crm_rows_sql(contacts: str = "FROM crm_contacts") -> str:
    return f"""SELECT * FROM ({crm_rows(contacts)}) WHERE donotcall IS NOT TRUE
        QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1"""


def erp_rows_sql(email_expr: str = "emailaddress") -> str:
    return f"SELECT {email_expr} AS email, * {_ERP_RENAME_CLAUSE} FROM ({CUSTOMER_PROFILE})"


def match_sources_sql(
    contacts: str = "FROM crm_contacts",
    erp_email: str = "emailaddress",
    erp_filter: str = "true",
) -> str:
    """Build a full outer join of the first CRM row (``c``) and the first ERP row (``e``) for each email."""
    return f"""
        SELECT coalesce(c.email, e.email) AS email, c, e,
            c.seq IS NOT NULL AS in_crm, e.customerid IS NOT NULL AS in_erp
        FROM ({first_crm_rows_sql(contacts)}) c
        FULL JOIN (SELECT * FROM ({erp_rows_sql(erp_email)}) WHERE {erp_filter}
                   QUALIFY row_number() OVER (PARTITION BY email ORDER BY {_ERP_ORDER}) = 1) e
        ON c.email IS NOT DISTINCT FROM e.email"""


_MERGED_VALUE = "CASE WHEN in_erp AND coalesce(c.#, '') = '' THEN e.# ELSE c.# END"


def merged(matched_sql: str) -> str:
    return f"""
        SELECT email, {render_for_each(_MERGED_VALUE + " AS #", (*FIELDS, "title"))}, c.id, c.donotcall, c.lastmodifieddate,
            e.customerid, e.accountnumber, e.storeid, e.businessentityid, e.persontype, e.middlename, e.phonetype,
            e.addressline2, e.territoryid, e.territory, e.countryregioncode,
            {format_timestamp("e.lastorderdate")} AS lastorderdate, {format_timestamp("e.firstorderdate")} AS firstorderdate,
            e.totalorders, {format_timestamp("e.customermodifieddate")} AS customermodifieddate, e.extracteddate,
            in_crm AS issalesforce, in_erp AS issaleslt, {label("in_crm", "in_erp")} AS source,
            coalesce(nullif(c.id, ''), 'ERP-' || nullif(e.customerid, 0)) AS sourceid,
            '2025-01-01 00:00:00' AS createddate, '2025-01-01 00:00:00' AS modifieddate
        FROM ({matched_sql})"""


UNIFIED_LEADS = merged(match_sources_sql())

CONSENT_SAFE_LEADS = f"""
SELECT {LEAD_COLUMNS_SQL} FROM ({merged(match_sources_sql(erp_email=clean("emailaddress")))}) l
WHERE email <> '' AND NOT EXISTS (FROM crm_contacts c WHERE c.donotcall AND {key("c.email")} = l.email)"""

STACKED_SOURCES = f"""
SELECT source, source = 'Salesforce' AS issalesforce, source = 'ERP' AS issaleslt, email, {render_for_each("#", FIELDS)},
    title, seq, id, donotcall, customerid, phonetype, territory, totalorders
FROM (SELECT 'Salesforce' AS source, * FROM ({crm_rows()}) UNION ALL BY NAME {erp_rows_sql()})"""


def _source_membership_sql(erp_email: str) -> str:
    return f"""
        SELECT coalesce(c.email, e.email) AS email, {label("c.n > 0", "e.n > 0")} AS found_in,
            coalesce(c.n, 0) AS crm_rows, coalesce(e.n, 0) AS customers
        FROM (SELECT {clean("email")} AS email, count(*) AS n
              FROM crm_contacts WHERE donotcall IS NOT TRUE GROUP BY 1) c
        FULL JOIN (SELECT {erp_email} AS email, count(DISTINCT customerid) AS n
                   FROM erp_persons JOIN erp_customers ON personid = businessentityid
                   LEFT JOIN erp_emails USING (businessentityid) GROUP BY 1) e
        ON c.email IS NOT DISTINCT FROM e.email"""


EMAIL_SOURCE_MEMBERSHIP = _source_membership_sql("emailaddress")

_OVERLAP = """count(*) FILTER (found_in = 'Both') AS in_both, count(*) FILTER (found_in = 'Salesforce') AS crm_only,
    count(*) FILTER (found_in = 'ERP') AS erp_only"""

KEY_OVERLAP_COUNTS = f"""
SELECT 'raw' AS erp_keys, {_OVERLAP} FROM ({EMAIL_SOURCE_MEMBERSHIP})
UNION ALL SELECT 'cleaned', {_OVERLAP} FROM ({_source_membership_sql(clean("emailaddress"))})"""

_FIELD_LINEAGE_TEMPLATE = f"SELECT email, '#' AS field, c.# AS crm_value, e.# AS erp_value, {_MERGED_VALUE} AS merged_value FROM pairs"

FIELD_LINEAGE = f"""
WITH pairs AS MATERIALIZED (FROM ({match_sources_sql()}) WHERE in_crm AND in_erp)
SELECT *, CASE WHEN crm_value <> '' THEN 'crm' WHEN erp_value <> '' THEN 'erp' ELSE 'none' END AS supplier
FROM ({render_for_each(_FIELD_LINEAGE_TEMPLATE, (*FIELDS, "title"), " UNION ALL ")})"""

_AGREEMENT_CATEGORIES = (
    "both_missing",
    "crm_missing",
    "erp_missing",
    "identical",
    "cosmetic",
    "conflicting",
)

FIELD_CONFLICTS = f"""
WITH compared AS (
    SELECT field, CASE
        WHEN NOT {filled("crm_value")} AND NOT {filled("erp_value")} THEN 'both_missing'
        WHEN NOT {filled("crm_value")} THEN 'crm_missing'
        WHEN NOT {filled("erp_value")} THEN 'erp_missing'
        WHEN crm_value = erp_value THEN 'identical'
        WHEN regexp_replace(lower(crm_value), '{SPACE}', '', 'g')
            = regexp_replace(lower(erp_value), '{SPACE}', '', 'g') THEN 'cosmetic'
        ELSE 'conflicting' END AS agreement
    FROM ({FIELD_LINEAGE}) WHERE email <> '')
SELECT field, {render_for_each("count(*) FILTER (agreement = '#') AS #", _AGREEMENT_CATEGORIES)}
FROM (VALUES {render_for_each("('#')", FIELDS)}) fields(field) LEFT JOIN compared USING (field) GROUP BY field"""

WHOLE_ADDRESS_LEADS = f"""
WITH scored AS (
    SELECT *, {render_for_each(filled("c.#") + "::INT", ADDRESS_FIELDS, " + ")} AS crm_parts,
        {render_for_each(filled("e.#") + "::INT", ADDRESS_FIELDS, " + ")} AS erp_parts,
        in_crm AND (NOT in_erp OR crm_parts >= erp_parts) AS from_crm
    FROM ({match_sources_sql()}) WHERE {filled("email")})
SELECT email, {render_for_each("if(from_crm, c.#, e.#) AS #", ADDRESS_FIELDS)}, if(from_crm, 'crm', 'erp') AS address_from,
    if(from_crm, crm_parts, erp_parts) AS filled_parts,
    {render_for_each(f"(if(from_crm, c.#, e.#) IS DISTINCT FROM {_MERGED_VALUE})", ADDRESS_FIELDS, " OR ")} AS differs
FROM scored"""
