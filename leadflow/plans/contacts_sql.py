"""DuckDB reference queries for the contact versioning jobs."""

from leadflow.functions.text_sql import (
    LAST_MODIFIED_TIMESTAMP,
    render_for_each,
    filled,
    key,
)
from leadflow.plans.extract_sql import CRM_RECORDS
from leadflow.plans.merge_sql import LEAD_COLUMNS_SQL, match_sources_sql, merged
from leadflow.schemas import CONTACT_COLUMNS

_MAILING_COLUMNS = (
    "mailingstreet",
    "mailingcity",
    "mailingstate",
    "mailingpostalcode",
    "mailingcountry",
)
_LATEST_NON_BLANK = (
    f"first(# ORDER BY instant DESC NULLS LAST, seq DESC) FILTER ({filled('#')}) AS #"
)

BEST_VALUE_CONTACTS = f"""
SELECT {key("email")} AS email, {render_for_each(_LATEST_NON_BLANK, ("firstname", "lastname", "phone", "title", *_MAILING_COLUMNS))},
    bool_or(donotcall IS TRUE) AS opted_out, count(*) AS merged_rows, max(instant) AS last_modified
FROM (SELECT *, {LAST_MODIFIED_TIMESTAMP} AS instant FROM crm_contacts WHERE {filled("email")}) GROUP BY 1"""

_CHANGES = """SELECT n.id, n.seq, n.changed_at, '#' AS field, o.#::VARCHAR AS old_value, n.#::VARCHAR AS new_value
    FROM versions n JOIN versions o ON o.id = n.id AND o.place = n.place - 1 WHERE o.# IS DISTINCT FROM n.#"""

CONTACT_CHANGE_LOG = f"""
WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at, seq) AS place
    FROM (SELECT *, {LAST_MODIFIED_TIMESTAMP} AS changed_at FROM crm_contacts) WHERE id <> '' AND changed_at IS NOT NULL)
{render_for_each(_CHANGES, ("firstname", "lastname", "email", "phone", "title", "donotcall", *_MAILING_COLUMNS), " UNION ALL ")}"""

CRM_INCREMENTAL_MERGE = f"""
SELECT {render_for_each("#", CONTACT_COLUMNS)},
    CASE WHEN count(seq) OVER (PARTITION BY id) = 0 THEN 'new'
         WHEN seq IS NULL THEN 'replaced' ELSE 'kept' END AS outcome
FROM (FROM crm_contacts UNION ALL BY NAME FROM ({CRM_RECORDS})) WHERE id <> ''
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {LAST_MODIFIED_TIMESTAMP} DESC NULLS LAST, responseno DESC NULLS LAST, recordno DESC, seq DESC) = 1"""

_LATEST_STORED_CONTACTS = f"""SELECT * EXCLUDE (seq) FROM crm_contacts WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LAST_MODIFIED_TIMESTAMP} DESC NULLS LAST, seq DESC) = 1"""


def _leads(contacts: str) -> str:
    return f"SELECT {LEAD_COLUMNS_SQL} FROM ({merged(match_sources_sql(f'SELECT *, id AS seq FROM ({contacts})'))}) WHERE {filled('email')}"


LEADS_INCREMENTAL_REFRESH = f"""
WITH before AS MATERIALIZED ({_leads(_LATEST_STORED_CONTACTS)}), after AS MATERIALIZED ({_leads(CRM_INCREMENTAL_MERGE)})
SELECT n.email, if(o.email IS NULL, 'insert', 'update') AS action, o.source AS old_source, n.* EXCLUDE (email)
FROM (FROM after EXCEPT FROM before) n LEFT JOIN before o ON o.email = n.email
UNION ALL SELECT email, 'delete', source, * EXCLUDE (email) FROM before ANTI JOIN after USING (email)"""
