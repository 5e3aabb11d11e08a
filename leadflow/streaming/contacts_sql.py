"""DuckDB SQL for the expected output of the contact streams after all input is processed."""

from leadflow.functions.text_sql import LAST_MODIFIED_TIMESTAMP, filled, key
from leadflow.plans.consent_sql import LATEST_CONSENT
from leadflow.plans.extract_sql import CRM_RECORDS

STREAM_CRM_INGEST = f"""
SELECT * FROM ({CRM_RECORDS}) WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id, lastmodifieddate ORDER BY responseno, recordno) = 1"""

STREAM_CONSENT_STATE = LATEST_CONSENT

STREAM_CONTACT_QUALITY = f"""
SELECT day - back::INT AS window_start, count(*) AS contacts, count(*) FILTER (NOT {filled("email")}) AS no_email,
    count(*) FILTER (NOT {filled("phone")}) AS no_phone, count(*) FILTER ({key("email")} <> email) AS unclean_email,
    count(*) FILTER (donotcall) AS opted_out
FROM (SELECT *, unnest(range(if(day IS NULL, 1, 7))) AS back
      FROM (SELECT *, ({LAST_MODIFIED_TIMESTAMP})::DATE AS day FROM crm_contacts))
GROUP BY 1"""
