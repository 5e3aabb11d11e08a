"""DuckDB reference queries for the conform steps."""

from leadflow.functions.text_sql import clean
from leadflow.plans.extract_sql import CRM_RECORDS
from leadflow.plans.load_sql import TIMES_AS_TEXT
from leadflow.plans.merge_sql import CRM_RENAME_CLAUSE

CRM_RECORDS_SCAN = CRM_RECORDS
SELECT_FIELDS = "SELECT seq, id, name, email, phone FROM crm_contacts"
DROP_METADATA = f"SELECT responseno, recordno, id, name FROM ({CRM_RECORDS})"
OPT_OUT_FILTER = "SELECT * FROM crm_contacts WHERE donotcall IS NOT TRUE"
TAG_SOURCE = "SELECT *, true AS issalesforce, false AS issaleslt, 'Salesforce' AS source FROM crm_contacts"
RESOLVE_KEY_COLUMN = "SELECT businessentityid, emailaddress AS email FROM erp_emails"
MAP_SCHEMA = f"SELECT * {CRM_RENAME_CLAUSE} FROM crm_contacts"
NORMALIZE_EMAIL = f"SELECT seq, email, {clean('email')} AS cleaned FROM crm_contacts"
UNION_BY_NAME = "SELECT * FROM leads UNION ALL BY NAME SELECT * FROM lead_batches"
FORMAT_TIMESTAMPS = f"SELECT {TIMES_AS_TEXT} FROM lead_batches"

AUDIT_TIMESTAMPS = """
SELECT * REPLACE (TIMESTAMP '2025-01-01' AS createddate, TIMESTAMP '2025-01-01' AS modifieddate) FROM lead_batches"""
