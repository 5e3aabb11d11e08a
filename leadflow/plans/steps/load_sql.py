"""DuckDB reference queries for the load steps. ``leadid`` is omitted for steps that generate IDs."""

from leadflow.functions.text_sql import filled
from leadflow.plans.load_sql import (
    FROM_KEYED_RECORDS,
    LATEST_RECORDS,
    LOAD_COLUMNS_SQL,
    loaded_table_sql,
)
from leadflow.plans.validation_sql import EXCEEDS_MAX_LENGTH

VALID_KEY_FILTER = f"SELECT * {FROM_KEYED_RECORDS}"
PROJECT_LOAD_COLUMNS = f"SELECT batchno, {LOAD_COLUMNS_SQL} FROM lead_batches"
STAGING_WRITE = PROJECT_LOAD_COLUMNS
CREATE_TARGET_TABLE = "SELECT * FROM leads"
SURROGATE_KEY = f"SELECT email {FROM_KEYED_RECORDS} EXCEPT SELECT email FROM leads"
ATOMIC_LOAD = loaded_table_sql("FROM lead_batches")

ENFORCE_CONSTRAINTS = f"""
SELECT batchno, count(*) FILTER (has_key) AS keyed, count(*) FILTER (NOT has_key) AS skipped,
    keyed - count(DISTINCT email) FILTER (has_key) AS repeated, count(*) FILTER (has_key AND {EXCEEDS_MAX_LENGTH}) AS too_long
FROM (SELECT *, {filled("email")} AS has_key FROM lead_batches) GROUP BY batchno"""

UPSERT_BY_KEY = f"""
SELECT {LOAD_COLUMNS_SQL} FROM ({LATEST_RECORDS})
UNION ALL SELECT {LOAD_COLUMNS_SQL} FROM leads WHERE email NOT IN (SELECT email {FROM_KEYED_RECORDS})"""

TARGET_SOURCE_COUNTS = """
SELECT count(*) AS total_leads, count(*) FILTER (source = 'Both') AS both_leads,
    count(*) FILTER (source = 'Salesforce') AS crm_leads, count(*) FILTER (source = 'ERP') AS erp_leads
FROM leads"""
