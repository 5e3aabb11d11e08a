"""DuckDB reference queries for full pipeline runs, excluding generated IDs and reason messages."""

from leadflow.plans.audits_sql import CRM_RESPONSE_AUDIT
from leadflow.plans.extract_sql import CRM_RECORDS
from leadflow.plans.load_sql import load_report_sql, loaded_table_sql
from leadflow.plans.merge_sql import match_sources_sql, merged

_CONTACTS = f"SELECT row_number() OVER (ORDER BY responseno, recordno) AS seq, * FROM ({CRM_RECORDS})"
_BATCH = f"SELECT 1 AS batchno, * FROM ({merged(match_sources_sql(_CONTACTS))})"

LEADS_FULL_RUN = loaded_table_sql(_BATCH)
LOAD_STATISTICS = load_report_sql(_BATCH, expected="[1]")

LEADS_RUN_RESTART = f"""
SELECT attempt, (SELECT count(*) FROM leads) + if(attempt > 1, inserted, 0) AS total_leads,
    if(attempt = 2, inserted, 0) AS inserted, if(attempt = 2, updated, 0) AS updated,
    0::BIGINT AS ids_changed, 0::BIGINT AS duplicate_ids
FROM (VALUES (1), (2), (3)) attempts(attempt) LEFT JOIN ({LOAD_STATISTICS}) ON attempt > 1"""

GATED_LEADS_RUN = f"""
WITH pulls AS (
    SELECT attempt, count(outcome) AS responses, count(*) FILTER (outcome = 'failed') AS failed_responses,
        count(*) FILTER (outcome = 'unreadable') AS unreadable_responses,
        responses > 0 AND failed_responses + unreadable_responses = 0 AS runs
    FROM (VALUES (1), (2)) attempts(attempt)
    LEFT JOIN ({CRM_RESPONSE_AUDIT}) ON attempt = 1 OR outcome IN ('ok', 'empty') GROUP BY attempt)
SELECT attempt, responses, failed_responses, unreadable_responses, coalesce(status, 'stopped') AS status,
    if(runs, (SELECT count(*) FROM ({_BATCH})), NULL) AS leads_validated, nullif(runs, false) AS validation_passed,
    if(is_first, inserted, 0) AS inserted, if(is_first, updated, 0) AS updated,
    coalesce(total_leads, (SELECT count(*) FROM leads)) AS total_leads,
    coalesce(both_leads, (SELECT count(*) FROM leads WHERE source = 'Both')) AS both_leads
FROM (SELECT *, attempt = min(attempt) FILTER (runs) OVER () AS is_first FROM pulls)
LEFT JOIN ({LOAD_STATISTICS}) ON runs"""
