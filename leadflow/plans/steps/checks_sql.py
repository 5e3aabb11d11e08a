"""DuckDB reference queries for the individual data quality checks."""

from leadflow.plans.validation_sql import (
    CHECK_COUNTS,
    DUPLICATE_GROUPS,
    LABEL_DISTRIBUTION,
)

DISCOVER_ROLE_COLUMNS = """
SELECT seq, email, issalesforce AS crm_flag, issaleslt AS erp_flag, donotcall AS opt_out, source AS label
FROM lead_batches"""

COERCE_BOOLEAN = "SELECT seq, issalesforce IS TRUE AS issalesforce, issaleslt IS TRUE AS issaleslt FROM lead_batches"
SOURCE_DISTRIBUTION = LABEL_DISTRIBUTION
DUPLICATE_SURPLUS_COUNT = f"SELECT batchno, duplicate_emails FROM ({CHECK_COUNTS})"
CRITICAL_NULL_COUNTS = f"SELECT batchno, null_email, null_issalesforce, null_issaleslt FROM ({CHECK_COUNTS})"
OPT_OUT_RESIDUAL = f"SELECT batchno, opted_out FROM ({CHECK_COUNTS})"
FLAG_BREAKDOWN = f'SELECT batchno, "both", crm_only, erp_only FROM ({CHECK_COUNTS})'
FLAG_LABEL_CONSISTENCY = f"SELECT batchno, inconsistent FROM ({CHECK_COUNTS})"
SAMPLE_DUPLICATE_KEYS = (
    f"SELECT batchno, email, occurrences FROM ({DUPLICATE_GROUPS}) WHERE place <= 5"
)

SAMPLE_DUPLICATE_ROWS = """
SELECT email, (row_number() OVER (PARTITION BY email ORDER BY seq))::INT AS sampleno,
    seq, customerid, firstname, lastname, issaleslt, source
FROM lead_batches
WHERE email IN (SELECT email FROM lead_batches GROUP BY email HAVING count(email) > 1 ORDER BY email LIMIT 5)
QUALIFY sampleno <= 2"""
