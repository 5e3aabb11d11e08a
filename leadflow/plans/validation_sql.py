"""DuckDB reference queries for the batch validation checks."""

from leadflow.functions.text_sql import SOURCE_RANK, render_for_each, filled, label
from leadflow.plans.merge_sql import FIELDS

COLUMNS_BY_MAX_LENGTH = {
    255: ("email", "fullname", "address", "sourceid"),
    100: ("firstname", "lastname", "city", "state", "country"),
    50: ("phone",),
    20: ("postalcode", "source"),
}
EXCEEDS_MAX_LENGTH = f"coalesce({' OR '.join(render_for_each(f'length(#) > {max_length}', columns, ' OR ') for max_length, columns in COLUMNS_BY_MAX_LENGTH.items())}, false)"

_EXPECTED_LABEL = label("issalesforce", "issaleslt")
_LABEL_MISMATCH = f"NOT contains(lower(coalesce(source, '')), lower({_EXPECTED_LABEL}))"

CHECK_COUNTS = f"""
SELECT batchno, count(*) AS "rows", count(*) - count(DISTINCT [email]) AS duplicate_emails,
    {render_for_each("count(*) - count(#) AS null_#", ("email", "issalesforce", "issaleslt"))},
    count(*) FILTER (donotcall) AS opted_out, count(*) FILTER (issalesforce AND issaleslt) AS "both",
    count(*) FILTER (issalesforce AND issaleslt IS NOT TRUE) AS crm_only,
    count(*) FILTER (issaleslt AND issalesforce IS NOT TRUE) AS erp_only,
    count(*) FILTER ({_LABEL_MISMATCH}) AS inconsistent
FROM lead_batches GROUP BY batchno"""

LABEL_DISTRIBUTION = """
SELECT batchno, source AS subject, count(*) AS n,
    floor(count(*) * 10000 / sum(count(*)) OVER (PARTITION BY batchno) + 0.5) / 100 AS pct
FROM lead_batches GROUP BY batchno, source QUALIFY subject IS NOT NULL"""

VALIDATION_REPORT = f"""
SELECT batchno, checkname, NULL::VARCHAR AS subject, n, NULL::DOUBLE AS pct
FROM (UNPIVOT ({CHECK_COUNTS}) ON COLUMNS(* EXCLUDE (batchno)) INTO NAME checkname VALUE n)
UNION ALL SELECT batchno, 'source', subject, n, pct FROM ({LABEL_DISTRIBUTION})"""

MARK_DUPLICATES = """
SELECT seq, batchno, email, count(*) OVER same AS occurrences, count(*) OVER same > 1 AS is_duplicate,
    seq > min(seq) OVER same AS is_surplus
FROM lead_batches WINDOW same AS (PARTITION BY batchno, email)"""

PRIORITY_DEDUP = f"""
SELECT * FROM lead_batches QUALIFY row_number() OVER (PARTITION BY batchno, email ORDER BY {SOURCE_RANK}, seq) = 1"""

DUPLICATE_GROUPS = """
SELECT batchno, email, count(*) AS occurrences,
    row_number() OVER (PARTITION BY batchno ORDER BY email NULLS LAST) AS place
FROM lead_batches GROUP BY batchno, email HAVING count(*) > 1"""

DUPLICATE_SAMPLES = f"""
SELECT batchno, email, (row_number() OVER (PARTITION BY batchno, email ORDER BY seq))::INT AS sampleno,
    seq, customerid, firstname, lastname, issaleslt, source
FROM lead_batches JOIN ({DUPLICATE_GROUPS}) USING (batchno, email) WHERE place <= 5 QUALIFY sampleno <= 2"""

_LENGTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT seq, batchno, 'too_long', '{column}', length({column})::INT, {max_length} FROM lead_batches WHERE length({column}) > {max_length}"
    for max_length, columns in COLUMNS_BY_MAX_LENGTH.items()
    for column in columns
)

CONSTRAINT_VIOLATIONS = f"""
SELECT seq, batchno, if({filled("email")}, 'repeated_key', 'missing_key') AS rule, 'email' AS columnname,
    NULL::INT AS chars, NULL::INT AS max_chars
FROM ({MARK_DUPLICATES}) WHERE is_duplicate OR NOT {filled("email")}
UNION ALL {_LENGTH_VIOLATIONS}"""

FLAG_LABEL_MISMATCHES = f"""
SELECT seq, batchno, email, issalesforce IS TRUE AS issalesforce, issaleslt IS TRUE AS issaleslt, source,
    {_EXPECTED_LABEL} AS expected_source
FROM lead_batches WHERE {_LABEL_MISMATCH}"""

_LEAD_ROLES = {
    "email": "email",
    "crm_flag": "issalesforce",
    "erp_flag": "issaleslt",
    "label": "source",
}
_ROLE_COLUMNS = {
    "crm_contacts": {"email": "email", "opt_out": "donotcall"},
    "erp_emails": {"email": "emailaddress"},
    "erp_persons": {},
    "leads": _LEAD_ROLES,
    "lead_batches": {**_LEAD_ROLES, "opt_out": "donotcall"},
}

ROLE_COLUMN_CHECKS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tablename, '{role}' AS role, nullif('{columns.get(role, "")}', '') AS columnname,
        count(*) AS total_rows, if({role in columns}, count(*) - count({columns.get(role, 1)}), NULL) AS null_rows,
        {"email" in columns} AS passed FROM {table}"""
    for table, columns in _ROLE_COLUMNS.items()
    for role in ("email", "crm_flag", "erp_flag", "opt_out", "label")
)

_FILL_COUNTS_TEMPLATE = f"""SELECT batchno, '#' AS field, count(*) AS total_rows, count(*) FILTER ({filled("#")}) AS filled_rows
    FROM lead_batches GROUP BY batchno"""

BATCH_QUALITY_DRIFT = f"""
WITH counts AS ({render_for_each(_FILL_COUNTS_TEMPLATE, ("email", *FIELDS), " UNION ALL ")})
SELECT c.*, c.filled_rows / c.total_rows AS fill_rate,
    arg_max(p.filled_rows / p.total_rows, p.batchno) AS previous_rate,
    sum(p.filled_rows) / sum(p.total_rows) AS baseline_rate
FROM counts c LEFT JOIN counts p ON p.field = c.field AND p.batchno < c.batchno GROUP BY ALL"""

_WARNING_CHECKS = {
    "duplicate_emails": ("email", "count(*) > count(DISTINCT [email])"),
    "inconsistent": ("label", f"bool_or({_LABEL_MISMATCH})"),
    "null_email": ("email", "count(*) > count(email)"),
    "null_issalesforce": ("crm_flag", "count(*) > count(issalesforce)"),
    "null_issaleslt": ("erp_flag", "count(*) > count(issaleslt)"),
    "opted_out": ("opt_out", "bool_or(donotcall)"),
}


def _build_verdict_sql(
    table: str, batchno: str = "NULL::INT", grouping: str = ""
) -> str:
    applicable_checks = {
        check: condition
        for check, (role, condition) in _WARNING_CHECKS.items()
        if role in _ROLE_COLUMNS[table]
    }
    warnings = ", ".join(
        f"if({condition}, '{check}', NULL)"
        for check, condition in applicable_checks.items()
    )
    return f"""SELECT '{table}' AS tablename, {batchno} AS batchno, count(*) AS total_rows, {bool(applicable_checks)} AS passed,
        list_filter([{warnings}]::VARCHAR[], lambda name: name IS NOT NULL) AS warnings,
        {[check for check in _WARNING_CHECKS if check not in applicable_checks]}::VARCHAR[] AS skipped_checks
        FROM {table} {grouping}"""


VALIDATION_VERDICTS = " UNION ALL ".join(
    [
        _build_verdict_sql("lead_batches", "batchno", "GROUP BY batchno"),
        *map(_build_verdict_sql, ("leads", "crm_contacts", "erp_persons")),
    ]
)
