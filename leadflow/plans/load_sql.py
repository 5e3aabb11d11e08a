"""DuckDB reference queries for the load jobs. ``leadid`` is omitted for jobs that generate new IDs."""

from leadflow.functions.text_sql import (
    SOURCE_RANK,
    format_timestamp,
    clean,
    render_for_each,
    filled,
    label,
)
from leadflow.plans.merge_sql import FIELDS, LEAD_COLUMNS_SQL, UNIFIED_LEADS
from leadflow.plans.validation_sql import EXCEEDS_MAX_LENGTH

LOAD_COLUMNS_SQL = f"{LEAD_COLUMNS_SQL}, createddate, modifieddate"
FROM_KEYED_RECORDS = f"FROM lead_batches WHERE {filled('email')}"
LATEST_RECORDS = (
    f"SELECT * {FROM_KEYED_RECORDS} QUALIFY seq = max(seq) OVER (PARTITION BY email)"
)


def _batch_status_sql(expected: str) -> str:
    return f"""
        SELECT batchno, count(*) FILTER (has_key) AS keyed, count(*) FILTER (NOT has_key) AS skipped,
            CASE WHEN keyed = 0 THEN 'warning'
                 WHEN count(DISTINCT email) FILTER (has_key) < keyed OR bool_or(has_key AND {EXCEEDS_MAX_LENGTH}) THEN 'failed'
                 ELSE 'success' END AS status
        FROM (SELECT *, {filled("email")} AS has_key FROM batches
              UNION ALL BY NAME SELECT unnest({expected}::INT[]) AS batchno)
        GROUP BY batchno"""


def _key_states_sql(batches: str, stored: str, expected: str = "[]") -> str:
    return f"""
        batches AS MATERIALIZED ({batches}), verdicts AS ({_batch_status_sql(expected)}),
        states AS (
            SELECT -9999999999 AS step, {LOAD_COLUMNS_SQL} FROM ({stored})
            UNION ALL SELECT batchno, {LEAD_COLUMNS_SQL}, createddate::TIMESTAMP, modifieddate::TIMESTAMP
            FROM batches JOIN verdicts USING (batchno) WHERE status = 'success' AND {filled("email")})"""


def loaded_table_sql(batches: str, stored: str = "FROM leads") -> str:
    return f"""WITH {_key_states_sql(batches, stored)}
        SELECT {LOAD_COLUMNS_SQL} FROM states QUALIFY step = max(step) OVER (PARTITION BY email)"""


def load_report_sql(batches: str, expected: str = "[]") -> str:
    return f"""
        WITH {_key_states_sql(batches, "FROM leads", expected)},
        seen AS (
            SELECT step, source, lead(step) OVER w AS until, lag(step) OVER w IS NULL AS is_new,
                lag(struct_pack({LOAD_COLUMNS_SQL})) OVER w IS DISTINCT FROM struct_pack({LOAD_COLUMNS_SQL}) AS differs
            FROM states WINDOW w AS (PARTITION BY email ORDER BY step))
        SELECT batchno, status, if(status = 'success', keyed, 0) AS records_processed, skipped AS records_skipped,
            count(*) FILTER (step = batchno AND is_new) AS inserted,
            count(*) FILTER (step = batchno AND differs AND NOT is_new) AS updated,
            inserted + 2 * updated AS records_affected, count(step) AS total_leads,
            count(*) FILTER (source = 'Both') AS both_leads, count(*) FILTER (source = 'Salesforce') AS crm_leads,
            count(*) FILTER (source = 'ERP') AS erp_leads
        FROM verdicts LEFT JOIN seen ON step <= batchno AND coalesce(until > batchno, true)
        GROUP BY batchno, status, keyed, skipped"""


LOAD_LEADS = loaded_table_sql("FROM lead_batches")
LOAD_REPORT = load_report_sql("FROM lead_batches")
LEADS_FIRST_LOAD = loaded_table_sql(
    f"SELECT 1 AS batchno, * FROM ({UNIFIED_LEADS})", stored="FROM leads WHERE false"
)

LOAD_WITH_QUARANTINE = f"""
WITH screened AS (
    SELECT *, CASE WHEN NOT {filled("email")} THEN 'no_email' WHEN {EXCEEDS_MAX_LENGTH} THEN 'too_long' END AS fault
    FROM lead_batches)
SELECT seq, batchno, email, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN row_number() OVER (PARTITION BY fault, batchno, email ORDER BY {SOURCE_RANK}, seq) > 1 THEN 'duplicate'
    WHEN email IN (SELECT email FROM leads) OR batchno > min(batchno) OVER (PARTITION BY fault, email) THEN 'updated'
    ELSE 'inserted' END AS outcome
FROM screened"""

_LAST_NON_BLANK = f"last(# ORDER BY seq NULLS FIRST) FILTER ({filled('#')}) AS #"
_MERGED_FLAGS = f"""bool_or(issalesforce) IS TRUE AS issalesforce, bool_or(issaleslt) IS TRUE AS issaleslt,
    {label("bool_or(issalesforce)", "bool_or(issaleslt)")} AS source"""

PRESERVING_UPSERT = f"""
SELECT email, {render_for_each(_LAST_NON_BLANK, FIELDS)}, {_MERGED_FLAGS}, {render_for_each(_LAST_NON_BLANK, ("sourceid",))},
    first(createddate ORDER BY seq NULLS FIRST) AS createddate, max(modifieddate) AS modifieddate
FROM (FROM leads UNION ALL BY NAME {FROM_KEYED_RECORDS}) GROUP BY email HAVING count(seq) > 0
UNION ALL SELECT {LOAD_COLUMNS_SQL} FROM leads WHERE email NOT IN (SELECT email {FROM_KEYED_RECORDS})"""

_COMPARED_COLUMNS = (*FIELDS, "issalesforce", "issaleslt", "source", "sourceid")


def _matching_columns_sql(predicate: str) -> str:
    return f"list_sort(list_distinct([{render_for_each(f'''if(leadid IS NOT NULL AND {predicate}, '#', NULL)''', _COMPARED_COLUMNS)}]))"


LOAD_CHANGE_PREVIEW = f"""
SELECT email, seq, leadid,
    CASE WHEN leadid IS NULL THEN 'insert' WHEN len(changed_columns) > 0 THEN 'update' ELSE 'unchanged' END AS action,
    changed_columns, erased_columns
FROM (SELECT email, seq, leadid, {_matching_columns_sql("(l.# IS DISTINCT FROM r.#)")} AS changed_columns,
          {_matching_columns_sql("l.#::VARCHAR <> '' AND coalesce(r.#::VARCHAR, '') = ''")} AS erased_columns
      FROM ({LATEST_RECORDS}) r LEFT JOIN leads l USING (email))"""

_TRACKED_COLUMNS = "fullname, phone, address, city, state, postalcode, country, source"

LEAD_HISTORY = f"""
WITH states AS (
    FROM leads UNION ALL BY NAME ({FROM_KEYED_RECORDS} QUALIFY seq = max(seq) OVER (PARTITION BY batchno, email))),
openings AS (
    FROM states QUALIFY struct_pack({_TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(struct_pack({_TRACKED_COLUMNS})) OVER (PARTITION BY email ORDER BY batchno NULLS FIRST))
SELECT email, (row_number() OVER w)::INT AS versionno, {_TRACKED_COLUMNS}, batchno AS from_batch,
    lead(batchno) OVER w AS to_batch, lead(batchno) OVER w IS NULL AS is_current
FROM openings WINDOW w AS (PARTITION BY email ORDER BY batchno NULLS FIRST)"""

_PREFERRED_VALUE = f"first(# ORDER BY {SOURCE_RANK}, leadid) FILTER (# <> '') AS #"

MERGE_CASE_VARIANT_LEADS = f"""
SELECT min(leadid) AS leadid, {clean("email")} AS email, {render_for_each(_PREFERRED_VALUE, FIELDS)}, {_MERGED_FLAGS},
    {render_for_each(_PREFERRED_VALUE, ("sourceid",))}, min(createddate) AS createddate, max(modifieddate) AS modifieddate,
    count(*) AS merged_leads
FROM leads GROUP BY 2"""

TIMES_AS_TEXT = f"* REPLACE ({render_for_each(format_timestamp('#') + ' AS #', ('createddate', 'modifieddate'))})"
LEADS_TEXT_EXPORT = f"SELECT {TIMES_AS_TEXT} FROM leads"
