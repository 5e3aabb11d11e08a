"""DuckDB SQL for the expected output of the lead streams after all input is processed, excluding generated IDs."""

from leadflow.functions.text_sql import filled
from leadflow.plans.load_sql import FROM_KEYED_RECORDS, LOAD_COLUMNS_SQL
from leadflow.plans.merge_sql import LEAD_COLUMNS_SQL, UNIFIED_LEADS

STREAM_UNIFIED_LEADS = (
    f"SELECT {LEAD_COLUMNS_SQL} FROM ({UNIFIED_LEADS}) WHERE {filled('email')}"
)

STREAM_LEAD_UPSERT = f"""
SELECT {LOAD_COLUMNS_SQL} FROM (FROM leads UNION ALL BY NAME {FROM_KEYED_RECORDS})
QUALIFY row_number() OVER (PARTITION BY email ORDER BY modifieddate DESC NULLS LAST, seq DESC NULLS LAST) = 1"""
