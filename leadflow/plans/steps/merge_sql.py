"""DuckDB reference queries for the merge steps."""

from leadflow.functions.text_sql import render_for_each
from leadflow.plans.merge_sql import (
    FIELDS,
    LEAD_COLUMNS_SQL,
    UNIFIED_LEADS,
    first_crm_rows_sql,
    match_sources_sql,
    merged,
)

FIRST_PER_KEY = first_crm_rows_sql()
KEYS_IN_BOTH = f"SELECT email FROM ({UNIFIED_LEADS}) WHERE source = 'Both'"
KEYS_IN_ONE = (
    f"SELECT email, source AS found_in FROM ({UNIFIED_LEADS}) WHERE source <> 'Both'"
)
MATCH_SOURCES = f"SELECT email, id, customerid FROM ({UNIFIED_LEADS})"
FIELD_SURVIVORSHIP = (
    f"SELECT email, {render_for_each('#', FIELDS)} FROM ({UNIFIED_LEADS})"
)
PROVENANCE_LABEL = (
    f"SELECT email, issalesforce, issaleslt, source FROM ({UNIFIED_LEADS})"
)
SOURCE_ID = f"SELECT email, sourceid FROM ({UNIFIED_LEADS})"
OPTIONAL_SOURCE = f"SELECT {LEAD_COLUMNS_SQL} FROM ({merged(match_sources_sql(contacts='FROM crm_contacts WHERE false'))})"
MISSING_KEY_FALLBACK = (
    f"SELECT {LEAD_COLUMNS_SQL} FROM ({merged(match_sources_sql(erp_filter='false'))})"
)
