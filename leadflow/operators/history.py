"""Version history for leads and contacts: latest records, change detection and validity ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import is_not_blank
from leadflow.functions.times import crm_instant
from leadflow.operators.conform import union_by_name, filter_not_null, with_email_key
from leadflow.operators.constraints import BATCH_COL
from leadflow.operators.dedup import last_per_key
from leadflow.operators.ordered import SKEW_THRESHOLD_ROWS, carry_forward
from leadflow.schemas import CONTACT_COLUMNS


def build_version_ranges(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into SCD Type 2 versions with batch ranges.

    ``snapshots`` must have at most one row per key and batch. A null batch marks the initial state.
    """
    window_sql = f"OVER (PARTITION BY {key} ORDER BY {BATCH_COL} NULLS FIRST)"
    values = f"struct({', '.join(tracked_cols)})"
    changes = snapshots.selectExpr(
        "*", f"lag({values}) {window_sql} <=> {values} AS _unchanged"
    ).filter("NOT _unchanged")
    return changes.selectExpr(
        key,
        f"row_number() {window_sql} AS versionno",
        *tracked_cols,
        f"{BATCH_COL} AS from_batch",
        f"lead({BATCH_COL}) {window_sql} AS to_batch",
    ).selectExpr("*", "to_batch IS NULL AS is_current")


def get_field_changes(
    contacts: DataFrame, fields: Sequence[str], crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return one row per field that changed between consecutive timestamped versions of a contact ID."""
    values = F.expr(f"array({', '.join(f'string({name})' for name in fields)})")
    timestamped = filter_not_null(
        contacts.filter("id != ''").withColumn("changed_at", crm_instant()),
        "changed_at",
    )
    versions = timestamped.select("id", "seq", "changed_at", values.alias("new"))
    stack_args = ", ".join(
        f"'{name}', old[{index}], new[{index}]" for index, name in enumerate(fields)
    )
    return (
        carry_forward(versions, "id", ["changed_at", "seq"], "new", "old", crowded_rows)
        .filter("old != new")
        .selectExpr(
            "id",
            "seq",
            "changed_at",
            f"stack({len(fields)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )


def merge_contact_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert contacts by ID, keeping the latest version with an ``outcome`` of ``new``, ``replaced`` or ``kept``.

    Null timestamps rank lowest. Ties prefer incoming records, then the latest arrival.
    """
    if "seq" not in existing.columns:
        existing = existing.withColumn("seq", F.lit(0))
    versions = union_by_name(
        existing.selectExpr(*CONTACT_COLUMNS, "false AS pulled", "seq AS arrival"),
        incoming.selectExpr(
            *CONTACT_COLUMNS, "true AS pulled", "responseno AS arrival", "recordno"
        ),
    ).filter("id != ''")
    latest = last_per_key(
        versions,
        "id",
        [crm_instant(), "pulled", "arrival", "recordno"],
        is_new=F.bool_and("pulled"),
    )
    outcome = "CASE WHEN is_new THEN 'new' WHEN pulled THEN 'replaced' ELSE 'kept' END AS outcome"
    return latest.selectExpr(*CONTACT_COLUMNS, outcome)


def get_affected_emails(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct normalized emails, old and new, of added or changed contacts. IDs must be unique per input."""
    before, after = (
        df.selectExpr("id", f"struct(*) AS {name}")
        for name, df in (("old", old), ("new", new))
    )
    changed = after.join(before, "id", "left").filter("NOT old <=> new")
    return with_email_key(
        changed.selectExpr("explode(array(old.email, new.email)) AS email")
    ).distinct()


def lead_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff leads by email, returning the ``action``, ``old_source`` and new values (old values for deletes)."""
    values = ", ".join(name for name in new.columns if name != "email")
    before, after = (
        df.selectExpr("email", f"struct({values}) AS {name}")
        for name, df in (("old", old), ("new", new))
    )
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action"
    return (
        before.join(after, "email", "full")
        .filter("NOT old <=> new")
        .selectExpr(
            "email", action, "old.source AS old_source", "coalesce(new, old) AS lead"
        )
        .select("email", "action", "old_source", "lead.*")
    )


def get_latest_field_values(contacts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one contact per normalized email, taking the latest non-blank value of each field independently."""
    sort_key = F.struct("instant", "seq")
    return (
        with_email_key(contacts)
        .withColumn("instant", crm_instant())
        .groupBy("email")
        .agg(
            *(
                F.max_by(name, F.when(is_not_blank(name), sort_key)).alias(name)
                for name in fields
            ),
            F.expr("bool_or(donotcall) IS TRUE AS opted_out"),
            F.expr("count(*) AS merged_rows"),
            F.expr("max(instant) AS last_modified"),
        )
    )
