"""Upserts as pure transformations that take a target table and incoming rows and return the updated table."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_label
from leadflow.functions.text import is_not_blank, null_if_blank, quoted
from leadflow.operators.conform import drop_blank_keys, select_fields, union_by_name
from leadflow.operators.constraints import BATCH_COL
from leadflow.operators.dedup import last_per_key
from leadflow.operators.ids import (
    BUCKET_COL,
    assign_ids,
    highest_id,
    id_offset,
    lane,
    get_bucket_count,
)
from leadflow.rules import (
    BOTH,
    CRM,
    CRM_FLAG,
    ERP,
    ERP_FLAG,
    LEAD_FIELDS,
    LEADS_TABLE,
    TableSpec,
)
from leadflow.workspace import checkpoint, observe_metrics

SOURCE_LABELS = (BOTH, CRM, ERP)


class BatchMetrics(NamedTuple):
    """Upsert row counts for one batch; ``label_changes`` is the net change in rows per source label."""

    inserted: int
    updated: int
    label_changes: dict[str, int]


def build_key_states(
    target: DataFrame,
    batches: DataFrame,
    spec: TableSpec = LEADS_TABLE,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Build the state history of each key by applying the batches in ascending ``batchno`` order.

    Keys must be unique within a batch, so a key's window holds at most one row per batch. The table is
    shuffled once regardless of the number of batches. Columns present in the batches are overwritten,
    even with nulls, unless listed in ``insert_only``; the rest keep their existing or default values.

    Added columns: ``_since`` (the batch that inserted the key; null if it already existed), ``_last``,
    ``_changed`` (null on a key's first state) and ``_source_before``.
    """
    load_cols = spec.loadable(batches.columns)
    update_cols = [name for name in load_cols if name not in insert_only]
    defaults = {
        name: F.lit(value)
        for name, value in spec.defaults.items()
        if name not in load_cols
    }
    combined = union_by_name(
        target, select_fields(batches, [BATCH_COL, *load_cols]).withColumns(defaults)
    )

    window_spec = (
        f"PARTITION BY {BUCKET_COL}, {spec.key} ORDER BY {BATCH_COL} NULLS FIRST"
    )
    window = f"OVER ({window_spec})"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    values_struct = f"struct({', '.join(update_cols)})"
    source_before = (
        "_before.source"
        if "source" in update_cols
        else "IF(_before IS NULL, NULL, source)"
    )
    return (
        # Partition by bucket so this window and the ID assignment window share one shuffle.
        combined.withColumn(
            BUCKET_COL, lane(spec.key, get_bucket_count(target.sparkSession))
        )
        .repartition(BUCKET_COL)
        .selectExpr(
            BUCKET_COL,
            BATCH_COL,
            *update_cols,
            *(
                f"first({name}) {cumulative_window} AS {name}"
                for name in spec.schema.names
                if name not in update_cols
            ),
            f"first({BATCH_COL}) {cumulative_window} AS _since",
            f"lead({BATCH_COL}) {window} IS NULL AS _last",
            f"lag({values_struct}) {window} AS _before",
        )
        .withColumns(
            {
                "_changed": F.expr(f"_before != {values_struct}"),
                "_source_before": F.expr(source_before),
            }
        )
        .drop("_before")
    )


def resolve_final_states(
    states: DataFrame,
    target: DataFrame,
    id_spans: Mapping[int, int],
    spec: TableSpec = LEADS_TABLE,
) -> DataFrame:
    """Return the table after the last batch. New keys get IDs above those of all earlier batches.

    ``id_spans`` maps each batch to the size of its ID range, as computed by ``check_batches``.
    """
    batch_numbers = sorted(id_spans)
    offsets = accumulate((id_spans[batch_no] for batch_no in batch_numbers), initial=0)
    offset_cases = " ".join(
        f"WHEN {batch_no} THEN {offset}"
        for batch_no, offset in zip(batch_numbers, offsets)
    )
    new_id = highest_id(target, spec) + F.expr(
        f"CASE _since {offset_cases} END + _offset"
    )
    final_states = (
        states.filter("_last")
        .withColumn(
            "_offset",
            id_offset(
                spec.key, get_bucket_count(target.sparkSession), within=["_since"]
            ),
        )
        .withColumn(spec.id_column, F.coalesce(spec.id_column, new_id))
    )
    return select_fields(final_states, spec.schema.names)


def observe_batch_metrics(
    states: DataFrame, batch_numbers: Sequence[int]
) -> tuple[DataFrame, Callable[[], dict[int, BatchMetrics]]]:
    """Return the observed DataFrame and a function that retrieves per-batch metrics after the table is written."""

    def build_metrics_expr(batch_no: int) -> Column:
        in_batch = f"{BATCH_COL} = {batch_no}"
        label_deltas = (
            f"int(source <=> '{label}') - int(_source_before <=> '{label}')"
            for label in SOURCE_LABELS
        )
        deltas = ["int(_changed IS NULL)", "int(_changed)", *label_deltas]
        return F.expr(
            f"array({', '.join(f'zeroifnull(sum(IF({in_batch}, {delta}, 0)))' for delta in deltas)})"
        )

    observed, observation = observe_metrics(
        states,
        **{
            f"batch {batch_no}": build_metrics_expr(batch_no)
            for batch_no in batch_numbers
        },
    )

    def get_batch_metrics() -> dict[int, BatchMetrics]:
        metrics = observation.get
        counts = {
            batch_no: list(metrics[f"batch {batch_no}"]) for batch_no in batch_numbers
        }
        return {
            batch_no: BatchMetrics(n[0], n[1], dict(zip(SOURCE_LABELS, n[2:])))
            for batch_no, n in counts.items()
        }

    return observed, get_batch_metrics


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec = LEADS_TABLE,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Upsert one batch, inserting new keys and updating existing ones. No rows are deleted."""
    states = build_key_states(
        target, batch.withColumn(BATCH_COL, F.lit(1)), spec, insert_only
    )
    return resolve_final_states(states, target, {1: 0}, spec)


def get_latest_records(records: DataFrame, key: str = "email") -> DataFrame:
    """Return the latest record for each non-blank key, by arrival order."""
    return last_per_key(drop_blank_keys(records, key), key, ["seq"])


def drop_stale_records(
    target: DataFrame, records: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop records older than their target row and return the rest in the table schema, with IDs.

    ``records`` must have one row per key. The target is read once, so ``spec.id_floor`` must already
    be at least its highest ID.
    """
    existing = target.selectExpr(spec.key, spec.id_column, "modifieddate AS _stored_at")
    joined = checkpoint(
        records.join(existing.join(records, spec.key, "left_semi"), spec.key, "left")
    )
    is_new = F.isnull(spec.id_column)
    updates = joined.filter(~is_new).filter(
        "_stored_at IS NULL OR modifieddate >= _stored_at"
    )
    return select_fields(
        union_by_name(updates, assign_ids(joined.filter(is_new), updates, spec)),
        spec.schema.names,
    )


def upsert_preserving(
    target: DataFrame, records: DataFrame, spec: TableSpec = LEADS_TABLE
) -> DataFrame:
    """Upsert records in arrival order without clearing existing values.

    Blanks never overwrite a value, source flags stay set and the original creation date is preserved.
    """
    key = spec.key
    value_cols = (*LEAD_FIELDS, "sourceid")
    flags = (CRM_FLAG, ERP_FLAG)
    seq = F.col("seq")
    aggregated = (
        drop_blank_keys(records, key)
        .groupBy(key)
        .agg(
            *(
                F.max_by(name, F.when(is_not_blank(name), seq)).alias(name)
                for name in value_cols
            ),
            *(F.expr(f"bool_or({flag}) IS TRUE AS {flag}") for flag in flags),
            F.expr("min_by(createddate, seq) AS createddate"),
            F.expr("max(modifieddate) AS modifieddate"),
        )
    )
    label = source_label(*flags)
    inserts = assign_ids(
        aggregated.join(target, key, "left_anti"), target, spec
    ).withColumn("source", label)

    is_matched = F.isnotnull("new")
    merge_exprs = {
        **{name: F.coalesce(f"new.{name}", null_if_blank(name)) for name in value_cols},
        **{flag: F.expr(f"new.{flag} OR {flag} IS TRUE") for flag in flags},
        "modifieddate": F.greatest("new.modifieddate", "modifieddate"),
    }
    updated_target = (
        target.join(aggregated.selectExpr(key, "struct(*) AS new"), key, "left")
        .withColumns(
            {
                name: F.when(is_matched, value).otherwise(F.col(name))
                for name, value in merge_exprs.items()
            }
        )
        .withColumn("source", F.when(is_matched, label).otherwise(F.col("source")))
    )
    return select_fields(
        union_by_name(updated_target.drop("new"), inserts), spec.schema.names
    )


def preview_changes(
    target: DataFrame,
    records: DataFrame,
    compare_cols: Sequence[str],
    key: str = "email",
) -> DataFrame:
    """Return each record's existing ``leadid``, upsert ``action`` and the columns it would change or clear.

    ``records`` must have one row per key.
    """

    def build_column_names_expr(condition: str) -> str:
        name_exprs = (
            f"IF(old IS NOT NULL AND {condition.format(old=f'old.{name}', new=name)}, '{name}', NULL)"
            for name in sorted(compare_cols)
        )
        return f"array_compact(array({', '.join(name_exprs)}))"

    changed = build_column_names_expr("NOT {old} <=> {new}")
    erased = build_column_names_expr(
        "string({old}) != '' AND coalesce(string({new}), '') = ''"
    )
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN size(changed_columns) > 0 THEN 'update' ELSE 'unchanged' END"
    existing = target.selectExpr(
        key, "leadid", f"struct({', '.join(compare_cols)}) AS old"
    )
    return (
        records.join(existing, key, "left")
        .withColumns(
            {"changed_columns": F.expr(changed), "erased_columns": F.expr(erased)}
        )
        .selectExpr(
            key,
            "seq",
            "leadid",
            f"{action} AS action",
            "changed_columns",
            "erased_columns",
        )
    )


def compare_tables(
    before: DataFrame, after: DataFrame, spec: TableSpec = LEADS_TABLE
) -> DataFrame:
    """Summarise a table diff in one row: row count, inserts, updates, and changed, lost or duplicate IDs.

    Each table is read once; the IDs are checked on the joined rows.
    """
    key = spec.key
    old_id = f"old.{spec.id_column}"
    new_id = f"new.{spec.id_column}"
    old, new = (
        df.select(key, F.struct(*map(quoted, df.drop(key).columns)).alias(name))
        for name, df in (("old", before), ("new", after))
    )
    # Duplicate old keys fan out the join; number them to count each new row's ID once. The window shares the join's sort.
    old = old.withColumn(
        "_copy", F.expr(f"row_number() OVER (PARTITION BY {key} ORDER BY {key})")
    )
    flags = {
        "total_leads": "new IS NOT NULL",
        "inserted": "old IS NULL",
        "updated": "old != new",
        "ids_changed": f"new IS NULL OR {old_id} != {new_id}",
    }
    joined = old.join(new, key, "full").selectExpr(
        *(f"{condition} AS {name}" for name, condition in flags.items()),
        "new IS NOT NULL AND (old IS NULL OR _copy = 1) AS uses_id",
        f"{new_id} AS id",
        # Salt null IDs (including all deleted rows) with the key to avoid partition skew.
        f"IF({new_id} IS NULL, {key}, NULL) AS spread",
    )
    is_invalid_id = "uses_id AND (id IS NULL OR row_number() OVER (PARTITION BY id, spread ORDER BY uses_id DESC) > 1)"
    counts = (F.count_if(name).alias(name) for name in [*flags, "duplicate_ids"])
    return joined.withColumn("duplicate_ids", F.expr(is_invalid_id)).agg(*counts)
