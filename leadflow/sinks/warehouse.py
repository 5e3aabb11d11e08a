"""Load batches of leads into a stored table: stage, validate, publish and report."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import quoted
from leadflow.operators.conform import drop_blank_keys, find_column, select_fields
from leadflow.operators.consolidate import source_count_aggregates
from leadflow.operators.constraints import BATCH_COL, SUCCESS, BatchCheck, check_batches
from leadflow.operators.upsert import (
    SOURCE_LABELS,
    BatchMetrics,
    resolve_final_states,
    get_latest_records,
    build_key_states,
    observe_batch_metrics,
    upsert,
)
from leadflow.rules import LEADS_TABLE, TableSpec
from leadflow.sinks.tables import StoredTable

log = logging.getLogger(__name__)

DEFAULT_BATCH_NUMBER = 1
NO_EFFECT = BatchMetrics(0, 0, {})
# Each batch adds a few aggregates to the write; this limit keeps the query plan small.
BATCHES_PER_WRITE = 32
# Broadcast up to this many validated keys, so that unmatched rows are copied without a shuffle.
MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one batch, and the resulting table row counts."""

    batchno: int
    status: str
    reason: str | None
    records_processed: int
    records_skipped: int
    inserted: int
    updated: int
    total_leads: int
    source_counts: dict[str, int]

    @property
    def records_affected(self) -> int:
        """The affected-row count as databases report it for an upsert: 1 per insert, 2 per changed row."""
        return self.inserted + 2 * self.updated

    @classmethod
    def of(
        cls,
        check: BatchCheck,
        inserted: int,
        updated: int,
        total: int,
        source_counts: dict[str, int],
    ) -> "LoadResult":
        """Build the result and log it."""
        processed = check.keyed if check.status == SUCCESS else 0
        result = cls(
            check.batchno,
            check.status,
            check.reason,
            processed,
            check.skipped,
            inserted,
            updated,
            total,
            source_counts,
        )
        log.log(
            logging.INFO if check.status == SUCCESS else logging.WARNING, "%s", result
        )
        return result


class Target(Protocol):
    """A load target for leads: a folder or a relational database."""

    def stage(self, batches_df: DataFrame) -> DataFrame: ...

    def publish(
        self, staged_df: DataFrame, expected: Sequence[int] = ()
    ) -> list[LoadResult]: ...


def select_load_columns(
    batches_df: DataFrame, spec: TableSpec = LEADS_TABLE
) -> DataFrame:
    """Select the batch number and the loadable columns, cast to the target table's types.

    A missing batch column defaults to ``DEFAULT_BATCH_NUMBER``. A missing key column is filled with nulls.
    """
    if not find_column(batches_df.columns, BATCH_COL):
        batches_df = batches_df.withColumn(BATCH_COL, F.lit(DEFAULT_BATCH_NUMBER))
    if not find_column(batches_df.columns, spec.key):
        batches_df = batches_df.withColumn(spec.key, F.lit(None))
    cast_exprs = (
        f"CAST({quoted(name)} AS {spec.schema[name].dataType.simpleString()}) AS {quoted(name)}"
        for name in spec.loadable(batches_df.columns)
    )
    return batches_df.selectExpr(BATCH_COL, *cast_exprs)


class Warehouse:
    """A folder containing the leads table and its staging table.

    Args:
        initial: The table's rows before the first load; empty if omitted.
        insert_only: Columns that are written for new leads and never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial: DataFrame | None = None,
        spec: TableSpec = LEADS_TABLE,
        insert_only: Sequence[str] = (),
    ):
        self.insert_only = insert_only
        self.table = StoredTable(
            spark, f"{folder}/leads", spec.schema, key=(spec.key,), initial=initial
        )
        self.staging = StoredTable(spark, f"{folder}/staging")
        self._id_floor = StoredTable(spark, f"{folder}/highest_id")
        self._spec = spec

    @property
    def spec(self) -> TableSpec:
        """The table spec with the stored ID high-water mark, so that new IDs also exceed those of deleted leads."""
        return (
            replace(self._spec, id_floor=self._id_floor.read().first()[0])
            if self._id_floor.exists()
            else self._spec
        )

    def read(self) -> DataFrame:
        """Read the current leads."""
        return self.table.read()

    def keep_only(self, retained_df: DataFrame) -> DataFrame:
        """Overwrite the table with ``retained_df`` and return the written rows; deleted IDs are never reused."""
        spec = self.spec
        self._id_floor.publish(
            self.read().selectExpr(
                f"greatest(max({spec.id_column}), {spec.id_floor}) AS highest"
            )
        )
        return StoredTable(self.table.spark, self.table.path).publish(retained_df)

    def load(self, batches_df: DataFrame) -> list[LoadResult]:
        """Upsert the batches in order, creating the table if it does not exist.

        Rows without a key are skipped. A batch with a duplicate key or a value over the length limit
        is rejected entirely, and later batches still load.
        """
        return self.publish(self.stage(batches_df))

    def load_feed(self, feed_df: DataFrame) -> DataFrame:
        """Upsert the latest record per key by ``seq``, without length checks, and return the table.

        Columns missing from the feed keep their stored values; columns not in the table are ignored.
        """
        spec = self.spec
        latest_df = get_latest_records(
            select_fields(feed_df, ["seq", *spec.loadable(feed_df.columns)]), spec.key
        )
        return self.table.publish(
            upsert(self.read(), latest_df, spec, self.insert_only)
        )

    def stage(self, batches_df: DataFrame) -> DataFrame:
        """Overwrite the staging table, so that validation and loading read the same rows."""
        return self.staging.publish(select_load_columns(batches_df, self._spec))

    def publish(
        self, staged_df: DataFrame, expected: Sequence[int] = ()
    ) -> list[LoadResult]:
        """Validate the staged batches and upsert the valid ones, up to ``BATCHES_PER_WRITE`` per table rewrite."""
        checks = check_batches(staged_df, self._spec, expected)
        passed_checks = [check for check in checks if check.status == SUCCESS]
        metrics_by_batch = (
            {}
            if passed_checks
            else {None: _compute_table_stats(self.table.create().read(), self._spec)[0]}
        )
        for start in range(0, len(passed_checks), BATCHES_PER_WRITE):
            metrics_by_batch = (
                self._apply(staged_df, passed_checks[start : start + BATCHES_PER_WRITE])
                | metrics_by_batch
            )

        total = metrics_by_batch[None].inserted
        source_counts = Counter(metrics_by_batch[None].label_changes)
        results = []
        for check in checks:
            metrics = metrics_by_batch.get(check.batchno, NO_EFFECT)
            total += metrics.inserted
            source_counts.update(metrics.label_changes)
            results.append(
                LoadResult.of(
                    check, metrics.inserted, metrics.updated, total, dict(source_counts)
                )
            )
        return results

    def _apply(
        self, staged_df: DataFrame, passed_checks: list[BatchCheck]
    ) -> dict[int | None, BatchMetrics]:
        id_spans = {check.batchno: check.id_span for check in passed_checks}
        spec, target_df = self.spec, self.read()
        baseline_metrics, max_id = _compute_table_stats(target_df, spec)
        batches_df = drop_blank_keys(
            staged_df.filter(F.col(BATCH_COL).isin(*id_spans)), spec.key
        )
        affected_df = target_df
        unaffected_df = target_df.limit(0)
        if sum(check.keyed for check in passed_checks) <= MAX_BROADCAST_KEYS:
            keys_df = F.broadcast(batches_df.select(spec.key))
            affected_df = target_df.join(keys_df, spec.key, "left_semi")
            unaffected_df = target_df.join(keys_df, spec.key, "left_anti")
        states_df, get_metrics = observe_batch_metrics(
            build_key_states(affected_df, batches_df, spec, self.insert_only),
            list(id_spans),
        )
        # Using the maximum ID as the floor avoids rescanning the table to assign IDs to new rows.
        upserted_df = resolve_final_states(
            states_df, target_df.limit(0), id_spans, replace(spec, id_floor=max_id)
        )
        self.table.publish(upserted_df.unionByName(unaffected_df))
        return {None: baseline_metrics, **get_metrics()}


def _compute_table_stats(
    target_df: DataFrame, spec: TableSpec
) -> tuple[BatchMetrics, int]:
    """Compute baseline metrics, counting every stored row as an insert, and the maximum ID used, in one pass."""
    max_id_expr = F.greatest(F.max(spec.id_column), F.lit(spec.id_floor))
    max_id, total, *source_counts = target_df.agg(
        max_id_expr, *source_count_aggregates().values()
    ).first()
    return BatchMetrics(total, 0, dict(zip(SOURCE_LABELS, source_counts))), max_id
