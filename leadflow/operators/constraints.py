"""Validate a warehouse table's key and length constraints before writing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.provenance import source_rank
from leadflow.functions.text import is_blank, null_if_blank, quoted
from leadflow.operators.conform import drop_blank_keys
from leadflow.operators.dedup import find_duplicate_keys
from leadflow.operators.ids import lane, get_bucket_count
from leadflow.operators.joins import lookup_join
from leadflow.rules import TableSpec

BATCH_COL = "batchno"
SUCCESS = "success"
WARNING = "warning"
FAILED = "failed"


@dataclass(frozen=True)
class BatchCheck:
    """Validation counts that determine whether a batch can be loaded.

    ``id_span`` is an upper bound on the size of the ID range the batch needs if all its keys are new.
    """

    batchno: int
    keyed: int = 0
    skipped: int = 0
    repeated: int = 0
    too_long: int = 0
    id_span: int = 0

    @property
    def status(self) -> str:
        if not self.keyed:
            return WARNING
        return FAILED if self.repeated or self.too_long else SUCCESS

    @property
    def reason(self) -> str | None:
        if not self.keyed:
            return "no row has a key" if self.skipped else "the batch is empty"
        violations = {
            "rows that repeat a key": self.repeated,
            "rows with a value that is too long": self.too_long,
        }
        return (
            "; ".join(
                f"{violation}: {count}"
                for violation, count in violations.items()
                if count
            )
            or None
        )


def _get_length_limits(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    return {
        name: spec.max_chars[name]
        for name in spec.loadable(df.columns)
        if name in spec.max_chars
    }


def too_long(df: DataFrame, spec: TableSpec) -> Column:
    """Return a predicate, never null, for rows with a value that exceeds its column's character limit."""
    conditions = [
        f"length({quoted(name)}) > {limit}"
        for name, limit in _get_length_limits(df, spec).items()
    ]
    return F.expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")


def count_batch_violations(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute the ``BatchCheck`` counts in a single pass, returning one row per batch."""
    per_key = batches.groupBy(BATCH_COL, null_if_blank(spec.key).alias("key")).agg(
        F.expr("count(*) AS n"), F.count_if(too_long(batches, spec)).alias("too_long")
    )
    num_buckets = get_bucket_count(batches.sparkSession)
    per_bucket = per_key.groupBy(BATCH_COL, lane("key", num_buckets)).agg(
        F.expr("count(key) AS keys"),
        F.expr("sum(IF(key IS NULL, 0, n)) AS keyed"),
        F.expr("sum(IF(key IS NULL, n, 0)) AS skipped"),
        F.expr("sum(IF(key IS NULL, 0, too_long)) AS too_long"),
    )
    return per_bucket.groupBy(BATCH_COL).agg(
        F.expr("sum(keyed) AS keyed"),
        F.expr("sum(skipped) AS skipped"),
        F.expr("sum(keyed - keys) AS repeated"),
        F.expr("sum(too_long) AS too_long"),
        F.expr(f"max(keys) * {num_buckets} AS id_span"),
    )


def check_batches(
    batches: DataFrame, spec: TableSpec, expected: Sequence[int] = ()
) -> list[BatchCheck]:
    """Return a ``BatchCheck`` per batch in load order, including ``expected`` batches that have no rows."""
    checks = {batch_number: BatchCheck(batch_number) for batch_number in expected}
    checks |= {
        row[BATCH_COL]: BatchCheck(**row.asDict())
        for row in count_batch_violations(batches, spec).collect()
    }
    return [checks[batch_number] for batch_number in sorted(checks)]


def find_violations(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per record, violated ``rule`` and ``columnname``; length rules set ``chars`` and ``max_chars``."""

    def violation_sql(
        condition: str,
        rule: str,
        column: str,
        length_sql: str = "NULL",
        limit: object = "NULL",
    ) -> str:
        values = f"'{rule}' AS rule, '{column}' AS columnname, int({length_sql}) AS chars, int({limit}) AS max_chars"
        return f"IF({condition}, struct({values}), NULL)"

    checks = [
        violation_sql("_blank", "missing_key", spec.key),
        violation_sql("occurrences > 1", "repeated_key", spec.key),
    ]
    for name, limit in _get_length_limits(batches, spec).items():
        length_sql = f"length({quoted(name)})"
        checks.append(
            violation_sql(
                f"{length_sql} > {limit}", "too_long", name, length_sql, limit
            )
        )

    keys = [BATCH_COL, spec.key]
    return (
        lookup_join(
            batches, find_duplicate_keys(drop_blank_keys(batches, spec.key), keys), keys
        )
        .withColumn("_blank", is_blank(spec.key))
        .filter(F.expr("_blank OR occurrences > 1") | too_long(batches, spec))
        .selectExpr(
            "seq", BATCH_COL, f"inline(array_compact(array({', '.join(checks)})))"
        )
    )


def with_rejection_reason(batches: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``reason`` column: ``no_email``, ``too_long``, ``duplicate``, or null for valid records.

    Duplicate keys within a batch are resolved by source priority, then by lowest ``seq``.
    """
    keys = [BATCH_COL, spec.key]
    reason = F.when(is_blank(spec.key), "no_email").when(
        too_long(batches, spec), "too_long"
    )
    flagged = batches.withColumn("reason", reason)
    duplicate_keys = (
        flagged.filter("reason IS NULL")
        .groupBy(*keys)
        .agg(
            F.min_by("seq", F.struct(source_rank("source"), "seq")).alias("_winner"),
            F.expr("count(*) AS _n"),
        )
        .filter("_n > 1")
    )
    return (
        lookup_join(flagged, duplicate_keys, keys)
        .withColumn(
            "reason", F.expr("coalesce(reason, IF(seq != _winner, 'duplicate', NULL))")
        )
        .drop("_winner", "_n")
    )
