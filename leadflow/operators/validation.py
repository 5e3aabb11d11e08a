"""Data quality checks on merged leads. Columns are detected by name; checks on missing columns are skipped.

``by`` lists the columns that identify a batch; leave it empty for a single batch.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.provenance import is_label_mismatch, is_true, source_label
from leadflow.functions.text import ColumnOrName, quoted
from leadflow.operators.conform import find_column, select_fields, union_by_name
from leadflow.operators.dedup import find_duplicate_keys, top_n_per_group
from leadflow.operators.joins import lookup_join
from leadflow.workspace import checkpoint

log = logging.getLogger(__name__)

# A column matches a role if its name contains one of these keywords.
ROLE_KEYWORDS = {
    "email": ("mail",),
    "crm_flag": ("salesforce",),
    "erp_flag": ("saleslt", "erp"),
    "opt_out": ("donotcall",),
    "label": ("priority", "source"),
}
# Columns included in duplicate samples, in addition to the email.
SAMPLE_COLUMNS = ("seq", "customerid", "firstname", "lastname", "issaleslt", "source")
SAMPLE_EMAILS, SAMPLE_ROWS = 5, 2
# Checks reported as warnings in the verdict, where null checks are named by role regardless of the column name.
ROLE_NULL_CHECKS = ("null_email", "null_issalesforce", "null_issaleslt")
WARNING_CHECKS = ("duplicate_emails", "inconsistent", *ROLE_NULL_CHECKS, "opted_out")


class ColumnRoles(NamedTuple):
    """The column name for each role, or None if no column matches."""

    email: str | None
    crm_flag: str | None
    erp_flag: str | None
    opt_out: str | None
    label: str | None


class QualityError(ValueError):
    """Raised when an enforced check finds violations or was not run."""


@dataclass(frozen=True)
class Validation:
    """Validation results for a set of leads.

    ``passed`` is False only if there is no email column; ``repeated_emails`` and ``samples`` are then None.
    """

    passed: bool
    report: DataFrame
    verdict: DataFrame
    repeated_emails: DataFrame | None = None
    samples: DataFrame | None = None


def infer_column_roles(columns: Sequence[str]) -> ColumnRoles:
    """Map each role to the first matching column, preferring a column named ``email`` over a partial match."""
    matches = {
        role: next(
            (
                name
                for name in columns
                if any(keyword in name.lower() for keyword in keywords)
            ),
            None,
        )
        for role, keywords in ROLE_KEYWORDS.items()
    }
    return ColumnRoles(
        **{**matches, "email": find_column(columns, "email") or matches["email"]}
    )


def null_checks(roles: ColumnRoles) -> dict[str, Column]:
    """Build null checks for the email and source flag columns."""
    critical_cols = (roles.email, roles.crm_flag, roles.erp_flag)
    return {
        f"null_{name.lower()}": F.isnull(quoted(name)) for name in critical_cols if name
    }


def opt_out_checks(roles: ColumnRoles) -> dict[str, Column]:
    """Build the check for opt-outs that should have been filtered out upstream."""
    return {"opted_out": is_true(quoted(roles.opt_out))} if roles.opt_out else {}


def flag_checks(roles: ColumnRoles) -> dict[str, Column]:
    """Build checks for source flag combinations and for labels that contradict the flags."""
    if not (roles.crm_flag and roles.erp_flag and roles.label):
        return {}
    in_crm = is_true(quoted(roles.crm_flag))
    in_erp = is_true(quoted(roles.erp_flag))
    return {
        "both": in_crm & in_erp,
        "crm_only": in_crm & ~in_erp,
        "erp_only": ~in_crm & in_erp,
        "inconsistent": is_label_mismatch(
            quoted(roles.label), source_label(in_crm, in_erp)
        ),
    }


def count_checks(
    leads: DataFrame, checks: dict[str, Column], by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Count the rows matching each check per batch in a single pass, returning one column per check."""
    return leads.groupBy(*by).agg(
        *(F.count_if(check).alias(name) for name, check in checks.items())
    )


def count_role_nulls(df: DataFrame) -> DataFrame:
    """Return ``columnname``, ``total_rows`` and ``null_rows`` per ``role``, with the table-level ``passed`` flag."""
    roles = infer_column_roles(df.columns)
    role_stats = (
        F.struct(
            F.lit(role).alias("role"),
            F.lit(column).cast("string").alias("columnname"),
            F.expr("count(*) AS total_rows"),
            F.expr(
                f"count_if({quoted(column)} IS NULL) AS null_rows"
                if column
                else "bigint(NULL) AS null_rows"
            ),
        )
        for role, column in roles._asdict().items()
    )
    return df.agg(F.array(*role_stats).alias("roles")).selectExpr(
        "inline(roles)", f"{roles.email is not None} AS passed"
    )


def label_distribution(
    leads: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-null label as ``subject``, with its count ``n`` and its ``pct`` of all rows in the batch."""
    return _compute_label_percentages(
        _count_checks_by_label(leads, {"rows": F.lit(True)}, label_col, by), by
    )


def _count_checks_by_label(
    leads: DataFrame,
    checks: dict[str, Column],
    label_col: str | None,
    by: Sequence[str],
) -> DataFrame:
    """Checkpoint the check counts per batch and label, so check totals and label percentages share one scan."""
    subject = (
        (F.col(quoted(label_col)) if label_col else F.lit(None))
        .cast("string")
        .alias("subject")
    )
    return checkpoint(count_checks(leads, checks, [*by, subject]))


def _compute_label_percentages(label_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = label_counts.selectExpr(*by, "subject", "rows AS n")
    totals = label_counts.groupBy(*by).agg(F.sum("rows"))
    counts = (
        lookup_join(counts, totals.toDF(*by, "total"), by)
        if by
        else counts.withColumn("total", totals.scalar())
    )
    # Use integer arithmetic for exact half-up rounding, which floating point cannot guarantee.
    pct = "(20000 * n + total) DIV (2 * total) / 100 AS pct"
    return counts.filter("subject IS NOT NULL").selectExpr(*by, "subject", "n", pct)


def find_label_mismatches(leads: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return rows whose label contradicts their flags, with the parsed flags and the ``expected_source``."""
    in_crm = is_true(quoted(roles.crm_flag))
    in_erp = is_true(quoted(roles.erp_flag))
    return leads.withColumns(
        {
            "expected_source": source_label(in_crm, in_erp),
            roles.crm_flag: in_crm,
            roles.erp_flag: in_erp,
        }
    ).filter(is_label_mismatch(quoted(roles.label), "expected_source"))


def first_duplicate_emails(
    duplicates: DataFrame,
    email_col: str,
    by: Sequence[str] = (),
    n: int = SAMPLE_EMAILS,
) -> DataFrame:
    """Return the first ``n`` duplicate emails per batch in ascending order, nulls last."""
    order = F.asc_nulls_last(quoted(email_col))
    if not by:
        return duplicates.orderBy(order).limit(n)
    return top_n_per_group(duplicates, by, [order], n, "_place").drop("_place")


def sample_duplicates(
    leads: DataFrame, duplicates: DataFrame, email_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first rows, numbered by ``sampleno``, for the first non-null duplicate emails in each batch."""
    keys = [*by, email_col]
    sample_cols = [
        column
        for name in SAMPLE_COLUMNS
        if (column := find_column(leads.columns, name))
    ]
    sample_keys = select_fields(
        first_duplicate_emails(
            duplicates.filter(F.isnotnull(quoted(email_col))), email_col, by
        ),
        keys,
    )
    duplicate_rows = lookup_join(
        select_fields(leads, [*keys, *sample_cols]), sample_keys, keys, "left_semi"
    )
    samples = top_n_per_group(
        duplicate_rows,
        keys,
        sample_cols or [quoted(email_col)],
        SAMPLE_ROWS,
        "sampleno",
    )
    return select_fields(samples, [*keys, "sampleno", *sample_cols])


def validate(leads: DataFrame, by: Sequence[str] = ()) -> Validation:
    """Run every check whose required columns are present.

    The report has one row per batch, ``checkname`` and ``subject``, with the count ``n`` and, for the
    label distribution, ``pct``. The verdict has one row per batch.
    """
    roles = infer_column_roles(leads.columns)
    for role in (role for role, column in roles._asdict().items() if column is None):
        log.warning("No column plays the role %r; its checks are skipped.", role)

    checks = {
        "rows": F.lit(True),
        **null_checks(roles),
        **opt_out_checks(roles),
        **flag_checks(roles),
    }
    label_col = find_column(leads.columns, "source") or roles.label
    label_counts = _count_checks_by_label(leads, checks, label_col, by)
    counts = label_counts.groupBy(*by).agg(
        *(F.zeroifnull(F.sum(quoted(name))).alias(name) for name in checks)
    )
    duplicates = samples = None
    if roles.email:
        duplicates = checkpoint(find_duplicate_keys(leads, [*by, roles.email]))
        samples = sample_duplicates(leads, duplicates, roles.email, by)
        duplicate_counts = duplicates.groupBy(*by).agg(
            F.expr("sum(occurrences - 1) AS duplicate_emails")
        )
        counts = (
            lookup_join(counts, duplicate_counts, by)
            if by
            else counts.withColumn("duplicate_emails", duplicate_counts.scalar())
        )
        counts = counts.fillna(0, "duplicate_emails")

    report = counts.unpivot(list(by), None, "checkname", "n").selectExpr(
        *by, "checkname", "string(NULL) AS subject", "n", "double(NULL) AS pct"
    )
    if label_col:
        report = union_by_name(
            report,
            _compute_label_percentages(label_counts, by).withColumn(
                "checkname", F.lit("source")
            ),
        )
    return Validation(
        roles.email is not None,
        report,
        _summarise_checks(counts, roles, by),
        duplicates,
        samples,
    )


def _summarise_checks(
    counts: DataFrame, roles: ColumnRoles, by: Sequence[str]
) -> DataFrame:
    """Return ``total_rows``, ``passed``, ``warnings`` and ``skipped_checks`` per batch.

    All checks are reported as skipped if there is no email column.
    """
    null_check_cols = {
        check: f"null_{column}".lower()
        for check, column in zip(ROLE_NULL_CHECKS, roles)
    }
    check_cols = {check: null_check_cols.get(check, check) for check in WARNING_CHECKS}
    executed = [
        check
        for check, column in check_cols.items()
        if roles.email and column in counts.columns
    ]
    warnings = F.array(
        *(F.when(F.col(quoted(check_cols[check])) > 0, check) for check in executed)
    ).cast("array<string>")
    return counts.select(
        *by,
        F.col("rows").alias("total_rows"),
        F.lit(roles.email is not None).alias("passed"),
        F.array_compact(warnings).alias("warnings"),
        F.lit([check for check in WARNING_CHECKS if check not in executed])
        .cast("array<string>")
        .alias("skipped_checks"),
    )


def enforce_checks(report: DataFrame, checks: Sequence[str]) -> None:
    """Raise ``QualityError`` if any of the named checks has violations or is missing from the report."""
    counts = dict(
        report.filter(F.col("checkname").isin(*checks))
        .groupBy("checkname")
        .sum("n")
        .collect()
    )
    if failed := [
        f"{name}: {counts.get(name, 'not run')}"
        for name in checks
        if counts.get(name) != 0
    ]:
        raise QualityError("Binding checks have findings: " + ", ".join(failed))
