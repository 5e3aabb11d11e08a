import pytest

from leadflow.operators.validation import (
    QualityError,
    ColumnRoles,
    infer_column_roles,
    find_label_mismatches,
    enforce_checks,
    validate,
)
from leadflow.plans.validation import priority_dedup, validation_report
from leadflow.sinks.tables import StoredTable
from tests.support import create_df, keyed, add_row_numbers

DUPLICATE_EMAIL_ROWS = add_row_numbers(
    *({"email": email} for email in ["b", "a", "b", "b", None, None, "c"]), batchno=1
)


def test_infer_column_roles_uses_first_matching_column():
    columns = [
        "MailingCity",
        "EMAIL",
        "in_ERP",
        "isSalesLT",
        "FromSalesforce",
        "SourceId",
        "Priority",
    ]
    assert infer_column_roles(columns) == ColumnRoles(
        "EMAIL", "FromSalesforce", "in_ERP", None, "SourceId"
    )


def test_missing_email_column_fails_validation_but_runs_other_checks(spark):
    result = validate(spark.sql("SELECT true AS DoNotCall"))

    assert not result.passed
    assert keyed(result.report, "checkname", "n") == {"rows": 1, "opted_out": 1}


def test_skips_checks_for_missing_columns(spark):
    result = validate(
        spark.sql("SELECT explode(array('a', 'a', NULL)) AS `Work E.Mail`")
    )

    assert result.passed
    assert keyed(result.report, "checkname", "n") == {
        "rows": 3,
        "null_work e.mail": 1,
        "duplicate_emails": 1,
    }
    assert keyed(result.samples, "sampleno", "Work E.Mail") == {1: "a", 2: "a"}


def test_find_label_mismatches_accepts_string_flags(spark):
    leads = spark.sql(
        """SELECT * FROM VALUES (1, 'TRUE', 'True', 'ERP'), (2, '1', 'true', 'erp export'), (3, 'yes', NULL, 'Both')
           AS t(n, issalesforce, issaleslt, source)"""
    )
    assert keyed(
        find_label_mismatches(leads, infer_column_roles(leads.columns)),
        "n",
        "expected_source",
    ) == {1: "Both"}


def test_percentages_round_half_up_and_include_null_labels_in_total(spark):
    leads = create_df(spark, "leads", *[{"source": "ERP"}] * 23, *[{}] * 137)
    assert keyed(
        validate(leads).report.filter("checkname = 'source'"), "subject", "pct"
    ) == {"ERP": 14.38}


def test_only_enforced_checks_raise(spark):
    report = validate(create_df(spark, "lead_batches", *DUPLICATE_EMAIL_ROWS)).report

    enforce_checks(report, ["opted_out"])
    with pytest.raises(QualityError, match="duplicate_emails: 3"):
        enforce_checks(report, ["opted_out", "duplicate_emails"])
    with pytest.raises(QualityError, match="optedout: not run"):
        enforce_checks(report, ["optedout"])


def test_validation_report_writes_duplicate_emails_and_samples(
    spark, data_with, tmp_path
):
    validation_report(
        spark, data_with(lead_batches=DUPLICATE_EMAIL_ROWS), str(tmp_path)
    )
    duplicates = StoredTable(spark, tmp_path / "validation" / "repeated_emails").read()
    samples = StoredTable(spark, tmp_path / "validation" / "samples").read()

    assert keyed(duplicates, "email", "occurrences") == {"b": 3, None: 2}
    assert keyed(samples, "seq", "email") == {1: "b", 3: "b"}


def test_priority_dedup_logs_duplicate_emails(spark, data_with, caplog):
    priority_dedup(spark, data_with(lead_batches=DUPLICATE_EMAIL_ROWS))
    assert "5 rows share an email, such as ['b', None]" in caplog.text
