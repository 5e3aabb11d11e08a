"""End-to-end tests of the pipeline through the Python API and the CLI."""

import json

import pytest

from leadflow.catalog import discover_jobs
from leadflow.cli import main
from leadflow.plans.contacts import leads_incremental_refresh
from leadflow.plans.run import LeadsRun
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.tables import ParquetTables
from tests.support import keyed, add_row_numbers

# Synthetic CRM response: Bo has opted out in the CRM but is also an ERP customer.
BODY = json.dumps(
    {
        "records": [
            {"Id": "C1", "Email": "Ann@x.test"},
            {"Email": "bo@x.test", "DoNotCall": True},
            {},
        ]
    }
)


@pytest.fixture
def data(data_with):
    return data_with(
        crm_responses=[{"responseno": 1, "statuscode": 200, "body": BODY}],
        erp_customers=[{"customerid": 1, "personid": 1}],
        erp_persons=[{"businessentityid": 1}],
        erp_emails=[{"businessentityid": 1, "emailaddress": "Bo@x.test"}],
        leads=[{"leadid": 1, "email": "old@x.test"}],
    )


def test_resumed_run_skips_source_reads_and_overwrites_staging(spark, data, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    work_dir = str(tmp_path / "work")
    LeadsRun(spark, ParquetTables(spark, data), warehouse, work_dir).prepare()
    assert not warehouse.table.exists()
    warehouse.stage(spark.sql("SELECT 'leftover' AS email"))
    prepared_paths = set((tmp_path / "work").rglob("*"))

    result = LeadsRun(spark, {}, warehouse, work_dir).execute()

    assert (result.inserted, result.records_skipped) == (2, 1)
    assert keyed(warehouse.read(), "email", "sourceid") == {
        "ann@x.test": "C1",
        "Bo@x.test": "ERP-1",
    }
    new_paths = set((tmp_path / "work").rglob("*")) - prepared_paths
    assert all(path.exists() for path in prepared_paths)
    assert {path.relative_to(work_dir).parts[0] for path in new_paths} == {
        "load_report",
        "outcome",
    }


def test_rerunning_completed_run_does_not_overwrite_later_loads(spark, data, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    run = LeadsRun(spark, ParquetTables(spark, data), warehouse, str(tmp_path / "work"))
    result = run.execute()
    warehouse.load(spark.sql("SELECT 'ann@x.test' AS email, 'newer' AS sourceid"))

    assert run.execute() == result
    assert keyed(warehouse.read(), "email", "sourceid")["ann@x.test"] == "newer"


def test_cli_runs_pipeline_with_stricter_rules(spark, data, tmp_path, capsys):
    options = [
        "--adopt-leads",
        "--clean-erp-emails",
        "--suppress-opt-outs",
        "--run-time",
        "2030-01-01T02:00+02:00",
    ]
    assert main(["run", "--data", data, "--out", str(tmp_path), *options], spark) == 0

    assert json.loads(capsys.readouterr().out)["records_affected"] == 1
    leads_df = Warehouse(spark, str(tmp_path)).read()
    created_dates = keyed(
        leads_df.selectExpr("email", "string(createddate) AS at"), "email", "at"
    )
    assert created_dates == {"old@x.test": None, "ann@x.test": "2030-01-01 00:00:00"}


def test_failed_blocking_check_aborts_load(spark, data, tmp_path):
    assert (
        main(
            ["run", "--data", data, "--out", str(tmp_path), "--fail-on", "null_email"],
            spark,
        )
        == 1
    )
    assert not Warehouse(spark, str(tmp_path)).table.exists()


def test_cli_lists_and_runs_individual_jobs(spark, data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert discover_jobs().keys() <= set(capsys.readouterr().out.split())

    assert (
        main(["job", "stale_leads", "--data", data, "--out", str(tmp_path)], spark) == 0
    )
    assert keyed(
        StoredTable(spark, tmp_path / "result").read(), "email", "current_source"
    ) == {"old@x.test": "Gone"}


@pytest.mark.parametrize(
    ("options", "exit_code", "status"),
    [([], 0, "warning"), (["--require-complete-pull"], 1, "stopped")],
)
def test_failed_pull_is_recorded_and_optionally_aborts_run(
    spark, data_with, tmp_path, options, exit_code, status
):
    data = data_with(
        crm_responses=add_row_numbers(
            {"statuscode": 500}, {"statuscode": 503}, column="responseno", body=BODY
        )
    )
    assert (
        main(
            [
                "run",
                "--data",
                data,
                "--out",
                str(tmp_path),
                "--run-id",
                "outage",
                *options,
            ],
            spark,
        )
        == exit_code
    )

    outcome = (
        StoredTable(spark, tmp_path / "runs" / "outage" / "outcome").read().first()
    )
    assert outcome[:4] == (2, 2, 0, status)
    assert Warehouse(spark, str(tmp_path)).table.exists() == (status != "stopped")


def test_incremental_refresh_retracts_stale_leads_and_is_idempotent(
    spark, data_with, tmp_path
):
    # Synthetic CRM response: one contact has a new email, and another has opted out.
    payload = {
        "records": [
            {"Id": "1", "Email": "new"},
            {"Id": "2", "Email": "shared", "DoNotCall": True},
        ]
    }
    data = data_with(
        crm_contacts=add_row_numbers(
            *(
                {"id": n, "email": email}
                for n, email in zip("123", ("old", "shared", "Shared"))
            )
        ),
        crm_responses=[
            {"responseno": 1, "statuscode": 200, "body": json.dumps(payload)}
        ],
    )
    changes = keyed(
        leads_incremental_refresh(spark, data, str(tmp_path)),
        "email",
        "action",
        "sourceid",
    )

    assert changes == {
        "old": ("delete", "1"),
        "new": ("insert", "1"),
        "shared": ("update", "3"),
    }
    assert leads_incremental_refresh(spark, data, str(tmp_path)).isEmpty()
    refreshed_df = StoredTable(spark, tmp_path / "refreshed_leads").read()
    assert keyed(refreshed_df, "email", "sourceid") == {"new": "1", "shared": "3"}
