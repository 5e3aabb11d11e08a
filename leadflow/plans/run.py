"""End-to-end pipeline: extract, merge, validate and load, restartable after any step."""

import logging
import uuid
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.conform import union_by_name
from leadflow.operators.consolidate import (
    MergeRules,
    source_count_aggregates,
    consolidate_leads,
)
from leadflow.operators.profile import build_customer_profiles
from leadflow.operators.upsert import compare_tables
from leadflow.operators.validation import QualityError, enforce_checks, validate
from leadflow.plans.extract import PullCounts, store_contacts, store_profiles
from leadflow.plans.load import open_warehouse
from leadflow.plans.merge import store_leads
from leadflow.rules import LEAD_FIELDS, RUN_TIME
from leadflow.schemas import BIGINT, FLAG, INT, TEXT, schema
from leadflow.sinks.reports import (
    VALIDATION_OUTPUTS,
    read_load_results,
    read_verdict,
    store_load_results,
    store_validation,
)
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import DEFAULT_BATCH_NUMBER, LoadResult, Target
from leadflow.sources.crm import filter_usable_responses
from leadflow.sources.frames import from_records
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.workspace import run_concurrently, resolve_output_folder

log = logging.getLogger(__name__)

# Contacts are ordered by their position in the CRM responses. The opt-out column is kept for validation only.
RUN_RULES = MergeRules(
    crm_order=("responseno", "recordno"), fields=(*LEAD_FIELDS, "donotcall")
)
STOPPED = "stopped"
PULL_COUNTS_SCHEMA = schema(**dict.fromkeys(PullCounts._fields, BIGINT))
ATTEMPT_SCHEMA = schema(
    attempt=INT,
    **dict.fromkeys(PullCounts._fields, BIGINT),
    status=TEXT,
    leads_validated=BIGINT,
    validation_passed=FLAG,
    **dict.fromkeys(("inserted", "updated", "total_leads", "both_leads"), BIGINT),
)


@dataclass
class LeadsRun:
    """A single pipeline run from the sources to the warehouse.

    Each completed step writes its output under ``work_dir``, and restarting with the same folder reuses
    those outputs. An incomplete load is staged again; a completed load is skipped, since repeating it
    could overwrite data loaded by later runs.

    Attributes:
        fail_on: Names of validation checks that stop the run on any violation; none by default.
        require_complete_pull: Stop before the merge if the CRM returned no responses, or any response failed
            or is unreadable. By default these cases are only reported, and the leads of the missing contacts
            lose their CRM values.
    """

    spark: SparkSession
    sources: Tables
    target: Target
    work_dir: str
    run_time: datetime = RUN_TIME
    rules: MergeRules = RUN_RULES
    fail_on: Sequence[str] = ()
    require_complete_pull: bool = False

    @property
    def outcome(self) -> StoredTable:
        """Table holding the run's ``PullCounts``, ``status`` and ``reason``, also written for stopped runs."""
        return StoredTable(self.spark, f"{self.work_dir}/outcome")

    @property
    def validation_dir(self) -> str:
        """Directory holding the validation results and the overall pass/fail status."""
        return f"{self.work_dir}/validation"

    @property
    def report(self) -> StoredTable:
        """Table holding the load result, written once the load completes."""
        return StoredTable(self.spark, f"{self.work_dir}/load_report")

    def execute(self) -> LoadResult:
        """Run all remaining steps. Raise ``QualityError`` if a blocking check fails."""
        try:
            result = self._validate_and_load(self._leads())
        except QualityError as error:
            self._record(STOPPED, str(error))
            raise
        self._record(result.status, result.reason)
        return result

    def prepare(self) -> DataFrame:
        """Run all steps through staging and return the staged batch, without modifying the target table."""
        leads = self._leads()
        staged, _ = run_concurrently(
            self.spark, lambda: self.target.stage(leads), lambda: self._validate(leads)
        )
        return staged

    def _record(self, status: str, reason: str | None) -> None:
        outcome_columns = {
            "status": F.lit(status),
            "reason": F.lit(reason).cast("string"),
        }
        self.outcome.publish(
            StoredTable(self.spark, f"{self.work_dir}/pull", PULL_COUNTS_SCHEMA)
            .read()
            .withColumns(outcome_columns)
        )

    def _validate_and_load(self, leads: DataFrame) -> LoadResult:
        if self.fail_on:
            self._validate(leads)
            return self._load(leads)
        # With no blocking checks, validation can run concurrently with the load.
        result, _ = run_concurrently(
            self.spark, lambda: self._load(leads), lambda: self._validate(leads)
        )
        return result

    def _load(self, leads: DataFrame) -> LoadResult:
        if self.report.exists():
            log.info("The load is finished already.")
            return read_load_results(self.report)[0]
        results = self.target.publish(
            self.target.stage(leads), expected=[DEFAULT_BATCH_NUMBER]
        )
        store_load_results(results, self.report)
        return results[0]

    def _once(self, name: str, step: Callable[[StoredTable], DataFrame]) -> DataFrame:
        table = StoredTable(self.spark, f"{self.work_dir}/{name}")
        if not table.exists():
            return step(table)
        log.info("Step %r is finished already; its output is reused.", name)
        return table.read()

    def _contacts(self) -> DataFrame:
        """Return the extracted contacts. The pull counts are written last and act as the completion marker."""
        contacts = StoredTable(self.spark, f"{self.work_dir}/contacts")

        def extract(table: StoredTable) -> DataFrame:
            counts = store_contacts(
                self.sources["crm_responses"],
                contacts,
                keep_opt_outs=self.rules.suppress_opt_outs,
            )
            return table.publish(
                from_records(
                    self.spark, [counts._asdict()], PULL_COUNTS_SCHEMA
                ).coalesce(1)
            )

        pull_counts = self._once("pull", extract)
        if self.require_complete_pull and (
            failure_reason := PullCounts(*pull_counts.first()).fault
        ):
            raise QualityError(failure_reason)
        return contacts.read()

    def _profiles(self) -> DataFrame:
        def extract(table: StoredTable) -> DataFrame:
            return store_profiles(
                build_customer_profiles(self.sources, self.run_time), table
            )

        return self._once("profiles", extract)

    def _leads(self) -> DataFrame:
        contacts, profiles = run_concurrently(
            self.spark, self._contacts, self._profiles
        )
        merged = consolidate_leads(
            self.spark, contacts, profiles, self.rules, self.run_time
        )
        return self._once("merged", lambda table: store_leads(merged, table))

    def _validate(self, leads: DataFrame) -> None:
        result_tables = [
            StoredTable(self.spark, f"{self.validation_dir}/{name}")
            for name in VALIDATION_OUTPUTS
        ]
        if not all(table.exists() for table in result_tables):
            store_validation(validate(leads), self.validation_dir)
        if self.fail_on:
            enforce_checks(result_tables[0].read(), self.fail_on)


def get_run_dir(folder: str, run_id: str | None = None) -> str:
    """Return the working directory for ``run_id``, generating a new ID if none is given."""
    return f"{folder}/runs/{run_id or uuid.uuid4().hex}"


def leads_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full pipeline on the CRM responses and ERP tables, and return the resulting warehouse table."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    warehouse = open_warehouse(tables, folder)
    LeadsRun(spark, tables, warehouse, get_run_dir(folder), run_time).execute()
    return warehouse.read()


def load_statistics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full pipeline and return a one-row report: status, rows processed and affected, and totals."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    run = LeadsRun(
        spark, tables, open_warehouse(tables, folder), get_run_dir(folder), run_time
    )
    run.execute()
    return run.report.read()


def gated_leads_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the pipeline requiring a complete CRM pull, rerun on only the usable responses, and report both attempts."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    warehouse = open_warehouse(tables, folder)
    responses = tables["crm_responses"]
    warehouse.table.create()

    def run_attempt(attempt_number: int, crm_responses: DataFrame) -> dict[str, object]:
        sources = ChainMap({"crm_responses": crm_responses}, tables)
        run = LeadsRun(
            spark,
            sources,
            warehouse,
            get_run_dir(folder),
            run_time,
            require_complete_pull=True,
        )
        metrics = {"attempt": attempt_number, "inserted": 0, "updated": 0}
        try:
            result = run.execute()
        except QualityError as error:
            log.error("Attempt %d loaded nothing. %s", attempt_number, error)
        else:
            validation_summary = read_verdict(spark, run.validation_dir).first()
            metrics |= {
                "leads_validated": validation_summary.total_rows,
                "validation_passed": validation_summary.passed,
            }
            metrics |= {"inserted": result.inserted, "updated": result.updated}
        totals = warehouse.read().agg(
            *(count.alias(name) for name, count in source_count_aggregates().items())
        )
        return metrics | run.outcome.read().first().asDict() | totals.first().asDict()

    return from_records(
        spark,
        [run_attempt(1, responses), run_attempt(2, filter_usable_responses(responses))],
        ATTEMPT_SCHEMA,
    )


def leads_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate failure recovery and report the table state visible to readers after each of three attempts.

    The first attempt stops between staging and publishing, the second resumes it, and the third is a
    new run. Only the second should modify the table.
    """
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    target_table = open_warehouse(tables, folder).table.create()
    interrupted_run_dir = get_run_dir(folder)
    attempts = [
        (LeadsRun.prepare, interrupted_run_dir),
        (LeadsRun.execute, interrupted_run_dir),
        (LeadsRun.execute, get_run_dir(folder)),
    ]
    reports = []
    for attempt_number, (run_attempt, work_dir) in enumerate(attempts, start=1):
        before = target_table.read()
        run_attempt(
            LeadsRun(spark, tables, open_warehouse(tables, folder), work_dir, run_time)
        )
        reports.append(
            compare_tables(before, target_table.read()).select(
                F.lit(attempt_number).alias("attempt"), "*"
            )
        )
    return union_by_name(*reports)
