"""Consolidate CRM contacts and ERP customers into a table of leads."""

import argparse
import inspect
import json
import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path

from pyspark.sql import SparkSession

from leadflow import catalog
from leadflow.operators.constraints import FAILED
from leadflow.operators.validation import QualityError
from leadflow.plans.run import RUN_RULES, LeadsRun, get_run_dir
from leadflow.session import build_session
from leadflow.sinks.jdbc import DatabaseWarehouse
from leadflow.sinks.tables import StoredTable
from leadflow.sinks.warehouse import Target, Warehouse
from leadflow.sources.crm import read_response_files
from leadflow.sources.jdbc import Database, DatabaseTables
from leadflow.sources.tables import ParquetTables, Tables
from leadflow.streaming.runner import Pace

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadflow").setLevel(logging.INFO)
    if args.command == "list":
        return _list_jobs()
    return args.handler(spark or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name every job and say what it does")

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    common.add_argument(
        "--run-time",
        type=_utc_time,
        default=now,
        help="time of the run in UTC (default: now)",
    )

    run = commands.add_parser(
        "run", parents=[common], help="extract, merge, validate and load"
    )
    run.set_defaults(handler=_run)
    run.add_argument(
        "--out",
        required=True,
        help="folder for the leads table and the output of each step",
    )
    run.add_argument(
        "--run-id", help="name of this run; give it again to resume after a stop"
    )
    run.add_argument(
        "--adopt-leads",
        action="store_true",
        help="start a new table from the leads in --data",
    )
    run.add_argument(
        "--responses",
        metavar="FOLDER",
        help="read CRM responses from JSON files instead",
    )
    run.add_argument(
        "--erp-database",
        metavar="FILE",
        type=_settings,
        help="read the ERP over JDBC instead",
    )
    run.add_argument(
        "--warehouse-database",
        metavar="FILE",
        type=_settings,
        help="load over JDBC instead",
    )
    run.add_argument(
        "--clean-erp-emails",
        action="store_true",
        help="match ERP emails ignoring case and padding",
    )
    run.add_argument(
        "--suppress-opt-outs",
        action="store_true",
        help="keep opt-outs out even if the ERP has them",
    )
    run.add_argument(
        "--insert-only",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="never overwrite these columns",
    )
    run.add_argument(
        "--fail-on",
        nargs="+",
        default=(),
        metavar="CHECK",
        help="do not load if these find anything",
    )
    run.add_argument(
        "--require-complete-pull",
        action="store_true",
        help="do not load if any CRM response is unusable",
    )

    job = commands.add_parser("job", parents=[common], help="run one job by name")
    job.set_defaults(handler=_job)
    job.add_argument("name", choices=catalog.discover_jobs(), metavar="NAME")
    job.add_argument(
        "--out",
        help="folder for the job's tables; the result is stored there as 'result'",
    )
    job.add_argument(
        "--explain",
        action="store_true",
        help="print the plan instead of the first rows",
    )
    job.add_argument(
        "--files-per-batch", type=int, help="streams: the most input files per batch"
    )
    job.add_argument(
        "--interval",
        help="streams: keep running with this time between batches, like '1 minute'",
    )
    return parser


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _settings(path: str) -> dict:
    """Load database settings from a JSON file, which keeps passwords out of the process list."""
    return json.loads(Path(path).read_text())


def _build_database(settings: dict) -> Database:
    return Database(
        **{
            name: settings[name]
            for name in ("url", "properties", "connections")
            if name in settings
        }
    )


def _build_sources(folder: ParquetTables, args: argparse.Namespace) -> Tables:
    responses_df = (
        read_response_files(folder.spark, args.responses)
        if args.responses
        else folder["crm_responses"]
    )
    settings = args.erp_database
    tables = (
        DatabaseTables(folder.spark, _build_database(settings), settings.get("tables"))
        if settings
        else folder
    )
    return ChainMap({"crm_responses": responses_df}, tables)


def _build_target(folder: ParquetTables, args: argparse.Namespace) -> Target:
    if settings := args.warehouse_database:
        table = settings.get("table", "leads")
        return DatabaseWarehouse(
            folder.spark, _build_database(settings), table, insert_only=args.insert_only
        )
    initial_df = folder["leads"] if args.adopt_leads else None
    return Warehouse(folder.spark, args.out, initial_df, insert_only=args.insert_only)


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    input_tables = ParquetTables(spark, args.data)
    rules = replace(
        RUN_RULES,
        clean_erp_emails=args.clean_erp_emails,
        suppress_opt_outs=args.suppress_opt_outs,
    )
    work_dir = get_run_dir(args.out, args.run_id)
    log.info("The run keeps its steps in %s.", work_dir)
    sources = _build_sources(input_tables, args)
    target = _build_target(input_tables, args)
    run = LeadsRun(
        spark,
        sources,
        target,
        work_dir,
        args.run_time,
        rules,
        args.fail_on,
        args.require_complete_pull,
    )
    try:
        result = run.execute()
    except QualityError as error:
        log.error("Nothing was loaded. %s", error)
        return 1
    print(json.dumps({**asdict(result), "records_affected": result.records_affected}))
    return int(result.status == FAILED)


def _job(spark: SparkSession, args: argparse.Namespace) -> int:
    job = catalog.discover_jobs()[args.name]
    job_kwargs = {
        "out_dir": args.out,
        "run_time": args.run_time,
        "today": args.run_time.date(),
        "pace": Pace(args.files_per_batch, args.interval),
    }
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        args.data,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if args.explain:
        result_df.explain("formatted")
        return 0
    if args.out:
        result_df = StoredTable(spark, f"{args.out}/result").publish(result_df)
    result_df.show()
    return 0


def _list_jobs() -> int:
    for module, jobs in groupby(
        catalog.discover_jobs().values(), key=inspect.getmodule
    ):
        print(f"\n{module.__name__}")
        for job in jobs:
            print(f"  {job.__name__:<31}{catalog.get_job_description(job)}")
    return 0
