"""Run one corpus job from the command line and store its report as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leadflow.catalog import get_job_description
from leadflow.llm import jobs
from leadflow.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.personal_data_spans,
        jobs.toxicity_scores,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.duplicate_classes,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.deduplicated_archives,
        jobs.token_files,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    job_help = "\n".join(
        f"{name:23}{get_job_description(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "python -m leadflow.llm",
        description=__doc__,
        epilog=job_help,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out",
        required=True,
        help="new folder for the report and any archives or token files",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    job(spark or build_session(), args.data, **job_kwargs).write.parquet(
        f"{args.out}/report"
    )


if __name__ == "__main__":
    main()
