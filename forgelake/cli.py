"""Command-line interface: `forgelake <job> <input directory> [options]`."""

import argparse
import inspect
import logging
import textwrap
from collections.abc import Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from forgelake.jobs import JOBS, JOBS_BY_SUBJECT, Job
from forgelake.quality.suite import FailedDataTests
from forgelake.session import build_session
from forgelake.sources.storage import exists, materialize

logger = logging.getLogger(__name__)

MAX_COLUMN_WIDTH = 60
ARGUMENT_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

# For each validation job, a SQL predicate matching the result rows that fail a strict run.
FAILURE_CONDITIONS = {
    "dq_report": "NOT passed",
    "dq_stored_models": "NOT passed",
    "ingest_and_load": "NOT counts_match",
    "load_raw_tables": "NOT counts_match",
    "load_and_verify_columns": "NOT values_match",
    "source_freshness": "status = 'error'",
}
STRICT_BY_DEFAULT = {"dq_stored_models"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    if args.output and exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    try:
        return run_job(spark, args)
    except FailedDataTests as error:
        logger.error("%s: %s", args.job, error)
        return 1
    except (AnalysisException, ValueError) as error:
        logger.error("%s could not run: %s", args.job, error)
        return 2


def run_job(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job. Return 1 if a strict run found failures, otherwise 0."""
    job = JOBS[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(spark, **job_kwargs)
    is_strict = args.job in FAILURE_CONDITIONS and args.strict

    if args.output:
        result_df.write.parquet(args.output)
        result_df = spark.read.parquet(args.output)
    elif is_strict:
        result_df = materialize(result_df, "result")
    result_df.show(args.rows, truncate=MAX_COLUMN_WIDTH)

    if is_strict:
        failures_df = result_df.where(FAILURE_CONDITIONS[args.job])
        if not failures_df.isEmpty():
            logger.error("%s found these failures:", args.job)
            failures_df.show(args.rows, truncate=MAX_COLUMN_WIDTH)
            return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its description."""
    parser = argparse.ArgumentParser(
        prog="forgelake",
        description="Run a job. `forgelake <job> --help` says what it does and lists its options.",
        epilog=_format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="job", metavar="<job>", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=parser.formatter_class,
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--master", help="the Spark master; by default spark-submit decides"
        )
        subparser.add_argument(
            "--conf",
            type=setting,
            action="append",
            default=[],
            help="a Spark option, as key=value",
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="rows to show (default: 50)"
        )
        if name in FAILURE_CONDITIONS:
            subparser.add_argument(
                "--strict",
                action=argparse.BooleanOptionalAction,
                default=name in STRICT_BY_DEFAULT,
                help="exit with 1 on a failure (default: %(default)s)",
            )
    return parser


def setting(text: str) -> tuple[str, str]:
    """Parse `key=value` into a `(key, value)` tuple."""
    key, value = text.split("=", 1)
    return key, value


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default."""
    annotation = parameter.annotation
    value_type = (get_args(annotation) or [annotation])[0]
    parse = ARGUMENT_PARSERS.get(value_type, value_type)
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=parse)
        return
    option = "--" + parameter.name.replace("_", "-")
    if value_type is bool:
        subparser.add_argument(option, action="store_true")
        return
    is_list = get_origin(annotation) is Sequence
    display_default = (
        ", ".join(map(str, parameter.default)) if is_list else parameter.default
    )
    subparser.add_argument(
        option,
        type=parse,
        nargs="*" if is_list else None,
        default=parameter.default,
        help=None if display_default is None else f"default: {display_default}",
    )


def _format_job_list() -> str:
    wrapper = textwrap.TextWrapper(
        width=96, initial_indent="  ", subsequent_indent="  "
    )
    return "\n".join(
        f"{subject}:\n{wrapper.fill(', '.join(job.__name__ for job in jobs))}"
        for subject, jobs in JOBS_BY_SUBJECT.items()
    )
