"""Command-line interface for manual and scheduled runs.

Each job prints its result as one line of JSON. The exit code is 0 on success, 2 for a usage error,
3 for a failed data quality check, and 1 for any other failure. Only exit code 1 is retryable.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from orderstrata import commands
from orderstrata.catalog import discover_queries, get_docstring_summary
from orderstrata.errors import QualityError
from orderstrata.plans.stages import RETRIES, RETRY_DELAY_SECONDS, STAGES
from orderstrata.rules import STANDARD_RULES
from orderstrata.session import create_job_session
from orderstrata.sources.versioned import Buckets
from orderstrata.sources.workspace import work_scope

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderstrata").setLevel(logging.INFO)
    with create_job_session(f"orderstrata {args.command}", args.master) as spark:
        return execute(spark, args)


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in an existing Spark session and return the exit code."""
    try:
        with work_scope(spark):
            print(json.dumps(args.job(spark, args)))
    except QualityError as error:
        log.error("%s", error)
        print(json.dumps({"failed": error.facts()}))
        return EXIT_CHECK_FAILED
    return 0


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = ArgumentParser(prog="orderstrata", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    option_groups = {
        commands.run: [_source, _layers, _rules, _report],
        commands.staged: [_source, _layers, _rules, _report, _stage_options, _restarts],
        commands.stage: [
            _stage_name,
            _source,
            _layers,
            _rules,
            _report,
            _stage_options,
        ],
        commands.quarantine: [_layers, _out, _rules],
        commands.reprocess: [_data, _layers, _out],
        commands.daily: [_data, _first_day, _layers, _rules, _report],
        commands.merge: [_data, _first_day, _layers, _rules, _buckets],
        commands.compact: [_layers, _rules, _buckets],
        commands.stream: [_stream_source, _layers, _interval, _rules, _buckets],
        commands.follow: [_stream_job, _data, _interval, _rules, _buckets],
        commands.query: [_query_name, _data, _out],
    }
    for job, groups in option_groups.items():
        command = subparsers.add_parser(
            job.__name__,
            help=get_docstring_summary(job),
            description=get_docstring_summary(job),
        )
        command.set_defaults(job=job)
        for add_options in groups:
            add_options(command)
    subparsers.add_parser("list", help="List the named queries.")

    args = parser.parse_args(argv)
    if _reads_source(args) and args.source is None:
        parser.error("this command needs --source")
    return args


def _reads_source(args: Namespace) -> bool:
    match args.command:
        case "stage":
            return args.name == "extract"
        case "staged":
            return not args.resume
    return args.command == "run"


def _source(command: ArgumentParser) -> None:
    command.add_argument("--source", help="order CSV file, folder or glob")
    command.add_argument(
        "--layout",
        choices=commands.READERS,
        default="position",
        help="match columns by position (default), by a shared header, or by each file's own",
    )


def _stream_source(command: ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="folder in which order CSV files land"
    )


def _layers(command: ArgumentParser) -> None:
    command.add_argument(
        "--layers", required=True, help="folder for bronze/, silver/ and gold/"
    )


def _data(command: ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="folder with the input tables")


def _first_day(command: ArgumentParser) -> None:
    command.add_argument(
        "--since", type=date.fromisoformat, help="skip what was sent earlier"
    )


def _out(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", required=True, help="Parquet folder to write or replace"
    )


def _rules(command: ArgumentParser) -> None:
    rules_group = command.add_argument_group("business rules")
    rules_group.add_argument(
        "--statuses", nargs="+", default=STANDARD_RULES.valid_statuses
    )
    rules_group.add_argument(
        "--discount-rate", type=float, default=STANDARD_RULES.discount_rate
    )
    rules_group.add_argument(
        "--discount-category", default=STANDARD_RULES.discount_category
    )
    rules_group.add_argument(
        "--min-rows", type=int, default=STANDARD_RULES.min_silver_rows
    )


def _report(command: ArgumentParser) -> None:
    command.add_argument("--report", help="Parquet folder for what each check observed")


def _stage_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--require-completed",
        action="store_true",
        help="keep Gold if no order is completed",
    )
    command.add_argument(
        "--origin", help="name of this delivery, to be noted in each layer"
    )


def _restarts(command: ArgumentParser) -> None:
    command.add_argument("--resume", action="store_true", help="finish the last run")
    command.add_argument("--retries", type=int, default=RETRIES)
    command.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, help="seconds"
    )


def _buckets(command: ArgumentParser) -> None:
    layout_group = command.add_argument_group("table layout, fixed by the first run")
    layout_group.add_argument(
        "--bucket-span", type=int, default=Buckets.span, help="ids per run"
    )
    layout_group.add_argument("--bucket-count", type=int, default=Buckets.count)


def _interval(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _stage_name(command: ArgumentParser) -> None:
    command.add_argument("name", choices=STAGES)


def _stream_job(command: ArgumentParser) -> None:
    command.add_argument("name", choices=commands.STREAM_JOBS)
    command.add_argument(
        "--folder", required=True, help="folder for the job's tables and progress"
    )
    command.add_argument(
        "--out", help="Parquet folder for the result once the job has caught up"
    )


def _query_name(command: ArgumentParser) -> None:
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
