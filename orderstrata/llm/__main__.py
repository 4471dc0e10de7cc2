"""Run a text query on the tables in a data directory and write its result."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderstrata.catalog import get_docstring_summary
from orderstrata.llm import queries
from orderstrata.session import create_job_session
from orderstrata.sources.layers import write_layer
from orderstrata.sources.workspace import work_scope


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = ArgumentParser(prog="python -m orderstrata.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            command = subparsers.add_parser(
                name,
                help=get_docstring_summary(query),
                description=get_docstring_summary(query),
            )
            command.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
            command.add_argument(
                "--out", required=True, help="Parquet folder to write or replace"
            )
            command.set_defaults(query=query)
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: Namespace) -> dict:
    """Run a parsed command in an existing Spark session and return a result summary."""
    with work_scope(spark):
        return {"rows": write_layer(options.query(spark, options.data), options.out)}


if __name__ == "__main__":
    arguments = parse_arguments()
    with create_job_session(f"orderstrata {arguments.query.__name__}") as session:
        print(json.dumps(execute(session, arguments)))
