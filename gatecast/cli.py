"""Command-line interface to list queries, run a query or run a scheduled evaluation."""

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gatecast.catalog import QUERIES
from gatecast.jobs import requests
from gatecast.jobs.environment import Environment
from gatecast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with a non-zero status on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gatecast").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
    elif options.command == "query":
        _run_query(build_session(f"gatecast {options.name}"), options)
    else:
        _run_evaluation(build_session("gatecast evaluate"), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = QUERIES[options.name](spark, options.folder)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _run_evaluation(spark: SparkSession, options: argparse.Namespace) -> None:
    args = [options.process_id, options.environment, *options.rest]
    request_id = time.time_ns() // 1000
    requests.handle_request(
        Environment.from_settings(spark, options.environment), request_id, args
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("folder")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    evaluate_parser = subparsers.add_parser(
        "evaluate",
        help="make one scheduled run",
        description=requests.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    evaluate_parser.add_argument("process_id")
    evaluate_parser.add_argument("environment")
    evaluate_parser.add_argument(
        "rest", nargs="*", help="the arguments from position 2 on"
    )
    return parser
