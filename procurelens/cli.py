"""Command-line interface for listing and running reports and jobs, and querying the star schema with SQL."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from procurelens import registry
from procurelens.errors import ProcurelensError
from procurelens.jobs.exports import query_published
from procurelens.jobs.training import score_updates
from procurelens.jobs.triage import triage
from procurelens.schema import STAR_TABLES
from procurelens.session import build_session
from procurelens.sources import files
from procurelens.sources.catalog import register_views
from procurelens.sources.star import read_star

_WRITERS = {"csv": files.publish_csv, "parquet": files.publish_parquet}
_DATA_HELP = "folder of source tables, as <table>.parquet or <table>.csv"


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output",
        help="folder for the results; a job needs it, a report is else only shown",
    )
    common.add_argument(
        "--format",
        choices=_WRITERS,
        default="csv",
        help="how a report is saved (default: csv)",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    common.add_argument("--master", help="Spark master; leave out under spark-submit")
    data_options = argparse.ArgumentParser(add_help=False, parents=[common])
    data_options.add_argument("--data", required=True, help=_DATA_HELP)
    model_options = argparse.ArgumentParser(add_help=False, parents=[data_options])
    model_options.add_argument(
        "--model", required=True, help="folder of the saved model"
    )

    parser = argparse.ArgumentParser(
        prog="procurelens", description="Procurement risk analytics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports and jobs")
    run_parser = commands.add_parser(
        "run", parents=[data_options], help="run a report or job"
    )
    run_parser.add_argument("name")
    run_parser.add_argument(
        "--single-line",
        nargs="+",
        choices=[table.name for table in STAR_TABLES],
        metavar="TABLE",
        help="CSV tables without quoted line breaks, whose files a load or refresh may split among tasks",
    )
    sql_parser = commands.add_parser(
        "sql", parents=[common], help="run a SQL query on source or published tables"
    )
    sql_parser.add_argument("statement")
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=_DATA_HELP)
    source_group.add_argument(
        "--published", help="output folder of a job that published the reporting star"
    )
    commands.add_parser(
        "score",
        parents=[model_options],
        help="score the update feed with a saved model",
    )
    commands.add_parser(
        "triage",
        parents=[model_options],
        help="rate the current orders and write the action tracker",
    )
    return parser


def _get_usage_error(args: argparse.Namespace) -> str | None:
    """Return an error message if the argument combination is invalid, otherwise None."""
    is_job = args.command == "triage"
    if args.command == "run":
        query = registry.discover_queries().get(args.name)
        if query is None:
            return (
                f"there is no report or job named {args.name}; see `procurelens list`"
            )
        if args.single_line and not registry.accepts_parameter(query, "single_line"):
            return "--single-line is for the loads and refreshes"
        is_job = registry.writes_output(query)
    return (
        "a job writes datasets, so it needs --output"
        if is_job and not args.output
        else None
    )


def _result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "triage":
        return triage(spark, args.data, args.model, args.output)
    if args.command == "sql" and args.published:
        name = "sql_result"
        result = query_published(spark, args.published, args.statement)
    elif args.command == "sql":
        register_views(read_star(spark, args.data))
        name = "sql_result"
        result = spark.sql(args.statement)
    elif args.command == "score":
        name = "scored_updates"
        result = score_updates(spark, args.data, args.model)
    else:
        query = registry.discover_queries()[args.name]
        if registry.writes_output(query):
            job_kwargs = {"single_line": args.single_line} if args.single_line else {}
            return query(spark, args.data, output_dir=args.output, **job_kwargs)
        name, result = args.name, query(spark, args.data)
    return _WRITERS[args.format](result, args.output, name) if args.output else result


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in registry.discover_queries().items():
            print(
                f"{name:36}{'job' if registry.writes_output(query) else 'report':8}{registry.summary(query)}"
            )
        return 0
    if usage_error := _get_usage_error(args):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("procurelens").setLevel(logging.INFO)
    try:
        result = _result(build_session(args.master), args)
    except ProcurelensError as error:
        print(f"procurelens: {error}", file=sys.stderr)
        return 1
    if args.show:
        result.show(args.show, truncate=40)
    return 0
