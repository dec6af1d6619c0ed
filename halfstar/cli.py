"""Command-line interface. See ``python -m halfstar --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.exploration import write_dev_report
from halfstar.plans.study import explore_study, run_study
from halfstar.queries import get_all_queries
from halfstar.session import build_session
from halfstar.sources.outputs import write_stored

MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    options.run(build_session(options.master), options).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return run_study(
        spark, options.ratings, options.movies, options.output, options.seed
    )


def _run_explore_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return explore_study(
        spark, options.ratings, options.movies, options.output, options.seed
    )


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return write_dev_report(spark, options.study)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    result_df = get_all_queries()[options.name](spark, options.data)
    return write_stored(result_df, options.output) if options.output else result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyse and predict ratings."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--ratings", required=True, help="files of user_id::item_id::rating::ts"
    )
    common_parser.add_argument(
        "--movies", required=True, help="files of item_id::title::genres"
    )
    common_parser.add_argument(
        "--output", required=True, help="the folder for all outputs"
    )
    common_parser.add_argument(
        "--seed", type=int, default=1, help="the seed of both draws and the trees"
    )

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="rank six models, validate the best"
    )
    study_parser.set_defaults(run=_run_study_command)

    explore_parser = subparsers.add_parser(
        "explore", parents=[common_parser], help="explore all but validation"
    )
    explore_parser.set_defaults(run=_run_explore_command)

    report_parser = subparsers.add_parser(
        "report", help="explore the development set of an earlier study"
    )
    report_parser.add_argument(
        "--study", required=True, help="that study's output folder"
    )
    report_parser.set_defaults(run=_run_report_command)

    query_parser = subparsers.add_parser("query", help="run one ready-made query")
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="a folder in which to store the whole result"
    )
    query_parser.set_defaults(run=_run_query_command)

    subparsers.add_parser("list", help="name and describe the ready-made queries")
    return parser
