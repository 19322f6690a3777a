"""Command-line interface: `python -m balancete <query> --input DIR [--output DIR] [options]`."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from balancete.catalog import Query, discover_queries
from balancete.session import build_session
from balancete.sinks.run import Run

PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _accepts_output_dir(query: Query) -> bool:
    return "output_dir" in inspect.signature(query).parameters


def _add_options(subparser: argparse.ArgumentParser, query: Query) -> None:
    """Add a command-line option for each keyword-only parameter of the query."""
    for parameter in inspect.signature(query).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = "--" + parameter.name.replace("_", "-")
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif typing.get_origin(parameter.annotation) is Sequence:
            subparser.add_argument(
                flag, type=arg_type, nargs="+", default=parameter.default
            )
        else:
            parse = PARSERS.get(arg_type, arg_type)
            subparser.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )


def build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query, using the query's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="balancete", description="Reports and analyses of shops' books."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables or .xlsx files"
        )
        subparser.add_argument(
            "--output",
            required=_accepts_output_dir(query),
            help="folder for the result tables",
        )
        _add_options(subparser, query)
    return parser


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> int:
    """Run one query and return the exit code. Without an output directory, views and analyses print their first rows."""
    options = vars(build_parser(queries or discover_queries()).parse_args(argv))
    query = options.pop("query")
    data_dir = options.pop("input")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("balancete").setLevel(logging.INFO)
    spark = build_session()
    try:
        if _accepts_output_dir(query):
            query(spark, data_dir, output_dir, **options)
        elif output_dir:
            with Run(spark, query.__name__, output_dir) as run:
                run.replace(query.__name__, query(spark, data_dir, **options))
        else:
            query(spark, data_dir, **options).show(truncate=False)
    except (ValueError, FileExistsError) as error:
        print(f"balancete: {error}", file=sys.stderr)
        return 1
    return 0
