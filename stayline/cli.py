"""CLI that exposes each query and job as a subcommand, with its parameters as options."""

import argparse
import csv
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stayline.analytics import queries as analytics
from stayline.analytics.statements import customer_statement
from stayline.analytics.views import sql
from stayline.models import queries as models
from stayline.models.jobs import score_subscribers
from stayline.models.promotion import forecast_subscribers, roll_back_forecast
from stayline.models.uplift import recommend_offers
from stayline.plans import queries as plans
from stayline.plans.extract import extract_from_database
from stayline.quality import queries as quality
from stayline.session import build_session
from stayline.streaming import queries as streaming
from stayline.streaming.landing import follow_arrivals

Command = Callable[..., DataFrame]


def collect_public_functions(*modules: ModuleType) -> dict[str, Command]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


# Queries require only a data directory; jobs have additional required parameters.
QUERIES = collect_public_functions(plans, quality, analytics, models, streaming)
JOBS = (
    sql,
    customer_statement,
    extract_from_database,
    score_subscribers,
    forecast_subscribers,
    roll_back_forecast,
    recommend_offers,
    follow_arrivals,
)
COMMANDS = {job.__name__: job for job in JOBS} | QUERIES


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Command] = COMMANDS
) -> None:
    """Run the selected command and print or save its result."""
    options = vars(build_parser(commands).parse_args(argv))
    command, output_dir, num_rows = (
        options.pop(name) for name in ("command", "save", "show")
    )
    try:
        result = commands[command](build_session(), **options)
        if output_dir:
            result.write.parquet(output_dir)
        elif num_rows:
            result.show(num_rows, truncate=False)
        else:
            _print_all_rows(result)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"stayline {command}: {error}") from error


def build_parser(commands: Mapping[str, Command] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stayline", description="Subscription retention analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=0 if function is sql else 20,
            help="rows to print, or 0 for all of them as CSV; default: %(default)s",
        )
    return parser


def _print_all_rows(df: DataFrame) -> None:
    """Write all rows to stdout as CSV, fetching one partition at a time to limit driver memory."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _argparse_options(parameter: inspect.Parameter) -> dict[str, object]:
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is date:
        defaults = (
            {"default": date.today(), "help": "default: today"}
            if parameter.default
            else {}
        )
        return {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", **defaults}
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
