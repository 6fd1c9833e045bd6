"""Command-line interface: `python -m listwright JOB ...` runs any job, exposing its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

import listwright
from listwright.audit import AuditError
from listwright.operators.rules import Rule
from listwright.operators.segments import Fence
from listwright.plans.audiences import jobs as audiences
from listwright.plans.campaigns import jobs as campaigns
from listwright.plans.cleaning import jobs as cleaning
from listwright.plans.duplicates import jobs as duplicates
from listwright.plans.enrichment import jobs as enrichment
from listwright.plans.loading import jobs as loading
from listwright.plans.profiling import jobs as profiling
from listwright.plans.verification import jobs as verification
from listwright.session import build_session
from listwright.sources.tables import create_table
from listwright.streaming import jobs as streaming

JOB_MODULES = (
    profiling,
    duplicates,
    cleaning,
    enrichment,
    verification,
    audiences,
    campaigns,
    loading,
    streaming,
)
ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Fence: Fence.parse,
    Rule: Rule.parse,
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="listwright", description=listwright.__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: object
) -> None:
    """Add a CLI argument if the parameter can be parsed from a string. Others, such as checks, keep their defaults."""
    if typing.get_origin(type_hint) in (UnionType, typing.Union):
        type_hint = typing.get_args(type_hint)[0]
    is_sequence = typing.get_origin(type_hint) is Sequence
    value_type = typing.get_args(type_hint)[0] if is_sequence else type_hint
    option = "--" + parameter.name.replace("_", "-")
    if value_type is bool:
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif value_type in ARGUMENT_PARSERS:
        kwargs = {
            "type": ARGUMENT_PARSERS[value_type],
            "nargs": "+" if is_sequence else None,
        }
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **kwargs)
        else:
            # Default `today` to the current date so scheduled runs don't flag recent dates as future dates.
            default = date.today() if parameter.name == "today" else parameter.default
            parser.add_argument(
                option, default=default, help="default: %(default)s", **kwargs
            )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments, then save or print its result."""
    parameters = dict(vars(args))
    job = parameters.pop("job")
    output_path = parameters.pop("save")
    rows_to_show = parameters.pop("show")
    result_df = job(spark, **parameters)
    if output_path:
        result_df = create_table(result_df, output_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=40)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command line and run the selected job, logging progress and audits to standard error."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(listwright.__name__).setLevel(logging.INFO)
    try:
        run(build_session(f"listwright {args.job.__name__}"), args)
    except AuditError as error:
        raise SystemExit(f"{args.job.__name__} failed its audit: {error}") from error
