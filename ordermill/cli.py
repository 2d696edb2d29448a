"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, datetime
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ordermill import __version__
from ordermill.jobs import JOBS
from ordermill.plans import access
from ordermill.session import build_session
from ordermill.sources.csv_files import write_csv

_TOOLS = (
    access.sql,
    access.publish_to_catalog,
    access.compact_tables,
    access.unused_folders,
)
COMMANDS = JOBS | {tool.__name__: tool for tool in _TOOLS}
PURPOSE = "Clean a shop's data and report on customer value."

_HELP = {
    "source": "folder of raw tables or catalog:<database>; for reports on cleaned tables also a warehouse",
    "target": "warehouse folder; without one, the tables last only as long as this run",
    "fallback": "folder for the CSV files that are saved if the target cannot be written",
    "files_per_batch": "most files in one batch",
    "interval": "keep running and look for new files this often, such as '1 minute'",
    "complete_until": "the awaited feed has delivered all that it received up to this time",
    "completeness_file": "file in which the sender of the awaited feed keeps that time",
}
# A refresh run from the CLI should persist its output, so the output paths are required.
_REQUIRED = {
    "etl_full_refresh": {"target", "fallback"},
    "etl_run_counts": {"target", "fallback"},
    "etl_csv_fallback": {"fallback"},
    "publish_tables_for_sql": {"target", "fallback"},
    "erase_dormant_customers": {"target"},
}


def _get_cli_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    return (
        p
        for p in inspect.signature(function, eval_str=True).parameters.values()
        if p.name != "spark"
    )


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return ``add_argument`` kwargs for an annotation. ``X | None`` and ``Sequence[X]`` parse values as ``X``."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(get_args(annotation)), annotation)
    nargs = "+" if get_origin(annotation) is Sequence else None
    return {
        "type": (
            value_type.fromisoformat if value_type in (date, datetime) else value_type
        ),
        "nargs": nargs,
    }


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in _get_cli_parameters(function):
        name = parameter.name
        default = parameter.default
        help_text = _HELP.get(parameter.name, "default: %(default)s")
        if dataclasses.is_dataclass(parameter.annotation):
            _add_arguments(parser, parameter.annotation)
        elif default is parameter.empty:
            parser.add_argument(name, help=_HELP.get(name))
        else:
            flag = "--" + name.replace("_", "-")
            required = name in _REQUIRED.get(function.__name__, ())
            parser.add_argument(
                flag,
                default=default,
                required=required,
                help=help_text,
                **_get_argparse_kwargs(parameter.annotation),
            )


def _call_with_options(
    function: Callable, options: argparse.Namespace, *args: Any
) -> Any:
    kwargs = {
        p.name: (
            _call_with_options(p.annotation, options)
            if dataclasses.is_dataclass(p.annotation)
            else getattr(options, p.name)
        )
        for p in _get_cli_parameters(function)
    }
    return function(*args, **kwargs)


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS, purpose: str = PURPOSE
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser("ordermill", description=purpose)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        _add_arguments(subparser, job)
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--output",
            help="new folder to save the whole result in, instead of printing",
        )
        group.add_argument(
            "--format",
            choices=["parquet", "csv", "json"],
            default="parquet",
            help="of the output",
        )
        group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print; default: %(default)s",
        )
    return parser


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        result.show(options.show, truncate=False)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        result.write.save(options.output, options.format)


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = COMMANDS,
    purpose: str = PURPOSE,
) -> int:
    """Run one command and return the exit status."""
    options = build_parser(jobs, purpose).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        _output_result(
            _call_with_options(jobs[options.command], options, build_session()), options
        )
    except (FileNotFoundError, ValueError, AnalysisException) as error:
        print("ordermill:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0
