"""Command-line entry point. See `python -m firstrung --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from firstrung.jobs import JOBS
from firstrung.plans.dashboard.tiles import stored_tiles
from firstrung.plans.ingest.download import land_files
from firstrung.plans.warehouse.build import query_warehouse
from firstrung.plans.warehouse.guarded import refresh_what_landed
from firstrung.plans.warehouse.views import read_view
from firstrung.session import build_session
from firstrung.sinks.tables import write_table
from firstrung.sources.tables import table_path
from firstrung.streaming.runner import Pace

_TOOLS = (land_files, refresh_what_landed, stored_tiles, read_view, query_warehouse)
COMMANDS = {tool.__name__: tool for tool in _TOOLS} | JOBS

# argparse settings for each job parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+"},
    Pace: {"type": lambda interval: Pace(interval=interval), "metavar": "INTERVAL"},
}
# An unattended run must not overwrite a valid warehouse with an incomplete download.
_DEFAULTS = {"strict": True}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print or write its result."""
    args = vars(_build_parser().parse_args(argv))
    job_name, master, output_dir = map(args.pop, ("job", "master", "output_dir"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")

    result = COMMANDS[job_name](build_session(master), **args)
    for table_name, df in (
        {job_name: result} if isinstance(result, DataFrame) else result
    ).items():
        if output_dir:
            write_table(df, table_path(output_dir, table_name))
        else:
            print(table_name)
            df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="firstrung", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--output-dir", help="store the result here instead of showing it"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a job's required parameters as positional arguments and the rest as options."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        else:
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            flag = f"--{parameter.name.replace('_', '-')}"
            default = _DEFAULTS.get(parameter.name, parameter.default)
            parser.add_argument(flag, default=default, **kwargs)


if __name__ == "__main__":
    main()
