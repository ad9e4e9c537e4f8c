"""CLI that exposes each job and query as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotclock.catalog import FILE_JOBS, discover_warehouse_queries
from lotclock.errors import LotclockError
from lotclock.session import build_session
from lotclock.sources.codes import AllowedCodes
from lotclock.storage import files
from lotclock.storage.folders import overwrite_folder, require_disjoint_paths

# argparse settings per parameter type. Unlisted types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[date]
    | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "nargs": "+"},
    AllowedCodes: {
        "metavar": "PATH",
        "help": "Parquet table of accepted codes (field, code)",
    },
}


def build_parser(
    functions: Sequence[Callable] = (),
    description: str = "Forecast vehicles' days on sale.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function, defaulting to the full catalog."""
    parser = argparse.ArgumentParser("lotclock", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions or (*FILE_JOBS, *discover_warehouse_queries()):
        doc = inspect.getdoc(function).replace("``", "")
        summary = doc.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(function.__name__), help=summary, description=doc
        )
        _add_options(subparser, function)
    return parser


def run(
    spark: SparkSession,
    function: Callable,
    save_to: str | None = None,
    show: int = 0,
    **arguments,
) -> None:
    """Run a job or query, then print its report, or show or save the resulting DataFrame."""
    if "codes" in arguments:
        files.require_exists(spark, arguments["codes"], "table of codes")
        arguments["codes"] = AllowedCodes.from_table(
            spark.read.parquet(arguments["codes"])
        )
    if save_to:
        job_paths = [
            value
            for name, value in arguments.items()
            if name.endswith(("path", "_dir"))
        ]
        require_disjoint_paths(spark, job_paths, [save_to])

    result = function(spark, **arguments)
    if is_dataclass(result):
        print(json.dumps(asdict(result), indent=2))
    elif save_to:
        overwrite_folder(result, save_to)
    elif show:
        result.show(show, truncate=60)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command. On ``LotclockError``, print a one-line message and return exit status 1."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lotclock").setLevel(logging.INFO)
    try:
        run(build_session(f"lotclock {arguments['function'].__name__}"), **arguments)
    except LotclockError as exc:
        print(f"lotclock: {exc}", file=sys.stderr)
        return 1
    return 0


def _add_options(subparser: argparse.ArgumentParser, function: Callable) -> None:
    subparser.set_defaults(function=function)
    signature = inspect.signature(function)
    for name, parameter in list(signature.parameters.items())[1:]:
        kwargs = {"default": argparse.SUPPRESS}
        if parameter.default is parameter.empty:
            date_kwargs = {"default": date.today(), "help": "default: today"}
            kwargs = date_kwargs if parameter.annotation is date else {"required": True}
        elif parameter.default:
            kwargs["help"] = f"default: {parameter.default}"
        kwargs |= _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        subparser.add_argument(f"--{_to_kebab_case(name)}", **kwargs)

    if signature.return_annotation is DataFrame:
        subparser.add_argument(
            "--save-to", metavar="PATH", help="write the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
