"""Command-line interface: ``python -m shiftguard <query> --tables <folder> [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shiftguard import queries
from shiftguard.errors import ShiftguardError
from shiftguard.runtime import build_session
from shiftguard.settings import DEFAULTS
from shiftguard.sources.location import Location


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package under :mod:`shiftguard.queries`, keyed by name."""
    packages = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: member
        for module in (
            importlib.import_module(package.name)
            for package in packages
            if package.ispkg
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each keyword-only parameter of ``query``, inferring its type from the default value."""
    for name, default in (query.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry point."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per input table"
    )
    common.add_argument("--output", help="folder for the job's tables and its result")
    common.add_argument(
        "--model", help="folder of a saved model to use as the champion"
    )
    common.add_argument(
        "--splits", help="output folder of dataset_build_splits to take the folds from"
    )
    common.add_argument("--settings", help="JSON file that overrides default settings")
    common.add_argument("--seed", type=int, help="seed of all random draws")
    common.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )

    parser = argparse.ArgumentParser(prog="shiftguard")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in discover_entry_points().items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        subparser.set_defaults(query=query)
        _add_query_options(subparser, query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a query, write its result to ``<output>/result`` if ``--output`` is set, and show the first rows."""
    logging.basicConfig(level=logging.WARNING)
    options = vars(build_parser().parse_args(argv))
    query, master, settings_path, seed = (
        options.pop(name) for name in ("query", "master", "settings", "seed")
    )
    spark = build_session(master)
    try:
        settings = (
            DEFAULTS.overridden(Location(spark, settings_path).read_json())
            if settings_path
            else DEFAULTS
        )
        result_df = query(
            spark,
            settings=settings if seed is None else replace(settings, seed=seed),
            **options,
        )
        if options["output"]:
            result_location = Location(spark, options["output"]) / "result"
            result_df = result_location.write_table(result_df)
            print(f"The result is in {result_location.path}")
        result_df.show(truncate=40)
        if hasattr(query, "failure") and (
            n_failed := result_df.filter(query.failure).count()
        ):
            raise ShiftguardError(f"{n_failed} rows have {query.failure}")
    except (ShiftguardError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
