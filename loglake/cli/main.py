"""CLI entry point. Builds the argument parser from the command functions' signatures."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loglake import __version__
from loglake.cli import maintenance, reports, streams
from loglake.cli.options import OPTIONS, KeyValueAction
from loglake.session import open_session

COMMANDS = (*streams.COMMANDS, *maintenance.COMMANDS, *reports.COMMANDS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is provided."""
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s %(message)s")
    logging.getLogger("loglake").setLevel(logging.INFO)
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = args.pop("conf")
    command(spark or open_session(f"loglake {command.__name__}", spark_conf), **args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="loglake", description="Run one job of a log lake."
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--conf", action=KeyValueAction, help="a Spark setting; may be repeated"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        docstring = inspect.getdoc(command)
        name = _to_kebab_case(command.__name__)
        summary = docstring.partition("\n")[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    parser.set_defaults(command=command)
    _spark, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}",
            required=required,
            default=None if required else parameter.default,
            **OPTIONS[parameter.name],
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
