"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railhouse.cli import batch, streams
from railhouse.cli.arguments import Command, setting
from railhouse.session import create_session


def build_parser(
    program: str = "railhouse",
    description: str = "Ridership warehouse and arrival feed jobs on Apache Spark.",
    commands: Sequence[Command] = (*batch.COMMANDS, *streams.COMMANDS),
) -> ArgumentParser:
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command in commands:
        command.add_to(subparsers)
    return parser


def run(
    spark: SparkSession, argv: Sequence[str], parser: ArgumentParser | None = None
) -> DataFrame | None:
    """Run a command in an existing SparkSession and return its result instead of printing it."""
    args = (parser or build_parser()).parse_args(argv)
    return args.handler(spark, args)


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Run a command in its own SparkSession. Exceptions propagate, giving a non-zero exit code."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("railhouse").setLevel(logging.INFO)
    with create_session(f"railhouse {args.handler.__name__}", dict(args.conf)) as spark:
        result = args.handler(spark, args)
        if result is not None:
            result.show(args.show, truncate=60)
    return 0
