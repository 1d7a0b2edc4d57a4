"""Helpers to declare subcommands and resolve their arguments to sources, targets and topics."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from railhouse.sources.catalog import CatalogDatabase
from railhouse.sources.database import JdbcDatabase
from railhouse.sources.tables import ParquetFolder, TableSource, OverlaySource
from railhouse.streaming.consumers import read_archive
from railhouse.streaming.topics import FolderTopic, KafkaTopic, Topic

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Argument = Callable[[argparse.ArgumentParser], object]


def argument(*names: str, **kwargs) -> Argument:
    """Return a deferred call to ``parser.add_argument(*names, **kwargs)``."""
    return lambda parser: parser.add_argument(*names, **kwargs)


@dataclass(frozen=True)
class Command:
    """A subcommand, named after its handler and described by the handler's docstring."""

    handler: Handler
    arguments: tuple[Argument, ...]

    def add_to(self, subparsers) -> None:
        name = self.handler.__name__.replace("_", "-")
        summary = self.handler.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(handler=self.handler)
        for add_argument in self.arguments:
            add_argument(parser)


class Commands(list[Command]):
    def add(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as a subcommand with the given arguments."""

        def register(handler: Handler) -> Handler:
            self.append(Command(handler, arguments))
            return handler

        return register


JDBC_ARGS = (
    argument(
        "--jdbc-properties", help="a file of KEY=VALUE lines, such as user and password"
    ),
    argument(
        "--connections",
        type=int,
        default=4,
        help="parallel JDBC connections (default: 4)",
    ),
)
SOURCE_ARGS = (
    argument(
        "source", help="a folder of <table>.parquet, catalog:DATABASE, or a jdbc: URL"
    ),
    argument(
        "--archive",
        help="a folder written by the archive command, to be arrival_archive",
    ),
    *JDBC_ARGS,
)
TOPIC_ARGS = (
    argument(
        "topic",
        help="kafka://SERVERS/NAME, or a Parquet folder standing in for a topic",
    ),
    argument(
        "--start", choices=["earliest", "latest"], default="earliest", help="for Kafka"
    ),
    argument(
        "--kafka-options", help="a file of KEY=VALUE lines for the Kafka connector"
    ),
    argument(
        "--files-per-batch",
        type=int,
        help="the most files of a folder to read at a time",
    ),
)


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ValueError("A setting must have the form KEY=VALUE")
    return key.strip(), value.strip()


def read_settings(path: str | None) -> dict[str, str]:
    """Read ``KEY=VALUE`` settings from a file, which keeps passwords out of the process list."""
    lines = map(str.strip, Path(path).read_text().splitlines()) if path else []
    return dict(setting(line) for line in lines if line and not line.startswith("#"))


def open_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> JdbcDatabase:
    return JdbcDatabase(
        spark, url, read_settings(args.jdbc_properties), args.connections
    )


def open_source(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    source = _open_tables(spark, args)
    if args.archive:
        return OverlaySource(
            source, {"arrival_archive": read_archive(spark, args.archive)}
        )
    return source


def _open_tables(spark: SparkSession, args: argparse.Namespace) -> TableSource:
    if args.source.startswith("jdbc:"):
        return open_database(spark, args.source, args)
    if args.source.startswith("catalog:"):
        return CatalogDatabase(spark, args.source.removeprefix("catalog:"))
    return ParquetFolder(spark, args.source)


def open_topic(args: argparse.Namespace) -> Topic:
    if args.topic.startswith("kafka://"):
        servers, _, name = args.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, args.start, read_settings(args.kafka_options))
    if args.start != "earliest":
        raise ValueError("A folder is always read from its earliest message")
    return FolderTopic(args.topic, args.files_per_batch)
