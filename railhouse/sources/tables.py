"""Table sources and access to their star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from os import PathLike
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from railhouse.schema import (
    DATES,
    LINES,
    NETWORKS,
    RIDERSHIP,
    STATION_LINES,
    STATIONS,
    Table,
)
from railhouse.sources.filesystem import replacing


class TableSource(Protocol):
    """Interface for reading tables by name from a folder, a catalog database or a JDBC database."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or directory per table, named ``<table>.parquet``."""

    spark: SparkSession
    path: str

    def __post_init__(self):
        if not isinstance(self.path, str | PathLike):
            raise TypeError("This job works on files, so its source must be a folder")

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))


class StarSchema:
    """The six warehouse tables of a source, each opened lazily on first access."""

    def __init__(self, source: TableSource):
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if table.name not in self._opened:
            self._opened[table.name] = self._source.read(table.name)
        return self._opened[table.name]

    @property
    def networks(self) -> DataFrame:
        return self[NETWORKS]

    @property
    def lines(self) -> DataFrame:
        return self[LINES]

    @property
    def stations(self) -> DataFrame:
        return self[STATIONS]

    @property
    def dates(self) -> DataFrame:
        return self[DATES]

    @property
    def station_lines(self) -> DataFrame:
        return self[STATION_LINES]

    @property
    def ridership(self) -> DataFrame:
        return self[RIDERSHIP]


@dataclass(frozen=True)
class OverlaySource:
    """A source that overrides or adds tables on top of another source."""

    source: TableSource
    tables: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self.source.read(name)


def as_source(spark: SparkSession, source: str | TableSource) -> TableSource:
    """Wrap a path in a ``ParquetFolder``; return any other source unchanged."""
    return (
        ParquetFolder(spark, source) if isinstance(source, str | PathLike) else source
    )


def read_table(spark: SparkSession, source: str | TableSource, name: str) -> DataFrame:
    """Read a table from a folder of ``<table>.parquet`` inputs or any other source."""
    return as_source(spark, source).read(name)


def read_star(spark: SparkSession, source: str | TableSource) -> StarSchema:
    """Read the star schema from a folder of ``<table>.parquet`` inputs or any other source."""
    return StarSchema(as_source(spark, source))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the new files."""
    replacing(rows, path).parquet(path, compression="snappy")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
