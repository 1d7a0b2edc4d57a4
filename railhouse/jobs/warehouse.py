"""Set up and maintain the warehouse in the Spark catalog."""

from collections.abc import Sequence
from dataclasses import replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.analytics import coverage, ridership
from railhouse.analytics.facts import ALL_PERIODS, join_date_dimension
from railhouse.analytics.quality import profile_tables
from railhouse.jobs.concurrency import for_each_concurrently, map_concurrently
from railhouse.jobs.exports import (
    ReconciliationResult,
    export_tables,
    reconcile,
    build_reconciliation_report,
)
from railhouse.schema import (
    RIDERSHIP,
    STAR_TABLES,
    STATION_GEOGRAPHY,
    STATIONS,
    ZONES,
    Field,
)
from railhouse.scratch import checkpoint_frame
from railhouse.sources.catalog import CatalogDatabase
from railhouse.sources.delimited import WITH_HEADER, TextFormat
from railhouse.sources.filesystem import Journal
from railhouse.sources.tables import ParquetFolder, StarSchema, TableSource

_EXPORTS_DIR = "_exports"

REPORTING_VIEWS = {
    "vw_station_summary": coverage.station_summary,
    "vw_annual_passenger_stats": ridership.annual_station_line_stats,
    "vw_busiest_stations": ridership.station_rank_by_year,
    "vw_line_stats": coverage.line_stats,
}


def register_text_tables(
    database: CatalogDatabase, root: str, text_format: TextFormat = WITH_HEADER
) -> None:
    """Create the database if missing and register the six tables at ``<root>/<table>``."""
    _check_export_finished(database.spark, root)
    database.create()
    map_concurrently(
        database.spark,
        lambda table: database.create_text_table(
            table, f"{root}/{table.name}", text_format
        ),
        STAR_TABLES,
    )


def register_parquet_tables(database: CatalogDatabase, folder: ParquetFolder) -> None:
    """Create the database if missing and register the six tables from a Parquet folder.

    Column names and types come from the files. Only the comments come from the star schema.
    """
    database.create()
    for table in STAR_TABLES:
        comments = {field.name: field.comment for field in table.fields}
        fields = tuple(
            Field(
                name.lower(),
                data_type,
                comments.get(name.lower(), "Not part of the star schema"),
            )
            for name, data_type in folder.read(table.name).dtypes
        )
        database.create_table(
            replace(table, fields=fields), folder.location(table.name)
        )


def register_warehouse(
    database: CatalogDatabase, root: str, text_format: TextFormat = WITH_HEADER
) -> DataFrame:
    """Register the six tables over delimited files and validate each with a full scan.

    Returns every table's ``record_count`` and ``null_values``. A value that fails to parse raises
    an error.
    """
    register_text_tables(database, root, text_format)

    def count_nulls(df: DataFrame) -> list[Column]:
        null_count_sql = " + ".join(f"count_if({name} IS NULL)" for name in df.columns)
        return [F.expr(null_count_sql).alias("null_values")]

    tables = {table.name: database.read(table.name) for table in STAR_TABLES}
    return checkpoint_frame(profile_tables(tables, count_nulls))


def convert_to_parquet(
    database: CatalogDatabase, tables: Sequence[str] = (STATIONS.name, RIDERSHIP.name)
) -> None:
    """Save a Parquet copy of each table as ``<table>_parquet``, leaving the original unchanged."""
    for name in tables:
        database.save(f"{name}_parquet", database.read(name))


def rebalance_facts_by_year(
    star: StarSchema, period_filter: Column | str = ALL_PERIODS
) -> DataFrame:
    """Add ``year`` to facts with a known period and rebalance them for a write partitioned by it.

    Rebalancing spreads a large year over many tasks and keeps a small one to few files. Within a
    file, rows are sorted by station so that a lookup can skip row groups.
    """
    facts = join_date_dimension(star, period_filter).select(
        *star.ridership.columns, "year"
    )
    return facts.hint("rebalance", "year").sortWithinPartitions("year", "station_id")


def partition_facts_by_year(
    star: StarSchema,
    database: CatalogDatabase,
    table_name: str = "fact_passenger_by_year",
) -> DataFrame:
    """Save the facts as a table partitioned by year, enabling partition pruning."""
    database.create()
    database.save(table_name, rebalance_facts_by_year(star), partition_by=["year"])
    return database.read(table_name)


def add_station_geography(
    database: CatalogDatabase, stations_table: str = STATIONS.name
) -> None:
    """Add coordinates and a zone key to the station table, and create the zone dimension."""
    database.add_columns(stations_table, STATION_GEOGRAPHY)
    if not database.has_table(ZONES.name):
        database.create_table(ZONES)


def publish_views(star: StarSchema) -> None:
    """Register the four reports as temporary views. The views are not materialized."""
    for name, build_report in REPORTING_VIEWS.items():
        build_report(star).createOrReplaceTempView(name)


def publish_tables(star: StarSchema) -> None:
    """Register each of the six tables as a temporary view with the same name."""
    for table in STAR_TABLES:
        star[table].createOrReplaceTempView(table.name)


class RefreshMode(StrEnum):
    FULL = "full"
    EXPORT = "export"
    REGISTER = "register"
    VERIFY = "verify"


def refresh_warehouse(
    source: TableSource,
    database: CatalogDatabase,
    root: str,
    mode: RefreshMode = RefreshMode.FULL,
    clean: bool = False,
) -> DataFrame:
    """Export the source to CSV under ``root``, register tables over the files, and verify them.

    A mode other than ``FULL`` runs only that stage. Returns the report of the last stage run: the
    reconciliation, the table counts or the summary reports. ``clean`` requires a full run. It first
    drops the database and its managed data, and the export then overwrites the files.

    An interrupted export leaves a mix of old and new tables. The files under ``root`` cannot be
    registered or verified until a later export completes.
    """
    if clean:
        if mode != RefreshMode.FULL:
            raise ValueError("A clean start drops the database, so it needs a full run")
        database.drop()
    if mode == RefreshMode.EXPORT:
        return build_reconciliation_report(
            database.spark, _export_all(database.spark, source, root)
        )
    if mode == RefreshMode.REGISTER:
        return register_warehouse(database, root)
    if mode == RefreshMode.FULL:
        _export_all(database.spark, source, root)
        register_text_tables(database, root)
    _check_export_finished(database.spark, root)
    for_each_concurrently(
        {table.name: database.read_afresh(table.name) for table in STAR_TABLES},
        lambda name, registered_df: reconcile(name, source.read(name), registered_df),
    )
    return build_summary_reports(StarSchema(database))


def _export_all(
    spark: SparkSession, source: TableSource, root: str
) -> list[ReconciliationResult]:
    journal = Journal(spark, f"{root}/{_EXPORTS_DIR}")
    journal.add({"finished": False})
    results = export_tables(source, root)
    journal.add({"finished": True})
    return results


def _check_export_finished(spark: SparkSession, root: str) -> None:
    last_export = Journal(spark, f"{root}/{_EXPORTS_DIR}").latest
    if last_export and not last_export["finished"]:
        raise RuntimeError(
            f"The last export to {root} did not finish, so its tables do not match"
        )


def build_summary_reports(star: StarSchema, year: int = 2019) -> DataFrame:
    """Return a year's busiest stations and the stations per line as ``report, subject, figure``."""
    busiest_stations = ridership.top_stations_in_year(star, year).selectExpr(
        "'busiest_stations' AS report",
        "station_name AS subject",
        "total_passengers AS figure",
    )
    stations_per_line = coverage.stations_per_line(star).selectExpr(
        "'stations_per_line' AS report",
        "line_name AS subject",
        "station_count AS figure",
    )
    return busiest_stations.unionByName(stations_per_line)
