"""Jobs that import tables and extracts from a source into target directories.

Every import overwrites its target and returns the rows read back from it. For JDBC sources, reads
are parallelized by id range and extract queries are pushed down to the database, so only their
results are transferred. Any failure aborts the job.
"""

import logging
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.coverage import stations_served_by
from railhouse.analytics.facts import join_date_dimension, with_station_name
from railhouse.schema import STAR_TABLES
from railhouse.sources.database import JdbcDatabase
from railhouse.sources.delimited import WITHOUT_HEADER, write_delimited
from railhouse.sources.tables import StarSchema, TableSource, write_parquet

log = logging.getLogger(__name__)

ALL_TABLES = tuple(table.name for table in STAR_TABLES)

_MEASURES = ("total_entry_exit", "estimated_entries", "estimated_exits")


def select_tables(names: Sequence[str] = (), exclude: Sequence[str] = ()) -> list[str]:
    """Return ``names`` (default: all six tables, dimensions first) minus ``exclude`` glob matches."""
    selected_tables = [
        name
        for name in names or ALL_TABLES
        if not any(fnmatchcase(name, pattern) for pattern in exclude)
    ]
    if not selected_tables:
        raise ValueError(f"The patterns {list(exclude)} exclude every table")
    return selected_tables


def import_as_text(
    source: TableSource, target: str, tables: Sequence[str] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Import tables sequentially to ``<target>/<table>`` as headerless CSV."""
    imported_dfs = {}
    for name in tables:
        imported_dfs[name] = write_delimited(
            source.read(name), f"{target}/{name}", WITHOUT_HEADER
        )
        log.info("Imported %s as text", name)
    return imported_dfs


def import_as_parquet(
    source: TableSource, target: str, tables: Sequence[str] = ALL_TABLES
) -> dict[str, DataFrame]:
    """Import tables sequentially to ``<target>/<table>.parquet`` with Snappy compression."""
    imported_dfs = {}
    for name in tables:
        imported_dfs[name] = write_parquet(
            source.read(name), f"{target}/{name}.parquet"
        )
        log.info("Imported %s as Parquet", name)
    return imported_dfs


def import_where(
    source: TableSource, table: str, predicate: str, target: str
) -> DataFrame:
    """Import the rows matching a Spark SQL predicate, which Spark pushes down to the source."""
    return write_delimited(source.read(table).filter(predicate), target, WITHOUT_HEADER)


def import_query(
    database: JdbcDatabase, sql: str, partition_column: str | None, target: str
) -> DataFrame:
    """Import the result of a query written in the database's SQL dialect."""
    return write_delimited(
        database.query(sql, partition_column), target, WITHOUT_HEADER
    )


def import_passenger_extract(source: TableSource, year: int, target: str) -> DataFrame:
    """Import one year's annual and monthly ridership facts, enriched with station names."""
    if isinstance(source, JdbcDatabase):
        sql = f"""
            SELECT entry_exit_id, fact.station_id, station_name, "year", {", ".join(_MEASURES)}
            FROM dim_date calendar
            JOIN fact_passenger_entry_exit fact ON fact.date_id = calendar.date_id
            JOIN dim_stations station ON station.station_id = fact.station_id
            WHERE "year" = {year:d}"""
        return import_query(source, sql, "entry_exit_id", target)
    star = StarSchema(source)
    extract_df = with_station_name(
        join_date_dimension(star, F.col("year") == year), star
    ).select("entry_exit_id", "station_id", "station_name", "year", *_MEASURES)
    return write_delimited(extract_df, target, WITHOUT_HEADER)


def import_year_facts(source: TableSource, year: int, target: str) -> DataFrame:
    """Import one year's ridership facts unchanged."""
    if isinstance(source, JdbcDatabase):
        sql = f"""
            SELECT * FROM fact_passenger_entry_exit
            WHERE date_id IN (SELECT date_id FROM dim_date WHERE "year" = {year:d})"""
        return import_query(source, sql, "entry_exit_id", target)
    star = StarSchema(source)
    facts_df = join_date_dimension(star, F.col("year") == year).select(
        *star.ridership.columns
    )
    return write_delimited(facts_df, target, WITHOUT_HEADER)


def import_line_stations(source: TableSource, line_name: str, target: str) -> DataFrame:
    """Import the distinct stations currently or previously served by a line as Parquet."""
    if isinstance(source, JdbcDatabase):
        escaped_name = line_name.replace("'", "''")
        sql = f"""
            SELECT * FROM dim_stations WHERE station_id IN (
                SELECT station_id FROM fact_station_lines
                WHERE line_id IN (SELECT line_id FROM dim_lines WHERE line_name = '{escaped_name}')
            )"""
        return write_parquet(source.query(sql, "station_id"), target)
    return write_parquet(stations_served_by(StarSchema(source), line_name), target)
