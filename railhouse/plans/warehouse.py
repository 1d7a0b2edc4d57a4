"""Catalog jobs. Each runs in its own newly created database."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.jobs import warehouse
from railhouse.jobs.imports import import_as_text
from railhouse.plans.coverage import STATIONS_PER_LINE_SQL
from railhouse.plans.defaults import MAIN_LINE, REPORT_YEAR
from railhouse.plans.ridership import (
    ANNUAL_STATION_LINE_STATS_SQL,
    TOP_STATIONS_IN_YEAR_SQL,
)
from railhouse.plans.shared_sql import DATED_FACTS, per_table_sql, text_round_trip_sql
from railhouse.schema import RIDERSHIP, STATIONS
from railhouse.scratch import scratch_folder
from railhouse.sources.catalog import scratch_database
from railhouse.sources.delimited import WITHOUT_HEADER
from railhouse.sources.tables import ParquetFolder, as_source, read_star, read_table


def register_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the six tables as text, register them and return their row and null counts."""
    output_dir = scratch_folder(spark, "text")
    import_as_text(as_source(spark, data_dir), output_dir)
    return warehouse.register_warehouse(
        scratch_database(spark), output_dir, WITHOUT_HEADER
    )


REGISTER_WAREHOUSE_SQL = per_table_sql(
    lambda table: "count(*) AS record_count, "
    + " + ".join(f"count(*) FILTER (concat({column}) = '')" for column in table.columns)
    + " AS null_values"
)


def refresh_warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, register and verify the six tables, then return the two summary reports."""
    source = as_source(spark, data_dir)
    output_dir = scratch_folder(spark, "export")
    return warehouse.refresh_warehouse(source, scratch_database(spark), output_dir)


REFRESH_WAREHOUSE_END_TO_END_SQL = f"""
    SELECT 'busiest_stations' AS report, station_name AS subject, total_passengers AS figure
    FROM ({TOP_STATIONS_IN_YEAR_SQL})
    UNION ALL SELECT 'stations_per_line', line_name, station_count FROM ({STATIONS_PER_LINE_SQL})"""


def convert_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the station and ridership text tables to Parquet and return the station copy."""
    output_dir = scratch_folder(spark, "text")
    database = scratch_database(spark)
    database.create()
    for table in (STATIONS, RIDERSHIP):
        import_as_text(as_source(spark, data_dir), output_dir, [table.name])
        database.create_text_table(table, f"{output_dir}/{table.name}", WITHOUT_HEADER)
    warehouse.convert_to_parquet(database)
    return database.read(f"{STATIONS.name}_parquet")


CONVERT_TO_PARQUET_SQL = f"SELECT {text_round_trip_sql(STATIONS)} FROM dim_stations"


def partition_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ridership facts to a catalog table partitioned by year and read it back."""
    return warehouse.partition_facts_by_year(
        read_star(spark, data_dir), scratch_database(spark)
    )


PARTITION_FACT_BY_YEAR_SQL = (
    f"SELECT fact_passenger_entry_exit.*, year FROM {DATED_FACTS}"
)


def extend_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add coordinate and zone key columns to the stored station dimension and return it."""
    database = scratch_database(spark)
    database.create()
    database.save(STATIONS.name, read_table(spark, data_dir, STATIONS.name))
    warehouse.add_station_geography(database)
    return database.read(STATIONS.name)


EXTEND_DIMENSION_SQL = """
    SELECT *, NULL::DECIMAL(10, 8) AS latitude, NULL::DECIMAL(11, 8) AS longitude,
           NULL::INT AS zone_id
    FROM dim_stations"""


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six tables with their comments, and list every column from the catalog."""
    database = scratch_database(spark)
    warehouse.register_parquet_tables(database, ParquetFolder(spark, data_dir))
    return database.data_dictionary()


def register_views(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, line: str = MAIN_LINE
) -> DataFrame:
    """Publish the four reporting views and query annual passenger stats for a line and year."""
    warehouse.publish_views(read_star(spark, data_dir))
    return spark.sql(
        "SELECT * FROM vw_annual_passenger_stats WHERE year = :year AND line_name = :line",
        args={"year": year, "line": line},
    )


REGISTER_VIEWS_SQL = f"""
    FROM ({ANNUAL_STATION_LINE_STATS_SQL}) WHERE year = {REPORT_YEAR} AND line_name = '{MAIN_LINE}'
"""
