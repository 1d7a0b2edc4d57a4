"""Data quality reports for the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import quality
from railhouse.modelling import constraints
from railhouse.plans.shared_sql import DATED_FACTS, PASSENGERS, per_table_sql
from railhouse.sources.tables import read_star


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the six star schema tables."""
    return quality.table_row_counts(read_star(spark, data_dir))


TABLE_ROW_COUNTS_SQL = per_table_sql(lambda table: "count(*) AS record_count")


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each of four data quality checks."""
    return quality.quality_issues(read_star(spark, data_dir))


QUALITY_ISSUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{issue}' AS issue, count(*) FILTER ({condition}) AS issue_count"
    f" FROM {table}"
    for table, issue, condition in [
        (
            "fact_passenger_entry_exit",
            "Records with zero passengers",
            "total_entry_exit = 0",
        ),
        (
            "fact_passenger_entry_exit",
            "Records with NULL station_id",
            "station_id IS NULL",
        ),
        ("fact_passenger_entry_exit", "Records with NULL date_id", "date_id IS NULL"),
        ("dim_stations", "Stations with NULL network_id", "network_id IS NULL"),
    ]
)


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ridership and bridge table rows with no matching station."""
    return quality.count_orphan_rows(read_star(spark, data_dir))


ORPHAN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS orphaned"
    f" FROM {table} ANTI JOIN dim_stations USING (station_id)"
    for table in ("fact_passenger_entry_exit", "fact_station_lines")
)


def stations_without_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that have no ridership records."""
    return quality.stations_without_facts(read_star(spark, data_dir))


STATIONS_WITHOUT_FACTS_SQL = """
    SELECT station_id, station_name
    FROM dim_stations ANTI JOIN fact_passenger_entry_exit USING (station_id)"""


def yearly_measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, min and max of ridership for each year."""
    return quality.profile_measures_by_year(read_star(spark, data_dir))


YEARLY_MEASURE_PROFILE_SQL = f"""
    SELECT year, {PASSENGERS} AS total, avg(total_entry_exit) AS average,
           min(total_entry_exit) AS minimum, max(total_entry_exit) AS maximum
    FROM {DATED_FACTS} GROUP BY ALL"""


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values that violate any of the ten primary and unique keys."""
    return constraints.key_violations(read_star(spark, data_dir))


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, concat_ws('|', {key}) AS key_value,
           count(*) AS row_count
    FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL
    GROUP BY {key} HAVING count(*) > 1"""
    for table, keys in {
        "dim_networks": ["network_id", "network_name"],
        "dim_lines": ["line_id", "line_name"],
        "dim_stations": ["station_id"],
        "dim_date": ["date_id"],
        "fact_station_lines": ["station_line_id", "station_id,line_id,effective_from"],
        "fact_passenger_entry_exit": [
            "entry_exit_id",
            "station_id,date_id,record_type",
        ],
    }.items()
    for key in keys
)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each of the five foreign key constraints."""
    return constraints.foreign_key_violations(read_star(spark, data_dir))


FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{column}' AS relation, count({column}) AS violations"
    f" FROM {child} ANTI JOIN {parent} USING ({column})"
    for child, column, parent in [
        ("dim_stations", "network_id", "dim_networks"),
        ("fact_station_lines", "station_id", "dim_stations"),
        ("fact_station_lines", "line_id", "dim_lines"),
        ("fact_passenger_entry_exit", "station_id", "dim_stations"),
        ("fact_passenger_entry_exit", "date_id", "dim_date"),
    ]
)
