"""Post-load data quality reports for the warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.facts import join_date_dimension
from railhouse.modelling.constraints import rows_without_parent
from railhouse.operators.rows import count_matches, union_all
from railhouse.schema import RIDERSHIP, STAR_TABLES, STATIONS, Table
from railhouse.sources.tables import StarSchema


def profile_tables(
    tables: Mapping[str, DataFrame],
    build_metrics: Callable[[DataFrame], Sequence[Column]] = lambda df: (),
) -> DataFrame:
    """Return ``table_name``, ``record_count`` and the ``build_metrics`` aggregates for each table."""
    record_count = F.count("*").alias("record_count")
    return union_all(
        df.agg(F.lit(name).alias("table_name"), record_count, *build_metrics(df))
        for name, df in tables.items()
    )


def table_row_counts(
    star: StarSchema, tables: Sequence[Table] = STAR_TABLES
) -> DataFrame:
    """Return the row count of each table."""
    return profile_tables({table.name: star[table] for table in tables})


def id_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the distinct count, min and max of its first column."""

    def build_metrics(df: DataFrame) -> list[Column]:
        id_col = df.columns[0]
        return [
            F.count_distinct(id_col).alias("distinct_ids"),
            F.min(id_col).alias("min_id"),
            F.max(id_col).alias("max_id"),
        ]

    return profile_tables(tables, build_metrics)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with the table's row count and the column's null count."""

    def build_metrics(df: DataFrame) -> list[Column]:
        map_entries_sql = ", ".join(
            f"'{name}', count_if(`{name}` IS NULL)" for name in df.columns
        )
        return [F.expr(f"map({map_entries_sql}) AS nulls")]

    return (
        profile_tables(tables, build_metrics)
        .select("*", F.explode("nulls").alias("column_name", "null_count"))
        .select("table_name", "column_name", "record_count", "null_count")
    )


def quality_issues(star: StarSchema) -> DataFrame:
    """Count the rows failing each of four data quality checks, scanning each table once."""
    output_columns = ["table_name", "issue", "issue_count"]
    ridership_checks = {
        (RIDERSHIP.name, "Records with zero passengers"): F.col("total_entry_exit")
        == 0,
        (RIDERSHIP.name, "Records with NULL station_id"): F.col("station_id").isNull(),
        (RIDERSHIP.name, "Records with NULL date_id"): F.col("date_id").isNull(),
    }
    station_checks = {
        (STATIONS.name, "Stations with NULL network_id"): F.col("network_id").isNull()
    }
    return count_matches(star.ridership, ridership_checks, output_columns).unionByName(
        count_matches(star.stations, station_checks, output_columns)
    )


def count_orphan_rows(star: StarSchema) -> DataFrame:
    """Count ridership and bridge table rows with a null or unmatched station foreign key."""
    return union_all(
        rows_without_parent(star[table], foreign_key, star).select(
            F.lit(table.name).alias("table_name"), F.col("row_count").alias("orphaned")
        )
        for table in STAR_TABLES
        for foreign_key in table.foreign_keys
        if foreign_key.parent == STATIONS
    )


def stations_without_facts(star: StarSchema) -> DataFrame:
    """Return stations with no rows in the ridership fact table."""
    reporting_ids_df = star.ridership.select("station_id").distinct()
    stations_df = star.stations.select("station_id", "station_name")
    return stations_df.join(reporting_ids_df, "station_id", "left_anti")


def profile_measures_by_year(star: StarSchema) -> DataFrame:
    """Return the sum, mean, min and max of ridership per year to help detect anomalous loads."""
    return (
        join_date_dimension(star)
        .groupBy("year")
        .agg(
            F.expr("sum(total_entry_exit) AS total"),
            F.expr(
                "try_divide(sum(total_entry_exit), count(total_entry_exit)) AS average"
            ),
            F.expr("min(total_entry_exit) AS minimum"),
            F.expr("max(total_entry_exit) AS maximum"),
        )
    )
