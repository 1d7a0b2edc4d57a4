"""Imports, exports and incremental loads, with the input folder as the source database."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import quality
from railhouse.analytics.ridership import station_rank_by_year
from railhouse.jobs import exports, imports, incremental
from railhouse.plans.defaults import MAIN_LINE, MERGE_WATERMARK, REPORT_YEAR
from railhouse.plans.ridership import STATION_RANK_BY_YEAR_SQL
from railhouse.plans.shared_sql import FACTS, LINKS, per_table_sql, text_round_trip_sql
from railhouse.schema import RIDERSHIP, STAR_TABLES
from railhouse.scratch import scratch_folder
from railhouse.sources.delimited import WITHOUT_HEADER, write_delimited
from railhouse.sources.tables import as_source, read_star, read_table, write_parquet


def import_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the six tables as delimited text and return each table's row count and ID range."""
    tables = imports.import_as_text(
        as_source(spark, data_dir), scratch_folder(spark, "text")
    )
    return quality.id_ranges(tables)


IMPORT_ALL_TABLES_SQL = per_table_sql(
    lambda table: f"count(*) AS record_count, count(DISTINCT {table.id}) AS distinct_ids,"
    f" min({table.id}) AS min_id, max({table.id}) AS max_id"
)


def import_tables_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the six tables as Parquet and return row and null counts for each column."""
    target_path = scratch_folder(spark, "parquet")
    return quality.null_counts(
        imports.import_as_parquet(as_source(spark, data_dir), target_path)
    )


IMPORT_TABLES_PARQUET_SQL = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS record_count,"
    f" count(*) - count({column}) AS null_count FROM {table.name}"
    for table in STAR_TABLES
    for column in table.columns
)


def import_passenger_extract(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Extract a year's ridership rows with station names and read back the output."""
    target_path = scratch_folder(spark, "extract")
    return imports.import_passenger_extract(
        as_source(spark, data_dir), year, target_path
    )


IMPORT_PASSENGER_EXTRACT_SQL = f"""
    SELECT entry_exit_id, station_id, nullif(station_name, '') AS station_name, year,
           total_entry_exit, estimated_entries, estimated_exits
    FROM {FACTS} WHERE year = {REPORT_YEAR}"""


def import_year_facts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Extract a year's ridership rows and read back the output."""
    target_path = scratch_folder(spark, "extract")
    return imports.import_year_facts(as_source(spark, data_dir), year, target_path)


IMPORT_YEAR_FACTS_SQL = f"""
    SELECT {text_round_trip_sql(RIDERSHIP)} FROM fact_passenger_entry_exit
    SEMI JOIN (FROM dim_date WHERE year = {REPORT_YEAR}) USING (date_id)"""


def import_line_stations(
    spark: SparkSession, data_dir: str, line: str = MAIN_LINE
) -> DataFrame:
    """Extract all stations a line has ever served and read back the output."""
    target_path = scratch_folder(spark, "extract")
    return imports.import_line_stations(as_source(spark, data_dir), line, target_path)


IMPORT_LINE_STATIONS_SQL = f"""
    SELECT * FROM dim_stations
    WHERE station_id IN (SELECT station_id FROM {LINKS} WHERE line_name = '{MAIN_LINE}')"""


def export_tables_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six tables to CSV and return the reconciled row counts, failing on a mismatch."""
    results = exports.export_tables(
        as_source(spark, data_dir), scratch_folder(spark, "export")
    )
    return exports.build_reconciliation_report(spark, results)


EXPORT_TABLES_RECONCILED_SQL = per_table_sql(
    lambda table: "count(*) AS source_rows, count(*) AS target_rows, true AS matches, (0"
    + "".join(
        f" + coalesce(sum(length({f.name})), 0)"
        for f in table.fields
        if f.type == "string"
    )
    + ")::BIGINT AS text_chars"
)


def export_delimited(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Export a year's full station ranking as headerless delimited text and read it back."""
    ranking_df = station_rank_by_year(read_star(spark, data_dir), year)
    return write_delimited(ranking_df, scratch_folder(spark, "ranking"), WITHOUT_HEADER)


EXPORT_DELIMITED_SQL = f"""
    SELECT * REPLACE (nullif(station_name, '') AS station_name)
    FROM ({STATION_RANK_BY_YEAR_SQL}) WHERE year = {REPORT_YEAR}"""


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table, append changes with IDs above its max ID and return the result."""
    target_path = scratch_folder(spark, "facts")
    write_parquet(read_table(spark, data_dir, RIDERSHIP.name), target_path)
    changes_df = read_table(spark, data_dir, "ridership_changes")
    incremental.append_new_rows(changes_df, target_path, version_column="updated_at")
    return spark.read.parquet(target_path)


INCREMENTAL_APPEND_SQL = """
    FROM fact_passenger_entry_exit
    UNION ALL
    SELECT * EXCLUDE (updated_at) FROM ridership_changes
    WHERE coalesce(entry_exit_id > (SELECT max(entry_exit_id) FROM fact_passenger_entry_exit), true)
    QUALIFY row_number() OVER (PARTITION BY entry_exit_id ORDER BY updated_at DESC NULLS LAST) = 1
"""


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the fact table, upsert changes since the default watermark and return the result."""
    target_path = scratch_folder(spark, "facts")
    incremental.create_merge_target(
        read_table(spark, data_dir, RIDERSHIP.name), target_path
    )
    changes_df = read_table(spark, data_dir, "ridership_changes")
    incremental.merge_changed_rows(changes_df, target_path, MERGE_WATERMARK)
    return incremental.read_merged(spark, target_path)


INCREMENTAL_MERGE_SQL = f"""
    FROM (
        FROM ridership_changes WHERE updated_at >= TIMESTAMP '{MERGE_WATERMARK}'
        UNION ALL BY NAME FROM fact_passenger_entry_exit
    )
    QUALIFY row_number() OVER (PARTITION BY entry_exit_id ORDER BY updated_at DESC NULLS LAST) = 1
"""
