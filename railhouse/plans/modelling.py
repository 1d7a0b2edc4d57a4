"""Build the star schema from the station sheet."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics.ridership import top_station_names
from railhouse.jobs import star_build
from railhouse.modelling import calendar
from railhouse.modelling.sheet import LINE_COLORS, SERVICE_COLUMNS, SheetModel
from railhouse.plans.defaults import FIRST_NEW_MONTH, LAST_NEW_MONTH, REPORT_YEAR
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import read_table

_SHEET = "(SELECT *, row_number() OVER (ORDER BY source_row) AS station_id FROM station_sheet)"
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"
_LIST_ITEMS = f"""(
    SELECT station_id, item_no, items > 1 AS is_interchange,
           regexp_replace(item, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g') AS line_name
    FROM (
        SELECT station_id, unnest(list) AS item, generate_subscripts(list, 1) AS item_no,
               len(list) AS items
        FROM (SELECT station_id, string_split(nullif(line_list, ''), ',') AS list FROM {_SHEET})
    ))"""


def _load_sheet_model(spark: SparkSession, data_dir: str) -> SheetModel:
    return SheetModel(read_table(spark, data_dir, "station_sheet"))


def build_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network dimension from the station sheet."""
    return _load_sheet_model(spark, data_dir).networks


BUILD_NETWORKS_SQL = """
    SELECT row_number() OVER (ORDER BY network) AS network_id, network AS network_name,
           if(network LIKE '%Underground%', 'Underground', 'Rail') AS network_type
    FROM station_sheet WHERE network <> '' GROUP BY network"""


def build_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line dimension from the station sheet, with colours and night service flags."""
    return _load_sheet_model(spark, data_dir).lines


_COLOR_RULES = " ".join(
    f"WHEN line_name LIKE '%{n}%' THEN '{c}'" for n, c in LINE_COLORS.items()
)
BUILD_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY line_name) AS line_id, line_name,
           CASE {_COLOR_RULES} ELSE '#Gray' END AS line_color,
           line_name LIKE '%Night%' AS is_night_service
    FROM {_LIST_ITEMS} GROUP BY line_name"""


def build_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, assigning surrogate keys in sheet row order."""
    return _load_sheet_model(spark, data_dir).stations


_FLAGS = ", ".join(
    f"({col} = 'Yes') IS TRUE AS {flag}" for flag, col in SERVICE_COLUMNS.items()
)
BUILD_STATIONS_SQL = f"""
    SELECT station_id, if(isfinite(nlc), nlc::VARCHAR, NULL) AS nlc_code,
           nullif(station, '') AS station_name, network_id, {_FLAGS}, true AS is_active
    FROM {_SHEET} LEFT JOIN ({BUILD_NETWORKS_SQL}) ON network = network_name"""


def build_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station-line bridge table from the station sheet."""
    return _load_sheet_model(spark, data_dir).station_lines


BUILD_STATION_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY station_id, item_no) AS station_line_id, station_id,
           dense_rank() OVER (ORDER BY line_name) AS line_id, is_interchange,
           DATE '2017-01-01' AS effective_from, NULL::DATE AS effective_to
    FROM {_LIST_ITEMS}"""


def build_passenger_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the station sheet's year columns into the ridership fact table."""
    return _load_sheet_model(spark, data_dir).ridership


BUILD_PASSENGER_FACT_SQL = f"""
    SELECT row_number() OVER (ORDER BY station_id, heading) AS entry_exit_id, station_id,
           right(heading, 4)::BIGINT - 2006 AS date_id, floor(cell)::BIGINT AS total_entry_exit,
           floor(cell / 2)::BIGINT AS estimated_entries, floor(cell / 2)::BIGINT AS estimated_exits,
           'Annual' AS record_type, 'Official' AS data_source
    FROM (UNPIVOT {_SHEET} ON COLUMNS('^en_ex_') INTO NAME heading VALUE cell)
    WHERE isfinite(cell) AND cell > 0"""


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six star schema tables as CSV and return each table's row count and max ID."""
    sheet_df = read_table(spark, data_dir, "station_sheet")
    return star_build.build_star_schema(sheet_df, scratch_folder(spark, "star"))


BUILD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{table_name}' AS table_name, count(*) AS record_count, max(id) AS max_id"
    f" FROM ({query}) AS built(id)"
    for table_name, query in {
        "dim_networks": BUILD_NETWORKS_SQL,
        "dim_lines": BUILD_LINES_SQL,
        "dim_stations": BUILD_STATIONS_SQL,
        "dim_date": "FROM generate_series(1, 15)",
        "fact_station_lines": BUILD_STATION_LINES_SQL,
        "fact_passenger_entry_exit": BUILD_PASSENGER_FACT_SQL,
    }.items()
)


def sheet_to_busiest_stations(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the ten busiest station names for a year, computed directly from the raw sheet."""
    return top_station_names(_load_sheet_model(spark, data_dir).named_facts(year))


SHEET_TO_BUSIEST_STATIONS_SQL = f"""
    SELECT nullif(station, '') AS station_name,
           sum(floor(en_ex_{REPORT_YEAR})::BIGINT)::BIGINT AS total_passengers
    FROM station_sheet WHERE isfinite(en_ex_{REPORT_YEAR}) AND en_ex_{REPORT_YEAR} > 0
    GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""


def add_month_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension with any missing monthly periods for 2022 and 2023."""
    dates_df = read_table(spark, data_dir, "dim_date")
    return calendar.add_month_periods(dates_df, FIRST_NEW_MONTH, LAST_NEW_MONTH)


ADD_MONTH_PERIODS_SQL = f"""
    SELECT * EXCLUDE (created_at) FROM dim_date
    UNION ALL
    SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY day),
           year(day)::INT, quarter(day)::INT, month(day)::INT, false, strftime(day, '%Y-%m %B'),
           day::DATE, last_day(day)
    FROM generate_series(DATE '{FIRST_NEW_MONTH}', DATE '{LAST_NEW_MONTH}', INTERVAL 1 MONTH) m(day)
    ANTI JOIN dim_date ON year = year(day) AND month = month(day)"""
