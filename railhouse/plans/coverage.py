"""Lines, interchanges and service coverage."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import coverage
from railhouse.plans.defaults import MAIN_LINE
from railhouse.plans.shared_sql import LINKS, percent_sql
from railhouse.sources.tables import read_star


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its network, services and current lines."""
    return coverage.station_summary(read_star(spark, data_dir))


STATION_SUMMARY_SQL = f"""
    SELECT station_id, station_name, nlc_code, network_name, network_type,
           {", ".join(coverage.SERVICE_LABELS)}, is_active,
           count(DISTINCT line_id) AS number_of_lines,
           string_agg(DISTINCT line_name, ', ' ORDER BY line_name) AS lines_served
    FROM dim_stations LEFT JOIN dim_networks USING (network_id)
    LEFT JOIN (FROM fact_station_lines WHERE effective_to IS NULL) USING (station_id)
    LEFT JOIN dim_lines USING (line_id) GROUP BY ALL"""


def interchange_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations currently served by at least three lines."""
    return coverage.interchange_hubs(read_star(spark, data_dir))


INTERCHANGE_HUBS_SQL = f"""
    SELECT station_id, station_name, number_of_lines, lines_served
    FROM ({STATION_SUMMARY_SQL}) WHERE number_of_lines >= 3"""


def night_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return night-service stations with their other services and current lines."""
    return coverage.night_stations(read_star(spark, data_dir))


NIGHT_STATIONS_SQL = f"""
    SELECT * EXCLUDE (nlc_code, network_name, network_type, has_night_tube, is_active)
    FROM ({STATION_SUMMARY_SQL}) WHERE has_night_tube"""


def line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations, night stations and interchanges per line, including lines with none."""
    return coverage.line_stats(read_star(spark, data_dir))


LINE_STATS_SQL = """
    SELECT line_name, line_color, count(DISTINCT station_id) AS number_of_stations,
           count(DISTINCT station_id) FILTER (has_night_tube) AS night_tube_stations,
           count(DISTINCT station_id) FILTER (is_interchange) AS interchange_stations
    FROM dim_lines LEFT JOIN fact_station_lines USING (line_id)
    LEFT JOIN dim_stations USING (station_id) GROUP BY line_id, line_name, line_color"""


def line_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-line links and distinct stations per line, excluding lines with no links."""
    return coverage.line_coverage(read_star(spark, data_dir))


LINE_COVERAGE_SQL = """
    SELECT line_name, line_color, count(station_id) AS number_of_stations,
           count(DISTINCT station_id) AS unique_stations
    FROM dim_lines JOIN fact_station_lines USING (line_id)
    GROUP BY line_id, line_name, line_color"""


def stations_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct stations per line, excluding lines with none."""
    return coverage.stations_per_line(read_star(spark, data_dir))


STATIONS_PER_LINE_SQL = f"""
    SELECT line_name, line_color, unique_stations AS station_count FROM ({LINE_COVERAGE_SQL})"""


def line_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names of each line's current stations."""
    return coverage.list_stations_by_line(read_star(spark, data_dir))


LINE_ROSTER_SQL = f"""
    SELECT line_name, count(DISTINCT station_id) AS station_count,
           string_agg(station_name, ', ' ORDER BY station_name) AS stations
    FROM {LINKS} WHERE effective_to IS NULL GROUP BY ALL"""


def major_interchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 interchanges by number of lines."""
    return coverage.major_interchanges(read_star(spark, data_dir))


MAJOR_INTERCHANGES_SQL = """
    SELECT station_name, count(DISTINCT line_id) AS number_of_lines
    FROM fact_station_lines JOIN dim_stations USING (station_id) WHERE is_interchange
    GROUP BY ALL HAVING number_of_lines >= 3 ORDER BY 2 DESC, 1 LIMIT 20"""


def interchange_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines serving each interchange."""
    return coverage.list_lines_by_interchange(read_star(spark, data_dir))


INTERCHANGE_LINES_SQL = f"""
    SELECT station_name, count(DISTINCT line_id) AS number_of_lines,
           string_agg(line_name, ', ' ORDER BY line_name) AS line_names
    FROM {LINKS} WHERE is_interchange GROUP BY ALL"""


def night_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each line's stations that have night service."""
    return coverage.night_coverage(read_star(spark, data_dir))


NIGHT_COVERAGE_SQL = f"""
    SELECT *, {percent_sql("night_tube_stations", "total_stations")} AS coverage_pct,
           {percent_sql("night_tube_rows", "total_stations")} AS row_coverage_pct
    FROM (
        SELECT line_name, count(DISTINCT station_id) AS total_stations,
               count(DISTINCT station_id) FILTER (has_night_tube) AS night_tube_stations,
               count(*) FILTER (has_night_tube) AS night_tube_rows
        FROM {LINKS} GROUP BY ALL
    )"""


def line_service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize station count, interchange count and night coverage for each served line."""
    return coverage.summarize_line_service(read_star(spark, data_dir))


LINE_SERVICE_PROFILE_SQL = f"""
    SELECT *, {percent_sql("night_tube_count", "total_stations")} AS night_tube_coverage_pct
    FROM (
        SELECT line_name, line_color, count(DISTINCT station_id) AS total_stations,
               count(DISTINCT station_id) FILTER (is_interchange) AS interchange_count,
               count(DISTINCT station_id) FILTER (has_night_tube) AS night_tube_count
        FROM {LINKS} GROUP BY line_id, line_name, line_color
    )"""


def service_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations for each of the five service types."""
    return coverage.service_distribution(read_star(spark, data_dir))


SERVICE_DISTRIBUTION_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS service_type, count(*) FILTER ({flag}) AS station_count FROM dim_stations"
    for flag, label in coverage.SERVICE_LABELS.items()
)


def stations_on_line(
    spark: SparkSession, data_dir: str, line: str = MAIN_LINE
) -> DataFrame:
    """Return the station names on ``line``, one row per station-line link."""
    return coverage.stations_on_line(read_star(spark, data_dir), line)


STATIONS_ON_LINE_SQL = (
    f"SELECT station_name FROM {LINKS} WHERE line_name = '{MAIN_LINE}'"
)


def network_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-line links per network and line."""
    return coverage.network_line_counts(read_star(spark, data_dir))


NETWORK_LINE_COUNTS_SQL = f"""
    SELECT network_name, line_name, count(*) AS station_count
    FROM {LINKS} LEFT JOIN dim_networks USING (network_id) GROUP BY ALL"""
