"""Station ridership rankings and summary statistics."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import ridership
from railhouse.plans.defaults import REPORT_YEAR
from railhouse.plans.shared_sql import DATED_FACTS, FACTS, PASSENGERS, rounded_ratio_sql
from railhouse.sources.tables import read_star


def top_stations_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top ten station names by ridership for a year."""
    return ridership.top_stations_in_year(read_star(spark, data_dir), year)


TOP_STATIONS_IN_YEAR_SQL = f"""
    SELECT station_name, {PASSENGERS} AS total_passengers FROM {FACTS} WHERE year = {REPORT_YEAR}
    GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"""


def top_fact_rows_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top ten individual fact rows by ridership for a year."""
    return ridership.top_fact_rows_in_year(read_star(spark, data_dir), year)


TOP_FACT_ROWS_IN_YEAR_SQL = f"""
    SELECT station_name, total_entry_exit AS passengers FROM {FACTS} WHERE year = {REPORT_YEAR}
    ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"""


def top_stations_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five station names by all-time ridership."""
    return ridership.top_stations_all_time(read_star(spark, data_dir))


TOP_STATIONS_ALL_TIME_SQL = f"""
    SELECT station_name, {PASSENGERS} AS total_passengers
    FROM fact_passenger_entry_exit JOIN dim_stations USING (station_id)
    GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5"""


def top_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (station name, year) pairs by ridership."""
    return ridership.top_station_years(read_star(spark, data_dir))


TOP_STATION_YEARS_SQL = f"""
    SELECT station_name, year, {PASSENGERS} AS total_passengers,
           avg(total_entry_exit) AS avg_passengers
    FROM {FACTS} GROUP BY ALL ORDER BY 3 DESC NULLS LAST, 1, 2 LIMIT 10"""


def station_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station names by annual ridership within each year."""
    return ridership.station_rank_by_year(read_star(spark, data_dir))


STATION_RANK_BY_YEAR_SQL = f"""
    SELECT year, station_name, {PASSENGERS} AS total_passengers,
           (rank() OVER (PARTITION BY year ORDER BY {PASSENGERS} DESC NULLS LAST))::INT
               AS rank_by_year
    FROM {FACTS} WHERE is_annual GROUP BY year, station_name"""


def top_ranked_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten station names by ridership for each year, including ties."""
    return ridership.top_ranked_per_year(read_star(spark, data_dir))


TOP_RANKED_PER_YEAR_SQL = f"""
    SELECT year, station_name, {PASSENGERS} AS passengers,
           (rank() OVER (PARTITION BY year ORDER BY {PASSENGERS} DESC NULLS LAST))::INT AS year_rank
    FROM {FACTS} GROUP BY year, station_name QUALIFY year_rank <= 10"""


def station_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum, mean, min and max of ridership for each station name."""
    return ridership.station_performance(read_star(spark, data_dir))


STATION_PERFORMANCE_SQL = f"""
    SELECT station_name, {PASSENGERS} AS total_passengers,
           avg(total_entry_exit) AS avg_annual_passengers,
           max(total_entry_exit) AS peak_year_passengers,
           min(total_entry_exit) AS min_year_passengers,
           count(*) AS years_recorded,
           {rounded_ratio_sql(PASSENGERS, "count(total_entry_exit)")} AS avg_annual
    FROM {FACTS} GROUP BY station_name"""


def station_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 large stations with the lowest coefficient of variation in annual ridership."""
    return ridership.station_consistency(read_star(spark, data_dir))


STATION_CONSISTENCY_SQL = f"""
    SELECT station_name, {rounded_ratio_sql(PASSENGERS, "count(total_entry_exit)")} AS avg_passengers,
           round(stddev_pop(total_entry_exit)) AS stddev_passengers,
           round(100 * stddev_pop(total_entry_exit) / avg(total_entry_exit), 2)
               AS coefficient_of_variation
    FROM {FACTS} WHERE is_annual GROUP BY station_name
    HAVING count(*) >= 10 AND avg(total_entry_exit) > 1000000 ORDER BY 4, 1 LIMIT 20"""


def annual_station_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual ridership statistics by year, station name and line."""
    return ridership.annual_station_line_stats(read_star(spark, data_dir))


ANNUAL_STATION_LINE_STATS_SQL = f"""
    SELECT year, station_name, line_name, {PASSENGERS} AS total_passengers,
           avg(total_entry_exit) AS avg_passengers, max(total_entry_exit) AS max_passengers,
           min(total_entry_exit) AS min_passengers
    FROM {FACTS} LEFT JOIN fact_station_lines USING (station_id) LEFT JOIN dim_lines USING (line_id)
    WHERE is_annual GROUP BY ALL"""


def line_ridership_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual ridership per line, splitting station totals to avoid double counting."""
    return ridership.line_ridership_shares(read_star(spark, data_dir))


LINE_RIDERSHIP_SHARES_SQL = f"""
    WITH facts AS (
        SELECT row_number() OVER () AS fact_no, station_id, year, period_start, period_end,
               total_entry_exit
        FROM {DATED_FACTS} WHERE is_annual AND total_entry_exit IS NOT NULL
    ), claims AS (
        SELECT DISTINCT facts.*, line_id, line_name
        FROM facts LEFT JOIN (FROM fact_station_lines JOIN dim_lines USING (line_id)) spell
            ON spell.station_id = facts.station_id AND effective_from <= period_end
            AND coalesce(effective_to, DATE '9999-12-31') >= period_start
    ), shares AS (
        SELECT *, total_entry_exit / count(*) OVER (PARTITION BY fact_no) AS share FROM claims
    )
    SELECT year, line_name, sum(share) AS passengers, count(DISTINCT station_id) AS station_count
    FROM shares GROUP BY ALL"""


def approx_ridership_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's median and tail percentiles, as low and high ridership thresholds."""
    return ridership.ridership_percentiles(read_star(spark, data_dir))
