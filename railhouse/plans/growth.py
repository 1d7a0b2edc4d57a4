"""System-wide and per-station ridership trends."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import growth
from railhouse.plans.defaults import MAIN_HUB
from railhouse.plans.shared_sql import (
    DATED_FACTS,
    FACTS,
    PASSENGERS,
    percent_sql,
    rounded_ratio_sql,
)
from railhouse.sources.tables import read_star


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide annual ridership: in total, in millions and per reporting station."""
    return growth.yearly_totals(read_star(spark, data_dir))


YEARLY_TOTALS_SQL = f"""
    SELECT year, {PASSENGERS} AS total_passengers,
           {rounded_ratio_sql(PASSENGERS, "1000000", 2)} AS passengers_millions,
           count(DISTINCT station_id) AS station_count,
           {rounded_ratio_sql(PASSENGERS, "count(DISTINCT station_id)")} AS avg_per_station
    FROM {DATED_FACTS} WHERE is_annual GROUP BY year"""


def network_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide ridership growth between consecutive recorded years."""
    return growth.network_yoy_growth(read_star(spark, data_dir))


NETWORK_YOY_GROWTH_SQL = f"""
    SELECT *, 100 * (total_passengers - prev_year_passengers) / nullif(prev_year_passengers, 0)
                  AS growth,
           {percent_sql("total_passengers - prev_year_passengers", "prev_year_passengers")}
               AS growth_rate
    FROM (
        SELECT year, {PASSENGERS} AS total_passengers,
               lag({PASSENGERS}) OVER (ORDER BY year) AS prev_year_passengers
        FROM {DATED_FACTS} GROUP BY year
    )"""


def station_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's annual ridership with its previous recorded year."""
    return growth.station_yoy_growth(read_star(spark, data_dir))


STATION_YOY_GROWTH_SQL = f"""
    SELECT *, {percent_sql("passengers - prev_year", "prev_year")} AS growth_pct
    FROM (
        SELECT station_id, station_name, year, {PASSENGERS} AS passengers,
               lag({PASSENGERS}) OVER (PARTITION BY station_id ORDER BY year) AS prev_year
        FROM {FACTS} WHERE is_annual GROUP BY station_id, station_name, year
    )"""


def station_growth_since(
    spark: SparkSession, data_dir: str, year: int = 2017
) -> DataFrame:
    """Compute each station's absolute and percentage yearly growth from ``year`` onwards."""
    return growth.station_growth_since(read_star(spark, data_dir), year)


STATION_GROWTH_SINCE_SQL = f"""
    SELECT *, passengers - prev_year_passengers AS growth,
           {percent_sql("growth", "prev_year_passengers")} AS growth_pct
    FROM (
        SELECT station_id, station_name, year, {PASSENGERS} AS passengers,
               lag({PASSENGERS}) OVER (PARTITION BY station_id ORDER BY year)
                   AS prev_year_passengers
        FROM {FACTS} WHERE year >= 2017 GROUP BY station_id, station_name, year
    )"""


def station_history(
    spark: SparkSession, data_dir: str, station: str = MAIN_HUB
) -> DataFrame:
    """Return a station's ridership records, each with its growth over the previous record."""
    return growth.station_history(read_star(spark, data_dir), station)


STATION_HISTORY_SQL = f"""
    SELECT *, {percent_sql("total_entry_exit - prev_year", "prev_year")} AS growth_pct
    FROM (
        SELECT station_id, station_name, entry_exit_id, year, total_entry_exit,
               lag(total_entry_exit) OVER (PARTITION BY station_id ORDER BY year, entry_exit_id)
                   AS prev_year
        FROM {FACTS} WHERE station_name = '{MAIN_HUB}'
    )"""


def two_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 station names by absolute ridership growth from 2017 to 2019."""
    return growth.two_year_growth(read_star(spark, data_dir))


TWO_YEAR_GROWTH_SQL = f"""
    SELECT *, passengers_2019 - passengers_2017 AS growth,
           {percent_sql("growth", "passengers_2017")} AS growth_percentage
    FROM (
        SELECT station_name,
               (sum(total_entry_exit) FILTER (year = 2017))::BIGINT AS passengers_2017,
               (sum(total_entry_exit) FILTER (year = 2019))::BIGINT AS passengers_2019
        FROM {FACTS} GROUP BY ALL
    )
    WHERE growth IS NOT NULL ORDER BY growth DESC, station_name LIMIT 20"""


def two_year_peak_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 station names by growth in peak recorded ridership from 2017 to 2019."""
    return growth.two_year_peak_growth(read_star(spark, data_dir))


TWO_YEAR_PEAK_GROWTH_SQL = f"""
    SELECT *, passengers_2019 - passengers_2017 AS growth,
           {percent_sql("growth", "passengers_2017")} AS growth_pct
    FROM (
        SELECT station_name, max(total_entry_exit) FILTER (year = 2017) AS passengers_2017,
               max(total_entry_exit) FILTER (year = 2019) AS passengers_2019
        FROM {FACTS} GROUP BY ALL
    )
    WHERE passengers_2017 > 0 AND passengers_2019 > 0
    ORDER BY growth DESC, station_name LIMIT 10"""
