"""Ridership seasonality and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import forecasting, seasonality
from railhouse.jobs.reporting import forecast_monthly_demand
from railhouse.plans.defaults import FORECAST_YEAR, LATEST_YEAR
from railhouse.plans.shared_sql import FACTS, PASSENGERS
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import read_star


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's ridership per calendar month relative to its monthly average."""
    return seasonality.compute_seasonal_index(read_star(spark, data_dir))


SEASONAL_INDEX_SQL = f"""
    WITH figures AS (
        SELECT station_id, year, month, max(total_entry_exit) AS figure
        FROM {FACTS} WHERE month BETWEEN 1 AND 12 AND total_entry_exit > 0
        GROUP BY station_id, year, month QUALIFY count(*) OVER (PARTITION BY station_id, year) = 12
    )
    SELECT station_id, month, count(*) AS complete_years, sum(figure)::BIGINT AS passengers,
           12 * sum(figure) / sum(sum(figure)) OVER (PARTITION BY station_id) AS seasonal_index
    FROM figures GROUP BY station_id, month"""


def station_season_clusters(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Group stations into four clusters by their seasonal ridership profile in ``year``."""
    return seasonality.cluster_by_seasonality(read_star(spark, data_dir), year)


def ridership_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per station through 2021 and forecast one and five years ahead."""
    return forecasting.forecast_annual_trend(read_star(spark, data_dir))


RIDERSHIP_TREND_FORECAST_SQL = f"""
    SELECT station_id, count(*) AS years_used,
           avg(figure) + regr_slope(figure, year) * avg(2022 - year) AS forecast_2022,
           avg(figure) + regr_slope(figure, year) * avg(2026 - year) AS forecast_2026
    FROM (
        SELECT station_id, year, {PASSENGERS} AS figure
        FROM {FACTS} WHERE is_annual AND year <= 2021 AND total_entry_exit IS NOT NULL GROUP BY ALL
    )
    GROUP BY station_id HAVING count(*) >= 5"""


def monthly_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast each station's monthly demand for ``year``, alongside actuals where available."""
    output_path = scratch_folder(spark, "forecast")
    return forecast_monthly_demand(read_star(spark, data_dir), year, output_path).rows
