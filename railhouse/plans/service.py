"""Service quality metrics computed from the arrival archive."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.analytics import service
from railhouse.jobs.reporting import correct_arrival_times
from railhouse.plans.defaults import LATEST_YEAR, TRAINING_END
from railhouse.plans.shared_sql import FACTS, PASSENGERS, train_call_ctes
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import read_star, read_table


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "arrival_archive")


def line_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize headways (time between consecutive trains) per line and direction."""
    return service.line_headways(_read_archive(spark, data_dir))


_DIRECTED_CALLS = train_call_ctes(
    "line_name, vehicle_id, station_name, direction",
    "direction IN ('inbound', 'outbound')",
)
LINE_HEADWAYS_SQL = f"""
    WITH {_DIRECTED_CALLS}, headways AS (
        SELECT line_name, direction, epoch(arrival - lag(arrival) OVER platform)::BIGINT AS seconds
        FROM calls
        WINDOW platform AS (PARTITION BY line_name, direction, station_name ORDER BY arrival)
    )
    SELECT line_name, direction, count(*) AS headways, avg(seconds) AS mean_seconds,
           median(seconds)::DOUBLE AS median_seconds, max(seconds) AS max_seconds
    FROM headways WHERE seconds <= 3600 GROUP BY ALL"""


def link_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and median running time for each pair of adjacent stations."""
    return service.running_times(_read_archive(spark, data_dir))


LINK_RUNNING_TIMES_SQL = f"""
    WITH {train_call_ctes()}, trips AS (
        SELECT lag(station_name) OVER train AS from_station, station_name AS to_station,
               epoch(arrival - lag(arrival) OVER train)::BIGINT AS seconds
        FROM calls
        WINDOW train AS (PARTITION BY line_name, vehicle_id ORDER BY arrival, station_name)
    )
    SELECT from_station, to_station, count(*) AS trips,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS running_seconds
    FROM trips WHERE from_station <> to_station AND seconds BETWEEN 1 AND 900
    GROUP BY from_station, to_station"""


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival prediction error by line and prediction horizon."""
    return service.prediction_error_by_horizon(_read_archive(spark, data_dir))


PREDICTION_ERROR_BY_HORIZON_SQL = f"""
    WITH {train_call_ctes()}, scored AS (
        SELECT line_name, epoch(expected - made)::BIGINT // 60 AS horizon_minutes,
               epoch(arrival - expected)::BIGINT AS error
        FROM outcomes WHERE made < call_ended AND expected >= made
    )
    SELECT line_name, horizon_minutes, count(*) AS predictions, avg(error) AS mean_error,
           avg(abs(error)) AS mean_abs_error, max(abs(error)) AS max_abs_error
    FROM scored GROUP BY ALL"""


def passengers_per_call(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Estimate passengers per observed train call at each station, using a year's ridership."""
    return service.passengers_per_call(
        _read_archive(spark, data_dir), read_star(spark, data_dir), year
    )


PASSENGERS_PER_CALL_SQL = f"""
    WITH {train_call_ctes()}, traffic AS (
        SELECT station_name, count(*) AS calls, count(DISTINCT arrival::DATE) AS days_seen
        FROM calls GROUP BY ALL
    ), demand AS (
        SELECT station_name, {PASSENGERS} AS passengers
        FROM {FACTS} WHERE is_annual AND year = 2021 GROUP BY ALL
    )
    SELECT *, (passengers / 365) / (calls / days_seen) AS passengers_per_call
    FROM traffic LEFT JOIN demand USING (station_name)"""


def approx_daily_feed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trains, stations and prediction IDs, per day and overall."""
    return service.daily_feed_reach(_read_archive(spark, data_dir))


def arrival_time_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on earlier archived predictions and return later ones with estimated delays."""
    output_path = scratch_folder(spark, "corrections")
    return correct_arrival_times(
        _read_archive(spark, data_dir), TRAINING_END, output_path
    ).rows
