"""Tables maintained by streaming queries that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from railhouse.plans.feed import DECODED
from railhouse.plans.shared_sql import LINKS, PASSENGERS, parse_timestamp_sql
from railhouse.scratch import scratch_folder
from railhouse.sources.tables import ParquetFolder, read_star
from railhouse.streaming import monitors, totals
from railhouse.streaming.inputs import CHANGE_SCHEMA, stream_parquet
from railhouse.streaming.runner import monitor_queries, create_scratch_run
from railhouse.streaming.topics import read_message_stream

_TIMELY = f"""(
    SELECT *, {parse_timestamp_sql("predicted_at")} AS made
    FROM {DECODED} WHERE received_at <= made + INTERVAL 1 HOUR)"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, missing-timestamp and late messages per line and hour received."""
    path = scratch_folder(spark, "health")
    monitor_queries(
        monitors.track_feed_health(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return monitors.read_feed_health(spark, path)


STREAM_FEED_HEALTH_SQL = f"""
    SELECT line_name, date_trunc('hour', received_at) AS received_hour, count(*) AS messages,
           count(*) FILTER (NOT readable) AS unreadable,
           count(*) FILTER (readable AND made IS NULL) AS untimed,
           count(*) FILTER (received_at > made + INTERVAL 1 HOUR) AS late,
           max(epoch(received_at - made)) AS max_delay_seconds
    FROM (SELECT *, {parse_timestamp_sql("predicted_at")} AS made FROM {DECODED}) GROUP BY ALL"""


def stream_line_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions and distinct trains and stations per line in five-minute windows."""
    path = scratch_folder(spark, "activity")
    monitor_queries(
        monitors.track_line_activity(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return monitors.read_line_activity(spark, path)


STREAM_LINE_ACTIVITY_SQL = f"""
    SELECT line_name, time_bucket(INTERVAL 5 MINUTES, made) AS window_start,
           count(*) AS predictions, count(DISTINCT vehicle_id) AS trains,
           count(DISTINCT station_name) AS stations
    FROM {_TIMELY} WHERE line_name IS NOT NULL GROUP BY ALL"""


def stream_unique_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's predictions, deduplicated across redeliveries."""
    path = scratch_folder(spark, "predictions")
    messages_df = read_message_stream(spark, data_dir)
    monitor_queries(
        monitors.keep_unique_predictions(messages_df, path, create_scratch_run(spark))
    )
    return monitors.read_unique_predictions(spark, path)


STREAM_UNIQUE_PREDICTIONS_SQL = f"""
    SELECT DISTINCT line_name, station_name, vehicle_id, platform_name, predicted_at,
                    expected_arrival
    FROM {_TIMELY}"""


def stream_departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next two trains for each station and line."""
    path = scratch_folder(spark, "boards")
    messages_df = read_message_stream(spark, data_dir)
    monitor_queries(
        monitors.track_departure_boards(messages_df, path, create_scratch_run(spark))
    )
    return monitors.read_departure_boards(spark, path)


STREAM_DEPARTURE_BOARD_SQL = f"""
    WITH latest AS (
        FROM (
            SELECT station_name, line_name, vehicle_id, {parse_timestamp_sql("expected_arrival")} AS expected,
                   {parse_timestamp_sql("predicted_at")} AS made
            FROM {DECODED}
        ) WHERE COLUMNS(*) IS NOT NULL
        QUALIFY made = max(made) OVER (PARTITION BY station_name, line_name)
    )
    SELECT station_name, line_name, (row_number() OVER board)::INT AS board_position, vehicle_id,
           min(expected) AS expected_arrival, made AS predicted_at
    FROM latest GROUP BY station_name, line_name, vehicle_id, made
    WINDOW board AS (PARTITION BY station_name, line_name ORDER BY min(expected), vehicle_id)
    QUALIFY board_position <= 2"""


def stream_train_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each train's predictions into continuous runs."""
    path = scratch_folder(spark, "runs")
    monitor_queries(
        monitors.track_train_runs(
            read_message_stream(spark, data_dir), path, create_scratch_run(spark)
        )
    )
    return monitors.read_train_runs(spark, path)


STREAM_TRAIN_RUNS_SQL = f"""
    WITH gaps AS (
        SELECT *, epoch(made - lag(made) OVER train) AS gap
        FROM {_TIMELY} WHERE line_name IS NOT NULL AND vehicle_id IS NOT NULL
        WINDOW train AS (PARTITION BY line_name, vehicle_id ORDER BY made)
    ), runs AS (
        SELECT *, count(*) FILTER (gap > 600) OVER so_far AS run_no
        FROM gaps WINDOW so_far AS (PARTITION BY line_name, vehicle_id ORDER BY made)
    )
    SELECT line_name, vehicle_id, min(made) AS run_start, max(made) AS run_end,
           count(*) AS predictions, count(DISTINCT station_name) AS stations
    FROM runs GROUP BY line_name, vehicle_id, run_no"""


def stream_unlisted_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops in the feed that have no current station-line record in the warehouse."""
    path = scratch_folder(spark, "unlisted")
    messages_df = read_message_stream(spark, data_dir)
    star = read_star(spark, data_dir)
    monitor_queries(
        monitors.track_unlisted_stops(
            messages_df, star, path, create_scratch_run(spark)
        )
    )
    return monitors.read_unlisted_stops(spark, path)


STREAM_UNLISTED_STOPS_SQL = f"""
    SELECT *, station_name IN (SELECT station_name FROM dim_stations) AS station_known
    FROM (
        SELECT line_name, station_name, count(*) AS predictions,
               min(received_at) AS first_received, max(received_at) AS last_received
        FROM {DECODED} WHERE line_name IS NOT NULL AND station_name IS NOT NULL GROUP BY ALL
    )
    ANTI JOIN (SELECT line_name, station_name FROM {LINKS} WHERE effective_to IS NULL)
    USING (line_name, station_name)"""


def stream_ridership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly ridership totals after applying all streamed fact inserts and updates."""
    source_path = ParquetFolder(spark, data_dir).location("ridership_changes")
    changes_df = stream_parquet(spark, source_path, CHANGE_SCHEMA)
    path = scratch_folder(spark, "totals")
    star = read_star(spark, data_dir)
    monitor_queries(
        totals.track_yearly_totals(changes_df, star, path, create_scratch_run(spark))
    )
    return totals.read_yearly_totals(spark, path)


STREAM_RIDERSHIP_TOTALS_SQL = f"""
    WITH versions AS (
        FROM ridership_changes WHERE updated_at IS NOT NULL
        UNION ALL BY NAME FROM fact_passenger_entry_exit
    ), standing AS (
        FROM versions
        WINDOW newest AS (PARTITION BY entry_exit_id ORDER BY updated_at DESC NULLS LAST)
        QUALIFY row_number() OVER newest = 1
    )
    SELECT year, count(*) AS fact_count, {PASSENGERS} AS total_passengers
    FROM standing JOIN dim_date USING (date_id) WHERE is_annual GROUP BY year"""
