"""Tables maintained from the live feed: line activity, train runs, departure boards and more.

A message is late if the topic received it more than ``MAX_LATENESS`` after its event time, which
depends only on the message itself. A watermark would instead drop rows based on processing order,
and one prediction with a skewed clock would cause all subsequent rows to be dropped. State that
grows over time is therefore kept in persisted tables rather than watermarked streaming state, and
each batch adds only its own partial aggregates. Each ``track_*`` function has a ``read_*`` function
that returns the table's current rows. Results are exact regardless of batch boundaries or order.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railhouse.analytics.coverage import IS_CURRENT, get_valid_links
from railhouse.functions.times import (
    HOUR,
    MINUTE,
    parse_instant,
    time_bucket_index,
    seconds_of,
    epoch_to_timestamp_ntz,
)
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import with_columns_once
from railhouse.operators.sequences import with_session_start
from railhouse.scratch import checkpoint_frame
from railhouse.sources.filesystem import Folder
from railhouse.sources.tables import StarSchema
from railhouse.sources.versioned import BatchId, MergeRule, VersionedTable
from railhouse.streaming.consumers import decode_and_count
from railhouse.streaming.runner import Run, unpersist_on_termination

MAX_LATENESS = HOUR
MAX_RUN_GAP = 10 * MINUTE
TRAINS_PER_BOARD = 2

TRAIN_KEY = ["line_name", "vehicle_id"]
STOP_KEY = ["station_name", "line_name"]

# Deduplication key: messages that match on these columns are the same prediction.
PREDICTION_COLUMNS = [
    "line_name",
    "station_name",
    "vehicle_id",
    "platform_name",
    "predicted_at",
    "expected_arrival",
]
_PREDICTION_SCHEMA = ", ".join(f"{name} string" for name in PREDICTION_COLUMNS)


def _decode_arrivals_with_delay(messages: DataFrame) -> DataFrame:
    """Decode messages and add the event time (``made``) and ingestion ``delay``, both in seconds."""
    decoded_df = with_columns_once(
        decode_and_count(messages), {"made": parse_instant(F.col("predicted_at"))}
    )
    return decoded_df.withColumn(
        "delay", seconds_of(F.col("received_at")) - F.col("made")
    )


def _filter_timely_arrivals(messages: DataFrame) -> DataFrame:
    return _decode_arrivals_with_delay(messages).filter(F.col("delay") <= MAX_LATENESS)


def track_feed_health(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Maintain counts of the messages that other monitors drop, per line and ingestion hour.

    Records the total ``messages``, the ``unreadable`` ones (which have no line), the readable ones
    without a valid event time (``untimed``), the ``late`` ones, and the maximum delay.
    """
    hour_index = time_bucket_index(seconds_of(F.col("received_at")), HOUR)
    metrics_df = (
        _decode_arrivals_with_delay(messages)
        .withColumn("received_hour", epoch_to_timestamp_ntz(hour_index * HOUR))
        .selectExpr(
            "line_name",
            "received_hour",
            "1L AS messages",
            "if(readable, 0L, 1L) AS unreadable",
            "if(readable AND made IS NULL, 1L, 0L) AS untimed",
            f"if(delay > {MAX_LATENESS}, 1L, 0L) AS late",
            "cast(delay AS double) AS max_delay_seconds",
        )
    )
    return run.merge_into(metrics_df, path, _FEED_HEALTH_RULE)


def read_feed_health(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, _FEED_HEALTH_RULE).read()


def _aggregate_feed_health(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line_name", "received_hour").agg(
        *(
            F.sum(name).alias(name)
            for name in ("messages", "unreadable", "untimed", "late")
        ),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


_FEED_HEALTH_RULE = MergeRule(["line_name", "received_hour"], _aggregate_feed_health)


def track_line_activity(
    messages: DataFrame, path: str, run: Run, window: int = 5 * MINUTE
) -> StreamingQuery:
    """Maintain counts of predictions, distinct trains and distinct stations per line and window.

    Exact distinct counts are not additive, so a state table of train sightings by station is stored
    alongside the result. It has a row per sighting rather than a set per line, to avoid skew on busy
    lines. Each batch recomputes only the affected lines and windows, skipping other windows' files.
    """
    sightings_df = (
        _filter_timely_arrivals(messages)
        .filter("line_name IS NOT NULL")
        .withColumn("start", time_bucket_index(F.col("made"), window) * window)
        .selectExpr(*_SIGHTINGS_RULE.keys, "1L AS predictions")
    )
    sightings_table = VersionedTable(
        sightings_df.sparkSession, f"{path}/_sightings", _SIGHTINGS_RULE, ["start"]
    )
    activity_table = VersionedTable(
        sightings_df.sparkSession, path, _LINE_ACTIVITY_RULE
    )
    sightings_table.create(sightings_df.schema)
    activity_table.create(_aggregate_line_activity(sightings_df).schema)

    def upsert_activity(rows: DataFrame, batch: BatchId) -> None:
        sightings_table.merge(rows, batch)
        window_starts = [row.start for row in rows.select("start").distinct().collect()]
        candidates_df = sightings_table.read_uncombined().filter(
            F.col("start").isin(window_starts)
        )
        batch_keys_df = rows.select("line_name", "start").distinct()
        activity_df = _aggregate_line_activity(
            skew_join(candidates_df, batch_keys_df, batch_keys_df.columns, "left_semi")
        )
        activity_table.merge(activity_df, batch)

    return run.for_each_batch(sightings_df, upsert_activity)


def read_line_activity(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, _LINE_ACTIVITY_RULE).read()


def _aggregate_line_activity(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(
        "line_name", epoch_to_timestamp_ntz("start").alias("window_start")
    ).agg(
        F.sum("predictions").alias("predictions"),
        F.count_distinct("vehicle_id").alias("trains"),
        F.count_distinct("station_name").alias("stations"),
    )


def _sum_prediction_counts(rows: DataFrame) -> DataFrame:
    group_keys = [name for name in rows.columns if name != "predictions"]
    return rows.groupBy(*group_keys).agg(F.sum("predictions").alias("predictions"))


_SIGHTINGS_RULE = MergeRule(
    [*TRAIN_KEY, "start", "station_name"], _sum_prediction_counts
)
# A window's count increases monotonically, so the row with the highest count is the latest.
_LINE_ACTIVITY_RULE = MergeRule.newest(["line_name", "window_start"], ["predictions"])


def track_train_runs(
    messages: DataFrame, path: str, run: Run, max_gap: int = MAX_RUN_GAP
) -> StreamingQuery:
    """Sessionize each train's predictions into runs with gaps of at most ``max_gap``.

    Each batch stores its own runs, with one row per station visited. Runs from different batches
    are merged by the same gap rule as messages, so a late message can bridge two runs.
    """
    # Each message starts as its own run with a single station visit.
    visits_df = (
        _filter_timely_arrivals(messages)
        .dropna(subset=TRAIN_KEY)
        .withColumns(
            {
                "run_start": epoch_to_timestamp_ntz("made"),
                "run_end": epoch_to_timestamp_ntz("made"),
            }
        )
        .selectExpr(
            *TRAIN_KEY, "run_start", "run_end", "station_name", "1L AS predictions"
        )
    )
    return run.merge_into(visits_df, path, _build_visits_rule(max_gap))


def read_train_runs(
    spark: SparkSession, path: str, max_gap: int = MAX_RUN_GAP
) -> DataFrame:
    """Read the train runs. ``max_gap`` must be at least the value used in ``track_train_runs``."""
    visits_df = _merge_runs(
        VersionedTable(spark, path, _build_visits_rule(max_gap)).read_uncombined(),
        max_gap,
    )
    return visits_df.groupBy(*TRAIN_KEY, "run_start", "run_end").agg(
        F.sum("predictions").alias("predictions"),
        F.count("station_name").alias("stations"),
    )


def _build_visits_rule(max_gap: int) -> MergeRule:
    return MergeRule(TRAIN_KEY, lambda visits: _merge_runs(visits, max_gap))


def _merge_runs(visits: DataFrame, max_gap: int) -> DataFrame:
    """Merge each train's runs that are at most ``max_gap`` apart and sum predictions per station."""
    bucketed_df = visits.withColumn(
        "period", time_bucket_index(seconds_of(F.col("run_start")), max_gap)
    )
    intervals_df = bucketed_df.groupBy(*TRAIN_KEY, "period").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        seconds_of(F.min("run_start")).alias("first"),
        seconds_of(F.max("run_end")).alias("last"),
    )
    run_window = Window.partitionBy(*TRAIN_KEY, "session_start")
    bounds_df = with_session_start(
        intervals_df, TRAIN_KEY, "first", "last", max_gap
    ).select(
        *TRAIN_KEY,
        "period",
        F.min("run_start").over(run_window).alias("run_start"),
        F.max("run_end").over(run_window).alias("run_end"),
    )
    sessionized_df = bucketed_df.drop("run_start", "run_end").join(
        bounds_df, [*TRAIN_KEY, "period"]
    )
    return _sum_prediction_counts(sessionized_df.select(*visits.columns))


def keep_unique_predictions(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Deduplicate on-time predictions across batches and append them to a Parquet table.

    The table is partitioned by hour. Each batch is anti-joined against the existing rows for its
    minutes, skipping other files, so replays are idempotent.
    """
    folder = Folder(messages.sparkSession, path)
    folder.create()
    # Wrap the key columns in a struct to make the join null-safe.
    dedup_key = F.struct(*PREDICTION_COLUMNS).alias("prediction")

    def append_new_predictions(rows: DataFrame, _: BatchId) -> None:
        time_buckets = rows.select("hour", "minute").distinct().collect()
        partitions = [
            name
            for name in {f"hour={bucket.hour}" for bucket in time_buckets}
            if folder.exists(name)
        ]
        incoming_df = rows.select("*", dedup_key)
        if partitions:
            reader = rows.sparkSession.read.schema(rows.drop("hour").schema)
            existing_df = reader.parquet(*(f"{path}/{name}" for name in partitions))
            candidates_df = existing_df.filter(
                F.col("minute").isin([bucket.minute for bucket in time_buckets])
            )
            # Semi-join against the batch so that the existing rows need not be shuffled.
            duplicates_df = candidates_df.select(dedup_key).join(
                incoming_df, "prediction", "left_semi"
            )
            incoming_df = skew_join(
                incoming_df, duplicates_df, "prediction", "left_anti"
            )
        new_df = incoming_df.drop("prediction").distinct().hint("rebalance", "hour")
        new_df.sortWithinPartitions("hour", "minute").write.parquet(
            path, "append", partitionBy="hour"
        )

    event_time = F.col("made")
    bucket_columns = time_bucket_index(event_time, MINUTE).alias(
        "minute"
    ), time_bucket_index(event_time, HOUR).alias("hour")
    timely_df = _filter_timely_arrivals(messages).select(
        *PREDICTION_COLUMNS, *bucket_columns
    )
    return run.for_each_batch(timely_df, append_new_predictions)


def read_unique_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by ``keep_unique_predictions``."""
    return spark.read.schema(_PREDICTION_SCHEMA).parquet(path).drop("hour")


def track_departure_boards(
    messages: DataFrame, path: str, run: Run, trains: int = TRAINS_PER_BOARD
) -> StreamingQuery:
    """Maintain the next trains for each station and line, based on its latest predictions.

    A board can be updated from its current rows and new messages, so no other state is needed.
    """
    predictions_df = (
        decode_and_count(messages)
        .select(
            *STOP_KEY,
            "vehicle_id",
            *(
                epoch_to_timestamp_ntz(parse_instant(F.col(name))).alias(name)
                for name in ("expected_arrival", "predicted_at")
            ),
        )
        .dropna()
    )
    return run.merge_into(predictions_df, path, _build_board_rule(trains))


def read_departure_boards(
    spark: SparkSession, path: str, trains: int = TRAINS_PER_BOARD
) -> DataFrame:
    """Read the boards. ``trains`` must match the value used in ``track_departure_boards``."""
    return VersionedTable(spark, path, _build_board_rule(trains)).read()


def _build_board_rule(trains: int) -> MergeRule:
    return MergeRule(
        STOP_KEY, lambda predictions: _build_arrival_boards(predictions, trains)
    )


def _build_arrival_boards(predictions: DataFrame, trains: int) -> DataFrame:
    """Rank the next trains at each stop using its latest predictions.

    Both rankings have a limit, so each task keeps only its top rows before a shuffle.
    """
    order_by = [F.desc("predicted_at"), "expected_arrival", "vehicle_id"]
    vehicle_window = Window.partitionBy(*STOP_KEY, "vehicle_id").orderBy(*order_by)
    board_window = Window.partitionBy(*STOP_KEY).orderBy(*order_by)
    return (
        predictions.withColumn("offer", F.row_number().over(vehicle_window))
        .filter("offer = 1")
        .withColumn("board_position", F.row_number().over(board_window))
        .filter(F.col("board_position") <= trains)
        .withColumn("latest", F.max("predicted_at").over(board_window))
        .filter("predicted_at = latest")
        .select(
            *STOP_KEY,
            "board_position",
            "vehicle_id",
            "expected_arrival",
            "predicted_at",
        )
    )


def track_unlisted_stops(
    messages: DataFrame, star: StarSchema, path: str, run: Run
) -> StreamingQuery:
    """Maintain the stops that appear in the feed but are not listed as current in the warehouse.

    Each batch is aggregated by stop before the lookup. The warehouse is read, shuffled and sorted
    only once, when the stream starts, and the result is reused by all batches.
    """
    # Match the column order of the batch's grouping keys so that both sides are co-partitioned.
    current_stops_df = _cache_lookup_table(
        get_valid_links(star).filter(IS_CURRENT).select("line_name", "station_name")
    )
    stations_df = _cache_lookup_table(star.stations.select("station_name"))
    feed_stops_df = (
        decode_and_count(messages)
        .dropna(subset=STOP_KEY)
        .selectExpr(
            "line_name",
            "station_name",
            "1L AS predictions",
            "received_at AS first_received",
            "received_at AS last_received",
            "false AS station_known",
        )
    )
    table = VersionedTable(messages.sparkSession, path, _UNLISTED_STOPS_RULE).create(
        feed_stops_df.schema
    )

    def upsert_unlisted_stops(rows: DataFrame, batch: BatchId) -> None:
        unlisted_df = _aggregate_unlisted_stops(rows).join(
            current_stops_df, current_stops_df.columns, "left_anti"
        )
        unlisted_df = unlisted_df.join(
            stations_df.withColumn("known", F.lit(True)), "station_name", "left"
        )
        table.merge(
            unlisted_df.withColumn("station_known", F.col("known").isNotNull()), batch
        )

    return unpersist_on_termination(
        run.for_each_batch(feed_stops_df, upsert_unlisted_stops),
        current_stops_df,
        stations_df,
    )


def read_unlisted_stops(spark: SparkSession, path: str) -> DataFrame:
    return VersionedTable(spark, path, _UNLISTED_STOPS_RULE).read()


def _cache_lookup_table(rows: DataFrame) -> DataFrame:
    """Cache a deduplicated snapshot on disk so that joins need not shuffle or sort it.

    The checkpoint takes the snapshot, but Spark only knows its partitioning and size once cached.
    """
    sorted_df = checkpoint_frame(rows).distinct().sortWithinPartitions(*rows.columns)
    return sorted_df.persist(StorageLevel.DISK_ONLY)


def _aggregate_unlisted_stops(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line_name", "station_name").agg(
        F.sum("predictions").alias("predictions"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.max("station_known").alias("station_known"),
    )


_UNLISTED_STOPS_RULE = MergeRule(STOP_KEY, _aggregate_unlisted_stops)
