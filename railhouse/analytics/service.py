"""Service performance and feed metrics derived from the arrival archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.analytics.calls import (
    TRAIN_STATION_KEYS,
    sessionize_calls,
    predictions_with_outcome,
)
from railhouse.analytics.facts import join_date_dimension, aggregate_by_station_name
from railhouse.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    parse_instant,
    time_bucket_index,
)
from railhouse.operators.sequences import with_previous_event
from railhouse.sources.tables import StarSchema

DIRECTIONS = ("inbound", "outbound")
DAYS_PER_YEAR = 365

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14


def line_headways(archive: DataFrame, max_headway: int = HOUR) -> DataFrame:
    """Summarize headways (seconds between successive trains at a station) by line and direction.

    Gaps above ``max_headway`` are treated as polling outages and excluded. The limit also bounds
    the number of distinct values buffered for the exact median.
    """
    platform_keys = ["line_name", "direction", "station_name"]
    predictions_with_direction = archive.filter(F.col("direction").isin(*DIRECTIONS))
    arrivals = (
        sessionize_calls(predictions_with_direction, [*TRAIN_STATION_KEYS, "direction"])
        .groupBy(*platform_keys, "arrival")
        .agg(F.count("*").alias("trains"))
    )
    # When several trains arrive in the same second, all but the first have a headway of 0.
    headways_sql = (
        "stack(2, arrival - previous.arrival, 1L, 0L, trains - 1) AS (seconds, times)"
    )
    return (
        with_previous_event(arrivals, platform_keys, "arrival", max_headway)
        .selectExpr("line_name", "direction", headways_sql)
        .filter("seconds IS NOT NULL AND times > 0")
        .groupBy("line_name", "direction")
        .agg(
            F.expr("sum(times) AS headways"),
            F.expr("sum(seconds * times) / sum(times) AS mean_seconds"),
            F.expr("percentile(seconds, 0.5, times) AS median_seconds"),
            F.expr("max(seconds) AS max_seconds"),
        )
    )


def running_times(archive: DataFrame, max_trip_seconds: int = 15 * MINUTE) -> DataFrame:
    """Compute the running time of each observed directed station pair, across all lines.

    A trip is two consecutive calls of a train at different stations, at most ``max_trip_seconds``
    apart; calls in the same second are ordered by station name. The running time is the lower
    median of the trip durations.
    """
    train_keys = ["line_name", "vehicle_id"]
    arrivals = (
        sessionize_calls(archive)
        .groupBy(*train_keys, "arrival")
        .agg(
            F.min("station_name").alias("first_station"),
            F.max("station_name").alias("last_station"),
        )
    )
    return (
        with_previous_event(arrivals, train_keys, "arrival", max_trip_seconds)
        .selectExpr(
            "previous.last_station AS from_station",
            "first_station AS to_station",
            "arrival - previous.arrival AS seconds",
        )
        .filter("from_station <> to_station")
        .groupBy("from_station", "to_station")
        .agg(
            F.count("*").alias("trips"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)")
            .cast("bigint")
            .alias("running_seconds"),
        )
    )


def prediction_error_by_horizon(archive: DataFrame) -> DataFrame:
    """Summarize prediction error (seconds late) by line and forecast horizon in whole minutes."""
    horizon = F.expr(f"(expected - made) div {MINUTE} AS horizon_minutes")
    return (
        predictions_with_outcome(archive)
        .filter("expected >= made")
        .groupBy("line_name", horizon)
        .agg(
            F.expr("count(*) AS predictions"),
            F.expr("sum(delay) / count(*) AS mean_error"),
            F.expr("sum(abs(delay)) / count(*) AS mean_abs_error"),
            F.expr("max(abs(delay)) AS max_abs_error"),
        )
    )


def passengers_per_call(
    archive: DataFrame, star: StarSchema, year: int = 2021
) -> DataFrame:
    """Divide each station name's mean daily ridership in ``year`` by its calls per observed day."""
    call_counts = (
        sessionize_calls(archive)
        .groupBy("station_name")
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct(time_bucket_index(F.col("arrival"), DAY)).alias(
                "days_seen"
            ),
        )
    )
    facts = join_date_dimension(star, F.col("is_annual") & (F.col("year") == year))
    ridership = aggregate_by_station_name(star, facts).select(
        "station_name", "passengers"
    )
    return call_counts.join(ridership, "station_name", "left").withColumn(
        "passengers_per_call",
        F.expr(f"(passengers / {DAYS_PER_YEAR}) / (calls / days_seen)"),
    )


def daily_feed_reach(archive: DataFrame) -> DataFrame:
    """Estimate distinct trains, stations and prediction ids per UTC day and for ``all`` days.

    The archive is scanned once; the overall counts come from merging the daily HLL sketches.
    """
    metric_columns = {
        "trains": ["line_name", "vehicle_id"],
        "stations": ["station_name"],
        "arrival_ids": ["arrival_id"],
    }

    def build_sketch(columns: list[str]):
        # Hash the values first, because the sketch ignores empty strings.
        all_non_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in columns)
        )
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    return (
        archive.filter(parse_instant(F.col("predicted_at")).isNotNull())
        .groupBy(F.substring_index("predicted_at", "T", 1).alias("day"))
        .agg(
            F.count("*").alias("predictions"),
            *(
                build_sketch(columns).alias(name)
                for name, columns in metric_columns.items()
            ),
        )
        .withColumn("feed_day", F.explode(F.array("day", F.lit("all"))))
        .groupBy("feed_day")
        .agg(
            F.sum("predictions").alias("predictions"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_columns
            ),
        )
    )
