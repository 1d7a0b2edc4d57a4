"""Reconstruct train calls (station stops) by sessionizing archived predictions.

The feed returns predictions on each poll but never reports actual arrivals. Consecutive predictions
for a train and station belong to the same call if made at most ``CALL_GAP_SECONDS`` apart. The
latest prediction is the best available estimate, so it is used as the arrival. Times are in seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.times import (
    MINUTE,
    parse_instant,
    time_bucket_index,
    epoch_to_timestamp_ntz,
)
from railhouse.operators.rows import split_hot_keys, with_columns_once, with_hash_prefix
from railhouse.operators.sequences import with_session_start

CALL_GAP_SECONDS = 10 * MINUTE

# A vehicle id is unique only within its line.
TRAIN_STATION_KEYS = ("line_name", "vehicle_id", "station_name")


def sessionize_calls(
    archive: DataFrame, keys: Sequence[str] = TRAIN_STATION_KEYS
) -> DataFrame:
    """Return one row per call with its ``keys`` and ``arrival`` time."""
    periods_df, hashed_keys = with_hash_prefix(
        _aggregate_by_period(_filter_valid_predictions(archive, keys), keys), keys
    )
    next_first_made = F.lead("first_made").over(
        Window.partitionBy(*hashed_keys).orderBy("period")
    )
    return (
        periods_df.withColumn("silence", next_first_made - F.col("last_made"))
        .filter(f"silence IS NULL OR silence > {CALL_GAP_SECONDS}")
        .selectExpr(*keys, "last_expected AS arrival")
    )


def summarize_calls(archive: DataFrame) -> DataFrame:
    """Return each call's first and last prediction times, arrival and prediction count."""
    predictions_df = _filter_valid_predictions(archive, TRAIN_STATION_KEYS)
    periods_df, keys = with_hash_prefix(
        _aggregate_by_period(predictions_df, TRAIN_STATION_KEYS), TRAIN_STATION_KEYS
    )
    return (
        with_session_start(
            periods_df, keys, "first_made", "last_made", CALL_GAP_SECONDS
        )
        .groupBy(*keys, "session_start")
        .agg(
            epoch_to_timestamp_ntz(F.min("first_made")).alias("first_predicted"),
            epoch_to_timestamp_ntz(F.max("last_made")).alias("last_predicted"),
            epoch_to_timestamp_ntz(F.max_by("last_expected", "last_made")).alias(
                "arrival"
            ),
            F.sum("predictions").alias("predictions"),
        )
        .select(
            *TRAIN_STATION_KEYS,
            "first_predicted",
            "last_predicted",
            "arrival",
            "predictions",
        )
    )


def predictions_with_outcome(archive: DataFrame) -> DataFrame:
    """Return all predictions made before their call's final prediction, including duplicates.

    The output has the train and station keys, ``made``, ``expected``, ``call_ended`` (when the
    final prediction was made) and ``delay`` (the call's arrival minus ``expected``).

    A window over each train and station needs only one shuffle, but sends all rows for a key to one
    task. Hot keys are therefore split off and processed by period, at the cost of extra shuffles.
    """
    regular_df, hot_key_df = split_hot_keys(
        _drop_null_keys(archive, TRAIN_STATION_KEYS), TRAIN_STATION_KEYS
    )
    return (
        _add_outcomes_by_window(
            _filter_valid_predictions(regular_df, TRAIN_STATION_KEYS)
        )
        .unionByName(
            _add_outcomes_by_period(
                _filter_valid_predictions(hot_key_df, TRAIN_STATION_KEYS)
            )
        )
        .filter("made < call_ended")
        .withColumn("delay", F.expr("arrival - expected"))
        .select(*TRAIN_STATION_KEYS, "made", "expected", "call_ended", "delay")
    )


def _add_outcomes_by_window(predictions_df: DataFrame) -> DataFrame:
    """Add ``call_ended`` and ``arrival`` by backfilling from each call's final prediction."""
    # Hashes do not compress, so the column is added only after the shuffle.
    repartitioned_df = predictions_df.repartition(F.hash(*TRAIN_STATION_KEYS))
    hashed_df, keys = with_hash_prefix(repartitioned_df, TRAIN_STATION_KEYS)
    latest_first_window = Window.partitionBy(*keys).orderBy(
        F.desc("made"), F.desc("expected")
    )
    gap_seconds = F.lag("made").over(latest_first_window) - F.col("made")

    def backfill_from_final(name: str) -> Column:
        return F.last(F.when(F.col("is_last"), F.col(name)), ignorenulls=True).over(
            latest_first_window
        )

    return (
        hashed_df.withColumn(
            "is_last", F.coalesce(gap_seconds > CALL_GAP_SECONDS, F.lit(True))
        )
        .withColumns(
            {
                "call_ended": backfill_from_final("made"),
                "arrival": backfill_from_final("expected"),
            }
        )
        .drop("is_last")
    )


def _add_outcomes_by_period(predictions_df: DataFrame) -> DataFrame:
    """Add ``call_ended`` and ``arrival`` without shuffling all predictions for a key to one task."""
    hashed_df, keys = with_hash_prefix(predictions_df, TRAIN_STATION_KEYS)
    call_window = Window.partitionBy(*keys, "session_start")
    periods_df = _aggregate_by_period(hashed_df, keys)
    outcomes_df = with_session_start(
        periods_df, keys, "first_made", "last_made", CALL_GAP_SECONDS
    ).select(
        *keys,
        "period",
        F.max("last_made").over(call_window).alias("call_ended"),
        F.max_by("last_expected", "last_made").over(call_window).alias("arrival"),
    )
    # Hot-key rows compress well, so Spark assigns very many of them to each task. A sort-merge join
    # would sort them all; a shuffle hash join holds only the task's partition of the periods.
    return hashed_df.join(outcomes_df.hint("shuffle_hash"), [*keys, "period"])


def _drop_null_keys(archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    return archive.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def _filter_valid_predictions(archive: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows with non-null keys and valid prediction and expected arrival timestamps."""
    time_columns = {
        "made": parse_instant(F.col("predicted_at")),
        "expected": parse_instant(F.col("expected_arrival")),
    }
    return (
        with_columns_once(_drop_null_keys(archive, keys), time_columns)
        .filter("made IS NOT NULL AND expected IS NOT NULL")
        .select(
            *keys,
            *time_columns,
            time_bucket_index(F.col("made"), CALL_GAP_SECONDS).alias("period"),
        )
    )


def _aggregate_by_period(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate by key and ``CALL_GAP_SECONDS`` period; each group belongs to a single call.

    This mitigates skew: hot keys are partially aggregated map-side, and downstream windows
    process at most one row per key and period.
    """
    # Sort key on (made, expected). Unlike a struct, a packed integer allows hash aggregation;
    # the years 0 to 9999 span less than 2^40 seconds.
    sort_key = F.expr(f"shiftleft(pmod(made, {CALL_GAP_SECONDS}), 40) + expected")
    return predictions_df.groupBy(*keys, "period").agg(
        F.min("made").alias("first_made"),
        F.max("made").alias("last_made"),
        F.max_by("expected", sort_key).alias("last_expected"),
        F.count("*").alias("predictions"),
    )
