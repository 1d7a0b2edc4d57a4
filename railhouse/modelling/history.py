"""Validate and merge the date intervals during which each line served each station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.operators.joins import skew_join
from railhouse.operators.sequences import with_session_start
from railhouse.sources.tables import StarSchema

_STOP_KEY = ["station_id", "line_id"]
# Epoch day used as the end of an open-ended interval; later than any valid date.
_OPEN_END_SENTINEL = 1 << 40


def validate_service_intervals(star: StarSchema) -> DataFrame:
    """Return the distinct station-line rows with a ``usable`` flag.

    A row is usable if its station and line exist and its start date is non-null and not after its
    end date.
    """
    intervals = star.station_lines.distinct()
    for key, dim in (("station_id", star.stations), ("line_id", star.lines)):
        intervals = skew_join(
            intervals, dim.selectExpr(key, f"true AS known_{key}"), key, "left"
        )
    valid_range = "effective_from <= nvl(effective_to, effective_from)"
    usable = F.expr(
        f"(known_station_id AND known_line_id AND {valid_range}) IS TRUE AS usable"
    )
    return intervals.select(*star.station_lines.columns, usable)


def merge_service_intervals(intervals: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent usable intervals for each station and line.

    Intervals with the same start date are pre-aggregated, which limits each station-line window
    partition to one row per calendar day.
    """

    def merge_by_start(df: DataFrame, start_col: str) -> DataFrame:
        return df.groupBy(*_STOP_KEY, F.col(start_col).alias("first")).agg(
            F.min("station_line_id").alias("station_line_id"),
            F.max("is_interchange").alias("is_interchange"),
            F.max("last").alias("last"),
            F.sum("merged_rows").alias("merged_rows"),
        )

    day_ranges = intervals.selectExpr(
        *_STOP_KEY,
        "station_line_id",
        "is_interchange IS TRUE AS is_interchange",
        "unix_date(effective_from) AS first",
        f"nvl(unix_date(effective_to), {_OPEN_END_SENTINEL}) AS last",
        "1L AS merged_rows",
    )
    sessionized = with_session_start(
        merge_by_start(day_ranges, "first"), _STOP_KEY, "first", "last", max_gap=1
    )
    return merge_by_start(sessionized, "session_start").selectExpr(
        "station_line_id",
        *_STOP_KEY,
        "is_interchange",
        "date_from_unix_date(first) AS effective_from",
        f"date_from_unix_date(int(nullif(last, {_OPEN_END_SENTINEL}))) AS effective_to",
        "merged_rows",
    )
