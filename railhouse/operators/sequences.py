"""Order-dependent operators that avoid sorting all rows of a key in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railhouse.functions.times import DAY, time_bucket_index
from railhouse.operators.numbering import range_bucket_id
from railhouse.scratch import materialize_parquet

_COPIES_PER_CHUNK = 10_000


def with_session_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Sessionize intervals that overlap or are at most ``max_gap`` apart, adding ``session_start``.

    Events less than ``max_gap`` apart always share a session, so callers pre-aggregate events to
    one interval per key and time bucket of that length. The window partition size is then bounded
    by the number of buckets, regardless of how many events a key has.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        F.col(start_col) - prev_max_end <= max_gap, None
    ).otherwise(F.col(start_col))
    with_boundaries = intervals.withColumn("session_start", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(window)
    )


def with_previous_event(
    events: DataFrame, keys: Sequence[str], time_col: str, reach: int
) -> DataFrame:
    """Add ``previous``: the key's preceding row as a struct, if at most ``reach`` seconds earlier.

    ``events`` must be unique per key and second. Each key is sorted in daily buckets; rows in a
    bucket's last ``reach`` seconds are replicated into the next so the lag works across boundaries.
    """
    bucket_seconds = max(DAY, reach)
    event_bucket = time_bucket_index(F.col(time_col), bucket_seconds)
    buckets = F.sequence(
        event_bucket, time_bucket_index(F.col(time_col) + reach, bucket_seconds)
    )
    value_cols = [name for name in events.columns if name not in keys]
    lagged_row = F.lag(F.struct(*value_cols)).over(
        Window.partitionBy(*keys, "_block").orderBy(time_col)
    )
    previous = F.col("previous")
    return (
        events.withColumn("_block", F.explode(buckets))
        .withColumn("previous", lagged_row)
        .filter(F.col("_block") == event_bucket)
        .withColumn(
            "previous", F.when(F.col(time_col) - previous[time_col] <= reach, previous)
        )
        .drop("_block")
    )


def with_previous_value(
    df: DataFrame, key: str, period: str, row_id: str, value: str, result: str
) -> DataFrame:
    """Add SQL's ``LAG(value)`` per ``key``, ordered by ``period`` and then by ``row_id``.

    Rows with the same id must be exact duplicates and are treated as consecutive. Each key is
    sorted in id range buckets, and a bucket's first row takes the previous bucket's last value.
    """
    bucket_keys = [key, period, "_block"]
    counted = materialize_parquet(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    bucketed = counted.withColumn("_block", range_bucket_id(counted, row_id))
    cross_bucket_window = Window.partitionBy(key).orderBy(period, "_block")
    boundary_values = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.max_by(value, row_id).alias("_last"))
        .select(
            *bucket_keys, F.lag("_last").over(cross_bucket_window).alias("_handed_over")
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(row_id)
    first_row_lag = F.when(
        F.row_number().over(bucket_window) == 1, F.col("_handed_over")
    )
    lagged = bucketed.join(boundary_values, bucket_keys).withColumn(
        result, first_row_lag.otherwise(F.lag(value).over(bucket_window))
    )
    lag_per_copy = F.when(F.col("_copy") == 1, F.col(result)).otherwise(F.col(value))
    return _explode_copies(lagged).select(*df.columns, lag_per_copy.alias(result))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, numbered in ``_copy``, in chunks to limit array size."""
    chunks_expr = f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK}L)) AS _chunk"
    copies_expr = f"explode(sequence(_chunk, least(_chunk + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy"
    return df.selectExpr("*", chunks_expr).selectExpr("*", copies_expr)
