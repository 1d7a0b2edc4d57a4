"""Jobs that rewrite a raw table as a clean table and send invalid rows to a reject table."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railhouse.functions.text import parse_as
from railhouse.functions.times import parse_instant, epoch_to_timestamp_ntz
from railhouse.modelling.history import (
    merge_service_intervals,
    validate_service_intervals,
)
from railhouse.operators.rows import with_columns_once
from railhouse.scratch import materialize_parquet
from railhouse.sources.filesystem import ensure_not_input, replacing
from railhouse.sources.tables import StarSchema, write_parquet
from railhouse.streaming.messages import ARRIVAL_COLUMNS

_TIMES = ("predicted_at", "expected_arrival", "time_to_live")
_HASH_BUCKETS = 1024


class CleanupResult(NamedTuple):
    """A job's clean and reject tables, read back after writing."""

    clean: DataFrame
    rejected: DataFrame


def compact_archive(
    archive: DataFrame, table_path: str, reject_path: str, rows_per_task: int = 250_000
) -> CleanupResult:
    """Overwrite a typed Parquet table, partitioned by ``feed_date``, with the text archive's rows.

    Rows are deduplicated on their raw text values, with the count in ``deliveries``. Invalid
    timestamps and durations become null. Rows without a valid ``predicted_at`` have no partition
    date and are written unparsed to the reject table.

    Each task deduplicates, sorts and writes about ``rows_per_task`` rows, which should fit in its
    memory. The archive is scanned several times rather than materialized, so it should not change
    while the job runs.
    """
    ensure_not_input(archive, table_path, reject_path)
    deliveries = archive.select(*ARRIVAL_COLUMNS, F.lit(1).alias("deliveries"))
    timestamp_cols = {
        name: epoch_to_timestamp_ntz(parse_instant(F.col(name))) for name in _TIMES
    }
    deduplicated_df = _deduplicate_and_range_partition(deliveries, rows_per_task)
    dated_df = with_columns_once(
        deduplicated_df, {"feed_date": F.to_date(timestamp_cols["predicted_at"])}
    )

    duration_cols = {"time_to_station": parse_as(F.col("time_to_station"), "bigint")}
    typed_df = dated_df.filter("feed_date IS NOT NULL").withColumns(
        timestamp_cols | duration_cols
    )
    # Sorting lets queries that filter by line skip row groups.
    sorted_df = typed_df.sortWithinPartitions("feed_date", "line_name")
    writer = replacing(sorted_df, table_path).option("partitionOverwriteMode", "static")
    writer.parquet(table_path, partitionBy="feed_date")
    return CleanupResult(
        archive.sparkSession.read.schema(typed_df.schema).parquet(table_path),
        write_parquet(
            _merge_duplicates(
                deliveries.filter(timestamp_cols["predicted_at"].isNull())
            ),
            reject_path,
        ),
    )


def _merge_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on every column except ``deliveries``, which is summed."""
    keys = [name for name in df.columns if name != "deliveries"]
    return df.groupBy(*keys).agg(F.sum("deliveries").alias("deliveries"))


def _deduplicate_and_range_partition(
    deliveries: DataFrame, rows_per_task: int
) -> DataFrame:
    """Deduplicate the rows and range-partition them evenly by day and line.

    Shuffle data is many times larger than the same rows in Parquet, so a single shuffle serves both
    the aggregation and the table layout. It also compresses well, as the rows of a line share most
    of their strings. The row hash is the last range key, which spreads a busy line over many tasks.
    """
    day = F.substring("predicted_at", 1, len("YYYY-MM-DD"))
    keyed_df = deliveries.withColumns({"_day": day, "_hash": F.hash(*ARRIVAL_COLUMNS)})
    bucket = F.pmod("_hash", F.lit(_HASH_BUCKETS))
    bucket_sizes = dict(keyed_df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())

    # Range partitioning cannot split identical rows. A row with too many duplicates for one task
    # shows up as a skewed hash bucket, so pre-aggregate those buckets with a map-side combine.
    skew_threshold = total_rows / _HASH_BUCKETS + rows_per_task
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        is_skewed = bucket.isin(skewed_buckets)
        keyed_df = keyed_df.filter(~is_skewed).unionByName(
            _merge_duplicates(keyed_df.filter(is_skewed))
        )

    parallelism = keyed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_rows / rows_per_task))
    partitioned_df = keyed_df.repartitionByRange(
        num_partitions, "_day", "line_name", "_hash"
    )
    return _merge_duplicates(partitioned_df).drop("_day", "_hash")


def consolidate_service_history(
    star: StarSchema, history_path: str, reject_path: str
) -> CleanupResult:
    """Overwrite the history with merged service intervals and the rejects with invalid rows."""
    validated_df = validate_service_intervals(star)
    ensure_not_input(validated_df, history_path, reject_path)
    intervals = materialize_parquet(validated_df)
    return CleanupResult(
        write_parquet(
            merge_service_intervals(intervals.filter("usable")), history_path
        ),
        write_parquet(intervals.filter("NOT usable").drop("usable"), reject_path),
    )
