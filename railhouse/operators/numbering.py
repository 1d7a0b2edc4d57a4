"""Consecutive ids and SQL ranks without an unpartitioned window.

Both range-partition the rows by sort key, count each range, and add the range's offset to each
row's position within it. Only the per-range counts are ever gathered in one task.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_SAMPLED_KEYS_PER_RANGE = 20
_RANGES_PER_PARTITION = 2
_MAX_RANGES = 10_000

# Rank ranges use a logarithmic scale, so 64-bit values produce fewer than 130,000 ranges.
_RANGES_PER_DOUBLING = 1024


class RowOrder:
    """Assigns consecutive ids to rows ordered by a unique, non-null column.

    Split points and offsets, at most ``_MAX_RANGES`` of each, are embedded in the plan as literals.
    The rows are therefore shuffled only once, and ids are deterministic across task retries.
    """

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self._ranged = df.withColumn("_range", range_bucket_id(df, key))

    def with_ids(self, id_col: str, **child_counts: Column) -> DataFrame:
        """Add consecutive ids starting at 1.

        Each entry in ``child_counts`` defines another sequence starting at 1. Its expression gives
        the number of ids to reserve per row, and a column with its name holds the first reserved
        id. Rows exploded later can derive consecutive ids from it without another shuffle.
        """
        id_counts = {id_col: F.lit(1), **child_counts}
        with_counts = self._ranged.withColumns(id_counts)
        totals = (
            with_counts.groupBy("_range")
            .agg(*(F.sum(name).alias(name) for name in id_counts))
            .collect()
        )
        totals_by_range = {row["_range"]: row for row in totals}
        preceding_rows = _preceding_rows_window(
            Window.partitionBy("_range").orderBy(self._key)
        )

        def compute_first_id(name: str) -> Column:
            range_ids = range(max(totals_by_range, default=0))
            counts = (
                totals_by_range[i][name] if i in totals_by_range else 0
                for i in range_ids
            )
            start_ids = F.lit(list(accumulate(counts, initial=1)))
            return F.get(start_ids, "_range") + _window_sum(name, preceding_rows)

        return with_counts.withColumns(
            {name: compute_first_id(name) for name in id_counts}
        ).drop("_range")


def range_bucket_id(df: DataFrame, key: str) -> Column:
    """Return a bucket id that splits ``key`` into ordered ranges of roughly equal row count."""
    return search_sorted(sample_split_points(df, key), key)


def search_sorted(split_points: list, key: str) -> Column:
    """Count the sorted split points less than or equal to ``key``, using binary search."""
    if not split_points:
        return F.lit(0)
    splits = F.lit(split_points)
    strides = F.lit(
        [2**power for power in reversed(range(len(split_points).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(
            F.try_element_at(splits, candidate) <= F.col(key), candidate
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def rank_descending(
    df: DataFrame, group_col: str, value_col: str, rank_col: str
) -> DataFrame:
    """Add SQL ``RANK`` within each group, ordered by integer ``value_col`` descending, nulls last.

    Ties are pre-aggregated before ranking, so neither a large group nor a large tie ends up in a
    single task. Evaluation is fully lazy, so the result can be used as a view.
    """
    value = F.col("_level")
    magnitude = F.floor(F.log2(F.abs(value.cast("double")) + 1) * _RANGES_PER_DOUBLING)
    value_counts = (
        df.groupBy(F.col(group_col).alias("_group"), F.col(value_col).alias("_level"))
        .agg(F.count("*").alias("_ties"))
        .withColumn("_range", F.when(value < 0, -magnitude).otherwise(magnitude))
    )
    higher_ranges = _preceding_rows_window(
        Window.partitionBy("_group").orderBy(F.desc("_range"))
    )
    offsets = (
        value_counts.groupBy("_group", "_range")
        .agg(F.sum("_ties").alias("_ties"))
        .select(
            F.struct("_group", "_range").alias("_place"),
            _window_sum("_ties", higher_ranges).alias("_offset"),
        )
    )
    higher_values = _preceding_rows_window(
        Window.partitionBy("_place").orderBy(value.desc())
    )
    ranks = (
        value_counts.withColumn("_place", F.struct("_group", "_range"))
        .withColumn("_above", _window_sum("_ties", higher_values))
        .join(offsets, "_place")
        .selectExpr(
            "_group", "_level", f"cast(_offset + _above + 1 AS int) AS {rank_col}"
        )
    )
    join_cond = F.col(group_col).eqNullSafe(F.col("_group")) & F.col(
        value_col
    ).eqNullSafe(value)
    return df.join(ranks, join_cond).drop("_group", "_level")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _window_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def sample_split_points(df: DataFrame, key: str) -> list:
    """Return sorted boundary keys that split the rows into ranges of roughly equal size.

    The keys are randomly sampled, which affects only range balance and never the assigned ids.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count = max(df.count(), 1)
    num_ranges = min(
        num_partitions * _RANGES_PER_PARTITION, _MAX_RANGES, math.isqrt(row_count)
    )
    fraction = min(1.0, num_ranges * _SAMPLED_KEYS_PER_RANGE / row_count)
    sampled_keys = sorted(
        row[0] for row in df.select(key).sample(fraction, seed=0).collect()
    )
    return sampled_keys[:: len(sampled_keys) // num_ranges + 1]
