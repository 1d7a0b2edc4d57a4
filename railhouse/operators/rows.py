"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small job report as a local relation, which can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each once per row even when it is used in a filter.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it.
    It cannot do that through a generator, so the values are emitted by a single-row generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_hash_prefix(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a ``_hash`` of the keys; return the DataFrame and the key list with ``_hash`` prepended.

    Spark sorts by the first eight bytes of the first key and compares whole rows on a tie. Names
    often share a prefix, so windows and joins on them run much faster with a leading hash. The
    original keys are still compared, so collisions are harmless.
    """
    return rows.withColumn("_hash", F.hash(*keys)), ["_hash", *keys]


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = 10_000, max_keys: int = 1_000
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into (regular-key rows, hot-key rows), keeping each key's rows together.

    Hot keys are the ``max_keys`` most frequent keys with at least ``min_rows`` rows, so they can be
    broadcast regardless of input size. Keys are counted by hash to keep shuffled rows small; a
    collision can only misclassify a regular key as hot. If there are no hot keys, adaptive query
    execution skips the hot-key branch of the plan, including its scans.
    """
    hashed, _ = with_hash_prefix(rows, keys)
    frequent_hashes = hashed.groupBy("_hash").count().where(F.col("count") >= min_rows)
    hot_hashes = F.broadcast(
        frequent_hashes.orderBy(F.desc("count"), "_hash").limit(max_keys)
    )
    return (
        hashed.join(hot_hashes, "_hash", "left_anti").drop("_hash"),
        hashed.join(hot_hashes, "_hash", "left_semi").drop("_hash"),
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Rebalance a small input by size before parsing that costs far more than a shuffle.

    Only inputs with fewer partitions than cores are shuffled, which is at most a few megabytes
    per core.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.hint("rebalance") if rows.rdd.getNumPartitions() < parallelism else rows


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values (nulls lowest).

    Ties are broken by the remaining columns, so the result is deterministic. Partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*").select(*rows.columns)


def count_matches(
    rows: DataFrame,
    conditions: Mapping[tuple[str, ...], Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Count the rows matching each condition in a single scan.

    Returns one row per condition, including those with no matches. Each row holds the condition's
    labels followed by its count, with column names taken from ``output_cols``.
    """
    counts = [
        F.struct(*map(F.lit, labels), F.count_if(condition).alias("_count"))
        for labels, condition in conditions.items()
    ]
    return (
        rows.agg(F.array(*counts).alias("_all"))
        .select(F.inline("_all"))
        .toDF(*output_cols)
    )
