"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Next to an aggregation on the join key, it reuses
    the partitioning to avoid a shuffle, leaving a hot key in one task. This join accepts the extra
    shuffle instead. Spark still uses a broadcast join when one side is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # greatest(key, key) preserves the value but hides the existing partitioning from the planner.
    opaque_keys = {key: F.expr(f"greatest(`{key}`, `{key}`)") for key in join_keys}
    joined = left.withColumns(opaque_keys).join(
        right.withColumns(opaque_keys), join_keys, how
    )
    return joined.withColumns(opaque_keys)
