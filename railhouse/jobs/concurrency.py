"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 4


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a bounded thread pool so small stages share the cluster.

    Waits for all actions to finish, then raises the first failure in input order, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def for_each_concurrently(
    dfs: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run ``map_concurrently`` on named DataFrames from one session and return results by name."""
    if not dfs:
        return {}
    spark = next(iter(dfs.values())).sparkSession
    results = map_concurrently(spark, lambda name: action(name, dfs[name]), dfs)
    return dict(zip(dfs, results))
