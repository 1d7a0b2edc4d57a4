"""Shared test helpers for data directories, DuckDB, row comparison and in-memory tables."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from railhouse.operators.rows import report_frame
from railhouse.schema import STAR_TABLES, Table
from railhouse.sources.tables import StarSchema

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def datetime_from_seconds(seconds: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return sorted row tuples, nulls first. Floats only break ties, as their rounding may vary."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
        return exact_key, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-7)
    return actual == expected


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows that DuckDB returns for ``sql``."""
    expected = connect_duckdb(data_dir).sql(sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected.fetchall())


@contextmanager
def cases_in_background(
    request, test: Callable, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool with the parameters of each selected case of ``test``.

    Yields futures keyed by node ID so each case can wait for its own result. Queries on small
    tables mostly wait on stage scheduling, so running them concurrently saves most of the runtime.
    """
    cases = [item for item in request.session.items if item.function is test]
    with ThreadPoolExecutor(4) as pool:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)


def make_table(
    spark: SparkSession, table: Table, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Build a DataFrame for ``table`` from positional or dict rows. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    schema = ", ".join(f"{field.name} {field.type}" for field in table.fields)
    return report_frame(
        spark, [[r.get(name) for name in table.columns] for r in records], schema
    )


class InMemorySource(dict):
    """A table source backed by in-memory DataFrames."""

    def read(self, name: str) -> DataFrame:
        return self[name]


def make_source(
    spark: SparkSession, **rows: Iterable[Sequence | dict]
) -> InMemorySource:
    """Build the six star schema tables from rows keyed by ``StarSchema`` attribute name."""
    names = ("networks", "lines", "stations", "dates", "station_lines", "ridership")
    assert rows.keys() <= set(names)
    return InMemorySource(
        (table.name, make_table(spark, table, rows.get(name, ())))
        for name, table in zip(names, STAR_TABLES)
    )


def make_star(spark: SparkSession, **rows: Iterable[Sequence | dict]) -> StarSchema:
    return StarSchema(make_source(spark, **rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and count shuffled rows, excluding shuffles that populate caches."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
