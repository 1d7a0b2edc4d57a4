"""Jobs that export tables and query results to files."""

import csv
import io
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from railhouse.jobs.imports import ALL_TABLES
from railhouse.operators.rows import report_frame
from railhouse.sources.delimited import WITHOUT_HEADER, write_delimited
from railhouse.sources.filesystem import Folder, replacing
from railhouse.sources.tables import TableSource

log = logging.getLogger(__name__)

REPORT_FILE = "report.csv"


class RowCountMismatchError(RuntimeError):
    """Raised when the source and target row counts differ."""


class ReconciliationResult(NamedTuple):
    """Source and target row counts. ``text_chars`` is the total length of the target's strings."""

    table_name: str
    source_rows: int
    target_rows: int
    matches: bool
    text_chars: int


def reconcile(
    table_name: str, source_df: DataFrame, target_df: DataFrame
) -> ReconciliationResult:
    """Count source and target records (not text lines) independently and raise on a mismatch.

    Reads every target column, so unparseable values also raise an error.
    """
    length_exprs = [
        f"coalesce(sum(length(`{c}`)), 0)"
        for c, dtype in target_df.dtypes
        if dtype == "string"
    ]
    count_exprs = (f"count(`{column}`)" for column in target_df.columns)
    source_count = source_df.count()
    metrics = target_df.selectExpr(
        "count(*)", " + ".join(["0L", *length_exprs]), *count_exprs
    ).first()
    target_count, text_chars = metrics[:2]
    if source_count != target_count:
        raise RowCountMismatchError(
            f"{table_name} has {source_count} records, but its copy has {target_count}"
        )
    log.info("%s: all %d records arrived", table_name, source_count)
    return ReconciliationResult(
        table_name, source_count, target_count, source_count == target_count, text_chars
    )


def export_tables(
    source: TableSource, target: str, tables: Sequence[str] = ALL_TABLES
) -> list[ReconciliationResult]:
    """Export and reconcile each table, overwriting ``<target>/<table>`` as CSV with headers."""
    results = []
    for name in tables:
        source_df = source.read(name)
        results.append(
            reconcile(name, source_df, write_delimited(source_df, f"{target}/{name}"))
        )
    return results


def build_reconciliation_report(
    spark: SparkSession, results: Sequence[ReconciliationResult]
) -> DataFrame:
    """Convert the results of ``export_tables`` to a DataFrame."""
    schema = (
        "table_name string, source_rows bigint, target_rows bigint, matches boolean,"
        " text_chars bigint"
    )
    return report_frame(spark, results, schema)


def save_result(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``rows`` in any Spark file format and read the result back."""
    if file_format == "csv":
        return write_delimited(rows, path)
    replacing(rows, path).save(path, file_format)
    return rows.sparkSession.read.load(path, file_format, rows.schema)


def export_report_csv(
    rows: DataFrame, sort_columns: Sequence[Column], path: str
) -> None:
    """Write a sorted report as a single CSV file with a header, overwriting the directory.

    Range partitions are sorted and written in parallel, then the part files are concatenated.
    ``rows`` is scanned twice, so it should already be materialized.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = rows.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    options = WITHOUT_HEADER.write_options() | {"maxRecordsPerFile": "0"}
    replacing(sorted_df, path).options(**options).csv(path)

    folder = Folder(spark, path)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    part_files = [name for name in folder.names() if name.startswith("part-")]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    folder.join_files(REPORT_FILE, header.getvalue().encode(), part_files)
    for part_file in part_files:
        folder.remove(part_file)
