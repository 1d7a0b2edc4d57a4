"""Incremental loads of rows added or changed since a high-water mark.

The high-water mark filter is pushed down to the source, so a database returns only matching rows.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.operators.rows import cached, latest_per_key
from railhouse.schema import UPDATED_AT
from railhouse.sources.filesystem import Folder, Journal
from railhouse.sources.versioned import MergeRule, VersionedTable

log = logging.getLogger(__name__)

# Merge sequence number, used to break timestamp ties in favour of the later merge.
_MERGE_NO = "_merge_no"
_MERGE_COLUMNS_FILE = "_columns.json"


def append_new_rows(
    source_df: DataFrame,
    target_path: str,
    check_column: str = "entry_exit_id",
    version_column: str | None = None,
    mark: int | None = None,
) -> int | None:
    """Append rows with ids above the high-water mark to a Parquet target and return the new mark.

    ``mark`` defaults to the target's maximum id. Rows are deduplicated by id, keeping the highest
    ``version_column``. Existing files are never rewritten.

    An interrupted run may have committed only some of its files, so each run journals its starting
    mark. The next run resumes from that mark and skips ids already in the target.
    """
    journal = Journal(source_df.sparkSession, f"{target_path}/_journal")
    target_df = _read_target_or_empty(source_df, target_path)
    if mark is None:
        was_interrupted = journal.latest and not journal.latest["finished"]
        mark = (
            journal.latest["mark"]
            if was_interrupted
            else _max_or_default(target_df, check_column)
        )
    journal.add({"mark": mark, "finished": False})

    is_above_mark = F.lit(True) if mark is None else F.col(check_column) > mark
    sort_columns = [version_column] if version_column else []
    incoming_df = latest_per_key(
        source_df.filter(is_above_mark), [check_column], sort_columns
    )
    new_df = incoming_df.join(
        target_df.filter(is_above_mark), check_column, "left_anti"
    )
    new_df.select(*target_df.columns).write.mode("append").parquet(target_path)

    new_mark = _max_or_default(
        _read_target_or_empty(source_df, target_path).filter(is_above_mark),
        check_column,
        default=mark,
    )
    journal.add({"mark": new_mark, "finished": True})
    log.info(
        "Appended to %s; the next run starts above %s = %s",
        target_path,
        check_column,
        new_mark,
    )
    return new_mark


def create_merge_target(
    df: DataFrame,
    path: str,
    merge_key: str = "entry_exit_id",
    check_column: str = "updated_at",
) -> None:
    """Create a merge target populated from ``df``, dropping exact duplicates.

    Adds a null ``updated_at`` column if it is missing, as it may be for rows that have never been
    updated. An already populated table is left unchanged.
    """
    if UPDATED_AT.name not in df.columns:
        df = df.withColumn(UPDATED_AT.name, F.lit(None).cast(UPDATED_AT.type))
    table = _init_merge_target(df, path, merge_key, check_column)
    if not table.merges:
        table.merge(df.withColumn(_MERGE_NO, F.lit(0)))


def merge_changed_rows(
    source_df: DataFrame,
    path: str,
    mark: datetime | int | str,
    check_column: str = "updated_at",
    merge_key: str = "entry_exit_id",
) -> str:
    """Upsert the latest row per key at or after the high-water mark and return the new mark.

    The bound is inclusive because more rows with that value may have arrived since the last run.
    The merge is idempotent and older versions never overwrite newer ones, so extracts can be merged
    in any order. Only changed rows are written, and the commit is atomic, so an interrupted run
    leaves the previous version readable. A missing target is initialized as an empty table. The
    new mark is returned as a string so that only the session time zone is ever applied to it.
    """
    table = _init_merge_target(source_df, path, merge_key, check_column)
    lower_bound = F.lit(str(mark)).cast(source_df.schema[check_column].dataType)
    with cached(source_df.filter(F.col(check_column) >= lower_bound)) as changes_df:
        table.merge(changes_df.withColumn(_MERGE_NO, F.lit(table.merges)))
        new_mark = changes_df.agg(F.max(check_column).cast("string")).first()[0] or str(
            mark
        )
    log.info(
        "Merged into %s; the next run starts at %s = %s", path, check_column, new_mark
    )
    return new_mark


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a merge target."""
    return open_merge_target(spark, path).read().drop(_MERGE_NO)


def open_merge_target(spark: SparkSession, path: str) -> VersionedTable:
    """Open an existing merge target using the merge key and check column it was created with."""
    merge_config = Folder(spark, path).read_json(_MERGE_COLUMNS_FILE)
    rule = MergeRule.newest(
        [merge_config["merge_key"]], [merge_config["check_column"], _MERGE_NO]
    )
    return VersionedTable(spark, path, rule)


def _init_merge_target(
    df: DataFrame, path: str, merge_key: str, check_column: str
) -> VersionedTable:
    folder = Folder(df.sparkSession, path)
    merge_config = {"merge_key": merge_key, "check_column": check_column}
    if not folder.exists(_MERGE_COLUMNS_FILE):
        folder.create_json(_MERGE_COLUMNS_FILE, merge_config)
    if (stored_config := folder.read_json(_MERGE_COLUMNS_FILE)) != merge_config:
        raise ValueError(f"The table at {path} is merged by {stored_config}")
    schema = df.withColumn(_MERGE_NO, F.lit(0)).schema
    return open_merge_target(df.sparkSession, path).create(schema)


def _read_target_or_empty(source_df: DataFrame, target_path: str) -> DataFrame:
    """Read the target; without data files, return an empty DataFrame with the source schema."""
    spark = source_df.sparkSession
    has_data = any(
        not name.startswith(("_", ".")) for name in Folder(spark, target_path).names()
    )
    return spark.read.parquet(target_path) if has_data else source_df.limit(0)


def _max_or_default(df: DataFrame, column: str, default=None):
    max_value = df.agg(F.max(column)).first()[0]
    return default if max_value is None else max_value
