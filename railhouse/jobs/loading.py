"""Load jobs that validate schema constraints before writing."""

import logging
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railhouse.jobs.concurrency import for_each_concurrently
from railhouse.modelling.calendar import missing_month_periods
from railhouse.modelling.conform import (
    apply_defaults,
    apply_types,
    normalize_nulls,
    parse_csv_records,
)
from railhouse.modelling.constraints import count_invalid_rows, ridership_statuses
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import report_frame
from railhouse.schema import DATES, RIDERSHIP, STAR_TABLES, Table
from railhouse.scratch import materialize_parquet
from railhouse.sources.database import RowsRejectedError
from railhouse.sources.tables import StarSchema, TableSource, write_parquet
from railhouse.sources.targets import LoadTarget

log = logging.getLogger(__name__)

_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
_LOAD_RESULT_SCHEMA = "table_name string, status string, source_rows bigint, bad_rows bigint, loaded_rows bigint"


def load_star(
    spark: SparkSession,
    source: TableSource,
    target: LoadTarget,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run ``load_delivery`` and return only the row counts for each table."""
    return load_delivery(spark, source, target, loaded_at).drop("status")


def load_delivery(
    spark: SparkSession,
    source: TableSource,
    target: LoadTarget,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Reset the target and load each of the six tables atomically, parent tables first.

    Each source table is read once into a staging copy used for both validation and loading. Staging
    happens before the reset, so the target is left intact if the source is unreadable or has none
    of the tables.

    A table that is missing or has any invalid row is reported and skipped, so foreign keys that
    reference it will not resolve. Returns each table's ``status`` (absent, refused or loaded),
    ``source_rows`` and ``bad_rows`` (null if absent), and ``loaded_rows`` (counted in the target).
    """
    source_dfs = _open_tables(source, loaded_at or _utc_now())
    staged_dfs = for_each_concurrently(
        source_dfs, lambda _, df: materialize_parquet(df)
    )
    target.reset()
    results = [
        _load_table(target, table, staged_dfs.get(table.name)) for table in STAR_TABLES
    ]
    loaded_count = sum(status == "loaded" for _, status, *_ in results)
    log.info("Loaded %d of %d tables", loaded_count, len(results))
    return report_frame(spark, results, _LOAD_RESULT_SCHEMA)


def _open_tables(source: TableSource, loaded_at: datetime) -> dict[str, DataFrame]:
    """Read the available source tables, normalizing nulls and defaulting missing columns."""
    source_dfs = {}
    for table in STAR_TABLES:
        try:
            df = source.read(table.name)
        except AnalysisException as error:
            if error.getCondition() not in _NOT_FOUND_ERRORS:
                raise
            log.warning("The source has no %s", table.name)
        else:
            conformed_df = apply_defaults(normalize_nulls(df), table, loaded_at)
            source_dfs[table.name] = conformed_df.select(*table.columns)
    if not source_dfs:
        raise FileNotFoundError("The source has none of the six tables")
    return source_dfs


def _load_table(target: LoadTarget, table: Table, df: DataFrame | None) -> tuple:
    if df is None:
        return table.name, "absent", None, None, target.read(table.name).count()
    source_count, invalid_count = count_invalid_rows(df, table, StarSchema(target))
    if invalid_count:
        log.warning(
            "Refused %s: %d of %d rows are bad", table.name, invalid_count, source_count
        )
    is_loaded = not invalid_count and _try_load_table(
        target, table, apply_types(df, table)
    )
    status = "loaded" if is_loaded else "refused"
    return (
        table.name,
        status,
        source_count,
        invalid_count,
        target.read(table.name).count(),
    )


def _try_load_table(target: LoadTarget, table: Table, df: DataFrame) -> bool:
    """Load a table and return whether the target accepted the rows.

    Database constraints can be stricter than pre-load validation, e.g. case-insensitive keys.
    """
    try:
        target.load(table, df)
    except RowsRejectedError as error:
        log.warning("The database refused %s: %s", table.name, error)
        return False
    return True


def insert_missing_months(target: LoadTarget, months_df: DataFrame) -> DataFrame:
    """Insert missing (``year``, ``month``) rows into the date dimension and return them."""
    return _materialize_and_append(
        target, DATES, missing_month_periods(target.read(DATES.name), months_df)
    )


def load_monthly_ridership(target: LoadTarget, incoming_df: DataFrame) -> DataFrame:
    """Append ridership facts dated by ``year`` and ``month``, and return the appended rows.

    Missing months are inserted into the date dimension first. Exact duplicates are dropped and ids
    already loaded for the incoming months are skipped, so reruns and retries are idempotent.
    No other validation is applied; a fact without a year or month gets a null ``date_id``.
    """
    period_columns = {name: F.col(name).cast("int") for name in ("year", "month")}
    incoming_df = materialize_parquet(
        incoming_df.withColumns(period_columns).distinct()
    )
    insert_missing_months(target, incoming_df)
    date_lookup_df = (
        target.read(DATES.name)
        .groupBy(*period_columns)
        .agg(F.min("date_id").alias("date_id"))
    )
    facts_df = skew_join(incoming_df, date_lookup_df, list(period_columns), "left")

    # Collect the few date ids as literals so the filter is pushed down to the fact table scan.
    date_ids = [row.date_id for row in facts_df.select("date_id").distinct().collect()]
    period_filter = F.col("date_id").isin(
        [date_id for date_id in date_ids if date_id is not None]
    )
    existing_df = target.read(RIDERSHIP.name).filter(
        period_filter | F.col("date_id").isNull()
    )
    return _materialize_and_append(
        target, RIDERSHIP, facts_df.join(existing_df, RIDERSHIP.id, "left_anti")
    )


def _materialize_and_append(
    target: LoadTarget, table: Table, df: DataFrame
) -> DataFrame:
    """Materialize ``df`` before appending it, because its lineage includes the target table."""
    staged_df = materialize_parquet(
        apply_types(apply_defaults(df, table, _utc_now()), table).select(*table.columns)
    )
    target.load(table, staged_df)
    return staged_df


class SplitLoadResult(NamedTuple):
    loaded: DataFrame
    rejected: DataFrame


def load_ridership_with_rejects(
    star: StarSchema, clean_path: str, reject_path: str
) -> SplitLoadResult:
    """Overwrite the clean table with valid rows and the reject table with the rest, plus status."""
    validated_df = materialize_parquet(ridership_statuses(star))
    return SplitLoadResult(
        write_parquet(
            validated_df.filter("status = 'loaded'").drop("status"), clean_path
        ),
        write_parquet(validated_df.filter("status <> 'loaded'"), reject_path),
    )


class CsvLoadResult(NamedTuple):
    rows: DataFrame
    skipped: int


def load_csv_records(
    records_df: DataFrame, table: Table, path: str, loaded_at: datetime | None = None
) -> CsvLoadResult:
    """Parse ``records_df(line_no, csv_line)`` against a table's schema and write it as Parquet.

    Values of the wrong type become null. Malformed records are skipped and counted in the same
    pass. Header rows are dropped without being counted.
    """
    observation = Observation()
    parsed_df = parse_csv_records(records_df, table).observe(
        observation, F.expr("count_if(NOT well_formed) AS bad")
    )
    conformed_df = apply_defaults(
        parsed_df.filter("well_formed"), table, loaded_at or _utc_now()
    )
    loaded_df = write_parquet(
        apply_types(conformed_df, table).select("line_no", *table.columns), path
    )
    skipped_count = observation.get["bad"]
    log.log(
        logging.WARNING if skipped_count else logging.INFO,
        "Skipped %d malformed records",
        skipped_count,
    )
    return CsvLoadResult(loaded_df, skipped_count)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
