"""Set-based validation of schema constraints, which file storage does not enforce."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.modelling.conform import (
    apply_types,
    normalize_nulls,
    parse_csv_records,
    cast_field,
)
from railhouse.operators.joins import skew_join
from railhouse.operators.rows import count_matches, union_all
from railhouse.schema import RIDERSHIP, STAR_TABLES, Field, Table
from railhouse.sources.tables import StarSchema

_VIOLATION_COLUMNS = ("column_name", "rule_name", "violations")


def column_rules(
    df: DataFrame, fields: Iterable[Field]
) -> dict[tuple[str, str], Column]:
    """Return violation predicates keyed by column and rule (required, length or type)."""
    rules = {}
    for field in fields:
        value = F.col(field.name)
        if field.required:
            rules[field.name, "required"] = value.isNull()
        if field.max_length:
            rules[field.name, "length"] = F.length(value) > field.max_length
        if df.schema[field.name].dataType.simpleString() != field.type:
            rules[field.name, "type"] = (
                value.isNotNull() & cast_field(df, field).isNull()
            )
    return rules


def column_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count violations of each column rule. ``df`` must contain the table's data fields."""
    return count_matches(df, column_rules(df, table.data_fields), _VIOLATION_COLUMNS)


def record_violations(records: DataFrame, table: Table) -> DataFrame:
    """Count violations of each column rule in raw CSV records.

    Malformed records are counted only under the ``shape`` rule.
    """
    df = parse_csv_records(records, table)
    well_formed = F.col("well_formed")
    rules = {
        rule: well_formed & cond
        for rule, cond in column_rules(df, table.data_fields).items()
    }
    return count_matches(
        df, {("csv_line", "shape"): ~well_formed, **rules}, _VIOLATION_COLUMNS
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``, ignoring keys that contain a null."""
    non_null = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    return (
        non_null.groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def key_violations(star: StarSchema) -> DataFrame:
    """Return all duplicate primary and unique key values, joining composite values with ``|``."""
    return union_all(
        find_duplicate_keys(star[table], key).select(
            F.lit(table.name).alias("table_name"),
            F.lit(",".join(key)).alias("key_columns"),
            F.concat_ws("|", *key).alias("key_value"),
            "row_count",
        )
        for table in STAR_TABLES
        for key in table.keys
    )


def rows_without_parent(
    df: DataFrame, foreign_key: Field, parents: StarSchema
) -> DataFrame:
    """Count rows with a null or orphaned foreign key, returning a single ``row_count`` row.

    Rows are pre-aggregated by key so that a hot key cannot skew the join.
    """
    return (
        df.groupBy(foreign_key.name)
        .count()
        .join(_parent_ids(foreign_key, parents), foreign_key.name, "left_anti")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"))
    )


def foreign_key_violations(star: StarSchema) -> DataFrame:
    """Count the rows that violate each foreign key. As in SQL, nulls are not violations."""
    return union_all(
        rows_without_parent(
            star[table].filter(F.col(key.name).isNotNull()), key, star
        ).select(
            F.lit(f"{table.name}.{key.name}").alias("relation"),
            F.col("row_count").alias("violations"),
        )
        for table in STAR_TABLES
        for key in table.foreign_keys
    )


def count_invalid_rows(
    df: DataFrame, table: Table, parents: StarSchema
) -> tuple[int, int]:
    """Return the total row count and the number of rows that violate any table constraint.

    Every row with a duplicate key is invalid. Foreign keys are checked against ``parents``.
    """
    is_invalid = F.col("_bad")
    has_violation = _any(column_rules(df, table.fields).values())
    checked = typed = apply_types(df.withColumn("_bad", has_violation), table)
    for key in table.keys:
        checked = (
            skew_join(checked, find_duplicate_keys(typed, key), key, "left")
            .withColumn("_bad", is_invalid | F.col("row_count").isNotNull())
            .drop("row_count")
        )
    counts = checked.groupBy("_bad", *(key.name for key in table.foreign_keys)).count()
    for key in table.foreign_keys:
        flagged = _flag_unknown_parent(counts, key, parents, "_unknown")
        counts = flagged.withColumn("_bad", is_invalid | F.col("_unknown"))
    total, failed = counts.agg(
        F.sum("count"), F.sum(F.when(is_invalid, F.col("count")))
    ).first()
    return total or 0, failed or 0


def ridership_statuses(star: StarSchema) -> DataFrame:
    """Return each distinct ridership row with a ``status``: its first violation, or ``loaded``.

    Otherwise valid rows are deduplicated by station, period and record type: the lowest id is
    marked ``loaded`` and higher ids are marked ``duplicate_key``.
    """
    df = normalize_nulls(star.ridership)
    rules = column_rules(df, RIDERSHIP.fields)

    def violates(rule: str) -> Column:
        return _any(cond for (_, name), cond in rules.items() if name == rule)

    checked = df.withColumn(
        "status",
        F.when(violates("required"), "missing_value").when(
            violates("length"), "too_long"
        ),
    )
    keys = (
        checked.filter("status IS NULL")
        .groupBy(*RIDERSHIP.unique)
        .agg(
            F.min(RIDERSHIP.id).alias("first_id"), F.max(RIDERSHIP.id).alias("last_id")
        )
    )
    for key in RIDERSHIP.foreign_keys:
        keys = _flag_unknown_parent(keys, key, star, f"unknown_{key.name}")
    status = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(F.col("unknown_station_id"), "unknown_station")
        .when(F.col("unknown_date_id"), "unknown_date")
        .when(F.col(RIDERSHIP.id) > F.col("first_id"), "duplicate_key")
        .otherwise("loaded")
    )
    # Join back only the keys with violations, which are usually few.
    invalid_keys = keys.filter(
        "unknown_station_id OR unknown_date_id OR last_id > first_id"
    )
    flagged = skew_join(checked.distinct(), invalid_keys, RIDERSHIP.unique, "left")
    return flagged.select(*df.columns, status.alias("status"))


def _any(conditions: Iterable[Column]) -> Column:
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def _parent_ids(foreign_key: Field, parents: StarSchema) -> DataFrame:
    return parents[foreign_key.parent].select(
        F.col(foreign_key.parent.id).alias(foreign_key.name)
    )


def _flag_unknown_parent(
    df: DataFrame, key: Field, parents: StarSchema, output_col: str
) -> DataFrame:
    parent_ids = _parent_ids(key, parents).withColumn("_known", F.lit(True))
    is_orphan = F.col(key.name).isNotNull() & F.col("_known").isNull()
    return (
        df.join(parent_ids, key.name, "left")
        .withColumn(output_col, is_orphan)
        .drop("_known")
    )
