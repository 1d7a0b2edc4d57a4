"""Conform source data to a table's schema: normalise nulls, cast types and apply defaults."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.functions.text import parse_csv_fields, null_if_missing, parse_as
from railhouse.operators.rows import repartition_small_input, with_columns_once
from railhouse.schema import AUDIT_FIELDS, Field, Table


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace empty strings, ``nan``, ``NaN`` and floating-point NaN with null."""
    cleaned = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            cleaned[name] = null_if_missing(F.col(name))
        elif data_type in ("float", "double"):
            cleaned[name] = F.when(~F.isnan(name), F.col(name))
    return df.withColumns(cleaned)


def apply_defaults(df: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Add missing table columns with their default values. Explicit nulls are preserved.

    Audit columns default to ``loaded_at``, a naive UTC datetime.
    """

    def default_column(field: Field) -> Column:
        value = loaded_at.isoformat() if field in AUDIT_FIELDS else field.default
        return F.lit(value).cast(field.type)

    existing = df.columns
    return df.withColumns(
        {f.name: default_column(f) for f in table.fields if f.name not in existing}
    )


def cast_field(df: DataFrame, field: Field) -> Column:
    """Cast the field's column to its declared type. Values that cannot be cast become null."""
    source_type = df.schema[field.name].dataType.simpleString()
    if source_type == field.type:
        return F.col(field.name)
    if source_type == "string":
        return parse_as(F.col(field.name), field.type)
    return F.col(field.name).try_cast(field.type)


def apply_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types, leaving other columns unchanged."""
    return df.withColumns({field.name: cast_field(df, field) for field in table.fields})


def parse_csv_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse the CSV records in ``csv_line`` into the table's data fields, as strings.

    Header rows are dropped and missing values become null. A record with the wrong field count or
    invalid quoting has ``well_formed`` set to false and all of its fields set to null.
    """
    line = F.col("csv_line")
    id_header = re.escape(table.id)
    data_rows = repartition_small_input(records).filter(
        ~line.rlike(rf'\A(?:{id_header}|"{id_header}")(?:,|\z)')
    )
    parsed = with_columns_once(
        data_rows, {"_fields": parse_csv_fields(line, len(table.data_fields))}
    )
    return parsed.select(
        *records.columns,
        F.col("_fields").isNotNull().alias("well_formed"),
        *(
            null_if_missing(F.get("_fields", index)).alias(field.name)
            for index, field in enumerate(table.data_fields)
        ),
    )
