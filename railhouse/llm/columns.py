"""Shared helpers for corpus operators: text sanitisation, join keys and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 53


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with existing columns, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, result: Column, **fields: str) -> DataFrame:
    """Compute a struct once, and add or replace a column for each ``field=column name``."""
    temp_column = unique_column_name(df, "_result")
    columns = {name: F.col(temp_column)[field] for field, name in fields.items()}
    return df.withColumn(temp_column, result).withColumns(columns).drop(temp_column)


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Return a composite key of two non-null longs for joining results back to their documents.

    The id prevents duplicate texts from forming a hot key. The text hash distinguishes rows with
    duplicate or null ids.
    """
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("key_id"),
        F.xxhash64(sanitize_text(text_column)).alias("key_hash"),
    ]


def with_document_key(
    documents: DataFrame, id_column: str, text_column: str
) -> tuple[DataFrame, list[str]]:
    """Add the ``document_key`` columns under unused names, and return the DataFrame and names."""
    key_columns = [
        unique_column_name(documents, name) for name in ("key_id", "key_hash")
    ]
    return (
        documents.withColumns(
            dict(zip(key_columns, document_key(id_column, text_column)))
        ),
        key_columns,
    )


def bounded_sample(df: DataFrame, limit: int, *keys: str | Column) -> DataFrame:
    """Deterministically sample at most ``limit`` rows for model fitting, by a hash of ``keys``.

    Pre-filtering on the hash leaves about twice that many rows for the final sort, regardless of
    the number of partitions.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_HASH_BUCKETS))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(bucket < int(fraction * _HASH_BUCKETS)).orderBy(bucket).limit(limit)
    )
