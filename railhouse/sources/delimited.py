"""Readers and writers for round-tripping delimited text.

Quoting follows RFC 4180. Delimiters, quotes, backslashes, line breaks and leading or trailing
spaces in a value are preserved, as are microseconds. Null is written as an empty field, so empty
strings read back as null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from railhouse.functions.text import parse_as
from railhouse.scratch import materialize_parquet
from railhouse.sources.filesystem import Folder, replacing

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
ROWS_PER_FILE = 500_000

_NUMERIC_TYPES = ("bigint", "double")


@dataclass(frozen=True)
class TextFormat:
    """Format settings for delimited files.

    A ``line_end`` of None auto-detects line endings per file, which suits external files but does
    not preserve carriage returns inside values.
    """

    header: bool = True
    separator: str = ","
    null_text: str = ""
    line_end: str | None = "\n"

    def options(self) -> dict[str, str]:
        """Return the options shared by Spark's CSV reader and writer."""
        return {
            "header": str(self.header).lower(),
            "sep": self.separator,
            "nullValue": self.null_text,
            "escape": '"',
            "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            **({"lineSep": self.line_end} if self.line_end else {}),
        }

    def strict_options(self) -> dict[str, str]:
        """Return reader options that fail on malformed records instead of producing nulls."""
        return {**self.options(), "mode": "FAILFAST"}

    def write_options(self) -> dict[str, str]:
        return {
            **self.options(),
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
            "maxRecordsPerFile": str(ROWS_PER_FILE),
        }


WITH_HEADER = TextFormat()
WITHOUT_HEADER = TextFormat(header=False)
ANY_LINE_END = TextFormat(line_end=None)


def write_delimited(
    rows: DataFrame, path: str, layout: TextFormat = WITH_HEADER
) -> DataFrame:
    """Overwrite ``path`` with ``rows`` and return a DataFrame that reads the new files."""
    # In single-column output, an unquoted empty field is a blank line, which readers skip.
    is_single_column = len(rows.columns) == 1
    replacing(rows, path).options(**layout.write_options()).csv(
        path, quoteAll=is_single_column
    )
    return read_delimited(rows.sparkSession, path, rows.schema, layout)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, layout: TextFormat = WITH_HEADER
) -> DataFrame:
    """Read files with an explicit schema, failing on a header mismatch or a malformed record.

    Booleans may be written ``true``/``false`` or ``t``/``f``. Spark's reader would turn the short
    forms into nulls, so boolean columns are read as strings and parsed afterwards.
    """
    bool_cols = [field.name for field in schema if field.dataType == BooleanType()]
    read_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in bool_cols else f.dataType)
            for f in schema
        ]
    )

    def parse_boolean(name: str) -> Column:
        parse_error = F.raise_error(
            F.concat(F.col(name), F.lit(f" in {name} is not a flag"))
        )
        parsed = parse_as(F.col(name), "boolean")
        return F.when(F.col(name).isNotNull(), F.coalesce(parsed, parse_error))

    reader = spark.read.schema(read_schema).options(
        **layout.strict_options(), enforceSchema="false"
    )
    return reader.csv(path).withColumns(
        {name: parse_boolean(name) for name in bool_cols}
    )


def count_record_fields(spark: SparkSession, path: str, layout: TextFormat) -> int:
    """Return the number of fields in the folder's first record, or 0 if it has no records."""
    has_files = any(
        not name.startswith(("_", ".")) for name in Folder(spark, path).names()
    )
    return (
        len(spark.read.options(**layout.options()).csv(path).columns)
        if has_files
        else 0
    )


def read_with_inferred_schema(
    spark: SparkSession, path: str, row_id_col: str = "file_row"
) -> DataFrame:
    """Parse CSV files with a header once, materialize them as Parquet, and infer numeric types.

    Adds ``row_id_col``, which increases in record order within each file. Files are split across
    tasks unless any line has an unbalanced quote, since a split could then begin inside a value.
    """
    has_unbalanced_quote = (
        F.length("value") - F.length(F.replace("value", F.lit('"')))
    ) % 2 == 1
    is_multiline = not spark.read.text(path).filter(has_unbalanced_quote).isEmpty()
    options = ANY_LINE_END.options() | {"multiLine": str(is_multiline).lower()}
    csv_df = spark.read.options(**options, enforceSchema="false").csv(path)

    temp_cols = [f"cell_{i}" for i in range(len(csv_df.columns))]
    raw_df = materialize_parquet(
        csv_df.toDF(*temp_cols).withColumn(row_id_col, F.monotonically_increasing_id())
    )

    def infer_type(name: str) -> Column:
        can_cast = {
            dtype: F.count(F.col(name).try_cast(dtype)) == F.count(name)
            for dtype in _NUMERIC_TYPES
        }
        return F.coalesce(
            *(F.when(can_cast[dtype], dtype) for dtype in _NUMERIC_TYPES),
            F.lit("string"),
        )

    inferred_types = raw_df.select(*map(infer_type, temp_cols)).first()
    typed_cols = (
        F.col(name).cast(dtype) for name, dtype in zip(temp_cols, inferred_types)
    )
    return raw_df.select(*typed_cols, row_id_col).toDF(*csv_df.columns, row_id_col)


@dataclass(frozen=True)
class CsvFolder:
    """A folder with one directory ``<table>`` or one file ``<table>.csv`` per table.

    Columns are named by the header and read as strings, so that a load can report type errors.
    """

    spark: SparkSession
    path: str
    layout: TextFormat = ANY_LINE_END

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.options(**self.layout.options(), enforceSchema="false")
        is_single_file = Folder(self.spark, self.path).is_file(f"{name}.csv")
        return reader.csv(
            f"{self.path}/{name}.csv" if is_single_file else f"{self.path}/{name}"
        )
