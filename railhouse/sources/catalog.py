"""Database and table management in the Spark catalog."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from railhouse.operators.rows import report_frame
from railhouse.schema import Field, Table
from railhouse.scratch import scratch_folder, unique_name
from railhouse.sources.delimited import TextFormat, count_record_fields
from railhouse.sources.filesystem import Folder

DICTIONARY_SCHEMA = "table_name string, column_name string, column_no int, data_type string, column_comment string"
_TEXT_SUFFIX = "_text"


@dataclass(frozen=True)
class CatalogDatabase:
    """Reads, creates and maintains the tables of one catalog database.

    ``location`` is the root path for managed tables, and applies only when the database is
    created. It defaults to Spark's warehouse directory.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def qualified(self, table: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def create(self) -> None:
        """Create the database if it does not exist."""
        location_clause = (
            f" LOCATION {_quote_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)}{location_clause}"
        )

    def drop(self) -> None:
        """Drop the database and its tables. External table files are not deleted."""
        self.spark.sql(
            f"DROP DATABASE IF EXISTS {_quote_identifier(self.name)} CASCADE"
        )

    def drop_table(self, name: str) -> None:
        """Drop the table or view if it exists."""
        if self.has_table(name):
            object_type = "VIEW" if self._is_view(name) else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")

    def create_table(
        self,
        table: Table,
        location: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace a table, including its table and column comments.

        With a ``location``, create an external table over the existing files, leaving them as is.
        """
        if location:
            folder = Folder(self.spark, location)
            if not folder.exists():
                raise FileNotFoundError(
                    f"There are no files for {table.name} at {location}"
                )
            # The catalog would resolve a relative path against the database location.
            location = folder.absolute_path
        self.drop_table(table.name)
        options_sql = ", ".join(
            f"{key} {_quote_literal(value)}" for key, value in (options or {}).items()
        )
        clauses = [
            f"CREATE TABLE {self.qualified(table.name)} ({_column_definitions(table.fields)})",
            f"USING {file_format}",
            f"OPTIONS ({options_sql})" if options_sql else "",
            f"LOCATION {_quote_literal(location)}" if location else "",
            f"COMMENT {_quote_literal(table.comment)}",
        ]
        self.spark.sql(" ".join(clauses))

    def create_text_table(
        self, table: Table, location: str, layout: TextFormat
    ) -> None:
        """Create a typed external table over delimited files.

        Reads fail on malformed records, unless the files omit the audit columns: Spark only allows
        missing fields in PERMISSIVE mode, which accepts every malformed record.

        Spark's CSV reader parses only ``true`` and ``false`` as booleans. Files with other values,
        such as ``t`` and ``f``, get a typed view over a backing table, ``<name>_text``, that
        declares the boolean columns as strings.
        """
        omits_audit = count_record_fields(self.spark, location, layout) == len(
            table.data_fields
        )
        options = layout.options() if omits_audit else layout.strict_options()
        bool_cols = [field.name for field in table.fields if field.type == "boolean"]
        raw_fields = tuple(
            replace(f, type="string") if f.name in bool_cols else f
            for f in table.fields
        )
        backing_table = replace(
            table, name=table.name + _TEXT_SUFFIX, fields=raw_fields
        )
        if self._has_other_flags(backing_table, bool_cols, location, layout):
            self.create_table(backing_table, location, "csv", options)
            self._create_typed_view(table)
            return
        was_view = self._stored_name(table.name) == backing_table.name
        self.create_table(table, location, "csv", options)
        if was_view:
            self.drop_table(backing_table.name)

    def save(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Save ``df`` as a managed Parquet table, overwriting any existing table."""
        writer = df.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))

    def add_columns(self, name: str, fields: Iterable[Field]) -> None:
        """Add any missing fields as nullable columns, without rewriting existing data."""
        existing = self._fields(name)
        missing = [
            field for field in fields if field.name not in {f.name for f in existing}
        ]
        if not missing:
            return
        table = self._stored(name)
        self.spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({_column_definitions(missing)})"
        )
        provider_df = self.spark.sql(f"DESCRIBE EXTENDED {table}").filter(
            "col_name = 'Provider'"
        )
        if provider_df.first().data_type == "csv":
            # Existing records now have fewer fields than the table schema, which FAILFAST mode
            # would reject.
            self.spark.sql(
                f"ALTER TABLE {table} SET SERDEPROPERTIES ('mode' = 'PERMISSIVE')"
            )
            self.spark.catalog.refreshTable(table)
        if self._is_view(name):
            comment = self.spark.catalog.getTable(table).description
            self._create_typed_view(Table(name, comment, (*existing, *missing)))

    def refresh(self, name: str) -> None:
        """Discover externally added files and partitions, and compute table statistics."""
        catalog = self.spark.catalog
        table = self._stored(name)
        if any(column.isPartition for column in catalog.listColumns(table)):
            catalog.recoverPartitions(table)
        catalog.refreshTable(table)
        self.spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")

    def read_afresh(self, name: str) -> DataFrame:
        """Read a table after invalidating the session's cached file listing."""
        self.spark.catalog.refreshTable(self._stored(name))
        return self.read(name)

    def data_dictionary(self) -> DataFrame:
        """Return one row per column of every table and view, excluding ``_text`` backing tables."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name)}"
        ).collect()
        names = {row.tableName for row in tables if not row.isTemporary}
        typed_views = [
            n for n in names if n + _TEXT_SUFFIX in names and self._is_view(n)
        ]
        columns = [
            (name, field.name, position, field.type, field.comment)
            for name in sorted(names - {view + _TEXT_SUFFIX for view in typed_views})
            for position, field in enumerate(self._fields(name), start=1)
        ]
        return report_frame(self.spark, columns, DICTIONARY_SCHEMA)

    def _fields(self, name: str) -> list[Field]:
        schema = self.read(name).schema
        return [
            Field(f.name, f.dataType.simpleString(), f.metadata.get("comment"))
            for f in schema
        ]

    def _has_other_flags(
        self,
        backing_table: Table,
        bool_cols: list[str],
        location: str,
        layout: TextFormat,
    ) -> bool:
        if not bool_cols or not Folder(self.spark, location).exists():
            return False
        reader = self.spark.read.schema(
            _column_definitions(backing_table.fields)
        ).options(**layout.options())
        is_nonstandard = " OR ".join(
            f"lower({col}) NOT IN ('true', 'false')" for col in bool_cols
        )
        return not reader.csv(location).filter(is_nonstandard).isEmpty()

    def _create_typed_view(self, table: Table) -> None:
        self.drop_table(table.name)
        columns = ", ".join(
            f"{f.name} COMMENT {_quote_literal(f.comment)}" for f in table.fields
        )
        casts = ", ".join(
            f"cast({f.name} AS {f.type}) AS {f.name}" for f in table.fields
        )
        self.spark.sql(
            f"CREATE VIEW {self.qualified(table.name)} ({columns}) COMMENT {_quote_literal(table.comment)} "
            f"AS SELECT {casts} FROM {self.qualified(table.name + _TEXT_SUFFIX)}"
        )

    def _stored(self, name: str) -> str:
        return self.qualified(self._stored_name(name))

    def _stored_name(self, name: str) -> str:
        """Return the physical table name, resolving a typed view to its backing table."""
        return (
            name + _TEXT_SUFFIX
            if self.has_table(name) and self._is_view(name)
            else name
        )

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"


def scratch_database(spark: SparkSession) -> CatalogDatabase:
    """Return a database handle with a unique name and scratch location, without creating it."""
    return CatalogDatabase(
        spark, unique_name("railhouse"), scratch_folder(spark, "database")
    )


def _column_definitions(fields: Iterable[Field]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.type} COMMENT {_quote_literal(field.comment)}"
        for field in fields
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
