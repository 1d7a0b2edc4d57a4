"""Catalog and JDBC load targets for the star schema."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from railhouse.schema import STAR_TABLES, Table
from railhouse.scratch import unique_name
from railhouse.sources import ddl
from railhouse.sources.catalog import CatalogDatabase
from railhouse.sources.database import JdbcDatabase
from railhouse.sources.tables import TableSource

log = logging.getLogger(__name__)


class LoadTarget(TableSource, Protocol):
    def reset(self) -> None:
        """Drop and recreate the six tables and the reporting views."""

    def load(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to a table atomically; raise ``RowsRejectedError`` if rows are rejected."""


@dataclass(frozen=True)
class CatalogTarget:
    """Loads into managed Parquet tables. Files are committed only after all write tasks succeed."""

    database: CatalogDatabase

    def read(self, name: str) -> DataFrame:
        return self.database.read(name)

    def reset(self) -> None:
        self.database.create()
        for table in STAR_TABLES:
            self.database.create_table(table)
        for name, query in ddl.view_queries(
            ddl.SPARK, f"`{self.database.name}`."
        ).items():
            view = self.database.qualified(name)
            self.database.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def load(self, table: Table, df: DataFrame) -> None:
        df.select(*table.columns).write.insertInto(self.database.qualified(table.name))


@dataclass(frozen=True)
class JdbcTarget:
    """Loads into relational database tables with enforced constraints."""

    database: JdbcDatabase

    def read(self, name: str) -> DataFrame:
        return self.database.read(name)

    def reset(self) -> None:
        self.database.create_if_missing()
        views = ddl.view_queries(ddl.detect_dialect(self.database.url))
        for name in sorted(ddl.view_queries(ddl.Dialect()).keys() - views.keys()):
            log.warning(
                "This database cannot express the view %s, so it is left out", name
            )
        existing = self.database.table_names()
        self.database.execute(
            [
                *(f"DROP VIEW {name}" for name in views if name in existing),
                *(
                    f"DROP TABLE {t.name}"
                    for t in reversed(STAR_TABLES)
                    if t.name in existing
                ),
                *(ddl.create_table_statement(table) for table in STAR_TABLES),
                *(f"CREATE VIEW {name} AS {query}" for name, query in views.items()),
            ]
        )

    def load(self, table: Table, df: DataFrame) -> None:
        """Write to a staging table in parallel, then insert into the target in one transaction.

        A task retried after its commit stages its rows twice, so ``DISTINCT`` deduplicates them.
        """
        staging = unique_name("staging")
        columns = ", ".join(map(ddl.column_name, table.fields))
        casts = ", ".join(
            f'CAST("{f.name}" AS {ddl.column_type(f)})' for f in table.fields
        )
        try:
            self.database.write(staging, df.select(*table.columns))
            self.database.execute(
                [
                    f"INSERT INTO {table.name} ({columns}) SELECT DISTINCT {casts} FROM {staging}"
                ]
            )
        finally:
            if staging in self.database.table_names():
                self.database.execute([f"DROP TABLE {staging}"])
