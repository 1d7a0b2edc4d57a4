"""Relational database access over JDBC."""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from railhouse.schema import TABLES_BY_NAME

_POSTGRESQL_URL = re.compile(r"(jdbc:postgresql://[^/]+/)([\w-]+)(\?.*|)")

# The SQLSTATE classes "data exception" and "integrity constraint violation".
_DATA_ERROR_STATES = ("22", "23")


class RowsRejectedError(RuntimeError):
    """The database rolled back a statement because of invalid data or a constraint violation."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database connection; ``properties`` holds the user, password and other JDBC settings.

    Up to ``connections`` tasks read or write a table concurrently, in batches of ``batch_rows``.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    batch_rows: int = 10_000

    def read(self, name: str) -> DataFrame:
        """Read a table. Star schema tables are read in parallel, partitioned by primary key range.

        Filters on the result are pushed down to the database.
        """
        table = TABLES_BY_NAME.get(name)
        return self.query(f"SELECT * FROM {name}", split_by=table.id if table else None)

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database and return the result with lowercase column names.

        ``split_by`` is an optional integer partition column; each connection fetches one range.
        """
        partition_options = {}
        if split_by and self.connections > 1:
            bounds_sql = f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM ({sql}) bounded"
            lower_bound, upper_bound = self._fetch(bounds_sql).first()
            if lower_bound is not None:
                partition_options = {
                    "partitionColumn": split_by,
                    "lowerBound": lower_bound,
                    "upperBound": upper_bound,
                    "numPartitions": self.connections,
                }
        return self._fetch(sql, **partition_options)

    def write(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a new table. Each task commits independently."""
        options = {"batchsize": self.batch_rows, "numPartitions": self.connections}
        df.write.options(**options).jdbc(
            self.url, name, properties=dict(self.properties)
        )

    def execute(self, statements: Iterable[str], transaction: bool = True) -> None:
        """Execute SQL statements, in a single transaction by default."""
        with self._connection() as connection:
            connection.setAutoCommit(not transaction)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                if transaction:
                    connection.commit()
            except Py4JJavaError as error:
                if self._blames_the_data(error.java_exception):
                    raise RowsRejectedError(
                        error.java_exception.getMessage()
                    ) from error
                raise
            finally:
                if transaction:
                    connection.rollback()

    def create_if_missing(self) -> None:
        """Create a Derby or PostgreSQL database if missing. Other databases must already exist."""
        if self.url.startswith("jdbc:derby:"):
            replace(self, url=f"{self.url};create=true").execute([])
        elif url_match := _POSTGRESQL_URL.fullmatch(self.url):
            server, name, options = url_match.groups()
            maintenance_db = replace(self, url=f"{server}postgres{options}")
            exists_sql = f"SELECT datname FROM pg_database WHERE datname = '{name}'"
            if maintenance_db.query(exists_sql).isEmpty():
                maintenance_db.execute([f'CREATE DATABASE "{name}"'], transaction=False)

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables and views in the connection's schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            tables = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            names = set()
            while tables.next():
                names.add(tables.getString("TABLE_NAME").lower())
            return names

    def _blames_the_data(self, exception) -> bool:
        gateway = self.spark.sparkContext._gateway
        is_sql_error = is_instance_of(gateway, exception, "java.sql.SQLException")
        return is_sql_error and (exception.getSQLState() or "").startswith(
            _DATA_ERROR_STATES
        )

    def _fetch(self, sql: str, **options) -> DataFrame:
        reader = self.spark.read.options(
            fetchsize=self.batch_rows, preferTimestampNTZ=True, **options
        )
        df = reader.jdbc(self.url, f"({sql}) fetched", properties=dict(self.properties))
        return df.toDF(*(name.lower() for name in df.columns))

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        java_properties = java.util.Properties()
        for key, value in self.properties.items():
            java_properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, java_properties)
        try:
            yield connection
        finally:
            connection.close()
