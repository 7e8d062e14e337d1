"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.pruning import build_range_filter
from tillhouse.sources.scratch import is_local_mode

ROWS_PER_BATCH = 1000
APPEND_ATTEMPTS = 3
_JDBC_CONF_PREFIX = "spark.tillhouse.jdbc."
_DATABASE_DROPPED_SQLSTATE = "08006"
# SQLSTATE codes for "table not found": Oracle, DB2, PostgreSQL, MySQL and H2, Derby, SQL Server.
_TABLE_NOT_FOUND_SQLSTATES = {"42000", "42704", "42P01", "42S02", "42X05", "S0002"}


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection `properties` (such as the user) and a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession, url: str) -> Database:
        """Create a `Database` for `url`, reading `connections` and JDBC properties from `spark.tillhouse.jdbc.*`."""
        conf_items = spark.conf.getAll.items()
        properties = {
            name.removeprefix(_JDBC_CONF_PREFIX): value
            for name, value in conf_items
            if name.startswith(_JDBC_CONF_PREFIX)
        }
        connections = int(properties.pop("connections", cls.connections))
        return cls(spark, url, properties, connections)

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the integer column `partition_column`."""
        with self._statement() as (statement, quote):
            quoted_column = f"{quote}{partition_column}{quote}"
            bounds = statement.executeQuery(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table}"
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        reader = self.spark.read.option("fetchsize", ROWS_PER_BATCH)
        return reader.jdbc(
            self.url,
            table,
            partition_column,
            lower_bound,
            upper_bound,
            self.connections,
            properties=dict(self.properties),
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, one transaction per task, creating the table if it is missing."""
        writer = df.write.options(
            batchsize=ROWS_PER_BATCH, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def append_once(self, df: DataFrame, table: str, key: Sequence[str]) -> None:
        """Idempotently insert the rows whose key is not yet in the table. `df` must be unique on `key`.

        A new table gets a unique index on the key; an existing table should already have one. If an
        executor is lost just after committing, the task retry violates the index, and the append is
        retried with only the rows that are still missing.
        """
        is_new_table = not self.has_table(table)
        if is_new_table:
            self.append(df.limit(0), table)
            with self._statement() as (statement, quote):
                index_columns = ", ".join(f"{quote}{name}{quote}" for name in key)
                statement.execute(
                    f"CREATE UNIQUE INDEX {table.rpartition('.')[2]}_key ON {table} ({index_columns})"
                )
        for attempt in range(1, APPEND_ATTEMPTS + 1):
            missing_df = (
                df if is_new_table and attempt == 1 else self._not_held(df, table, key)
            )
            try:
                self.append(
                    missing_df.repartitionByRange(
                        self.connections, *key
                    ).sortWithinPartitions(*key),
                    table,
                )
                return
            except Py4JJavaError:
                if attempt == APPEND_ATTEMPTS:
                    raise

    def copy_once(self, df: DataFrame, table: str, key: Sequence[str]) -> None:
        """Create a table from `df` unless it already exists. `df` must be unique on `key`.

        The marker table `<table>_copy` is created before the copy starts and gets one row when it finishes,
        so an interrupted copy can be distinguished from a complete table and resumed.
        """
        marker_table = f"{table}_copy"
        marker_df = self.spark.range(1, numPartitions=1).toDF("finished")
        if not self.has_table(table):
            self.append(marker_df.limit(0), marker_table)
        elif (
            not self.has_table(marker_table)
            or not self.read(marker_table, "finished").isEmpty()
        ):
            return
        self.append_once(df, table, key)
        self.append(marker_df, marker_table)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists. Unrelated errors, such as a lost connection, are re-raised."""
        with self._statement() as (statement, _):
            try:
                statement.executeQuery(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                    raise
                return False
            return True

    def _not_held(self, df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. A pushed-down range filter limits the keys fetched."""
        existing_keys_df = (
            self.read(table, key[0]).filter(build_range_filter(df, key[0])).select(*key)
        )
        return df.join(existing_keys_df, list(key), "left_anti")

    @contextmanager
    def _statement(self) -> Iterator[tuple]:
        """Yield a JDBC statement on a dedicated connection, along with the database's identifier quote string."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement, connection.getMetaData().getIdentifierQuoteString().strip()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database and drop it on exit. No port is opened.

    The database is visible only to the driver process, so it can replace a real database only in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; pass the address of a shared one"
        )
    java = spark.sparkContext._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database.configured(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise
