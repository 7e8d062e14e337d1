"""Register persisted tables and report views in the catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INT, schema
from tillhouse.sources.files import Location
from tillhouse.sources.tables import Table

_HOME_PROPERTY = "tillhouse.home"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def qualified_name(*names: str) -> str:
    """Return the quoted SQL identifier for a database or a database-qualified table."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def register_tables(database: str, location: Location, tables: Iterable[Table]) -> None:
    """Register or update persisted tables, in the given order, as typed external tables in a catalog database.

    Each committed write is a partition of the extra `write` column, so appends become visible atomically and
    views need not be redefined. No data is copied or deleted. A missing database is created at `location`.
    """
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)} LOCATION {_quote_path(location)}"
    )
    for table in tables:
        _register_table(location.spark, database, table)


def _register_table(spark: SparkSession, database: str, table: Table) -> None:
    if table.spec.key and len(table.folders()) > 1:
        raise ValueError(
            f"{table.spec.name} has upserts, and must be compacted before it can be registered"
        )
    name = qualified_name(database, table.spec.name)
    partitions = _list_partitions(table)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it could delete its data"
            )
        if (
            dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_HOME_PROPERTY)
            == table.location.absolute()
        ):
            registered_partitions = {
                row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
            }
            if registered_partitions <= partitions:
                _add_partitions(spark, name, table, partitions - registered_partitions)
                return

    # Build the new table under a staging name so that queries never see a partially registered table.
    staging_name = qualified_name(database, f"{table.spec.name}_{uuid4().hex}")
    partition_columns = ["write", *table.spec.partition_by]
    ddl = schema(table.spec.schema, **dict.fromkeys(partition_columns, INT)).toDDL()
    location = _quote_path(table.location)
    spark.sql(
        f"CREATE TABLE {staging_name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partition_columns)}) "
        f"LOCATION {location} TBLPROPERTIES ('{_HOME_PROPERTY}' = {location})"
    )
    _add_partitions(spark, staging_name, table, partitions)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def _list_partitions(table: Table) -> set[str]:
    """Return the table's leaf partition directories as relative paths, such as `write=2/year=2019`."""
    folders = table.folders()
    for column in table.spec.partition_by:
        folders = [
            folder / name
            for folder in folders
            for name in folder.names()
            if name.startswith(f"{column}=")
        ]
    return {folder.path.removeprefix(f"{table.location.path}/") for folder in folders}


def _add_partitions(
    spark: SparkSession, name: str, table: Table, partitions: set[str]
) -> None:
    specs = {
        path: path.replace("/", ", ").replace("__HIVE_DEFAULT_PARTITION__", "null")
        for path in partitions
    }
    if clauses := [
        f"PARTITION ({specs[path]}) LOCATION {_quote_path(table.location / path)}"
        for path in partitions
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")


def _quote_path(location: Location) -> str:
    """Return the absolute path as a SQL literal; the catalog would resolve a relative one against its own location."""
    return "'" + location.absolute().replace("\\", "\\\\").replace("'", "\\'") + "'"
