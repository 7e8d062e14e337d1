"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.specs import spec_sql

SOURCE_TABLES = {
    "order_lines": schemas.ORDER_LINE,
    "transaction_feed": schemas.FEED,
    "product_master": schemas.PRODUCT,
    "product_staging": schemas.STAGED_PRODUCT,
    "customer_master": schemas.CUSTOMER,
    "transaction_csv": schemas.ARCHIVED_LINE,
    "product_csv": schemas.ARCHIVED_LINE,
    "customer_csv": schemas.ARCHIVED_LINE,
}

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def sample_dir(scale: str) -> str:
    """Return the sample dataset directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_sources(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet and return their directory. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_TABLES.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def product(
    product_id: int,
    price: str | None = "1.00",
    store: int | None = 1,
    supplier: int | None = 1,
) -> tuple:
    """Build a `product_master` row."""
    amount = None if price is None else Decimal(price)
    return (
        product_id,
        f"Product {product_id}",
        amount,
        f"Supplier {supplier}",
        store,
        f"Store {store}",
        supplier,
    )


def make_order_line(
    order_id: int,
    order_date: str | None,
    product_id: int,
    quantity: int = 1,
    customer: int = 1,
    line_no: int = 1,
) -> tuple:
    """Build an `order_lines` row."""
    return (
        order_id,
        order_date and date.fromisoformat(order_date),
        product_id,
        quantity,
        customer,
        1,
        line_no,
    )


def make_feed_row(
    arrival_no: int, order_line: tuple, received_at: str = "2021-01-01 12:00"
) -> tuple:
    """Build a `transaction_feed` row."""
    return arrival_no, datetime.fromisoformat(received_at), *order_line


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [_hashable(row) for row in df.collect()]


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(collect_tuples(df))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return [_hashable(row) for row in connect(data_dir).execute(sql).fetchall()]


def assert_matches_spec(result: DataFrame, spec_name: str, data_dir: str) -> None:
    assert_rows_match_spec(result.dtypes, result.collect(), spec_name, data_dir)


def assert_rows_match_spec(
    columns: list[tuple[str, str]],
    rows: Iterable[Sequence],
    spec_name: str,
    data_dir: str,
) -> None:
    """Assert that column names, types and rows match the named SQL spec, ignoring row order."""
    cursor = connect(data_dir).execute(spec_sql(spec_name))
    expected_dtypes = [
        (column[0], str(column[1]).lower()) for column in cursor.description
    ]
    assert columns == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for column, dtype in expected_dtypes
    ]
    assert_same_rows(
        [_hashable(row) for row in rows], [_hashable(row) for row in cursor.fetchall()]
    )


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    actual_counts = Counter(map(_exact_match_key, actual))
    expected_counts = Counter(map(_exact_match_key, expected))
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"
    if any(isinstance(value, float) for row in expected for value in row):
        expected_by_key = {_exact_match_key(row): row for row in expected}
        for row in actual:
            expected_row = expected_by_key[_exact_match_key(row)]
            float_pairs = (
                (a, b) for a, b in zip(row, expected_row) if isinstance(a, float)
            )
            assert all(
                math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9) for a, b in float_pairs
            ), f"{row} is not {expected_row}"


def _exact_match_key(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def _hashable(row: Sequence) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)
