"""The retail chain's source tables, read with explicit schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas


class Inputs:
    """Source tables stored under `data_dir` as `<name>.parquet`, each a single file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            f"{self._data_dir}/{table_name}.parquet"
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """Booked transactions, one row per order_id and line_no."""
        return self._read("order_lines", schemas.ORDER_LINE)

    @cached_property
    def transaction_feed(self) -> DataFrame:
        """Transactions waiting to be loaded. Rows that share an arrival_no are redeliveries."""
        return self._read("transaction_feed", schemas.FEED)

    @cached_property
    def product_master(self) -> DataFrame:
        """Product catalogue, one row per product_id. Price, store and supplier are product attributes."""
        return self._read("product_master", schemas.PRODUCT)

    @cached_property
    def product_staging(self) -> DataFrame:
        """Staged catalogue changes, one row per stage_no, with prices as unparsed strings."""
        return self._read("product_staging", schemas.STAGED_PRODUCT)

    @cached_property
    def customer_master(self) -> DataFrame:
        """Customer master data, one row per customer_id."""
        return self._read("customer_master", schemas.CUSTOMER)

    @cached_property
    def transaction_csv(self) -> DataFrame:
        """Archived transaction CSV files, one row per line."""
        return self._read("transaction_csv", schemas.ARCHIVED_LINE)

    @cached_property
    def product_csv(self) -> DataFrame:
        """Archived product CSV exports, one row per line."""
        return self._read("product_csv", schemas.ARCHIVED_LINE)

    @cached_property
    def customer_csv(self) -> DataFrame:
        """Archived customer CSV exports, one row per line."""
        return self._read("customer_csv", schemas.ARCHIVED_LINE)
