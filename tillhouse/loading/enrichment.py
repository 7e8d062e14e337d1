"""Enrich transactions with customer and product attributes in both batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_total
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.schemas import CUSTOMER, PRODUCT, WIDE_LINE
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.tables import BY_YEAR, COMPRESSION_OPTIONS, TableSpec
from tillhouse.sources.warehouse import Warehouse

WIDE_LINES = TableSpec(
    "wide_lines", WIDE_LINE, partition_by=BY_YEAR, options=COMPRESSION_OPTIONS
)


def enrich_transactions(
    transactions: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add customer attributes, product attributes and `total_sales`, keeping one row per transaction.

    The lookups are independent: a null or unknown id leaves only that master table's columns null.
    """
    with_customer = lookup_join(
        transactions, customers.select(CUSTOMER.names), "customer_id"
    )
    enriched_df = lookup_join(
        with_customer,
        products.select(PRODUCT.names),
        "product_id",
        skew_of=transactions,
    )
    attribute_cols = [*CUSTOMER.names[1:], *PRODUCT.names[1:]]
    return enriched_df.select(
        *transactions.columns, *attribute_cols, line_total().alias("total_sales")
    )


def enrich_with_product(
    transactions: DataFrame, products: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Add the product's store and supplier, `known_product` and `total_sales`, keeping one row per transaction."""
    product_lookup = products.select(
        "product_id",
        "product_price",
        "store_id",
        "supplier_id",
        F.lit(True).alias("_found"),
    )
    return (
        lookup_join(transactions, product_lookup, "product_id", skew_of=skew_of)
        .withColumns(
            {"known_product": F.col("_found").isNotNull(), "total_sales": line_total()}
        )
        .drop("_found", "product_price")
    )


def backfill_wide_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich all booked order lines and overwrite the wide table with the result.

    No rows are filtered: lines with missing dates or unknown ids are left for downstream jobs to handle.
    """
    inputs = Inputs(spark, data_dir)
    with bounded_tasks(inputs.order_lines, TABLE_TASK_BYTES):
        wide_df = enrich_transactions(
            inputs.order_lines, inputs.customer_master, inputs.product_master
        )
        return Warehouse(spark, out)[WIDE_LINES].replace(wide_df)
