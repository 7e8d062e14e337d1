"""Build a queryable warehouse from product, customer and transaction source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.masters import (
    CUSTOMER_EXPORT,
    CUSTOMER_MASTER,
    PRODUCT_EXPORT,
    PRODUCT_MASTER,
    load_master,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.reports.stores import publish_scorecard
from tillhouse.schemas import TRANSACTION
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import replay_deliveries, restore_deliveries
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.rebuild import build_star
from tillhouse.star.sales import BookedSales
from tillhouse.streaming.loaders import load_transaction_files


def build_warehouse(
    product_dir: str,
    customer_dir: str,
    transactions: Inbox,
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Load both master tables, stream in transactions, rebuild the star schema, and return the scorecard view.

    A failed stage raises, and the pipeline is safe to rerun: the master tables and star schema are overwritten,
    and the stream resumes with unprocessed files. With `strict`, an invalid record fails the run.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_master(PRODUCT_EXPORT, product_dir, warehouse, strict),
        lambda: load_master(CUSTOMER_EXPORT, customer_dir, warehouse, strict),
    )
    products = warehouse[PRODUCT_MASTER].read()
    customers = warehouse[CUSTOMER_MASTER].read()
    orders = load_transaction_files(
        transactions, customers, products, warehouse, strict
    )
    order_lines = orders.select(*TRANSACTION.names, F.lit(1).alias("line_no"))
    return publish_scorecard(
        build_star(BookedSales(order_lines, products), customers, warehouse)
    )


def build_warehouse_from_files(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Build a warehouse from product, customer and transaction files, and return its store scorecard."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    with bounded_tasks(inputs.transaction_csv, TABLE_TASK_BYTES), ScratchDir(
        spark
    ) as landing:
        product_dir, customer_dir, transactions = run_concurrently(
            spark,
            lambda: restore_deliveries(
                inputs.product_csv, PRODUCT_EXPORT.fields, landing / "products"
            ),
            lambda: restore_deliveries(
                inputs.customer_csv, CUSTOMER_EXPORT.fields, landing / "customers"
            ),
            lambda: replay_deliveries(
                inputs.transaction_csv,
                TRANSACTION.names,
                warehouse.inbox("transaction_csv"),
            ),
        )
        return build_warehouse(
            product_dir, customer_dir, transactions, warehouse, strict
        )
