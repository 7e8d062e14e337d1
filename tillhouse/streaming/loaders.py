"""Streaming loaders that enrich and append transaction files and feed rows as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null, any_of, first_matching_label
from tillhouse.functions.money import over_line_limit
from tillhouse.loading.admission import (
    get_booked_keys,
    deduplicate_line_keys,
    get_new_arrivals,
)
from tillhouse.loading.enrichment import enrich_transactions
from tillhouse.loading.transactions import parse_transactions
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.schemas import (
    BIGINT,
    CUSTOMER,
    FEED,
    LINE_KEY,
    NAME_COLUMNS,
    PRICE,
    PRODUCT,
    REJECTED_LINE,
    TEXT,
    TRANSACTION,
    WAREHOUSE_NAME_LIMIT,
    WIDE_LINE,
    schema,
)
from tillhouse.sources.database import Database
from tillhouse.sources.deliveries import (
    fail_on_rejects,
    read_lines,
    reject_duplicate_keys,
    stage_lines,
)
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import replay_deliveries
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import COMPRESSION_OPTIONS, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import FEED_FILES, StreamRun, sync_feed_inbox

WIDE_ORDERS = TableSpec(
    "wide_orders",
    schema(TRANSACTION, CUSTOMER, PRODUCT, total_sales=PRICE),
    options=COMPRESSION_OPTIONS,
)
REJECTED_ORDERS = TableSpec("order_quarantine", REJECTED_LINE)
WIDE_FEED = TableSpec("wide_feed", schema(FEED, WIDE_LINE))
UNIQUE_LINES = TableSpec(
    "unique_lines", schema(FEED, status=TEXT, loaded_arrival_no=BIGINT)
)
REJECTED_LINES = TableSpec("line_quarantine", UNIQUE_LINES.schema)


def _validate_orders(
    customers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Parse and enrich lines, setting `reason` on those that are invalid or exceed the wide table's column limits."""
    limit_violation = first_matching_label(
        too_long=any_of(F.length(name) > WAREHOUSE_NAME_LIMIT for name in NAME_COLUMNS),
        overflow=over_line_limit("total_sales"),
    )
    return enrich_transactions(
        parse_transactions(lines), customers, products
    ).withColumn("reason", F.coalesce("reason", limit_violation))


def load_order_batch(
    batch: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    tables: Warehouse,
    scratch: ScratchDir,
    strict: bool = False,
) -> DataFrame:
    """Append each line of a micro-batch to the wide table or to its quarantine, and return the loaded orders."""
    lines = stage_lines(
        batch, partial(_validate_orders, customers, products), scratch, keep_empty=True
    )
    existing_orders = tables[WIDE_ORDERS].near(lines, "order_id")
    valid, rejected = split_by_reason(
        reject_duplicate_keys(lines, "order_id", scratch, taken=existing_orders)
    )
    if strict:
        fail_on_rejects(rejected, "transaction")
    return tables.append_all((WIDE_ORDERS, valid), (REJECTED_ORDERS, rejected))[0]


def load_transaction_files(
    inbox: Inbox,
    customers: DataFrame,
    products: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    forward: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Enrich and append the orders in incoming files, deduplicated by order id, and return the wide table.

    Malformed and empty lines are quarantined, as are lines flagged 'too_long', 'overflow' or
    'duplicate_key'. With `strict`, the first batch with a rejected line fails the stream and loads
    nothing; earlier batches remain committed. Files should arrive in file number order.

    `forward` is called with each batch's orders after they are written, and again if the batch is retried.
    """
    run = StreamRun(warehouse, "transaction_files")
    customers, products = run.snapshots(customers=customers, products=products)

    def load_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        loaded = load_order_batch(batch, customers, products, tables, scratch, strict)
        if forward:
            forward(loaded)

    run.drain(inbox, read_lines, load_batch)
    return warehouse[WIDE_ORDERS].read()


def load_files_into_database(
    inbox: Inbox,
    database: Database,
    customer_table: str,
    product_table: str,
    wide_table: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Run `load_transaction_files` with master tables from a database, also writing each loaded order there once.

    The warehouse stores the stream's checkpoint, its quarantine and its own copy of the orders.
    """
    customers = database.read(customer_table, "customer_id")
    products = database.read(product_table, "product_id")
    append = partial(database.append_once, table=wide_table, key=["order_id"])
    return load_transaction_files(inbox, customers, products, warehouse, forward=append)


def enrich_feed(
    inbox: Inbox, customers: DataFrame, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append every feed row, including duplicates, with customer and product attributes, and return the table."""
    run = StreamRun(warehouse, "enrich_feed")
    customers, products = run.snapshots(customers=customers, products=products)

    def load_batch(batch: DataFrame, tables: Warehouse, _: ScratchDir) -> None:
        tables[WIDE_FEED].append(enrich_transactions(batch, customers, products))

    run.drain(inbox, FEED_FILES, load_batch)
    return warehouse[WIDE_FEED].read()


def load_deduplicated_lines(
    inbox: Inbox, order_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the first arrival of each unbooked order line, quarantine the rest, and return all rows with a status."""

    def load_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        arrivals = get_new_arrivals(batch, tables[UNIQUE_LINES], tables[REJECTED_LINES])
        arrivals = arrivals.withColumn("reason", F.when(any_null(LINE_KEY), "null_key"))
        existing_keys = get_booked_keys(order_lines).unionByName(
            tables[UNIQUE_LINES].read().select(*LINE_KEY, "arrival_no")
        )
        reason = F.col("reason")
        status = (
            F.when(reason.isNull(), "loaded")
            .when(reason == "repeated", "duplicate")
            .otherwise(reason)
        )
        valid, rejected = split_by_reason(
            deduplicate_line_keys(
                scratch.save(arrivals), existing_keys, scratch
            ).withColumn("status", status)
        )
        tables.append_all((UNIQUE_LINES, valid), (REJECTED_LINES, rejected))

    StreamRun(warehouse, "unique_lines").drain(inbox, FEED_FILES, load_batch)
    return warehouse[UNIQUE_LINES].read().unionByName(warehouse[REJECTED_LINES].read())


def stream_load_transaction_files(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream the delivered transaction files into the wide table and return one enriched row per order."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    inbox = replay_deliveries(
        inputs.transaction_csv, TRANSACTION.names, warehouse.inbox("transaction_csv")
    )
    return load_transaction_files(
        inbox, inputs.customer_master, inputs.product_master, warehouse, strict
    )


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed into the wide table, enriching each transaction from the customer and product masters."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    enriched = enrich_feed(
        sync_feed_inbox(inputs, warehouse),
        inputs.customer_master,
        inputs.product_master,
        warehouse,
    )
    return enriched.drop("received_at")


def stream_unique_order_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed, enforcing the order line primary key.

    Each row is either 'loaded' or rejected as 'null_key', 'already_booked', 'duplicate' or 'out_of_order'.
    A row is 'out_of_order' if its line was already loaded with a higher arrival number.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    arrivals = load_deduplicated_lines(
        sync_feed_inbox(inputs, warehouse), inputs.order_lines, warehouse
    )
    return arrivals.select("arrival_no", *LINE_KEY, "status", "loaded_arrival_no")
