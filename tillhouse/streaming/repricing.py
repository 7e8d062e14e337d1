"""Price the feed against a concurrent stream of catalogue changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.loading.admission import get_new_arrivals
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.pricing.changes import usable_changes
from tillhouse.pricing.dated import join_dated_prices, price_history
from tillhouse.schemas import (
    BIGINT,
    DATE,
    FEED,
    LINE_TOTAL,
    PRICE,
    STAGED_PRODUCT,
    select_fields,
    schema,
)
from tillhouse.sources.inbox import Inbox, parquet_format
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import replay_table
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.sources.tables import BY_MONTH, Table, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import StreamRun, sync_feed_inbox

_LINE_SCHEMA = select_fields(
    FEED, "arrival_no", "order_date", "product_id", "quantity_ordered"
)
_PRICE_CHANGE_SCHEMA = select_fields(
    STAGED_PRODUCT, "stage_no", "valid_from", "product_id", "product_price"
)

PRICE_CHANGES = TableSpec(
    "price_changes", schema(_PRICE_CHANGE_SCHEMA, product_price=PRICE)
)
PRICED_LINES = TableSpec(
    "priced_lines",
    schema(_LINE_SCHEMA, unit_price=PRICE, stage_no=BIGINT, total_sales=LINE_TOTAL),
    key=["arrival_no"],
    partition_by=BY_MONTH,
)


def _get_affected_lines(
    changes: DataFrame, priced_lines: Table, scratch: ScratchDir
) -> DataFrame:
    """Return the stored lines dated on or after their product's earliest effective date in `changes`."""
    if not priced_lines.exists():
        return priced_lines.read()
    start_dates = changes.groupBy("product_id").agg(F.min("valid_from").alias("since"))
    start_dates, metrics = scratch.save_measured(start_dates, since=F.min("since"))
    order_date = F.col("order_date")
    min_date = F.lit(metrics["since"]).cast(DATE)
    in_range = (F.col("year_month") >= F.year(min_date) * 100 + F.month(min_date)) & (
        order_date >= min_date
    )
    return priced_lines.read(
        lambda df: lookup_join(
            df.filter(in_range), start_dates, "product_id", "inner"
        ).filter(order_date >= F.col("since"))
    )


def reprice_feed(
    feed: Inbox, staging: Inbox, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert each feed row with the price effective on its order date, and return the priced lines.

    Each batch prices its new lines using all changes received so far, and reprices earlier lines
    affected by its own changes. The result does not depend on how the two streams interleave.
    """
    run = StreamRun(warehouse, "reprice_feed")
    (master_prices,) = run.snapshots(
        prices=products.select("product_id", "product_price")
    )

    def load_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        change_log = tables[PRICE_CHANGES]
        priced_lines = tables[PRICED_LINES]
        changes = change_log.append(
            usable_changes(batch.select(_PRICE_CHANGE_SCHEMA.names))
        )
        arrivals = get_new_arrivals(
            batch.filter(F.col("arrival_no").isNotNull()).select(_LINE_SCHEMA.names),
            priced_lines,
        )
        affected = _get_affected_lines(changes, priced_lines, scratch).select(
            *_LINE_SCHEMA.names, F.struct("stage_no").alias("saved")
        )
        lines = scratch.save(arrivals.unionByName(affected, allowMissingColumns=True))
        product_ids = lines.select("product_id").distinct()
        price_sources = (master_prices, change_log.read().unionByName(changes))
        prices = price_history(
            *(df.join(product_ids, "product_id", "left_semi") for df in price_sources)
        )
        repriced = join_dated_prices(lines, prices, scratch)
        priced_lines.upsert(
            repriced.filter(~F.col("saved").eqNullSafe(F.struct("stage_no")))
        )

    spark = warehouse.spark
    sales_stream = feed.stream(spark, parquet_format(_LINE_SCHEMA))
    change_stream = staging.stream(spark, parquet_format(_PRICE_CHANGE_SCHEMA))
    run.drain_stream(
        sales_stream.unionByName(change_stream, allowMissingColumns=True), load_batch
    )
    return warehouse[PRICED_LINES].read()


def stream_reprice_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed and the staged changes together, repricing earlier lines when a change arrives late."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    with bounded_tasks(inputs.transaction_feed):
        feed, staging = run_concurrently(
            spark,
            lambda: sync_feed_inbox(inputs, warehouse),
            lambda: replay_table(
                inputs.product_staging, warehouse.inbox("product_staging"), "stage_no"
            ),
        )
        return materialize(
            reprice_feed(feed, staging, inputs.product_master, warehouse)
        )
