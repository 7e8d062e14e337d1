"""Streaming aggregations over the feed: daily store sales and customer year-to-date totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.loading.admission import get_new_arrivals, validate_feed
from tillhouse.loading.enrichment import enrich_with_product
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.schemas import (
    BIGINT,
    DATE,
    FEED,
    INT,
    LINE_KEY,
    LINE_TOTAL,
    MONEY,
    TEXT,
    schema,
)
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import BY_MONTH, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import (
    FEED_FILES,
    StreamRun,
    add_to_totals,
    sync_feed_inbox,
)

_STORE_DAY_SCHEMA = schema(store_id=BIGINT, order_date=DATE)
COUNTED_LINES = TableSpec(
    "counted_lines",
    schema(
        _STORE_DAY_SCHEMA,
        order_id=BIGINT,
        line_no=INT,
        arrival_no=BIGINT,
        quantity_ordered=INT,
        total_sales=LINE_TOTAL,
    ),
)
DAILY_STORE_SALES_QUARANTINE = TableSpec(
    "daily_store_sales_quarantine", schema(FEED, reason=TEXT)
)
DAILY_STORE_SALES = TableSpec(
    "daily_store_sales",
    schema(
        _STORE_DAY_SCHEMA,
        line_count=BIGINT,
        order_count=BIGINT,
        daily_units=BIGINT,
        daily_revenue=MONEY,
    ),
    key=_STORE_DAY_SCHEMA.names,
    partition_by=BY_MONTH,
)

_CUSTOMER_YEAR_SCHEMA = schema(customer_id=BIGINT, year=INT)
ENRICHED_ARRIVALS = TableSpec(
    "stamped_arrivals",
    schema(
        schema(arrival_no=BIGINT),
        _CUSTOMER_YEAR_SCHEMA,
        total_sales=LINE_TOTAL,
        running_lines=BIGINT,
        running_units=BIGINT,
        running_revenue=MONEY,
    ),
)
CUSTOMER_YEAR_TOTALS = TableSpec(
    "customer_year_totals",
    schema(
        _CUSTOMER_YEAR_SCHEMA,
        lines=BIGINT,
        units=BIGINT,
        revenue=MONEY,
        last_arrival_no=BIGINT,
    ),
    key=_CUSTOMER_YEAR_SCHEMA.names,
    partition_by={"year": "year"},
)
CUSTOMER_TOTALS_QUARANTINE = TableSpec(
    "customer_totals_quarantine", DAILY_STORE_SALES_QUARANTINE.schema
)


def _split_late_arrivals(
    arrivals: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Split arrivals into in-order and late rows. A row is late if `arrival_no` < `last_arrival_no`."""
    reason = F.when(F.col("arrival_no") < F.col("last_arrival_no"), "out_of_order")
    return split_by_reason(scratch.save(arrivals.withColumn("reason", reason)))


def track_daily_store_sales(
    inbox: Inbox, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Aggregate the first valid arrival of each order line by store and day, and return the totals."""
    order_key = [*_STORE_DAY_SCHEMA.names, "order_id"]
    run = StreamRun(warehouse, "daily_store_sales")
    (products,) = run.snapshots(products=products)

    def process_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        existing_lines = tables[COUNTED_LINES].near(batch, "order_id")
        deduplicated = first_per_key(
            validate_feed(batch, products).filter(F.col("reason").isNull()),
            LINE_KEY,
            ["arrival_no"],
        )
        previous_arrivals = existing_lines.select(
            *LINE_KEY, F.col("arrival_no").alias("last_arrival_no")
        )
        in_order, late_arrivals = _split_late_arrivals(
            deduplicated.join(previous_arrivals, LINE_KEY, "left"), scratch
        )
        new_lines = in_order.filter(F.isnull("last_arrival_no"))
        appended_lines, _ = tables.append_all(
            (COUNTED_LINES, new_lines), (DAILY_STORE_SALES_QUARANTINE, late_arrivals)
        )
        increments = (
            appended_lines.filter(F.col("store_id").isNotNull())
            .groupBy(order_key)
            .agg(
                F.count("*").alias("lines"),
                F.sum("quantity_ordered").alias("units"),
                F.sum("total_sales").alias("revenue"),
            )
            .join(
                existing_lines.select(order_key)
                .distinct()
                .withColumn("counted", F.lit(True)),
                order_key,
                "left",
            )
            .groupBy(_STORE_DAY_SCHEMA.names)
            .agg(
                F.sum("lines").alias("line_count"),
                F.count_if(F.col("counted").isNull()).alias("order_count"),
                F.sum("units").alias("daily_units"),
                money_sum("revenue").alias("daily_revenue"),
            )
        )
        add_to_totals(tables[DAILY_STORE_SALES], scratch.save(increments))

    run.drain(inbox, FEED_FILES, process_batch)
    return warehouse[DAILY_STORE_SALES].read()


def enrich_with_customer_totals(
    inbox: Inbox, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append each arrival with its customer's running totals for the year, and return all enriched rows.

    Each customer's stored totals seed the running sums as a row ordered before the batch's arrivals.
    The sums are computed over range partitions, so a skewed key such as a walk-in account is spread
    across many tasks.
    """
    measure_exprs = {
        "lines": F.lit(1),
        "units": F.coalesce("quantity_ordered", F.lit(0)),
        "revenue": F.coalesce("total_sales", F.lit(0)),
    }
    key = _CUSTOMER_YEAR_SCHEMA.names
    run = StreamRun(warehouse, "customer_totals")
    (products,) = run.snapshots(products=products)

    def process_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        enriched_table = tables[ENRICHED_ARRIVALS]
        totals_table = tables[CUSTOMER_YEAR_TOTALS]
        keyed_batch = batch.dropna(subset=["customer_id", "order_date"]).withColumn(
            "year", F.year("order_date")
        )
        previous_totals = scratch.save(totals_table.matching(keyed_batch))
        priced_arrivals = enrich_with_product(
            get_new_arrivals(
                keyed_batch, enriched_table, tables[CUSTOMER_TOTALS_QUARANTINE]
            ),
            products,
            skew_of=keyed_batch,
        )
        in_order, late_arrivals = _split_late_arrivals(
            lookup_join(
                priced_arrivals,
                previous_totals.drop(*measure_exprs),
                key,
                skew_of=keyed_batch,
            ),
            scratch,
        )
        seeded_rows = (
            in_order.withColumns(
                {**measure_exprs, "last_arrival_no": F.col("arrival_no")}
            )
            .select("arrival_no", "total_sales", *totals_table.spec.schema.names)
            .unionByName(previous_totals, allowMissingColumns=True)
        )
        partitioned = RangePartitionedRows(
            seeded_rows, key, ["last_arrival_no"], scratch
        )
        running_totals = partitioned.with_running_sums(
            **{f"running_{name}": F.col(name) for name in measure_exprs}
        )
        agg_exprs = [
            *(F.sum(name).alias(name) for name in measure_exprs),
            F.max("last_arrival_no").alias("last_arrival_no"),
        ]
        run_concurrently(
            tables.spark,
            lambda: enriched_table.append(running_totals.dropna(subset=["arrival_no"])),
            lambda: totals_table.upsert(partitioned.rows.groupBy(key).agg(*agg_exprs)),
            lambda: tables[CUSTOMER_TOTALS_QUARANTINE].append(late_arrivals),
        )

    run.drain(inbox, FEED_FILES, process_batch)
    return warehouse[ENRICHED_ARRIVALS].read()


def stream_daily_store_sales(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed into daily store totals, deduplicating lines and updating past days for late data."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    return track_daily_store_sales(
        sync_feed_inbox(inputs, warehouse), inputs.product_master, warehouse
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed, enriching each transaction with its customer's running units and spend for the year."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    return enrich_with_customer_totals(
        sync_feed_inbox(inputs, warehouse), inputs.product_master, warehouse
    )
