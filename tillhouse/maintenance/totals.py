"""Incrementally refresh store-quarter totals from the feed without rescanning booked sales.

Distinct customer counts are not additive, so the totals are derived from a ledger that stores each store-quarter's
customers as bitmaps. A refresh appends to the ledger and recomputes the stale quarters. If it fails
between the two writes, the next refresh detects those quarters and recomputes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_and_quarter
from tillhouse.functions.idsets import id_bit, id_block, id_count
from tillhouse.functions.money import money_sum
from tillhouse.loading.admission import validate_feed
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pruning import build_range_filter
from tillhouse.schemas import BIGINT, INT, LINE_KEY, MONEY, schema
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.sales import BookedSales, booked_sales

_QUARTER = schema(store_id=BIGINT, year=INT, quarter=INT)

# Booked sales are pre-aggregated under refresh_no 0. Each incremental sale is a separate row with its line key.
QUARTER_LEDGER = TableSpec(
    "store_quarter_ledger",
    schema(
        _QUARTER,
        customer_block=BIGINT,
        customers=BIGINT,
        revenue=MONEY,
        units=BIGINT,
        order_id=BIGINT,
        line_no=INT,
        refresh_no=INT,
    ),
    partition_by={"year": "year"},
)
QUARTERLY_TOTALS = TableSpec(
    "store_quarter_totals",
    schema(
        _QUARTER,
        revenue_before=MONEY,
        quarterly_revenue=MONEY,
        units_sold=BIGINT,
        unique_customers=BIGINT,
        added_lines=BIGINT,
        refresh_no=INT,
    ),
    key=_QUARTER.names,
)


def _to_ledger_entries(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("store_id").isNotNull())
        .withColumnsRenamed({"total_sales": "revenue", "quantity_ordered": "units"})
        .withColumns(year_and_quarter("order_date"))
        .withColumns(
            {
                "customer_block": id_block("customer_id"),
                "customers": id_bit("customer_id"),
            }
        )
    )


def _aggregate_by_block(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    return entries.groupBy(*_QUARTER.names, "customer_block").agg(
        F.bit_or("customers").alias("customers"),
        money_sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        *extra_aggs,
    )


def _aggregate_by_quarter(ledger: DataFrame) -> DataFrame:
    is_booked = F.col("refresh_no") == 0
    block_totals = _aggregate_by_block(
        ledger,
        F.sum(F.when(is_booked, F.col("revenue"))).alias("revenue_before"),
        F.count_if(~is_booked).alias("added_lines"),
        F.max("refresh_no").alias("refresh_no"),
    )
    return block_totals.groupBy(_QUARTER.names).agg(
        F.sum("revenue_before").alias("revenue_before"),
        F.sum("revenue").alias("quarterly_revenue"),
        F.sum("units").alias("units_sold"),
        id_count("customers").alias("unique_customers"),
        F.sum("added_lines").alias("added_lines"),
        F.max("refresh_no").alias("refresh_no"),
    )


def save_booked_totals(sales: BookedSales, warehouse: Warehouse) -> None:
    """Rebuild the ledger and quarterly totals from the booked sales."""
    defaults = {"order_id": F.lit(None), "line_no": F.lit(None), "refresh_no": F.lit(0)}
    ledger = warehouse[QUARTER_LEDGER].replace(
        _aggregate_by_block(_to_ledger_entries(sales.facts)).withColumns(defaults)
    )
    warehouse[QUARTERLY_TOTALS].replace(_aggregate_by_quarter(ledger))


def refresh_totals(feed: DataFrame, sales: BookedSales, warehouse: Warehouse) -> None:
    """Append valid feed lines that are neither booked nor in the ledger, and recompute the affected quarters."""
    ledger = warehouse[QUARTER_LEDGER]
    totals = warehouse[QUARTERLY_TOTALS]
    last_refresh_no = totals.read().agg(F.max("refresh_no")).first()[0] or 0
    existing_keys = sales.lines.select(LINE_KEY).unionByName(
        ledger.read().select(LINE_KEY)
    )
    valid_lines = validate_feed(feed, sales.products).filter(F.col("reason").isNull())
    new_lines = first_per_key(valid_lines, LINE_KEY, ["arrival_no"]).join(
        existing_keys.filter(build_range_filter(feed, "order_id")),
        LINE_KEY,
        "left_anti",
    )
    ledger.append(
        _to_ledger_entries(new_lines).withColumn(
            "refresh_no", F.lit(last_refresh_no + 1)
        )
    )

    with ScratchDir(warehouse.spark) as scratch:
        pending = (
            ledger.read()
            .filter(F.col("refresh_no") > last_refresh_no)
            .select(_QUARTER.names)
            .distinct()
        )
        stale_quarters, metrics = scratch.save_measured(
            pending, years=F.collect_set("year")
        )
        if metrics["years"]:
            pruned_ledger = ledger.read().filter(
                F.col("year").isin(list(metrics["years"]))
            )
            totals.upsert(
                _aggregate_by_quarter(
                    lookup_join(
                        pruned_ledger, stale_quarters, _QUARTER.names, "left_semi"
                    )
                )
            )


def refresh_quarterly_totals(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh store-quarter totals from the feed, recomputing quarters with late-arriving lines.

    `revenue_before` is the booked revenue, and `added_lines` counts the sales that came from feeds.
    """
    sales = booked_sales(spark, data_dir)
    warehouse = Warehouse(spark, out)
    if not warehouse[QUARTERLY_TOTALS].exists():
        save_booked_totals(sales, warehouse)
    refresh_totals(Inputs(spark, data_dir).transaction_feed, sales, warehouse)
    return warehouse[QUARTERLY_TOTALS].read().drop("refresh_no")
