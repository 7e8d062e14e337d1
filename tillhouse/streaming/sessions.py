"""Sessionize incoming order lines, splitting each order into sessions at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.loading.admission import get_new_arrivals
from tillhouse.loading.enrichment import enrich_with_product
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import (
    BIGINT,
    FEED,
    ID_LIST,
    LINE_TOTAL,
    MONEY,
    TIMESTAMP,
    select_fields,
    schema,
)
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import FEED_FILES, StreamRun, sync_feed_inbox

SESSION_GAP = "30 minutes"

BASKET_ARRIVALS = TableSpec(
    "basket_arrivals",
    schema(
        select_fields(FEED, "arrival_no", "received_at", "order_id", "product_id"),
        total_sales=LINE_TOTAL,
    ),
)
BASKET_SESSIONS = TableSpec(
    "basket_sessions",
    schema(
        order_id=BIGINT,
        first_received=TIMESTAMP,
        last_received=TIMESTAMP,
        row_count=BIGINT,
        product_ids=ID_LIST,
        revenue=MONEY,
    ),
    key=["order_id", "first_received"],
)


def merge_sessions(partial_sessions: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge each order's sessions that overlap or are at most `SESSION_GAP` apart.

    Sessions that start in the same slot (a tumbling window of that length) always merge. They are
    pre-aggregated by slot so that only slots need sorting, however many rows an order has.
    """
    start = F.col("first_received")
    end = F.col("last_received")
    slotted = partial_sessions.withColumn("slot", F.window(start, SESSION_GAP)["start"])
    order_window = Window.partitionBy("order_id").orderBy("slot")
    preceding_slots = order_window.rowsBetween(Window.unboundedPreceding, -1)
    session_expiry = F.max(end).over(preceding_slots) + F.expr(
        f"INTERVAL {SESSION_GAP}"
    )
    continuation_slots = scratch.save(
        slotted.groupBy("order_id", "slot")
        .agg(F.min(start).alias("first_received"), F.max(end).alias("last_received"))
        .withColumn("opens", F.coalesce(start > session_expiry, F.lit(True)))
        .withColumn(
            "opened_in", F.max(F.when(F.col("opens"), F.col("slot"))).over(order_window)
        )
        .filter(~F.col("opens"))
        .select("order_id", "slot", "opened_in")
    )
    is_first_exploded_row = F.coalesce("index", F.lit(0)) == 0
    return (
        lookup_join(slotted, continuation_slots, ["order_id", "slot"])
        .select("*", F.posexplode_outer("product_ids").alias("index", "product_id"))
        .groupBy("order_id", F.coalesce("opened_in", "slot").alias("session"))
        .agg(
            F.min(start).alias("first_received"),
            F.max(end).alias("last_received"),
            F.sum(F.when(is_first_exploded_row, F.col("row_count"))).alias("row_count"),
            F.sort_array(F.collect_set("product_id")).alias("product_ids"),
            money_sum(F.when(is_first_exploded_row, F.col("revenue"))).alias("revenue"),
        )
        .drop("session")
    )


def sessionize_baskets(
    inbox: Inbox, products: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return the sessions of every order, including open sessions.

    A late row can extend a session backwards or merge two sessions; the superseded sessions are deleted.
    """
    run = StreamRun(warehouse, "basket_sessions")
    (products,) = run.snapshots(products=products)

    def load_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        arrival_log = tables[BASKET_ARRIVALS]
        sessions = tables[BASKET_SESSIONS]
        order_lines = batch.filter(F.col("order_id").isNotNull())
        arrivals = arrival_log.append(
            enrich_with_product(
                get_new_arrivals(order_lines, arrival_log),
                products,
                skew_of=order_lines,
            )
        )
        single_row_sessions = arrivals.selectExpr(
            "order_id",
            "received_at AS first_received",
            "received_at AS last_received",
            "1 AS row_count",
            "array(product_id) AS product_ids",
            "total_sales AS revenue",
        )
        existing_sessions = scratch.save(
            sessions.near(arrivals, "order_id").join(
                arrivals.select("order_id").distinct(), "order_id", "left_semi"
            )
        )
        merged = merge_sessions(
            existing_sessions.unionByName(single_row_sessions), scratch
        )
        key = list(BASKET_SESSIONS.key)
        with_superseded = merged.join(existing_sessions.select(key), key, "full")
        sessions.upsert(
            with_superseded.withColumn("removed", F.col("row_count").isNull())
        )

    run.drain(inbox, FEED_FILES, load_batch)
    return warehouse[BASKET_SESSIONS].read()


def stream_basket_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed into basket sessions, starting a new session when an order is inactive for over 30 minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    return sessionize_baskets(
        sync_feed_inbox(inputs, warehouse), inputs.product_master, warehouse
    )
