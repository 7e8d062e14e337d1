"""Incrementally refresh a star schema from the feed."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.schemas import BIGINT, schema
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.growth import (
    validate_and_stage_feed,
    extend_star,
    member_attributes,
)
from tillhouse.star.model import DIMENSION_KEYS, DIMENSIONS, FACT_SALES
from tillhouse.streaming.runner import FEED_FILES, StreamRun, sync_feed_inbox

LIVE_STAR = "live_star"

# The standard dimension specs, extended with the arrival number that first introduced each member.
INCREMENTAL_DIMENSIONS = {
    name: replace(spec, schema=schema(spec.schema, first_arrival_no=BIGINT))
    for name, spec in DIMENSIONS.items()
}


def refresh_star(
    inbox: Inbox, customers: DataFrame, products: DataFrame, warehouse: Warehouse
) -> None:
    """Load each valid order line into the fact table once, after the dimension members it references.

    `Star.read(warehouse)` always returns a consistent view, even in the middle of a batch.
    """
    run = StreamRun(warehouse, "star_refresh")
    sources = member_attributes(customers, products)
    attributes = dict(zip(sources, run.snapshots(**sources)))

    def process_batch(batch: DataFrame, tables: Warehouse, scratch: ScratchDir) -> None:
        sales = validate_and_stage_feed(batch, attributes["product"], tables, scratch)
        extend_star(tables, sales, attributes, scratch, INCREMENTAL_DIMENSIONS)

    run.drain(inbox, FEED_FILES, process_batch)


def get_dimension_member_usage(warehouse: Warehouse) -> DataFrame:
    """Return each member of the five dimension tables with its first arrival number and fact count."""
    fact = warehouse[FACT_SALES].read()
    usage_dfs = (
        warehouse[INCREMENTAL_DIMENSIONS[name]]
        .read()
        .join(fact.groupBy(key).agg(F.count("*").alias("fact_count")), key)
        .select(
            F.lit(name).alias("dimension"),
            F.col(key).alias("member_id"),
            "first_arrival_no",
            "fact_count",
        )
        for name, key in DIMENSION_KEYS.items()
    )
    return reduce(DataFrame.unionByName, usage_dfs)


def stream_star_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream the feed into a separate star schema and return the dimension members its facts reference."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    live_star = warehouse.section(LIVE_STAR)
    refresh_star(
        sync_feed_inbox(inputs, warehouse),
        inputs.customer_master,
        inputs.product_master,
        live_star,
    )
    return get_dimension_member_usage(live_star)
