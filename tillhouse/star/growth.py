"""Incremental star schema loads, whose cost scales with the new sales rather than the existing tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import date_parts
from tillhouse.loading.admission import (
    get_booked_keys,
    deduplicate_line_keys,
    get_new_arrivals,
    validate_feed,
)
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.quarantine import split_by_reason
from tillhouse.schemas import FEED, LINE_KEY, TEXT, schema
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import partner_dimension
from tillhouse.star.fact import booked_fact
from tillhouse.star.model import DIMENSION_KEYS, DIMENSIONS, FACT_SALES
from tillhouse.star.rebuild import STAR
from tillhouse.star.sales import BookedSales, booked_sales

FEED_QUARANTINE = TableSpec("feed_quarantine", schema(FEED, reason=TEXT))


def member_attributes(
    customers: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """Return the member attributes from the master tables for every dimension except time."""
    partners = {
        name: partner_dimension(name, products) for name in ["supplier", "store"]
    }
    return {"customer": customers, "product": products, **partners}


def extend_star(
    tables: Warehouse,
    sales: DataFrame,
    attributes: Mapping[str, DataFrame],
    scratch: ScratchDir,
    dimensions: Mapping[str, TableSpec] = DIMENSIONS,
) -> None:
    """Append materialized `sales` as facts, adding new dimension members first to preserve referential integrity."""
    keys = [DIMENSION_KEYS[name] for name in attributes]
    ids = scratch.save(
        sales.groupingSets([[key] for key in keys], *keys).agg(_first_arrival())
    )
    run_concurrently(
        tables.spark,
        partial(_add_orders, tables[dimensions["time"]], sales),
        *(
            partial(_add_members, tables[dimensions[name]], ids, attributes[name])
            for name in attributes
        ),
    )
    append_sales(tables[FACT_SALES], sales)


def append_sales(fact: Table, sales: DataFrame) -> DataFrame:
    """Append sales with surrogate keys continuing from the fact table's maximum, read from its last non-empty write."""
    max_keys = (
        write_df.agg(F.max("sales_sk")).first()[0] for write_df in fact.latest_writes()
    )
    return fact.append(
        number_rows(sales, LINE_KEY, "sales_sk", after=next(filter(None, max_keys), 0))
    )


def validate_and_stage_feed(
    feed: DataFrame,
    products: DataFrame,
    tables: Warehouse,
    scratch: ScratchDir,
    booked: DataFrame | None = None,
) -> DataFrame:
    """Validate feed rows not yet in the fact table or quarantine, staging the valid ones and quarantining the rest.

    Rows are also deduplicated against the keys of all `booked` lines, including lines that are not sales.
    """
    fact = tables[FACT_SALES]
    quarantine = tables[FEED_QUARANTINE]
    arrivals = scratch.save(
        validate_feed(get_new_arrivals(feed, fact, quarantine), products, skew_of=feed)
    )
    existing_keys = fact.read().select(*LINE_KEY, "arrival_no")
    if booked is not None:
        existing_keys = (
            existing_keys.unionByName(get_booked_keys(booked))
            .groupBy(LINE_KEY)
            .agg(F.max("arrival_no").alias("arrival_no"))
        )
    valid, rejected = split_by_reason(
        deduplicate_line_keys(arrivals, existing_keys, scratch)
    )
    sales = valid.drop("received_at", "loaded_arrival_no", "reason")
    return run_concurrently(
        tables.spark, partial(scratch.save, sales), partial(quarantine.append, rejected)
    )[0]


def append_feed_to_star(
    feed: DataFrame, booked: BookedSales, customers: DataFrame, tables: Warehouse
) -> None:
    """Idempotently append the valid feed lines that are not already booked or loaded to a star schema."""
    with ScratchDir(tables.spark) as scratch:
        sales = validate_and_stage_feed(
            feed, booked.products, tables, scratch, booked.lines
        )
        extend_star(
            tables, sales, member_attributes(customers, booked.products), scratch
        )


def append_feed_to_fact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally append new feed lines to the fact table and return the full table.

    If a star schema is published in `out`, its fact and dimension tables are extended. Otherwise a standalone
    fact table is used, seeded from the booked sales. Existing rows keep their keys and rejected rows are
    quarantined. The load is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    booked = booked_sales(spark, data_dir)
    tables = Warehouse(spark, out)
    if tables.has_release(STAR):
        tables = tables.release(STAR)
        append_feed_to_star(
            inputs.transaction_feed, booked, inputs.customer_master, tables
        )
    else:
        if not tables[FACT_SALES].exists():
            tables[FACT_SALES].replace(booked_fact(booked))
        with ScratchDir(spark) as scratch:
            sales = validate_and_stage_feed(
                inputs.transaction_feed, booked.products, tables, scratch, booked.lines
            )
            append_sales(tables[FACT_SALES], sales)
    origin = F.when(F.col("arrival_no").isNull(), "booked").otherwise("feed")
    return (
        tables[FACT_SALES]
        .read()
        .withColumn("origin", origin)
        .drop("arrival_no", "year")
    )


def _first_arrival() -> Column:
    return F.min("arrival_no").alias("first_arrival_no")


def _add_members(dimension: Table, ids: DataFrame, attributes: DataFrame) -> None:
    """Append the new members in `ids`. The dimension and master are semi-joined first to avoid shuffling them."""
    key = dimension.spec.schema.names[0]
    member_ids = ids.select(key, "first_arrival_no").dropna(subset=[key])
    existing, member_attrs = (
        df.join(member_ids, key, "left_semi") for df in (dimension.read(), attributes)
    )
    dimension.append(
        member_ids.join(existing, key, "left_anti").join(member_attrs, key, "left")
    )


def _add_orders(dimension: Table, sales: DataFrame) -> None:
    """Append the new orders in `sales` to the time dimension, using the date of each order's first sale to arrive."""
    first_values = [
        F.min_by(name, F.coalesce("arrival_no", "line_no")).alias(name)
        for name in ["time_id", "order_date"]
    ]
    orders = sales.groupBy("order_id").agg(_first_arrival(), *first_values)
    new_orders = orders.join(dimension.near(sales, "order_id"), "order_id", "left_anti")
    dimension.append(new_orders.withColumns(date_parts("order_date")))
