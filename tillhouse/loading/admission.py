"""Validation and deduplication rules for loading feed rows into the warehouse, shared by batch and streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_null, first_matching_label
from tillhouse.functions.money import over_line_limit
from tillhouse.loading.enrichment import enrich_with_product
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pruning import build_range_filter
from tillhouse.schemas import BIGINT, LINE_KEY, ORDER_LINE
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import Table


def is_incomplete() -> Column:
    """Return whether any required column of a feed row is null. Only customer_id is optional."""
    return any_null(name for name in ORDER_LINE.names if name != "customer_id")


def validate_feed(
    feed: DataFrame, products: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Compute line totals and set a rejection `reason` on feed rows that are invalid regardless of their key."""
    reason = first_matching_label(
        incomplete=is_incomplete(),
        unknown_product=~F.col("known_product"),
        overflow=over_line_limit("total_sales"),
    )
    return (
        enrich_with_product(feed, products, skew_of)
        .withColumn("reason", reason)
        .drop("known_product")
    )


def get_new_arrivals(feed: DataFrame, *processed_tables: Table) -> DataFrame:
    """Return one row per arrival_no not already in `processed_tables`, so that redelivered rows are ignored."""
    arrivals = feed.dropDuplicates(["arrival_no"])
    if not any(table.exists() for table in processed_tables):
        return arrivals
    range_filter = build_range_filter(feed, "arrival_no")
    processed_dfs = [
        table.read(lambda df: df.filter(range_filter)).select("arrival_no")
        for table in processed_tables
    ]
    return arrivals.join(
        reduce(DataFrame.union, processed_dfs), "arrival_no", "left_anti"
    )


def get_booked_keys(order_lines: DataFrame) -> DataFrame:
    """Return the keys of booked lines with a null arrival_no, as `deduplicate_line_keys` expects."""
    return order_lines.select(*LINE_KEY, F.lit(None).cast(BIGINT).alias("arrival_no"))


def deduplicate_line_keys(
    arrivals: DataFrame, existing_keys: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Accept the earliest arrival for each order line key not in `existing_keys`, and flag the duplicates.

    `arrivals` has one row per arrival_no; rows with a null `reason` are valid. `existing_keys` maps each key to
    the arrival_no loaded for it, which is null for booked lines. Duplicates get the reason 'already_booked',
    'repeated' or, if a later arrival was already loaded for their key, 'out_of_order'.
    All valid input rows get `loaded_arrival_no`.

    Nearly all keys are new and arrive once. Only conflicting keys are joined back, so the arrivals
    themselves are rarely shuffled, and the rows of a hot key are never collected into one partition.
    """
    is_valid = F.col("reason").isNull()
    grouped_by_key = arrivals.filter(is_valid).groupBy(LINE_KEY)
    key_stats = grouped_by_key.agg(
        F.min("arrival_no").alias("earliest"), F.count("*").alias("claims")
    )
    pruned_keys = existing_keys.filter(build_range_filter(arrivals, "order_id")).select(
        *LINE_KEY, "arrival_no", F.lit(True).alias("taken")
    )
    conflicting_keys = scratch.save(
        key_stats.join(pruned_keys, LINE_KEY, "left")
        .filter(F.col("taken") | (F.col("claims") > 1))
        .select(
            *LINE_KEY,
            F.when(F.col("taken"), F.col("arrival_no"))
            .otherwise(F.col("earliest"))
            .alias("_holder"),
            F.lit(True).alias("_contested"),
        )
    )
    loaded_no = F.when(F.col("_contested"), F.col("_holder")).otherwise(
        F.col("arrival_no")
    )
    arrival_no = F.col("arrival_no")
    duplicate_reason = first_matching_label(
        already_booked=loaded_no.isNull(),
        repeated=loaded_no < arrival_no,
        out_of_order=loaded_no > arrival_no,
    )
    return (
        lookup_join(arrivals, conflicting_keys, LINE_KEY)
        .withColumns(
            {
                "loaded_arrival_no": F.when(is_valid, loaded_no),
                "reason": F.coalesce("reason", duplicate_reason),
            }
        )
        .drop("_holder", "_contested")
    )
