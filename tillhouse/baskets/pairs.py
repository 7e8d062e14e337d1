"""Product co-occurrence: top pairs, heavy hitters and association rules."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.baskets.contents import OrderBaskets, basket_lines
from tillhouse.operators.pairs import Baskets, both_ways, top_pairs
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.schemas import BIGINT
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.star.sales import Sales, booked_sales

MIN_RULE_BASKETS = 5
HEAVY_HITTER_SHARE = Fraction(2, 10_000)


def top_product_pairs(sales: Sales, top_n: int = 5) -> DataFrame:
    """Return the `top_n` product pairs by co-occurrence within an order. Repeated lines multiply a pair's count."""
    lines = basket_lines(sales.sold_lines)
    with ScratchDir(lines.sparkSession) as scratch:
        pairs = top_pairs(Baskets.gather(lines, scratch, count_repeats=True), top_n)
    for side in "12":
        named_pairs = sales.with_names(
            pairs.withColumnRenamed(f"item{side}", "product_id"), "product"
        )
        pairs = named_pairs.withColumnsRenamed(
            {"product_id": f"product{side}_id", "product_name": f"product{side}_name"}
        )
    return pairs.select(
        "product1_id",
        "product1_name",
        "product2_id",
        "product2_name",
        F.col("together").alias("purchase_count"),
    ).orderBy(F.desc("purchase_count"), "product1_id", "product2_id")


def association_rules(
    order_lines: DataFrame, min_baskets: int = MIN_RULE_BASKETS
) -> DataFrame:
    """Compute support, confidence and lift, in both directions, for pairs in at least `min_baskets` baskets."""
    with bounded_tasks(order_lines), ScratchDir(order_lines.sparkSession) as scratch:
        orders = OrderBaskets(order_lines, scratch)
        pairs = materialize(orders.with_item_counts(orders.frequent_pairs(min_baskets)))
        basket_count = orders.totals.baskets
    confidence = F.col("together") / F.col("baskets1")
    return both_ways(pairs, "item", "baskets").select(
        F.col("item1").alias("product_id"),
        F.col("item2").alias("other_product_id"),
        F.col("together").alias("pair_baskets"),
        F.col("baskets1").alias("product_baskets"),
        F.col("baskets2").alias("other_baskets"),
        (F.col("together") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("baskets2")).alias("lift"),
    )


def find_heavy_hitter_pairs(
    order_lines: DataFrame, min_share: Fraction = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the pairs that account for at least `min_share` of all pair occurrences across baskets.

    The total is computed from basket sizes alone. Few products are frequent enough to reach the
    threshold, so counting only their pairs is cheaper than building a sketch over all pairs. As a
    result, `approx_count` is exact.
    """
    with bounded_tasks(order_lines), ScratchDir(order_lines.sparkSession) as scratch:
        orders = OrderBaskets(order_lines, scratch)
        total_pairs = orders.totals.pairs
        heavy_hitters = materialize(
            orders.frequent_pairs(max(1, ceil(min_share * total_pairs)))
        )
    return heavy_hitters.toDF("product1_id", "product2_id", "approx_count").withColumn(
        "total_pairs", F.lit(total_pairs).cast(BIGINT)
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five product pairs most often bought in the same order, breaking ties by lowest product ID."""
    return top_product_pairs(booked_sales(spark, data_dir))


def basket_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for product pairs that appear in at least five baskets."""
    return association_rules(Inputs(spark, data_dir).order_lines)


def approx_heavy_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product pairs that make up 0.02% or more of all pairs bought together."""
    return find_heavy_hitter_pairs(Inputs(spark, data_dir).order_lines)
