"""Level-wise frequent itemset mining, with no limit on itemset size."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.baskets.contents import OrderBaskets
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pairs import Baskets, both_ways
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize

MIN_BASKETS = 10
MIN_SUPPORT = Fraction(1, 10_000)


def find_frequent_itemsets(
    order_lines: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`.

    A frequent itemset is stored as a `prefix` plus a last `item`. For each prefix in a basket, `tail`
    holds the basket's items that extend it to a frequent itemset. Candidates for the next level come
    only from pairs of those items, so the cost of a wholesale order depends on the frequent itemsets
    it contains rather than on all its subsets. Prefixes start with an itemset's least frequent product,
    which keeps the tails of best sellers short.

    Tails contain only frequent products, whose number is at most the mean basket size divided by `min_support`.
    """
    with bounded_tasks(order_lines), ScratchDir(order_lines.sparkSession) as scratch:
        orders = OrderBaskets(order_lines, scratch)
        min_count = max(min_baskets, ceil(min_support * orders.totals.baskets))
        pairs = scratch.save(
            both_ways(
                orders.with_item_counts(orders.frequent_pairs(min_count)),
                "item",
                "baskets",
            )
            .filter("(baskets1, item1) < (baskets2, item2)")
            .selectExpr(
                "array(item1) AS prefix", "item2 AS item", "together AS basket_count"
            )
        )
        levels, tails = [pairs], _initial_tails(orders.baskets, pairs)
        while True:
            tails = _extend_prefixes(scratch.save(tails))
            itemsets, metrics = scratch.save_measured(
                _count_extensions(tails, min_count), sets=F.count("*")
            )
            if not metrics["sets"]:
                break
            levels.append(itemsets)
            tails = _prune_tails(tails, itemsets)
        return materialize(
            reduce(DataFrame.unionByName, levels).selectExpr(
                "sort_array(array_append(prefix, item)) AS product_ids",
                "size(prefix) + 1 AS set_size",
                "basket_count",
            )
        )


def _initial_tails(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Build tails for single-item prefixes. Long baskets join to the frequent pairs to avoid enumerating all pairs."""
    exploded_baskets = baskets.short.filter(F.size("items") > 2).selectExpr(
        "explode(items) AS item", "items AS tail"
    )
    short_basket_tails = _prune_tails(
        exploded_baskets.select(F.array("item").alias("prefix"), "tail"), pairs
    )
    long_basket_tails = (
        lookup_join(
            baskets.long,
            pairs.selectExpr("prefix[0] AS item", "prefix", "item AS partner"),
            "item",
            "inner",
        )
        .selectExpr("basket", "prefix", "partner AS item")
        .join(baskets.long, ["basket", "item"], "left_semi")
        .groupBy("basket", "prefix")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
    )
    return short_basket_tails.unionByName(
        long_basket_tails.filter(F.size("tail") > 1).drop("basket")
    )


def _extend_prefixes(tails: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item except the last, using the items after it as the new tail."""
    return (
        tails.select("*", F.posexplode("tail").alias("index", "item"))
        .filter("index < size(tail) - 1")
        .selectExpr(
            "array_append(prefix, item) AS prefix",
            "slice(tail, index + 2, size(tail)) AS tail",
        )
    )


def _count_extensions(tails: DataFrame, min_count: int) -> DataFrame:
    """Count each candidate itemset (a prefix plus one tail item) and keep those in at least `min_count` baskets."""
    candidates = tails.select("prefix", F.explode("tail").alias("item")).groupBy(
        "prefix", "item"
    )
    return candidates.agg(F.count("*").alias("basket_count")).filter(
        F.col("basket_count") >= min_count
    )


def _prune_tails(tails: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Prune each sorted tail to its prefix's frequent extensions, dropping tails left with fewer than two items."""
    extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("item").alias("extensions")
    )
    return (
        lookup_join(
            tails, extensions.filter(F.size("extensions") > 1), "prefix", "inner"
        )
        .select("prefix", F.array_intersect("tail", "extensions").alias("tail"))
        .filter(F.size("tail") > 1)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product itemsets that appear in at least 10 baskets and have at least 0.01% support."""
    return find_frequent_itemsets(Inputs(spark, data_dir).order_lines)
