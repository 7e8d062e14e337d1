"""Recommend products that a customer has not purchased yet.

A product's score is the customer's expected number of order lines for it based on recent overall
popularity, plus its co-purchase affinity with the products they already buy. Only a co-purchased product
can outrank a more popular one. Candidates are therefore limited to each customer's co-purchased products
and most popular unpurchased products, which still yields the exact top N over the full catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.baskets.pairs import association_rules
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.reports.customers import filter_purchases
from tillhouse.schemas import DATE
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.star.sales import BookedSales

HOLDOUT_DAYS = 90
POPULARITY_HALF_LIFE_DAYS = 90
# Pseudo-count of order lines that smooths sparse purchase histories toward overall popularity.
PRIOR_LINES = 10
# Minimum P(B | A) - P(B) over baskets for product B to count as co-purchased with product A.
MIN_COPURCHASE_AFFINITY = 0.05
_MICRO = 1_000_000


def _copurchase_affinities(train_df: DataFrame) -> DataFrame:
    """Return product pairs with their affinity (`pull`) in integer millionths, so sums are order-independent."""
    affinity = F.col("confidence") * (1 - 1 / F.col("lift"))
    rules = association_rules(train_df).filter(affinity >= MIN_COPURCHASE_AFFINITY)
    return rules.withColumn("pull", F.floor(affinity * _MICRO)).select(
        "product_id", "other_product_id", "pull"
    )


def _rank_by_popularity(purchased: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute each product's `rank` and `share` by recency-weighted buyer count."""
    recency_weight = F.ceil(
        _MICRO * F.pow(0.5, F.col("age") / POPULARITY_HALF_LIFE_DAYS)
    )
    buyers = purchased.groupBy("product_id").agg(
        F.sum(F.greatest(recency_weight, F.lit(1))).alias("buyers")
    )
    partitioned = RangePartitionedRows(
        buyers, [], [F.desc("buyers"), "product_id"], scratch
    )
    total_buyers = partitioned.rows.agg(F.sum("buyers")).first()[0] or 1
    ranked = partitioned.with_running_sums(rank=F.lit(1))
    return scratch.save(
        ranked.select(
            "product_id", "rank", (F.col("buyers") / total_buyers).alias("share")
        )
    )


def _candidate_ranks(
    purchased: DataFrame, customers: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return candidate popularity ranks that cover each customer's `top_n` unpurchased products.

    Each such rank is within `top_n` positions after the start of the ranking or after a purchased
    product, and is at most the customer's distinct product count plus `top_n`.
    """
    purchased_ranks = lookup_join(
        lookup_join(purchased, popularity, "product_id"),
        customers.drop("lines"),
        "customer_id",
        skew_of=purchased,
    )
    top_purchased = purchased_ranks.filter(
        F.col("rank") < F.col("products") + top_n
    ).select("customer_id", "rank")
    starts = top_purchased.unionByName(
        customers.select("customer_id", F.lit(0).alias("rank"))
    )
    return starts.select(
        "customer_id",
        F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + top_n)).alias("rank"),
    )


def suggest(train_df: DataFrame, top_n: int, scratch: ScratchDir) -> DataFrame:
    """Return the `top_n` unpurchased products per customer, given purchases with an `age` in days."""
    pair_key = ["customer_id", "product_id"]

    def aggregate_purchases() -> list[DataFrame]:
        purchased = scratch.save(
            train_df.groupBy(pair_key).agg(
                F.count("*").alias("lines"), F.min("age").alias("age")
            )
        )
        totals = purchased.groupBy("customer_id").agg(
            F.count("*").alias("products"), F.sum("lines").alias("lines")
        )
        return [
            purchased,
            scratch.save(totals),
            _rank_by_popularity(purchased, scratch),
        ]

    affinities, (purchased, customers, popularity) = run_concurrently(
        scratch.spark, lambda: _copurchase_affinities(train_df), aggregate_purchases
    )
    popular = lookup_join(
        _candidate_ranks(purchased, customers, popularity, top_n),
        popularity,
        "rank",
        "inner",
    )
    candidates = scratch.save(
        lookup_join(purchased, affinities, "product_id", "inner")
        .selectExpr(
            "customer_id",
            "other_product_id AS product_id",
            "lines * pull AS pull",
            "false AS owned",
        )
        .unionByName(popular.selectExpr(*pair_key, "0 AS pull", "false AS owned"))
        .unionByName(purchased.selectExpr(*pair_key, "0 AS pull", "true AS owned"))
        .groupBy(pair_key)
        .agg(F.sum("pull").alias("pull"), F.max("owned").alias("owned"))
        .filter(~F.col("owned"))
    )
    score = (F.col("lines") + PRIOR_LINES) * F.col("share") + F.col("pull") / _MICRO
    scored = lookup_join(
        lookup_join(candidates, popularity, "product_id"),
        customers,
        "customer_id",
        skew_of=candidates,
    )
    order_by = [F.desc("score"), "product_id"]
    return top_per_key(
        scored.select(*pair_key, score.alias("score")), ["customer_id"], order_by, top_n
    )


def evaluate_recommendations(
    order_lines: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Build recommendations with the last 90 days held out, and flag holdout purchases in `was_bought`."""
    with bounded_tasks(order_lines), ScratchDir(order_lines.sparkSession) as scratch:
        purchases = BookedSales(filter_purchases(order_lines), products).sold_lines
        cutoff = F.date_sub(
            F.lit(purchases.agg(F.max("order_date")).first()[0]).cast(DATE),
            HOLDOUT_DAYS,
        )
        train_df = purchases.filter(F.col("order_date") <= cutoff).withColumn(
            "age", F.datediff(cutoff, "order_date")
        )
        holdout_df = (
            purchases.filter(F.col("order_date") > cutoff)
            .groupBy("customer_id", "product_id")
            .count()
        )
        return materialize(
            suggest(train_df, top_n, scratch)
            .join(holdout_df, ["customer_id", "product_id"], "left")
            .select(
                "customer_id",
                "place",
                "product_id",
                "score",
                F.col("count").isNotNull().alias("was_bought"),
            )
        )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per customer from purchase history, evaluated on the last 90 days."""
    inputs = Inputs(spark, data_dir)
    return evaluate_recommendations(inputs.order_lines, inputs.product_master)
