"""Deterministic stratified sampling of whole orders, with an exact sample size per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join, flag_known_keys
from tillhouse.operators.sizing import fits_broadcast, shuffle_partitions
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize


def _select_stratified_orders(
    order_lines: DataFrame, order_hash: Column, one_in: int
) -> DataFrame:
    """Materialize the orders with the lowest hashes in each month, along with their `order_month` and `weight`.

    Counts per hash range bucket identify the buckets that contain sampled orders. Only those are ranked,
    each independently, so the remaining orders are never sorted and a large month is not confined to one task.
    """
    spark = order_lines.sparkSession
    bucket_bits = (one_in * shuffle_partitions(spark)).bit_length()
    # Wrap the month in a struct to make the join key null-safe for undated orders.
    stratum = F.struct(F.trunc(F.min("order_date"), "month").alias("order_month"))
    month_window = Window.partitionBy("stratum")
    with ScratchDir(spark) as scratch:
        orders = scratch.save(
            order_lines.groupBy("order_id").agg(stratum.alias("stratum"))
        )
        orders = orders.withColumn("band", F.shiftright(order_hash, 64 - bucket_bits))
        sampled_buckets = scratch.save(
            orders.groupBy("stratum", "band")
            .count()
            .withColumn("orders", F.sum("count").over(month_window))
            .withColumn(
                "ahead",
                F.sum("count").over(month_window.orderBy("band")) - F.col("count"),
            )
            .withColumn("draws", F.expr(f"(orders + {one_in - 1}) DIV {one_in}"))
            .filter(F.col("ahead") < F.col("draws"))
        )
        rank_in_bucket = F.row_number().over(
            Window.partitionBy("stratum", "band").orderBy(order_hash, "order_id")
        )
        return materialize(
            lookup_join(orders, sampled_buckets, ["stratum", "band"], "inner")
            .withColumn("rank", F.col("ahead") + rank_in_bucket)
            .filter(F.col("rank") <= F.col("draws"))
            .selectExpr("order_id", "stratum.order_month", "orders / draws AS weight")
        )


def sample_orders(
    order_lines: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` orders per month, rounded up, and return their lines with a sampling `weight`.

    Each order ID is hashed with the seed, and the orders with the lowest hashes in each month are selected.
    """
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    sampled_orders = _select_stratified_orders(order_lines, order_hash, one_in)
    candidates = order_lines
    if not fits_broadcast(sampled_orders):
        # High hashes are sampled only in very small months, so pre-filtering keeps most unsampled lines out of the shuffle.
        is_low_hash = order_hash / 2.0**64 + 0.5 < 2 / one_in
        high_hash_orders = materialize(sampled_orders.filter(~is_low_hash))
        candidates = flag_known_keys(order_lines, high_hash_orders, "order_id").filter(
            is_low_hash | F.col("known")
        )
    return lookup_join(candidates, sampled_orders, "order_id", "inner").select(
        *order_lines.columns, "order_month", "weight"
    )


def sample_orders_by_month(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a deterministic 1% sample of whole orders, stratified by month, with weights for estimating totals."""
    return sample_orders(Inputs(spark, data_dir).order_lines, seed=seed)
