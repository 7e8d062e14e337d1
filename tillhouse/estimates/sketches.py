"""Approximate distinct counts and quantiles per store, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.functions.calendar import year_and_quarter
from tillhouse.functions.conditions import any_of
from tillhouse.functions.money import money_sum
from tillhouse.operators.sizing import bounded_tasks
from tillhouse.schemas import BIGINT, DATE, DOUBLE, schema
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.sales import Sales, booked_sales

# 2^14 registers: at most 16 KB per sketch, for a standard error below 1%.
SKETCH_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERIOD_TYPES = ["month", "quarter", "year"]

# The quantile sketch stores doubles, which are only accurate to the cent for amounts below this limit.
_DOUBLE_PRECISION_LIMIT = 10**13
_STORE_QUARTER_KEY = ["store_id", "year", "quarter"]
_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
}

REACH_SKETCHES = TableSpec(
    "store_reach_sketches",
    schema(
        store_id=BIGINT,
        month=DATE,
        line_count=BIGINT,
        **dict.fromkeys(_DISTINCT_COUNT_COLUMNS, BinaryType()),
    ),
)


def monthly_sketches(sales: Sales) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of customers, products and orders per store and month."""
    sketches = [
        F.hll_sketch_agg(key, SKETCH_PRECISION).alias(name)
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        sales.facts.filter("store_id IS NOT NULL")
        .groupBy("store_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("line_count"), *sketches)
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge the output of `monthly_sketches` to estimate distinct counts per store by month, quarter and year."""
    periods = [
        F.struct(F.lit(period_type), F.trunc("month", period_type))
        for period_type in PERIOD_TYPES
    ]
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    )
    return (
        sketches.select(
            "*", F.inline(F.array(*periods)).alias("period_type", "period_start")
        )
        .groupBy("store_id", "period_type", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def order_value_quantiles(sales: Sales) -> DataFrame:
    """Compute the order count and approximate order value quantiles per store and quarter.

    Each estimate is the value of an actual order.
    """
    orders = (
        sales.facts.filter("store_id IS NOT NULL AND total_sales IS NOT NULL")
        .withColumns(year_and_quarter("order_date"))
        .groupBy(*_STORE_QUARTER_KEY, "order_id")
        .agg(money_sum("total_sales").alias("value"))
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    with bounded_tasks(orders):
        quantiles, metrics = ScratchDir(orders.sparkSession).save_measured(
            orders.groupBy(_STORE_QUARTER_KEY).agg(
                F.count("*").alias("order_count"), *quantile_columns
            ),
            blurred=F.count_if(
                any_of(F.abs(name) >= _DOUBLE_PRECISION_LIMIT for name in QUANTILES)
            ),
        )
        return (
            _snap_to_order_values(quantiles, orders)
            if metrics["blurred"]
            else quantiles
        )


def _snap_to_order_values(quantiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Replace estimates that lost precision in the sketch with actual order values that cast to the same double."""
    large_orders = orders.filter(F.abs("value") >= _DOUBLE_PRECISION_LIMIT)
    grouped_by_double = large_orders.groupBy(
        *_STORE_QUARTER_KEY, F.col("value").cast(DOUBLE).alias("blurred")
    )
    exact_values = materialize(
        grouped_by_double.agg(F.min("value").alias("real_value"))
    )
    for name in QUANTILES:
        joined_df = quantiles.withColumn("blurred", F.col(name).cast(DOUBLE)).join(
            exact_values, [*_STORE_QUARTER_KEY, "blurred"], "left"
        )
        quantiles = joined_df.withColumn(name, F.coalesce("real_value", name)).select(
            quantiles.columns
        )
    return quantiles


def approx_store_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate each store's distinct customers, products and orders per month, quarter and year.

    Only monthly sketches are saved. Quarters and years are rolled up from them without rescanning sales.
    """
    sketches = Warehouse(spark, out)[REACH_SKETCHES].replace(
        monthly_sketches(booked_sales(spark, data_dir))
    )
    return reach_by_period(sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value, complementing the scorecard's mean."""
    return order_value_quantiles(booked_sales(spark, data_dir))
