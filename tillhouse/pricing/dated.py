"""Point-in-time pricing: use the latest staged change as of the order date, falling back to the master price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import line_total, percent_above_mean
from tillhouse.functions.scores import PRICE_EVENT_GAP, price_pattern
from tillhouse.operators.asof import as_of_daily, as_of_join
from tillhouse.pricing.changes import product_states, usable_changes
from tillhouse.schemas import DOUBLE, MONEY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir

MIN_LINES_FOR_FIT = 30


def price_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's `unit_price` by effective date (`price_from`), with its `stage_no` and `master_price`."""
    master_price = F.when(F.col("valid_from").isNull(), F.col("product_price"))
    return product_states(products, changes).select(
        "product_id",
        F.col("valid_from").alias("price_from"),
        F.col("product_price").alias("unit_price"),
        "stage_no",
        F.max(master_price)
        .over(Window.partitionBy("product_id"))
        .alias("master_price"),
    )


def join_dated_prices(
    order_lines: DataFrame, prices: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """As-of join order lines to `price_history` on the order date and add `total_sales`, keeping one row per line."""
    priced_lines = as_of_join(
        order_lines, prices, "product_id", "order_date", "price_from", scratch
    )
    return priced_lines.withColumn("total_sales", line_total(price="unit_price"))


def aggregate_priced_days(
    order_lines: DataFrame, prices: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate positive-quantity lines by product and day, keeping days with a positive effective `unit_price`."""
    sales_lines = order_lines.filter(
        "product_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0"
    )
    daily_sales = sales_lines.groupBy("product_id", "order_date").agg(*agg_exprs)
    unit_prices = prices.select("product_id", "price_from", "unit_price")
    return as_of_daily(
        daily_sales, unit_prices, "product_id", "order_date", "price_from"
    ).filter(F.col("unit_price") > 0)


def price_events(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the product-days where units and revenue diverge by more than `PRICE_EVENT_GAP` percentage points.

    Each is measured as a percentage above the product's daily mean.
    """
    product_window = Window.partitionBy("product_id")
    units = F.col("daily_units")
    revenue = F.col("daily_revenue")
    day_count = F.col("days")
    total_units = F.col("all_units")
    total_revenue = F.col("all_revenue")
    units_pct = percent_above_mean(units, total_units, day_count)
    revenue_pct = percent_above_mean(revenue, total_revenue, day_count)
    pct_cols = {"units_pct_above_avg": units_pct, "revenue_pct_above_avg": revenue_pct}
    # A cheap floating-point check handles most rows. Fall back to exact arithmetic near the threshold.
    approx_excess = (
        100
        * day_count
        * F.abs(units / total_units - revenue.cast(DOUBLE) / total_revenue.cast(DOUBLE))
        - PRICE_EVENT_GAP
    )
    is_event = F.when(F.abs(approx_excess) > 0.1, approx_excess > 0).otherwise(
        F.abs(units_pct - revenue_pct) > PRICE_EVENT_GAP
    )
    return (
        aggregate_priced_days(
            order_lines, prices, F.sum("quantity_ordered").alias("daily_units")
        )
        .withColumn("daily_revenue", (units * F.col("unit_price")).cast(MONEY))
        .withColumns(
            {
                "all_units": F.sum(units).over(product_window),
                "all_revenue": F.sum(revenue).over(product_window),
                "days": F.count("*").over(product_window),
            }
        )
        .filter(is_event)
        .withColumns(pct_cols)
        .select("product_id", "order_date", units, revenue, *pct_cols)
        .withColumn("price_pattern", price_pattern(*map(F.col, pct_cols)))
    )


def fit_elasticity(
    order_lines: DataFrame, prices: DataFrame, min_lines: int = MIN_LINES_FOR_FIT
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) over each product's order lines.

    Lines with the same price have the same x, so the fit only needs their count and sum of y. Both variables
    are mean-centred before multiplying, which keeps the fit well conditioned when prices differ by only a cent.
    """
    product_window = Window.partitionBy("product_id")
    line_count = F.col("lines")
    log_units = F.col("log_units")
    log_price = F.log("unit_price")
    daily_sales = aggregate_priced_days(
        order_lines,
        prices,
        F.count("*").alias("lines"),
        F.sum(F.log("quantity_ordered")).alias("log_units"),
    )
    dx = log_price - F.col("mean_x")
    slope = F.try_divide(
        F.sum(dx * (log_units - line_count * F.col("mean_y"))),
        F.sum(line_count * dx * dx),
    )
    return (
        daily_sales.groupBy("product_id", "unit_price")
        .agg(F.sum(line_count).alias("lines"), F.sum(log_units).alias("log_units"))
        .withColumn(
            "mean_x",
            F.sum(line_count * log_price).over(product_window)
            / F.sum(line_count).over(product_window),
        )
        .withColumn(
            "mean_y",
            F.sum(log_units).over(product_window)
            / F.sum(line_count).over(product_window),
        )
        .groupBy("product_id")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.count("*").alias("price_count"),
            (F.max("mean_y") - slope * F.max("mean_x")).alias("intercept"),
            slope.alias("elasticity"),
        )
        .filter((F.col("line_count") >= min_lines) & (F.col("price_count") > 1))
    )


def read_lines_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the booked order lines and the `price_history` from the source tables in `data_dir`."""
    inputs = Inputs(spark, data_dir)
    return inputs.order_lines, price_history(
        inputs.product_master, usable_changes(inputs.product_staging)
    )


def revenue_at_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booked line's revenue at both the price effective on its order date and the master price."""
    return join_dated_prices(
        *read_lines_and_prices(spark, data_dir), ScratchDir(spark)
    ).select(
        *[
            "order_id",
            "line_no",
            "order_date",
            "product_id",
            "quantity_ordered",
            "unit_price",
            "price_from",
        ],
        "total_sales",
        line_total(price="master_price").alias("master_sales"),
    )


def daily_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the product-days where units and revenue diverge as discount or premium events."""
    return price_events(*read_lines_and_prices(spark, data_dir))


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of quantity per line for products with at least 30 lines and two prices."""
    return fit_elasticity(*read_lines_and_prices(spark, data_dir))
