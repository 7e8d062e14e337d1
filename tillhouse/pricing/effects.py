"""Sales impact of product catalogue changes. Order lines are pre-aggregated by product and day before any sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percent_change, ratio
from tillhouse.operators.asof import as_of_daily
from tillhouse.pricing.changes import product_states, usable_changes
from tillhouse.pricing.dated import read_lines_and_prices, aggregate_priced_days
from tillhouse.schemas import MONEY
from tillhouse.sources.inputs import Inputs

IMPACT_DAYS = 28


def _booked_date_range(order_lines: DataFrame) -> list[Column]:
    """Return the first and last booked order dates. Days outside this range are missing data, not zero sales."""
    bounds = order_lines.agg(
        F.unix_date(F.min("order_date")), F.unix_date(F.max("order_date"))
    ).first()
    return [F.date_from_unix_date(F.lit(epoch_day).cast("int")) for epoch_day in bounds]


def change_impact(
    order_lines: DataFrame, prices: DataFrame, days: int = IMPACT_DAYS
) -> DataFrame:
    """Return each price change with the units sold in the `days`-day windows before and after it.

    The after window includes the change date. `days_before` and `days_after` count the days of each window
    within the booked date range. `units_change_pct` is null unless both windows are fully covered.
    """
    first_day, last_day = _booked_date_range(order_lines)
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    price_changes = prices.select(
        "product_id",
        F.col("price_from").alias("day"),
        F.lag("unit_price")
        .over(Window.partitionBy("product_id").orderBy("price_from"))
        .alias("old_price"),
        F.col("unit_price").alias("new_price"),
    )
    daily_sales = (
        order_lines.filter(
            "product_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0"
        )
        .groupBy("product_id", F.col("order_date").alias("day"))
        .agg(F.sum("quantity_ordered").alias("units"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day_no")

    def sum_units_before(offset: int) -> Column:
        return F.coalesce(
            F.sum("units").over(
                product_window.rangeBetween(Window.unboundedPreceding, offset - 1)
            ),
            F.lit(0),
        )

    def count_covered_days(offset: int) -> Column:
        start, end = (F.date_add("day", offset + delta) for delta in (0, days - 1))
        return F.greatest(
            F.datediff(F.least(end, last_day), F.greatest(start, first_day)) + 1,
            F.lit(0),
        )

    coverage_cols = {
        "days_before": count_covered_days(-days),
        "days_after": count_covered_days(0),
    }
    units_change_pct = percent_change(F.col("units_after"), F.col("units_before"))
    return (
        daily_sales.unionByName(
            price_changes.filter(old_price != new_price), allowMissingColumns=True
        )
        .withColumn("day_no", F.unix_date("day"))
        .select(
            "product_id",
            F.col("day").alias("changed_on"),
            old_price,
            new_price,
            (sum_units_before(0) - sum_units_before(-days)).alias("units_before"),
            (sum_units_before(days) - sum_units_before(0)).alias("units_after"),
            *(
                F.when(first_day.isNull(), 0).otherwise(day_count).alias(name)
                for name, day_count in coverage_cols.items()
            ),
        )
        .filter(new_price.isNotNull())
        .withColumn("price_change_pct", percent_change(new_price, old_price))
        .withColumn(
            "units_change_pct",
            F.when(F.least(*coverage_cols) == days, units_change_pct),
        )
    )


def revenue_bridge(
    order_lines: DataFrame, prices: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose each store's year-over-year revenue change into four effects that sum to it exactly.

    For a product sold in both years, `volume_effect` is the change in units at the prior year's average price,
    and `price_effect` is the remainder. Other products count as new or dropped. A store that opens or stops
    selling has revenue 0 in the inactive year. Only the first booked year is omitted, as it has no baseline.
    """
    first_day, last_day = _booked_date_range(order_lines)
    units, revenue = F.col("units"), F.col("revenue")
    previous_units = F.col("previous_units")
    previous_revenue = F.col("previous_revenue")
    measure_cols = ["units", "revenue", "previous_units", "previous_revenue"]
    stack_expr = "stack(2, year, units, revenue, null, null, year + 1, null, null, units, revenue)"
    yearly_sales = (
        aggregate_priced_days(
            order_lines, prices, F.sum("quantity_ordered").alias("units")
        )
        .groupBy("product_id", F.year("order_date").alias("year"))
        .agg(
            F.sum(units).alias("units"),
            money_sum(units * F.col("unit_price")).alias("revenue"),
        )
        .select("product_id", F.expr(stack_expr).alias("year", *measure_cols))
        .filter(F.col("year").between(F.year(first_day) + 1, F.year(last_day)))
        .groupBy("product_id", "year")
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .withColumn(
            "volume", ratio(previous_revenue * (units - previous_units), previous_units)
        )
    )
    bridge_cols = {
        "previous_revenue": previous_revenue,
        "volume_effect": F.col("volume"),
        "price_effect": revenue - previous_revenue - F.col("volume"),
        "new_products_effect": F.when(previous_revenue.isNull(), revenue),
        "dropped_products_effect": F.when(revenue.isNull(), -previous_revenue),
        "revenue": revenue,
    }
    return (
        yearly_sales.join(
            products.filter("store_id IS NOT NULL").select("product_id", "store_id"),
            "product_id",
        )
        .groupBy("store_id", "year")
        .agg(
            *(
                money_sum(F.zeroifnull(amount)).alias(name)
                for name, amount in bridge_cols.items()
            )
        )
    )


def revenue_by_historical_and_current_store(
    order_lines: DataFrame, products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Sum yearly revenue at point-in-time prices by each product's store on the order date and by its current store."""
    current_store = F.first("store_id").over(
        Window.partitionBy("product_id").orderBy(F.desc("valid_from"))
    )
    product_history = product_states(products, changes).select(
        "product_id",
        "valid_from",
        "product_price",
        "store_id",
        current_store.alias("current_store_id"),
    )
    daily_sales = (
        order_lines.dropna(subset=["product_id", "order_date", "quantity_ordered"])
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity_ordered").alias("units"))
    )
    stack_expr = "stack(2, store_id, revenue, null, current_store_id, null, revenue) AS (store_id, was, now)"
    return (
        as_of_daily(
            daily_sales, product_history, "product_id", "order_date", "valid_from"
        )
        .filter(F.col("product_price").isNotNull())
        .groupBy("store_id", "current_store_id", F.year("order_date").alias("year"))
        .agg(money_sum(F.col("units") * F.col("product_price")).alias("revenue"))
        .selectExpr("year", stack_expr)
        .groupBy("store_id", "year")
        .agg(
            F.coalesce(F.sum("was"), F.lit(0)).cast(MONEY).alias("revenue_as_sold"),
            F.coalesce(F.sum("now"), F.lit(0)).cast(MONEY).alias("revenue_restated"),
        )
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, days: int = IMPACT_DAYS
) -> DataFrame:
    """Compare a product's units sold before and after each price change, using four-week windows by default."""
    return change_impact(*read_lines_and_prices(spark, data_dir), days)


def store_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's yearly growth by volume, price, new products and dropped products, excluding returns."""
    return revenue_bridge(
        *read_lines_and_prices(spark, data_dir), Inputs(spark, data_dir).product_master
    )


def restate_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate yearly store revenue using each product's current store assignment.

    Both revenue columns sum to the same total. Products without a store are grouped under a null `store_id`.
    """
    inputs = Inputs(spark, data_dir)
    return revenue_by_historical_and_current_store(
        inputs.order_lines,
        inputs.product_master,
        usable_changes(inputs.product_staging),
    )
