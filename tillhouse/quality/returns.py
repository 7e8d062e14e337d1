"""Validate returns against each customer's purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


def return_balances(order_lines: DataFrame) -> DataFrame:
    """Compute cumulative units bought and returned for each customer, product and day with a return.

    Only lines for customer-product pairs with a return are shuffled. They are aggregated by day before
    sorting, so a window partition has at most one row per day, even for a hot key such as a walk-in account.
    """
    quantity = F.col("quantity_ordered").cast("long")
    order_date = F.col("order_date")
    valid_lines = order_lines.dropna(subset=[*_CUSTOMER_PRODUCT_KEY, "order_date"])
    keys_with_returns = materialize(
        valid_lines.filter(quantity < 0).select(_CUSTOMER_PRODUCT_KEY).distinct()
    )
    running_window = Window.partitionBy(_CUSTOMER_PRODUCT_KEY).orderBy(order_date)
    status = first_matching_label(
        never_bought=F.col("bought_to_date") == 0,
        over_returned=F.col("returned_to_date") > F.col("bought_to_date"),
        covered=F.lit(True),
    )
    return (
        lookup_join(valid_lines, keys_with_returns, _CUSTOMER_PRODUCT_KEY, "left_semi")
        .groupBy(*_CUSTOMER_PRODUCT_KEY, order_date)
        .agg(
            F.sum(F.greatest(quantity, F.lit(0))).alias("bought_units"),
            F.sum(F.greatest(-quantity, F.lit(0))).alias("returned_units"),
        )
        .withColumns(
            {
                "returned_to_date": F.sum("returned_units").over(running_window),
                "bought_to_date": F.sum("bought_units").over(running_window),
                "days_since_purchase": F.datediff(
                    order_date,
                    F.max(F.when(F.col("bought_units") > 0, order_date)).over(
                        running_window
                    ),
                ),
            }
        )
        .filter(F.col("returned_units") > 0)
        .withColumn("status", status)
        .drop("bought_units")
    )


def audit_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each return is covered by prior purchases, since returns reduce reported revenue.

    The status is 'never_bought', 'over_returned' or 'covered'. Lines with a null customer, product or
    order date cannot be validated and are excluded.
    """
    return return_balances(Inputs(spark, data_dir).order_lines)
