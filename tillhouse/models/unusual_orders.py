"""Detect outlier orders by line count, units and revenue."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.scores import deviation
from tillhouse.reports.customers import join_positive_prices
from tillhouse.schemas import DOUBLE
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
OUTLIER_THRESHOLD = 16.27

_MEASURES = ["line_count", "units", "revenue"]
# A correlation matrix with an eigenvalue below this is singular up to rounding error.
_SINGULARITY_TOLERANCE = 1e-11


def _mahalanobis(orders: DataFrame) -> Column:
    """Return the squared Mahalanobis distance of the log measures, or null if their covariance is singular."""
    log_cols = [F.log(measure) for measure in _MEASURES]
    means, stddevs, covariance = orders.agg(
        F.array(*map(F.avg, log_cols)),
        F.array(*map(deviation, log_cols)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in log_cols))
                for row in log_cols
            )
        ),
    ).first()
    if (
        not all(stddevs)
        or np.linalg.eigvalsh(covariance / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return F.lit(None).cast(DOUBLE)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    whitened = [
        sum(weight * (col - mean) for weight, col, mean in zip(row, log_cols, means))
        for row in whitening
    ]
    return sum(component * component for component in whitened)


def unusual_orders(
    order_lines: DataFrame, products: DataFrame, limit: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return orders whose squared Mahalanobis `distance` on log line count, units and revenue exceeds `limit`."""
    orders = materialize(
        join_positive_prices(order_lines.filter("quantity_ordered > 0"), products)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity_ordered").alias("units"),
            money_sum("total_sales").alias("revenue"),
        )
    )
    return orders.withColumn("distance", _mahalanobis(orders)).filter(
        F.col("distance") > limit
    )


def detect_unusual_orders(
    spark: SparkSession, data_dir: str, limit: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Detect orders that are multivariate outliers in line count, units and revenue."""
    inputs = Inputs(spark, data_dir)
    return unusual_orders(inputs.order_lines, inputs.product_master, limit)
