"""Fill missing periods in time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    totals: DataFrame, key: str, period_col: str, end_period: int | None = None
) -> DataFrame:
    """Return a row for every integer period from each key's first to its last, or through `end_period` if given.

    `totals` must have one row per key and period. Missing values in its other columns are filled with 0.
    """
    period = F.col(period_col)
    fill_end = F.coalesce(
        F.lead(period).over(Window.partitionBy(key).orderBy(period)) - 1,
        F.lit(end_period),
        period,
    )
    is_original = period == F.col("_period")
    measures = [
        F.coalesce(F.when(is_original, F.col(name)), F.lit(0).cast(data_type)).alias(
            name
        )
        for name, data_type in totals.dtypes
        if name not in (key, period_col)
    ]
    return (
        totals.withColumn("_until", fill_end)
        .withColumn("_period", F.explode(F.sequence(period, F.col("_until"))))
        .select(key, F.col("_period").alias(period_col), *measures)
    )
