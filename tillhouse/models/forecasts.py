"""Four-week demand forecasts for stores and products, backtested on the last four weeks of sales."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.distinct import count_distinct_ids
from tillhouse.schemas import DATE
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.star.sales import BookedSales, Sales, booked_sales

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS
PERIODS_PER_YEAR = 13
SEASONAL_YEARS = 3
# Pseudo-observations that shrink coefficients, seasonal changes and weekday shares towards "no effect".
RIDGE_PENALTY = 20.0
SEASON_PRIOR = 10.0
WEEKDAY_PRIOR = 10.0
# Series whose weekly volumes are within this factor of each other share coefficients.
VOLUME_CLASS_RATIO = 4.0

_FEATURES = ["latest_week", "quarter", "year", "season"]


def weekly_forecast(history: DataFrame, key: str) -> DataFrame:
    """Forecast each key's `weekly` amount for the next four weeks from its `amount` per `day` (a negative offset).

    The forecast is the mean level of the last four weeks, adjusted for how the latest week, quarter and
    year deviate from it, and for the seasonal change at the same point in prior years. One pooled ridge
    regression per volume class fits the adjustments, so low-volume series can give more weight to their
    long-term average and high-volume series to recent weeks.
    """
    features = materialize(_build_period_features(history, key))
    coefficients = _fit_ridge(features.filter(F.col("change").isNotNull()))
    forecast = F.col("level")
    for volume_class, weights in coefficients.items():
        adjustment = sum(
            weight * F.col(feature) for weight, feature in zip(weights, _FEATURES)
        )
        forecast = forecast + F.when(
            F.col("volume_class") == volume_class, adjustment
        ).otherwise(0.0)
    return features.filter(F.col("period") == -1).select(
        key, F.greatest(forecast, F.lit(0.0)).alias("weekly")
    )


def _aggregate_periods(history: DataFrame, key: str) -> DataFrame:
    """Compute the mean weekly `level` and the `last_week` total per key and four-week period.

    Gaps are zero-filled only within a year after a sale and for the final period. Other periods have all-zero
    features and add nothing to the fit. Omitting them stops an outlier date from expanding a series over centuries.
    """
    period = F.col("period")
    day = F.col("day")
    amount = F.col("amount")
    totals = history.groupBy(
        key, F.floor(day / HORIZON_DAYS).cast("int").alias("period")
    ).agg(
        (F.sum(amount) / HORIZON_WEEKS).alias("level"),
        F.sum(
            F.when(F.pmod(day, F.lit(HORIZON_DAYS)) >= HORIZON_DAYS - 7, amount)
        ).alias("last_week"),
    )
    next_sale_period = F.lead(period, default=0).over(
        Window.partitionBy(key).orderBy(period)
    )
    fill_range = F.sequence(
        period, F.least(F.col("next_sale"), period + PERIODS_PER_YEAR) - 1
    )
    output_periods = F.when(
        F.col("next_sale") == 0, F.array_union(fill_range, F.lit([-1]))
    ).otherwise(fill_range)
    measures = [
        F.zeroifnull(F.when(period == F.col("kept"), F.col(name))).alias(name)
        for name in totals.columns[2:]
    ]
    filled = totals.withColumn("next_sale", next_sale_period).withColumn(
        "kept", F.explode(output_periods)
    )
    return filled.select(key, F.col("kept").alias("period"), *measures)


def _build_period_features(history: DataFrame, key: str) -> DataFrame:
    """Build the features and the target (next-period `change`) for each row of `_aggregate_periods`."""
    level, period = F.col("level"), F.col("period")
    window = Window.partitionBy(key).orderBy(period)

    def level_at(offset: int) -> Column:
        return F.zeroifnull(F.sum(level).over(window.rangeBetween(offset, offset)))

    def rolling_mean(num_periods: int) -> Column:
        elapsed = period - F.first(period).over(window) + 1
        return F.sum(level).over(window.rangeBetween(1 - num_periods, 0)) / F.least(
            elapsed, F.lit(num_periods)
        )

    seasonal_change = F.lit(0.0)
    seasonal_volume = F.lit(SEASON_PRIOR)
    for years_ago in range(1, SEASONAL_YEARS + 1):
        base_level, next_level = (
            level_at(offset - years_ago * PERIODS_PER_YEAR) for offset in (0, 1)
        )
        both_have_sales = (base_level > 0) & (next_level > 0)
        seasonal_change += F.when(both_have_sales, next_level - base_level).otherwise(
            0.0
        )
        seasonal_volume += F.when(both_have_sales, next_level + base_level).otherwise(
            0.0
        )
    return _aggregate_periods(history, key).select(
        key,
        period,
        level,
        F.floor(F.log(VOLUME_CLASS_RATIO, 1 + level)).alias("volume_class"),
        (F.col("last_week") - level).alias("latest_week"),
        (rolling_mean(3) - level).alias("quarter"),
        (rolling_mean(PERIODS_PER_YEAR) - level).alias("year"),
        (level * 2 * seasonal_change / seasonal_volume).alias("season"),
        F.when(period < -1, level_at(1) - level).alias("change"),
    )


def _fit_ridge(training: DataFrame) -> dict[int, list[float]]:
    """Fit ridge coefficients per volume class. Samples are weighted inversely to level, as variance grows with it."""
    weight = 1 / (1 + F.col("level"))
    normal_equations = F.array(
        *(
            F.array(
                *(
                    F.sum(weight * F.col(row) * F.col(term))
                    for term in [*_FEATURES, "change"]
                )
            )
            for row in _FEATURES
        )
    )
    coefficients = {}
    for volume_class, matrix in sorted(
        training.groupBy("volume_class").agg(normal_equations).collect()
    ):
        matrix = np.array(matrix)
        solution = np.linalg.solve(
            matrix[:, :-1] + RIDGE_PENALTY * np.eye(len(_FEATURES)), matrix[:, -1]
        )
        coefficients[volume_class] = solution.round(6).tolist()
    return coefficients


def _prepare_holdout(daily: DataFrame) -> tuple[DataFrame, Column]:
    """Return materialized daily amounts with a `day` offset from the four-week holdout's start, and that start date."""
    materialized, metrics = ScratchDir(daily.sparkSession).save_measured(
        daily, latest=F.max("order_date")
    )
    holdout_start = F.date_sub(F.lit(metrics["latest"]).cast(DATE), HORIZON_DAYS - 1)
    return (
        materialized.withColumn("day", F.datediff("order_date", holdout_start)),
        holdout_start,
    )


def store_order_forecast(sales: Sales) -> DataFrame:
    """Return actual, naive and forecast orders per store and holdout day."""
    day, amount = F.col("day"), F.col("amount")
    weekday = F.pmod(day, F.lit(7)).alias("weekday")
    store_sales = sales.facts.filter("store_id IS NOT NULL")
    daily, holdout_start = _prepare_holdout(
        count_distinct_ids(store_sales, ["store_id", "order_date"], amount="order_id")
    )
    training = daily.filter(day < 0)
    weekday_totals = training.groupBy("store_id", weekday).agg(
        F.sum(amount).alias("usual"),
        F.sum(F.when(day >= -7, amount)).alias("naive_orders"),
    )
    smoothed_count = F.col("usual") + WEEKDAY_PRIOR
    share_of_horizon = smoothed_count / F.sum(smoothed_count).over(
        Window.partitionBy("store_id")
    )
    return (
        weekly_forecast(training, "store_id")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))))
        .withColumn("weekday", weekday)
        .join(weekday_totals, ["store_id", "weekday"], "left")
        .join(daily.filter(day >= 0), ["store_id", "day"], "left")
        .fillna(0, ["amount", "usual", "naive_orders"])
        .select(
            "store_id",
            F.date_add(holdout_start, day).alias("forecast_date"),
            amount.alias("actual_orders"),
            "naive_orders",
            (F.col("weekly") * HORIZON_WEEKS * share_of_horizon).alias(
                "forecast_orders"
            ),
        )
    )


def product_unit_forecast(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return actual, naive and forecast units per product and holdout week. Demand excludes product returns."""
    day, amount = F.col("day"), F.col("amount")
    sales = BookedSales(order_lines.filter("quantity_ordered > 0"), products)
    demand = sales.product_totals(order_date=F.col("order_date"))
    daily, holdout_start = _prepare_holdout(
        demand.selectExpr("product_id", "order_date", "units AS amount")
    )
    naive = (
        daily.filter(day.between(-7, -1))
        .groupBy("product_id")
        .agg(F.sum(amount).alias("naive_units"))
    )
    week = F.floor(day / 7).cast("int").alias("week")
    actual = (
        daily.filter(day >= 0)
        .groupBy("product_id", week)
        .agg(F.sum(amount).alias("actual_units"))
    )
    return (
        weekly_forecast(daily.filter(day < 0), "product_id")
        .join(naive, "product_id", "left")
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1))))
        .join(actual, ["product_id", "week"], "left")
        .fillna(0, ["actual_units", "naive_units"])
        .select(
            "product_id",
            F.date_add(holdout_start, F.col("week") * 7).alias("week_start"),
            "actual_units",
            "naive_units",
            F.col("weekly").alias("forecast_units"),
        )
    )


def forecast_store_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily orders for the last 28 days, training on earlier sales.

    `naive_orders` is a seasonal naive baseline that repeats the last training week.
    """
    return store_order_forecast(booked_sales(spark, data_dir))


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly units over the last four weeks for every product, including low-volume ones."""
    inputs = Inputs(spark, data_dir)
    return product_unit_forecast(inputs.order_lines, inputs.product_master)
