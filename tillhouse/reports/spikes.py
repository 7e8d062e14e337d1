"""Daily sales spike detection, using z-scores over all of a product's selling days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.functions.money import percent_above_mean, ratio
from tillhouse.functions.scores import (
    MODERATE_SCORE,
    deviation,
    price_pattern,
    spike_category,
    z_score,
)
from tillhouse.schemas import BIGINT, DOUBLE, schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.sales import Sales, booked_sales

DAILY_BASELINE = TableSpec(
    "product_daily_baseline",
    schema(
        product_id=BIGINT,
        days_with_sales=BIGINT,
        avg_daily_units=DOUBLE,
        stddev_units=DOUBLE,
        avg_daily_revenue=DOUBLE,
        stddev_revenue=DOUBLE,
    ),
)

_MEASURES = ["units", "revenue"]


def daily_baseline(sales: Sales) -> DataFrame:
    """Compute the mean and population standard deviation of units and revenue over each product's selling days."""
    statistics = []
    for measure in _MEASURES:
        mean = F.try_divide(F.sum(measure).cast(DOUBLE), F.count(measure))
        statistics += [
            mean.alias(f"avg_daily_{measure}"),
            deviation(F.col(measure)).alias(f"stddev_{measure}"),
        ]
    daily_totals = sales.product_totals(order_date=F.col("order_date"))
    return daily_totals.groupBy("product_id").agg(
        F.count("*").alias("days_with_sales"), *statistics
    )


def _daily_sales_with_stats(sales: Sales) -> DataFrame:
    """Return daily product totals with the per-product sum, count, mean and standard deviation of each measure."""
    product_window = Window.partitionBy("product_id")
    statistics = {}
    for measure in _MEASURES:
        value = F.col(f"{measure}_float")
        statistics[f"{measure}_total"] = F.sum(measure).over(product_window)
        statistics[f"{measure}_days"] = F.count(value).over(product_window)
        statistics[f"{measure}_mean"] = F.avg(value).over(product_window)
        statistics[f"{measure}_spread"] = deviation(value, product_window)
    return (
        sales.product_totals(order_date=F.col("order_date"))
        .select("product_id", "order_date", *_MEASURES)
        .withColumns(
            {f"{measure}_float": F.col(measure).cast(DOUBLE) for measure in _MEASURES}
        )
        .withColumns(statistics)
    )


def find_spikes(sales: Sales, min_score: float = MODERATE_SCORE) -> DataFrame:
    """Return product-days whose rounded units or revenue z-score reaches `min_score`, highest revenue z-score first.

    Each window partition has at most one row per calendar day, regardless of sales volume. A cheap floating-point
    prefilter drops most days, with a tolerance that leaves borderline cases to the rounded scores. The remaining
    rows are materialized, as sampling for the final sort would otherwise compute the window a second time.
    """
    prefilters = []
    scores = {}
    means = {}
    percentages = {}
    for measure in _MEASURES:
        value = F.col(measure)
        total = F.col(f"{measure}_total")
        day_count = F.col(f"{measure}_days")
        mean = F.col(f"{measure}_mean")
        stddev = F.col(f"{measure}_spread")
        prefilters.append(
            F.try_divide(F.col(f"{measure}_float") - mean, stddev) >= min_score - 0.01
        )
        scores[f"{measure}_z_score"] = z_score(value, mean, stddev)
        means[f"avg_daily_{measure}"] = ratio(total, day_count)
        percentages[f"{measure}_pct_above_avg"] = percent_above_mean(
            value, total, day_count
        )
    metrics = means | scores | percentages
    scored = materialize(
        _daily_sales_with_stats(sales)
        .filter(any_of(prefilters))
        .withColumns(metrics)
        .select("product_id", "order_date", *_MEASURES, *metrics)
    )
    return (
        sales.with_names(
            scored.filter(any_of(F.col(score) >= min_score for score in scores)),
            "product",
        )
        .select(
            "order_date",
            "product_name",
            *(F.col(measure).alias(f"daily_{measure}") for measure in _MEASURES),
            *metrics,
            spike_category(*map(F.col, scores)).alias("spike_category"),
            price_pattern(*map(F.col, percentages)).alias("price_pattern"),
        )
        .orderBy(F.desc("revenue_z_score"), "order_date", "product_name")
    )


def daily_sales_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, score and label the days on which a product had unusually high sales."""
    return find_spikes(booked_sales(spark, data_dir))


def product_daily_baseline(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the spike score baseline: the mean and standard deviation of each product's daily units and revenue."""
    return Warehouse(spark, out)[DAILY_BASELINE].replace(
        daily_baseline(booked_sales(spark, data_dir))
    )
