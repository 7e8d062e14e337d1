"""Reports on supplier revenue by store. Only products with both a store and a supplier are included."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percent_change, percent_of, ratio
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import materialize
from tillhouse.star.sales import Sales, booked_sales

# Label shown in place of a name at each level of the hierarchy.
ALL_LABELS = {
    "store": "All Stores",
    "supplier": "All Suppliers",
    "product": "All Products",
}

_STORE_SUPPLIER_COLUMNS = ["store_id", "store_name", "supplier_id", "supplier_name"]


def _store_supplier_totals(sales: Sales, **periods: Column) -> DataFrame:
    return sales.product_totals(**periods).filter(
        "store_id IS NOT NULL AND supplier_id IS NOT NULL"
    )


def _yearly_by_name(sales: Sales) -> DataFrame:
    totals = sales.with_names(
        _store_supplier_totals(sales, year=F.year("order_date")), "store", "supplier"
    )
    return totals.withColumnsRenamed({f"{level}_name": level for level in ALL_LABELS})


def _revenue_and_units() -> list[Column]:
    return [
        F.sum("revenue").alias("total_revenue"),
        F.sum("units").alias("total_units_sold"),
    ]


def contribution(sales: Sales) -> DataFrame:
    """Aggregate revenue by store, supplier and product name across all dates."""
    key = ["store_id", "supplier_id", "product_name"]
    totals = (
        _store_supplier_totals(sales)
        .groupBy(key)
        .agg(F.sum("revenue").alias("total_sales"))
    )
    return (
        sales.with_names(totals, "store", "supplier")
        .select(*_STORE_SUPPLIER_COLUMNS, "product_name", "total_sales")
        .orderBy(key)
    )


def revenue_volatility(sales: Sales) -> DataFrame:
    """Compute monthly revenue per store and supplier, with the signed change from the previous month with sales."""
    current = F.col("current_revenue")
    previous = F.col("previous_revenue")
    store_supplier_window = Window.partitionBy("store_id", "supplier_id").orderBy(
        "year", "month"
    )
    monthly_totals = (
        _store_supplier_totals(
            sales, year=F.year("order_date"), month=F.month("order_date")
        )
        .groupBy("store_id", "supplier_id", "year", "month")
        .agg(F.sum("revenue").alias("current_revenue"))
        .withColumn("previous_revenue", F.lag(current).over(store_supplier_window))
        .withColumn("revenue_volatility", percent_change(current, previous))
    )
    return (
        sales.with_names(monthly_totals, "store", "supplier")
        .select(
            *_STORE_SUPPLIER_COLUMNS,
            "year",
            "month",
            current,
            previous,
            "revenue_volatility",
        )
        .orderBy("store_id", "supplier_id", "year", "month")
    )


def revenue_breakdown(sales: Sales) -> DataFrame:
    """Aggregate yearly totals by store, supplier and product name, with each row's share of its store's revenue.

    Store totals are joined back to avoid skew: a window would put all of the largest store's
    products into a single task.
    """
    revenue = F.col("total_revenue")
    units = F.col("total_units_sold")
    details = materialize(
        _yearly_by_name(sales).groupBy(*ALL_LABELS, "year").agg(*_revenue_and_units())
    )
    # Wrap the join key in a struct so that the comparison is null-safe for missing store names.
    details = details.withColumn("store_year", F.struct("store", "year"))
    store_totals = details.groupBy("store_year").agg(
        F.sum(revenue).alias("store_revenue")
    )
    sort_keys = (
        key
        for level, label in ALL_LABELS.items()
        for key in (F.col(level) == label, level)
    )
    return (
        lookup_join(details, store_totals, "store_year")
        .fillna(ALL_LABELS)
        .select(
            *ALL_LABELS,
            "year",
            revenue,
            units,
            ratio(revenue, units).alias("avg_price_per_unit"),
            percent_of(revenue, F.col("store_revenue")).alias("pct_of_store_revenue"),
        )
        .orderBy(*sort_keys, "year")
    )


def revenue_rollup(sales: Sales) -> DataFrame:
    """Compute all five rollup levels of store, supplier, product and year, sorting each total after its detail rows."""
    levels = [*ALL_LABELS, "year"]
    is_total = {
        level: F.col("level") >= len(levels) - index
        for index, level in enumerate(levels)
    }
    label_columns = [
        F.when(is_total[level], label).otherwise(F.col(level)).alias(level)
        for level, label in ALL_LABELS.items()
    ]
    return (
        _yearly_by_name(sales)
        .rollup(*levels)
        .agg(F.bit_count(F.grouping_id()).alias("level"), *_revenue_and_units())
        .select("level", *label_columns, "year", "total_revenue", "total_units_sold")
        .orderBy(*(key for level in levels for key in (is_total[level], level)))
    )


def supplier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue that each supplier's products contribute to each store."""
    return contribution(booked_sales(spark, data_dir))


def monthly_revenue_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the month-on-month percentage change in revenue for each store and supplier."""
    return revenue_volatility(booked_sales(spark, data_dir))


def yearly_revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue, units, unit price and share of store revenue by store, supplier and product name.

    The report has no subtotals; an 'All ...' label represents a null name.
    """
    return revenue_breakdown(booked_sales(spark, data_dir))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and units by store, supplier, product and year, with all subtotals and the grand total.

    `level` counts the rolled-up columns, from 0 for detail rows to 4 for the grand total.
    """
    return revenue_rollup(booked_sales(spark, data_dir))
