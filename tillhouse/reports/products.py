"""Product reports: rankings, seasonality, ABC classes and sales gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_type, half_year, season, season_order
from tillhouse.functions.money import percent_change, percent_of, ratio
from tillhouse.functions.text import fold_name
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.reports import DEFAULT_YEAR
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir
from tillhouse.star.sales import Sales, booked_sales

# A product is in class A or B if all higher-ranked products account for less than this percentage of revenue.
CLASS_A_SHARE = 80
CLASS_B_SHARE = 95

_MONTH_AND_DAY_TYPE = ["sales_year", "sales_month", "sales_day_type"]


def _revenue_by_day_type(sales: Sales) -> DataFrame:
    totals = sales.product_totals(
        sales_year=F.year("order_date"),
        sales_month=F.month("order_date"),
        sales_day_type=day_type("order_date"),
    )
    return totals.groupBy(*_MONTH_AND_DAY_TYPE, "product_name").agg(
        F.sum("revenue").alias("total_revenue")
    )


def day_type_ranking(sales: Sales, year: int, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of one year's revenue by month, day type and product name."""
    revenue = _revenue_by_day_type(sales.of_year(year)).drop("sales_year")
    return revenue.orderBy(
        "sales_month", "sales_day_type", F.desc("total_revenue"), "product_name"
    ).limit(limit)


def monthly_best_sellers(sales: Sales, top_n: int = 5) -> DataFrame:
    """Return the `top_n` product names by revenue for each month and day type."""
    top_products = top_per_key(
        _revenue_by_day_type(sales),
        _MONTH_AND_DAY_TYPE,
        [F.desc("total_revenue"), "product_name"],
        top_n,
    )
    return top_products.select(
        *_MONTH_AND_DAY_TYPE, "place", "product_name", "total_revenue"
    )


def revenue_by_season(sales: Sales) -> DataFrame:
    """Aggregate revenue by product and season, sorted by name and then from spring to winter."""
    return (
        sales.product_totals(season=season("order_date"))
        .select(
            "product_id",
            "product_name",
            "season",
            F.col("revenue").alias("total_sales"),
        )
        .orderBy("product_name", season_order("season"), "product_id")
    )


def compare_half_years(sales: Sales) -> DataFrame:
    """Compute units, revenue and unit price per product for H1, H2 and the full year, with H2 growth over H1."""

    def build_measures(prefix: str, condition: Column) -> list[Column]:
        units, revenue = (
            F.sum(F.when(condition, F.col(name))) for name in ["units", "revenue"]
        )
        return [
            units.alias(f"{prefix}_units_sold"),
            revenue.alias(f"{prefix}_revenue"),
            ratio(revenue, units).alias(f"{prefix}_avg_price"),
        ]

    half = F.col("half")
    return (
        sales.product_totals(year=F.year("order_date"), half=half_year("order_date"))
        .groupBy(
            "product_id",
            "product_name",
            F.col("product_price").alias("current_price"),
            "year",
        )
        .agg(
            *build_measures("h1", half == "H1"),
            *build_measures("h2", half == "H2"),
            *build_measures("yearly", F.lit(True)),
        )
        .withColumns(
            {
                "units_growth_pct": percent_change(
                    F.col("h2_units_sold"), F.col("h1_units_sold")
                ),
                "revenue_growth_pct": percent_change(
                    F.col("h2_revenue"), F.col("h1_revenue")
                ),
            }
        )
        .orderBy("year", F.desc("yearly_revenue"), "product_name", "product_id")
    )


def folded_name_revenue(sales: Sales) -> DataFrame:
    """Aggregate yearly totals by normalized product name, merging spelling variants."""
    return (
        sales.product_totals(year=F.year("order_date"))
        .withColumn("folded_name", fold_name(F.col("product_name")))
        .groupBy("year", "folded_name")
        .agg(
            F.min("product_name").alias("display_name"),
            F.count_distinct("product_name").alias("spelling_count"),
            F.count("*").alias("product_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("units").alias("total_units_sold"),
        )
    )


def abc_classes(sales: Sales) -> DataFrame:
    """Rank each year's products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("revenue")
    cumulative = F.col("cumulative_revenue")
    total = F.col("year_revenue")
    products = (
        sales.product_totals(year=F.year("order_date"))
        .filter(revenue > 0)
        .select("year", "product_id", revenue)
    )
    ranked = RangePartitionedRows(
        products,
        ["year"],
        [revenue.desc(), "product_id"],
        ScratchDir(products.sparkSession),
    )
    yearly_totals = F.broadcast(
        ranked.rows.groupBy("year").agg(F.sum(revenue).alias("year_revenue"))
    )
    preceding_x100 = (cumulative - revenue) * 100
    abc_class = (
        F.when(preceding_x100 < total * CLASS_A_SHARE, "A")
        .when(preceding_x100 < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return (
        ranked.with_running_sums(place=F.lit(1), cumulative_revenue=revenue)
        .join(yearly_totals, "year")
        .withColumns(
            {"cumulative_pct": percent_of(cumulative, total), "abc_class": abc_class}
        )
        .select(
            "year",
            "product_id",
            "place",
            revenue,
            cumulative,
            "cumulative_pct",
            "abc_class",
        )
    )


def selling_streaks(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the number of selling days, longest consecutive streak and longest gap for each master product."""
    day, gap = F.col("order_date"), F.col("pause")
    product_window = Window.partitionBy("product_id").orderBy(day)
    streak_start = F.max(F.when(~gap.eqNullSafe(0), day)).over(product_window)
    longest_gap = F.min(
        F.struct((-gap).alias("minus_days"), F.date_sub(day, gap).alias("start"))
    )
    streak_stats = (
        order_lines.filter((F.col("quantity_ordered") > 0) & day.isNotNull())
        .select("product_id", day)
        .distinct()
        .withColumn("pause", F.datediff(day, F.lag(day).over(product_window)) - 1)
        .withColumns(
            {
                "streak": F.datediff(day, streak_start) + 1,
                "pause": F.coalesce(gap, F.lit(0)),
            }
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("selling_days"),
            F.min(day).alias("first_sale"),
            F.max(day).alias("last_sale"),
            F.max("streak").alias("longest_streak"),
            F.max(gap).alias("longest_gap"),
            F.when(F.max(gap) > 0, longest_gap["start"]).alias("gap_start"),
        )
    )
    all_products = products.select("product_id").join(
        streak_stats, "product_id", "left"
    )
    return all_products.fillna(0, ["selling_days", "longest_streak", "longest_gap"])


def top_products_by_day_type(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report the first five rows of a year's product ranking by month and day type (weekday or weekend).

    The limit is global, so the rows usually cover January weekdays. Products that share a name are merged.
    """
    return day_type_ranking(booked_sales(spark, data_dir), year)


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five product names by revenue for each month, separately for weekdays and weekends."""
    return monthly_best_sellers(booked_sales(spark, data_dir))


def seasonal_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's revenue by season, aggregated across all years."""
    return revenue_by_season(booked_sales(spark, data_dir))


def half_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's H1 and H2 sales. A half-year without sales has null measures."""
    return compare_half_years(booked_sales(spark, data_dir))


def revenue_by_folded_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly revenue by product name, ignoring case, accents and extra spaces."""
    return folded_name_revenue(booked_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each year's products as A (first 80% of revenue), B (next 15%) or C (the rest)."""
    return abc_classes(booked_sales(spark, data_dir))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's longest selling streak and sales gap, to detect stock-outs and inactive listings."""
    inputs = Inputs(spark, data_dir)
    return selling_streaks(inputs.order_lines, inputs.product_master)
