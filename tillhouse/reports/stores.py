"""Store reports. Window functions run over one row per store and period, never over raw sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_and_quarter
from tillhouse.functions.money import money_sum, percent_change, ratio
from tillhouse.operators.distinct import count_distinct_ids
from tillhouse.operators.gaps import fill_gaps
from tillhouse.reports import DEFAULT_YEAR
from tillhouse.sources.catalog import publish_view
from tillhouse.star.sales import Sales, booked_sales

SCORECARD_VIEW = "store_quarterly_sales"
WEEK_DAYS = 7
ACTIVE_DAYS = 28

_HAS_STORE = "store_id IS NOT NULL"


def quarterly_growth(sales: Sales, year: int) -> DataFrame:
    """Compare each store's quarterly revenue within one year to its previous quarter with sales."""
    current = F.col("current_revenue")
    previous = F.col("previous_revenue")
    quarterly_totals = (
        sales.of_year(year)
        .product_totals(quarter=F.quarter("order_date"))
        .filter(_HAS_STORE)
        .groupBy("store_id", "quarter")
        .agg(F.sum("revenue").alias("current_revenue"))
        .withColumn(
            "previous_revenue",
            F.lag(current).over(Window.partitionBy("store_id").orderBy("quarter")),
        )
        .withColumn("growth_rate", percent_change(current, previous))
    )
    return (
        sales.with_names(quarterly_totals, "store")
        .select("store_id", "store_name", "quarter", current, previous, "growth_rate")
        .orderBy("store_id", "quarter")
    )


def _quarterly_totals(sales: Sales) -> DataFrame:
    """Compute sums and distinct counts per store and quarter in a single pass over the sales."""
    sums = {
        "quarterly_revenue": F.col("total_sales"),
        "units_sold": F.col("quantity_ordered"),
    }
    ids = {
        "unique_products": "product_id",
        "unique_customers": "customer_id",
        "total_transactions": "order_id",
    }
    key = ["store_id", "year", "quarter"]
    store_sales = sales.facts.filter(_HAS_STORE)
    totals = count_distinct_ids(
        store_sales.withColumns(year_and_quarter("order_date") | sums),
        key,
        list(sums),
        **ids,
    )
    return totals.select(
        *key, *sums, "unique_customers", "unique_products", "total_transactions"
    )


def scorecard(sales: Sales) -> DataFrame:
    """Compute totals, averages, growth, ranks and year-to-date sums per store and quarter.

    Growth uses lags of one and four rows, so it compares against an earlier period when a store has
    a quarter without sales; `calendar_growth` compares actual calendar quarters.
    """
    revenue = F.col("quarterly_revenue")
    units = F.col("units_sold")
    customer_count = F.col("unique_customers")
    order_count = F.col("total_transactions")
    quarterly_totals = _quarterly_totals(sales)
    store_window = Window.partitionBy("store_id").orderBy("year", "quarter")
    ytd_window = Window.partitionBy("store_id", "year").orderBy("quarter")
    quarter_window = Window.partitionBy("year", "quarter")
    return (
        sales.with_names(quarterly_totals, "store")
        .select("store_id", "store_name", *quarterly_totals.columns[1:])
        .withColumns(
            {
                "avg_unit_price": ratio(revenue, units),
                "avg_customer_spend": ratio(revenue, customer_count),
                "avg_transaction_value": ratio(revenue, order_count),
                "avg_units_per_transaction": ratio(units, order_count),
                "revenue_growth_pct": percent_change(
                    revenue, F.lag(revenue).over(store_window)
                ),
                "yoy_growth_pct": percent_change(
                    revenue, F.lag(revenue, 4).over(store_window)
                ),
                "revenue_rank": F.rank().over(quarter_window.orderBy(revenue.desc())),
                "customer_rank": F.rank().over(
                    quarter_window.orderBy(customer_count.desc())
                ),
                "ytd_revenue": F.sum(revenue).over(ytd_window),
                "ytd_units": F.sum(units).over(ytd_window),
            }
        )
    )


def publish_scorecard(sales: Sales, view: str = SCORECARD_VIEW) -> DataFrame:
    """Publish the scorecard as a view and return its rows sorted by store name, latest quarter first."""
    return publish_view(scorecard(sales), view).orderBy(
        "store_name", F.desc("year"), F.desc("quarter"), "store_id"
    )


def calendar_growth(sales: Sales) -> DataFrame:
    """Compute revenue and growth for every calendar quarter from a store's first sale to its last."""
    store_window = Window.partitionBy("store_id").orderBy("quarter_no")
    quarter_no = F.col("quarter_no")
    revenue = F.col("revenue")
    quarterly_totals = (
        sales.product_totals(
            quarter_no=F.year("order_date") * 4 + F.quarter("order_date") - 1
        )
        .filter(_HAS_STORE)
        .groupBy("store_id", quarter_no)
        .agg(F.sum("line_count").alias("line_count"), F.sum(revenue).alias("revenue"))
    )
    year = F.floor(quarter_no / 4).cast("int")
    quarter = F.pmod(quarter_no, F.lit(4)) + 1
    return (
        fill_gaps(quarterly_totals, "store_id", "quarter_no")
        .select(
            "store_id",
            quarter_no,
            year.alias("year"),
            quarter.alias("quarter"),
            "line_count",
            revenue,
        )
        .withColumn("previous_revenue", F.lag(revenue).over(store_window))
        .withColumn("year_ago_revenue", F.lag(revenue, 4).over(store_window))
        .withColumn(
            "revenue_growth_pct", percent_change(revenue, F.col("previous_revenue"))
        )
        .withColumn(
            "yoy_growth_pct", percent_change(revenue, F.col("year_ago_revenue"))
        )
        .drop("quarter_no")
    )


def _active_customer_deltas(store_sales: DataFrame) -> DataFrame:
    """Return the net change in active customers (`heads`) per store and `day`: +1 per interval start, -1 per end.

    A visit starts an activity interval that ends at the customer's next visit or after 28 days, whichever is first.
    Intervals never overlap, so a running sum counts distinct customers without exploding a sale into 28 windows.
    """
    day = F.col("day")
    next_visit = F.lead(day).over(
        Window.partitionBy("customer_id", "store_id").orderBy(day)
    )
    return (
        store_sales.filter("customer_id IS NOT NULL")
        .select("store_id", "customer_id", day)
        .distinct()
        .withColumn("lapses", F.least(day + ACTIVE_DAYS, next_visit))
        .selectExpr(
            "store_id",
            "inline(array(struct(day, 1 AS heads), struct(lapses AS day, -1 AS heads)))",
        )
        .groupBy("store_id", day)
        .agg(F.sum("heads").alias("heads"))
    )


def rolling_sales(sales: Sales) -> DataFrame:
    """Compute rolling revenue and the exact count of recently active customers per store and selling day."""
    day = F.col("day")
    revenue = F.col("daily_revenue")
    store_sales = sales.facts.filter(_HAS_STORE).withColumn(
        "day", F.unix_date("order_date")
    )
    daily_totals = (
        store_sales.groupBy("store_id", day)
        .agg(
            money_sum("total_sales").alias("daily_revenue"),
            F.count("*").alias("line_count"),
        )
        .join(_active_customer_deltas(store_sales), ["store_id", "day"], "full")
        .withColumn("order_date", F.date_from_unix_date(day))
    )
    store_window = Window.partitionBy("store_id").orderBy(day)
    metrics = {
        "revenue_7d": F.sum(revenue).over(store_window.rangeBetween(1 - WEEK_DAYS, 0)),
        "revenue_28d": F.sum(revenue).over(
            store_window.rangeBetween(1 - ACTIVE_DAYS, 0)
        ),
        "ytd_revenue": F.sum(revenue).over(
            Window.partitionBy("store_id", F.year("order_date")).orderBy(day)
        ),
        "customers_28d": F.coalesce(F.sum("heads").over(store_window), F.lit(0)),
    }
    return (
        daily_totals.withColumns(metrics)
        .filter("line_count > 0")
        .select("store_id", "order_date", revenue, *metrics)
    )


def store_quarterly_growth(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report each store's quarter-on-quarter revenue growth within one year."""
    return quarterly_growth(booked_sales(spark, data_dir), year)


def store_quarterly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarterly store scorecard as a view and return its rows."""
    return publish_scorecard(booked_sales(spark, data_dir))


def store_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report store growth against the previous and year-ago calendar quarters, including quarters without sales."""
    return calendar_growth(booked_sales(spark, data_dir))


def store_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store revenue with 7-day, 28-day and year-to-date totals and 28-day active customers."""
    return rolling_sales(booked_sales(spark, data_dir))
