"""Customer reports: RFM scores, cohort retention, lifecycle flows and segment totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import season
from tillhouse.functions.idsets import id_bit, id_block, id_count
from tillhouse.functions.money import line_total, money_sum
from tillhouse.operators.distinct import count_distinct_ids
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.numbering import RangePartitionedRows
from tillhouse.operators.sizing import TASK_BYTES, bounded_tasks
from tillhouse.schemas import DATE, MONEY
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.star.sales import Sales, booked_sales

SCORE_LEVELS = 5


def filter_purchases(order_lines: DataFrame) -> DataFrame:
    """Keep order lines with a customer ID, an order date and a positive quantity, which excludes returns."""
    return order_lines.filter(
        "customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0"
    )


def join_positive_prices(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order lines to products with a positive price and add `total_sales`."""
    prices = products.filter(F.col("product_price") > 0).select(
        "product_id", "product_price"
    )
    return lookup_join(order_lines, prices, "product_id", "inner").withColumn(
        "total_sales", line_total()
    )


def customer_activity(
    order_lines: DataFrame, products: DataFrame
) -> tuple[DataFrame, int]:
    """Return materialized `recency_days`, `order_count` and `revenue` per paying customer, and the customer count."""
    totals = (
        join_positive_prices(filter_purchases(order_lines), products)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_purchase"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("total_sales").alias("revenue"),
        )
    )
    saved, metrics = ScratchDir(totals.sparkSession).save_measured(
        totals, today=F.max("last_purchase"), customers=F.count("*")
    )
    recency = F.datediff(F.lit(metrics["today"]).cast(DATE), "last_purchase")
    return (
        saved.select(
            "customer_id", recency.alias("recency_days"), "order_count", "revenue"
        ),
        metrics["customers"],
    )


def rfm_scores(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return customer activity with a score per RFM measure: 1 plus the number of full quintiles ranked lower.

    Instead of ranking every customer, cumulative counts over the distinct values give the exact lower
    bound of each score. Only these twelve thresholds are collected to the driver.
    """
    activity, customer_count = customer_activity(order_lines, products)
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    values = activity.select(
        *(measure.cast(MONEY).alias(name) for name, measure in measures.items())
    )
    counts = (
        values.unpivot([], list(measures), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = F.col("so_far") - F.col("count")
    lower_bounds = [
        F.min(F.when(count_below * SCORE_LEVELS >= i * customer_count, F.col("merit")))
        for i in range(1, SCORE_LEVELS)
    ]
    with ScratchDir(activity.sparkSession) as scratch:
        ranked = RangePartitionedRows(
            counts, ["score"], ["merit"], scratch
        ).with_running_sums(so_far=F.col("count"))
        thresholds = dict(
            ranked.groupBy("score")
            .agg(F.array_compact(F.array(*lower_bounds)))
            .collect()
        )

    def build_score(name: str) -> Column:
        return sum(
            (
                (measures[name] >= threshold).cast("int")
                for threshold in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return activity.withColumns({name: build_score(name) for name in measures})


def cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Count active customers and orders by cohort (month of first purchase) and months elapsed."""
    purchases = filter_purchases(order_lines).select(
        "customer_id", "order_id", F.trunc("order_date", "month").alias("month")
    )
    id_columns = {"active_customers": "customer_id", "order_count": "order_id"}
    # An order's lines are identical in these columns, so the compressed shuffle has unusually many rows per megabyte.
    with bounded_tasks(order_lines, TASK_BYTES // 2):
        cohorts = materialize(
            purchases.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
        )
        cohort_purchases = lookup_join(purchases, cohorts, "customer_id", "inner")
        counts = materialize(
            count_distinct_ids(
                cohort_purchases, ["cohort_month", "month"], **id_columns
            )
        )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    return (
        counts.withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .withColumn("cohort_size", F.first("active_customers").over(cohort_window))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "order_count",
            "retention",
        )
    )


def lifecycle_flows(order_lines: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers per month, from the first purchase to the last.

    Each month's customers are stored as a bitset, so the flows are bitwise operations on 64 customers at a time.
    """
    month, active = F.col("month"), F.col("now")
    next_month = F.add_months(month, 1)
    block_window = Window.partitionBy("block").orderBy(month)
    seen = F.coalesce(
        F.bit_or(active).over(block_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    prev_active = F.when(
        F.lag(next_month).over(block_window) == month, F.lag(active).over(block_window)
    ).otherwise(0)
    monthly = (
        filter_purchases(order_lines)
        .groupBy(
            id_block("customer_id").alias("block"),
            F.trunc("order_date", "month").alias("month"),
        )
        .agg(F.bit_or(id_bit("customer_id")).alias("now"))
        .withColumns(
            {
                "new": active.bitwiseAND(F.bitwise_not(seen)),
                "retained": active.bitwiseAND(prev_active),
            }
        )
        .groupBy(month)
        .agg(
            id_count(active).alias("active"),
            id_count("new").alias("new"),
            id_count("retained").alias("retained"),
        )
    )
    monthly = materialize(monthly)
    calendar = monthly.agg(
        F.explode(
            F.sequence(F.min(month), F.max(month), F.expr("INTERVAL 1 MONTH"))
        ).alias("month")
    )
    prev_month_counts = monthly.select(
        next_month.alias("month"), F.col("active").alias("active_before")
    )
    flows = (
        calendar.join(monthly, "month", "left")
        .join(prev_month_counts, "month", "left")
        .fillna(0)
    )
    return flows.selectExpr(
        "month",
        "active AS active_customers",
        "new AS new_customers",
        "retained AS retained_customers",
        "active - new - retained AS returning_customers",
        "active_before - retained AS lapsed_customers",
    )


def audience_cube(sales: Sales, customers: DataFrame) -> DataFrame:
    """Aggregate sales over all eight grouping sets of store, gender and season.

    Sales are pre-aggregated into customer bitsets, which are then unioned across stores and seasons. Each customer
    has one gender, so counts are additive across genders and can be summed last, over very few rows.
    """
    sum_aggs = [money_sum("revenue").alias("revenue"), F.sum("units").alias("units")]
    customer_bitset = F.bit_or("buyers").alias("buyers")
    grouping_sets = [
        ["block", "gender", *dims]
        for dims in (["store_id", "season"], ["store_id"], ["season"], [])
    ]
    group_key = ["mask", "store_id", "season"]
    return (
        lookup_join(
            sales.facts,
            customers.select("customer_id", "gender"),
            "customer_id",
            skew_of=sales.sold_lines,
        )
        .withColumnsRenamed({"total_sales": "revenue", "quantity_ordered": "units"})
        .withColumn("buyers", id_bit("customer_id"))
        .groupBy(
            id_block("customer_id").alias("block"),
            "gender",
            "store_id",
            season("order_date").alias("season"),
        )
        .agg(*sum_aggs, customer_bitset)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (4 * F.grouping("store_id") + F.grouping("season")).alias("mask"),
            *sum_aggs,
            customer_bitset,
        )
        .groupBy(*group_key, "gender")
        .agg(*sum_aggs, id_count("buyers").alias("heads"))
        .groupingSets([[*group_key, "gender"], group_key], *group_key, "gender")
        .agg(
            F.grouping("gender").alias("all_genders"),
            *sum_aggs,
            F.sum("heads").alias("unique_customers"),
        )
        .withColumn("total_mask", F.col("mask") + 2 * F.col("all_genders"))
        .withColumnsRenamed({"revenue": "total_revenue", "units": "total_units_sold"})
        .select(
            "total_mask",
            "store_id",
            "gender",
            "season",
            "total_revenue",
            "total_units_sold",
            "unique_customers",
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    inputs = Inputs(spark, data_dir)
    return rfm_scores(inputs.order_lines, inputs.product_master)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly cohort that purchases again in each later month."""
    return cohort_retention(Inputs(spark, data_dir).order_lines)


def customer_lifecycle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly active customers into new, retained and returning, and count lapsed customers."""
    return lifecycle_flows(Inputs(spark, data_dir).order_lines)


def gender_season_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, units and distinct customers by store, gender and season, with all totals.

    `total_mask` is a bitmask of the rolled-up dimensions: 4 for store, 2 for gender and 1 for season.
    It distinguishes a total row from an actual null value.
    """
    return audience_cube(
        booked_sales(spark, data_dir), Inputs(spark, data_dir).customer_master
    )
