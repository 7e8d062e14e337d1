"""Tests for report sort order, plus small cases with hand-calculated results."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.runs import parametrize_jobs
from tests.support import create_df, make_order_line, product, collect_tuples
from tillhouse.plans.report_pack import REPORT_PACK
from tillhouse.reports.spikes import find_spikes
from tillhouse.reports.stores import calendar_growth, scorecard
from tillhouse.reports.suppliers import ALL_LABELS
from tillhouse.schemas import ORDER_LINE, PRODUCT
from tillhouse.star.model import DIMENSIONS, Star
from tillhouse.star.sales import BookedSales


def ascending_key(value):
    return value is not None, value


def descending_key(amount):
    return amount is None, -(amount or 0)


def totals_last(row):
    values = [row.store, row.supplier, row.product, row.year]
    return [
        (row.level >= 4 - position, ascending_key(value))
        for position, value in enumerate(values)
    ]


SORT_KEYS = {
    "top_products_by_day_type": lambda row: (
        row.sales_month,
        row.sales_day_type,
        descending_key(row.total_revenue),
        ascending_key(row.product_name),
    ),
    "store_quarterly_growth": lambda row: (row.store_id, row.quarter),
    "supplier_contribution": lambda row: (
        row.store_id,
        row.supplier_id,
        ascending_key(row.product_name),
    ),
    "seasonal_product_sales": lambda row: (
        ascending_key(row.product_name),
        ["Spring", "Summer", "Fall", "Winter"].index(row.season),
        row.product_id,
    ),
    "monthly_revenue_volatility": lambda row: (
        row.store_id,
        row.supplier_id,
        row.year,
        row.month,
    ),
    "product_affinity": lambda row: (
        -row.purchase_count,
        row.product1_id,
        row.product2_id,
    ),
    "yearly_revenue_breakdown": lambda row: (
        [(row[level] == label, row[level]) for level, label in ALL_LABELS.items()],
        row.year,
    ),
    "half_year_comparison": lambda row: (
        row.year,
        descending_key(row.yearly_revenue),
        ascending_key(row.product_name),
        row.product_id,
    ),
    "daily_sales_spikes": lambda row: (
        descending_key(row.revenue_z_score),
        row.order_date,
    ),
    "store_quarterly_sales": lambda row: (
        ascending_key(row.store_name),
        -row.year,
        -row.quarter,
    ),
    "sales_rollup": totals_last,
}


def make_booked_sales(spark, lines, products):
    return BookedSales(
        create_df(spark, lines, ORDER_LINE), create_df(spark, products, PRODUCT)
    )


def daily_lines(product_id, quantities):
    return [
        make_order_line(100 * product_id + day, f"2019-01-{day:02}", product_id, qty)
        for day, qty in enumerate(quantities, 1)
    ]


@parametrize_jobs(*SORT_KEYS)
def test_report_rows_are_sorted(outcome):
    keys = [SORT_KEYS[outcome.job](row) for row in outcome.rows]
    assert keys == sorted(keys)


@parametrize_jobs("publish_report_pack", on=["sample"])
def test_published_files_preserve_report_sort_order(outcome):
    pack = outcome.warehouse.release(REPORT_PACK)
    assert len(pack.root.names()) == 9
    for name in pack.root.names():
        files = sorted(Path(pack.root.path, name).rglob("*.parquet"))
        keys = [
            SORT_KEYS[name](Row(**row))
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys and keys == sorted(keys), name


def test_spike_z_scores_use_population_stddev(spark):
    series = {
        1: [1] * 9 + [11],
        2: [1, 1, 1, 1, 6],
        3: [1, 1, 1, 5],
        4: [3, 3, 3],
        5: [9],
    }
    lines = [
        row
        for key, quantities in series.items()
        for row in daily_lines(key, quantities)
    ]
    spikes = find_spikes(
        make_booked_sales(spark, lines, [product(key, "0.10") for key in series])
    )
    assert collect_tuples(spikes.select("units_z_score", "spike_category")) == [
        (Decimal("3.00"), "CRITICAL SPIKE"),
        (Decimal("2.00"), "HIGH SPIKE"),
        (Decimal("1.73"), "MODERATE SPIKE"),
    ]


def test_spikes_flag_discount_and_premium_days_when_prices_vary(spark):
    sales = make_booked_sales(
        spark,
        daily_lines(1, [1, 1, 1, 1, 6]) + daily_lines(2, [1, 1, 1, 1, 6]),
        [product(1), product(2)],
    )
    amount_paid = F.expr(
        "CASE WHEN quantity_ordered = 1 THEN 10.00 WHEN product_id = 1 THEN 30.00 ELSE 120.00 END"
    )
    dim_product = sales.products.select(DIMENSIONS["product"].schema.names)
    spikes = find_spikes(
        Star(
            sales.facts.withColumn("total_sales", amount_paid), {"product": dim_product}
        )
    )
    assert collect_tuples(
        spikes.select("units_pct_above_avg", "revenue_pct_above_avg", "price_pattern")
    ) == [
        (200, Decimal("114.29"), "Possible Discount Event"),
        (200, 275, "Possible Premium Sales"),
    ]


def test_scorecard_lags_by_rows_and_calendar_growth_lags_by_quarters(spark):
    days = ["2019-01-15", "2019-07-15", "2019-10-15", "2020-01-15", "2020-04-15"]
    sales = make_booked_sales(
        spark,
        [make_order_line(order, day, 1, order) for order, day in enumerate(days, 1)],
        [product(1)],
    )
    last_quarter = "year = 2020 AND quarter = 2"
    assert collect_tuples(
        scorecard(sales).filter(last_quarter).select("yoy_growth_pct", "ytd_revenue")
    ) == [(400, 9)]
    growth_df = calendar_growth(sales).filter(last_quarter)
    assert collect_tuples(growth_df.select("year_ago_revenue", "yoy_growth_pct")) == [
        (0, None)
    ]
