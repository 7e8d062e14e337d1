"""Build the ten standard reports from one persisted star schema and publish them together."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.baskets.pairs import top_product_pairs
from tillhouse.functions.calendar import day_type
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.sizing import TABLE_TASK_BYTES, bounded_tasks
from tillhouse.reports import DEFAULT_YEAR, products, spikes, stores, suppliers
from tillhouse.schemas import CUSTOMER, MONEY
from tillhouse.sources.scratch import ScratchDir, materialize
from tillhouse.sources.tables import TableSpec, empty_dataframe
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import Star
from tillhouse.star.rebuild import build_star
from tillhouse.star.sales import booked_sales

REPORT_PACK = "reports"


def publish_reports(
    star: Star, year: int, warehouse: Warehouse, scorecard: DataFrame | None = None
) -> DataFrame:
    """Replace the nine report tables in a single release, publish the scorecard view, and return control totals.

    Reading a report's files in filename order preserves its sort order. If an existing catalog view is passed
    as `scorecard`, the scorecard totals are computed from it instead of a newly published view.
    """

    def publish_report(
        name: str, build_report: Callable[[], DataFrame], sum_col: str
    ) -> DataFrame:
        report_df = build_report()
        return _control_row(
            name, release[TableSpec(name, report_df.schema)].replace(report_df), sum_col
        )

    with ScratchDir(warehouse.spark) as scratch, warehouse.new_release(
        REPORT_PACK
    ) as release:
        monthly = star.condensed(
            scratch,
            month=F.trunc("order_date", "month"),
            day_type=day_type("order_date"),
        )
        reports = [
            (
                "top_products_by_day_type",
                lambda: products.day_type_ranking(monthly, year),
                "total_revenue",
            ),
            (
                "store_quarterly_growth",
                lambda: stores.quarterly_growth(monthly, year),
                "current_revenue",
            ),
            (
                "supplier_contribution",
                lambda: suppliers.contribution(monthly),
                "total_sales",
            ),
            (
                "seasonal_product_sales",
                lambda: products.revenue_by_season(monthly),
                "total_sales",
            ),
            (
                "monthly_revenue_volatility",
                lambda: suppliers.revenue_volatility(monthly),
                "current_revenue",
            ),
            ("product_affinity", lambda: top_product_pairs(star), "purchase_count"),
            (
                "yearly_revenue_breakdown",
                lambda: suppliers.revenue_breakdown(monthly),
                "total_revenue",
            ),
            (
                "half_year_comparison",
                lambda: products.compare_half_years(monthly),
                "yearly_revenue",
            ),
            ("daily_sales_spikes", lambda: spikes.find_spikes(star), "daily_revenue"),
        ]
        control_totals = run_concurrently(
            warehouse.spark, *(partial(publish_report, *report) for report in reports)
        )
    scorecard = stores.publish_scorecard(star) if scorecard is None else scorecard
    return reduce(
        DataFrame.unionByName,
        control_totals,
        _control_row(stores.SCORECARD_VIEW, scorecard, "quarterly_revenue"),
    )


def _control_row(name: str, report_df: DataFrame, sum_col: str) -> DataFrame:
    total = F.coalesce(F.sum(sum_col), F.lit(0)).cast(MONEY)
    return report_df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        total.alias("control_total"),
    )


def publish_report_pack(
    spark: SparkSession, data_dir: str, out: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Build a star schema from booked sales, publish all ten reports from it, and return their control totals.

    No report uses customer attributes, so this star schema is built without the customer master and is
    stored separately from the warehouse's main one.
    """
    sales = booked_sales(spark, data_dir)
    warehouse = Warehouse(spark, out)
    with bounded_tasks(sales.lines, TABLE_TASK_BYTES):
        star = build_star(
            sales, empty_dataframe(spark, CUSTOMER), warehouse.section("report_source")
        )
        return materialize(publish_reports(star, year, warehouse))
