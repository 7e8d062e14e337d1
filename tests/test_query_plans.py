"""Tests for the query plan properties that determine whether a job scales on a large cluster."""

import re

from tests.runs import parametrize_jobs, without_broadcasts, capture_write_plans
from tests.support import (
    make_order_line,
    physical_plan,
    product,
    collect_tuples,
    write_sources,
)
from tillhouse.jobs import JOBS
from tillhouse.loading.enrichment import enrich_transactions
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.reports.products import top_products_by_day_type
from tillhouse.reports.stores import quarterly_growth
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.scratch import materialize
from tillhouse.star.sales import booked_sales

# The only unpartitioned window allowed is ordered by `_slice`, because its input is one subtotal per task.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin"
    r"|windowspecdefinition\((?:specifiedwindowframe|(?!_slice#)\S+ (?:ASC|DESC))"
)


@parametrize_jobs(*JOBS, on=["sample"])
def test_plans_have_no_python_udfs_cross_joins_or_unpartitioned_windows(outcome):
    assert UNSCALABLE_PLAN_PATTERN.findall("\n".join(outcome.plans)) == []


def test_detects_cross_join_behind_materialized_result(spark):
    session = without_broadcasts(spark)
    plans = capture_write_plans(session)
    result = materialize(session.range(2).crossJoin(session.range(2).toDF("other")))
    assert not UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(result)
    ) and UNSCALABLE_PLAN_PATTERN.search(plans[0])


def test_yearly_report_pushes_down_date_filter_and_prunes_columns(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(top_products_by_day_type(session, odd_dir))
    assert (
        "GreaterThanOrEqual(order_date,2019-01-01), LessThanOrEqual(order_date,2019-12-31)"
        in plan
    )
    assert (
        "ReadSchema: struct<order_date:date,product_id:bigint,quantity_ordered:int>"
        in plan
    )


def test_enrichment_broadcasts_small_master_tables_without_shuffle(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    plan = physical_plan(
        enrich_transactions(
            inputs.order_lines, inputs.customer_master, inputs.product_master
        )
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2


def test_sold_lines_filter_avoids_shuffle_with_large_product_master(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    lines = [make_order_line(1, "2019-01-01", 5), make_order_line(2, "2019-01-01", -5)]
    data_dir = write_sources(
        tmp_path, order_lines=lines, product_master=map(product, range(50_000))
    )
    sales = booked_sales(session, data_dir)
    assert not fits_broadcast(sales.products.select("product_id"))
    assert "hashpartitioning" not in physical_plan(sales.sold_lines)
    assert collect_tuples(sales.sold_lines) == lines[:1]


@parametrize_jobs("write_lookup_layout", on=["sample"])
def test_lookup_layout_does_not_shuffle_wide_rows_after_joins(outcome):
    post_join_plan, join, _ = outcome.plans[0].partition("SortMergeJoin")
    assert join and "Exchange" not in post_join_plan


@parametrize_jobs("diff_warehouse_rebuild", on=["sample"])
def test_booked_lines_are_filtered_by_order_id_range_before_joining_corrections(
    outcome,
):
    assert any(
        re.search(r"LeftAnti.*?Filter [^\n]*order_id#\d+L >= ", plan, re.DOTALL)
        for plan in outcome.plans
    )
