"""Tests that compare approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil, sqrt
from statistics import mean

from tests.runs import parametrize_jobs
from tests.support import (
    assert_same_rows,
    create_df,
    make_order_line,
    product,
    query,
    collect_tuples,
)
from tillhouse.estimates.sampling import sample_orders
from tillhouse.estimates.sketches import order_value_quantiles
from tillhouse.functions.money import MAX_LINE_AMOUNT
from tillhouse.schemas import ORDER_LINE, PRODUCT
from tillhouse.sources.inputs import Inputs
from tillhouse.specs import spec_sql
from tillhouse.star.sales import BookedSales


@parametrize_jobs("approx_store_reach")
def test_approx_store_reach_is_within_tolerance_of_exact_counts(outcome):
    exact_rows = query(
        outcome.data_dir,
        f"""SELECT store_id, kind, date_trunc(kind, order_date)::DATE, count(*),
                   count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT order_id)
            FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM ({spec_sql("named_sales")}))
            WHERE store_id IS NOT NULL GROUP BY ALL""",
    )
    for row, exact_row in zip(sorted(outcome.rows), sorted(exact_rows), strict=True):
        assert row[:4] == exact_row[:4]
        assert all(
            abs(estimate - count) <= 0.05 * count
            for estimate, count in zip(row[4:], exact_row[4:])
        )


@parametrize_jobs("approx_order_value_quantiles")
def test_approx_quantiles_are_observed_values_within_rank_tolerance(outcome):
    exact_rows = query(
        outcome.data_dir,
        f"""SELECT store_id, year, quarter, list(amount ORDER BY amount)
            FROM (SELECT store_id, year, quarter, order_id, sum(total_sales) AS amount
                  FROM ({spec_sql("named_sales")}) GROUP BY ALL)
            WHERE store_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
    )
    for row, (*key, values) in zip(
        sorted(outcome.rows), sorted(exact_rows), strict=True
    ):
        assert row[:4] == (*key, len(values))
        assert row.p50 <= row.p90 <= row.p99
        for estimate, quantile in (row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_quantiles_preserve_decimal_precision_for_large_orders(spark):
    quantities = [1, 2**31 - 3, 2**31 - 1]
    lines_df = create_df(
        spark,
        [
            make_order_line(quantity, "2019-01-01", 1, quantity)
            for quantity in quantities
        ],
        ORDER_LINE,
    )
    quantiles_df = order_value_quantiles(
        BookedSales(
            lines_df, create_df(spark, [product(1, str(MAX_LINE_AMOUNT))], PRODUCT)
        )
    )
    _, median, largest = (quantity * MAX_LINE_AMOUNT for quantity in quantities)
    assert collect_tuples(quantiles_df) == [(1, 2019, 1, 3, median, largest, largest)]


@parametrize_jobs("sample_orders_by_month")
def test_sample_contains_complete_orders_stratified_by_month(outcome):
    order_months_sql = "SELECT order_id, date_trunc('month', min(order_date))::DATE FROM order_lines GROUP BY 1 ORDER BY 1"
    month_by_order = dict(query(outcome.data_dir, order_months_sql))
    orders_by_month = defaultdict(list)
    for order_id, month in month_by_order.items():
        orders_by_month[month].append(order_id)
    sampled_ids = {row.order_id for row in outcome.rows}
    assert all(
        len(sampled_ids.intersection(orders)) == ceil(len(orders) / 100)
        for orders in orders_by_month.values()
    )

    weights = {
        month: len(orders) / ceil(len(orders) / 100)
        for month, orders in orders_by_month.items()
    }
    lines = [
        row
        for row in query(outcome.data_dir, "SELECT * FROM order_lines")
        if row[0] in sampled_ids
    ]
    assert_same_rows(
        outcome.rows,
        [
            (*row, month_by_order[row[0]], weights[month_by_order[row[0]]])
            for row in lines
        ],
    )

    strata = {
        order_id: orders_by_month[month_by_order[order_id]] for order_id in sampled_ids
    }
    positions = [
        (strata[order_id].index(order_id) + 0.5) / len(strata[order_id])
        for order_id in sampled_ids
    ]
    assert abs(mean(positions) - 0.5) <= 1.5 / sqrt(len(sampled_ids))


@parametrize_jobs("sample_orders_by_month", on=["odd"])
def test_sample_depends_on_seed_but_not_row_order(spark, outcome):
    repartitioned_df = Inputs(spark, outcome.data_dir).order_lines.repartition(5)
    assert set(sample_orders(repartitioned_df).collect()) == set(outcome.rows)
    assert set(sample_orders(repartitioned_df, seed=1).collect()) != set(outcome.rows)
