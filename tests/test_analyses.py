"""Edge-case tests for the analysis jobs, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.support import (
    make_feed_row,
    make_order_line,
    product,
    collect_tuples,
    write_sources,
)
from tillhouse.jobs import JOBS


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_sources(tmp_path, **tables))


def make_staged_change(
    stage_no: int, effective_date: str, product_id: int, price: str, store: int = 1
) -> tuple:
    return (
        stage_no,
        date.fromisoformat(effective_date),
        product_id,
        None,
        price,
        None,
        store,
        None,
        1,
    )


def test_units_change_pct_is_null_for_incomplete_windows(run):
    units_by_date = {
        "2020-01-01": 1,
        "2020-02-02": 4,
        "2020-03-01": 5,
        "2020-03-28": 1,
        "2020-03-29": 2,
        "2020-04-30": 8,
    }
    change_dates = ["2020-01-11", "2020-03-01", "2020-04-21", "2020-07-01"]
    impact = run(
        "price_change_impact",
        order_lines=[
            make_order_line(order_id, day, 1, units)
            for order_id, (day, units) in enumerate(units_by_date.items())
        ],
        product_master=[product(1)],
        product_staging=[
            make_staged_change(stage_no, day, 1, f"${stage_no}")
            for stage_no, day in enumerate(change_dates, 2)
        ],
    )
    columns = [
        "new_price",
        "days_before",
        "days_after",
        "units_before",
        "units_after",
        "units_change_pct",
    ]
    assert sorted(collect_tuples(impact.select(columns))) == [
        (2, 10, 28, 1, 4, None),
        (3, 28, 28, 4, 6, 50),
        (4, 28, 10, 3, 8, None),
        (5, 0, 0, 0, 0, None),
    ]


def test_revenue_bridge_includes_new_and_closed_stores(run):
    sales = [
        ("2019-05-01", 1, 10),
        ("2020-05-01", 1, 12),
        ("2020-05-01", 2, 7),
        ("2019-05-01", 3, 4),
    ]
    bridge = run(
        "store_revenue_bridge",
        order_lines=[
            make_order_line(order_id, *sale) for order_id, sale in enumerate(sales)
        ],
        product_master=[
            product(product_id, store=product_id) for product_id in (1, 2, 3)
        ],
        product_staging=[make_staged_change(1, "2020-01-01", 1, "$1.50")],
    )
    assert sorted(collect_tuples(bridge)) == [
        (1, 2020, 10, 2, 6, 0, 0, 18),
        (2, 2020, 0, 0, 0, 7, 0, 7),
        (3, 2020, 4, 0, 0, 0, -4, 0),
    ]


def test_customers_lapse_in_a_month_without_any_purchase(run):
    purchases = [
        ("2020-01-05", 1),
        ("2020-01-31", 2),
        ("2020-03-01", 1),
        ("2020-04-01", 1),
    ]
    lines = [
        make_order_line(order_id, day, 1, customer=customer_id)
        for order_id, (day, customer_id) in enumerate(purchases)
    ]
    assert sorted(
        collect_tuples(run("customer_lifecycle_flows", order_lines=lines))
    ) == [
        (date(2020, 1, 1), 2, 2, 0, 0, 0),
        (date(2020, 2, 1), 0, 0, 0, 0, 2),
        (date(2020, 3, 1), 1, 0, 0, 1, 0),
        (date(2020, 4, 1), 1, 0, 1, 0, 0),
    ]


def test_store_reassignment_restates_prior_revenue_even_after_last_sale(run):
    restated = run(
        "restate_store_revenue",
        order_lines=[
            make_order_line(1, "2019-12-31", 1, 3),
            make_order_line(2, "2020-01-01", 1, 5),
        ],
        product_master=[product(1)],
        product_staging=[
            make_staged_change(1, "2020-01-01", 1, "$2", store=2),
            make_staged_change(2, "2021-01-01", 1, "$9", store=3),
        ],
    )
    assert sorted(collect_tuples(restated)) == [
        (1, 2019, 3, 0),
        (2, 2020, 10, 0),
        (3, 2019, 0, 3),
        (3, 2020, 0, 10),
    ]


def test_return_status_uses_cumulative_purchases_as_of_return_date(run):
    transactions = [
        ("2020-01-01", -1),
        ("2020-01-02", 4),
        ("2020-01-02", -2),
        ("2020-01-09", -2),
        ("2020-01-10", 9),
    ]
    transactions += [(None, -5)]
    audit = run(
        "audit_returns",
        order_lines=[
            make_order_line(n, day, 1, units)
            for n, (day, units) in enumerate(transactions)
        ],
    )
    assert sorted(
        collect_tuples(
            audit.select(
                "returned_to_date", "bought_to_date", "days_since_purchase", "status"
            )
        )
    ) == [
        (1, 0, None, "never_bought"),
        (3, 4, 0, "covered"),
        (5, 4, 7, "over_returned"),
    ]


def test_line_is_missing_only_if_absent_from_both_order_lines_and_feed(run):
    booked_lines = [
        make_order_line(order_id, None, 1, line_no=line_no)
        for order_id, line_no in [(1, 1), (1, 3), (2, 4), (3, 1), (3, 0)]
    ]
    feed_rows = [
        make_feed_row(n, make_order_line(order_id, None, 1, line_no=2))
        for n, order_id in enumerate([1, 2, 2, 4])
    ]
    incomplete_orders = run(
        "check_line_sequences", order_lines=booked_lines, transaction_feed=feed_rows
    )
    assert sorted(collect_tuples(incomplete_orders)) == [(2, 4, 2), (4, 2, 1)]
