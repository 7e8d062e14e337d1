"""Model tests: compare exact columns with SQL, measure holdout accuracy and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.runs import parametrize_jobs
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    make_order_line,
    product,
    query,
    sample_dir,
)
from tillhouse.models.forecasts import product_unit_forecast, store_order_forecast
from tillhouse.models.recommendations import evaluate_recommendations
from tillhouse.models.repeat_purchase import repeat_probabilities
from tillhouse.models.segments import customer_segments
from tillhouse.models.unusual_orders import unusual_orders
from tillhouse.schemas import ORDER_LINE, PRODUCT
from tillhouse.sources.inputs import Inputs
from tillhouse.specs import spec_sql
from tillhouse.star.sales import BookedSales

SALES_SQL = spec_sql("named_sales")
PURCHASE_FILTER = (
    "customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity_ordered > 0"
)


def squared_error(predictions, actuals):
    return float(np.sum((np.array(predictions, float) - np.array(actuals, float)) ** 2))


def held_out_periods(daily_rows, days_per_period):
    """Aggregate (key, day, amount) rows into (key, period start, actual, naive forecast) for the last four weeks."""
    amounts = Counter({(key, day): amount for key, day, amount in daily_rows})
    holdout_start = max(day for _, day in amounts) - timedelta(27)

    def sum_period(key, offset):
        return sum(
            amounts[key, holdout_start + timedelta(offset + day)]
            for day in range(days_per_period)
        )

    return [
        (
            key,
            holdout_start + timedelta(offset),
            sum_period(key, offset),
            sum_period(key, offset % 7 - 7),
        )
        for key in {key for key, day in amounts if day < holdout_start}
        for offset in range(0, 28, days_per_period)
    ]


def perturb_recent_sales(outcome, days):
    """Return the order lines, repartitioned, with altered copies of the last `days` days of sales added."""
    lines_df = Inputs(outcome.warehouse.spark, outcome.data_dir).order_lines
    ((latest_date,),) = query(
        outcome.data_dir,
        f"SELECT max(order_date) FROM ({SALES_SQL}) WHERE {PURCHASE_FILTER}",
    )
    recent_df = lines_df.filter(
        F.col("order_date").between(latest_date - timedelta(days - 1), latest_date)
    )
    perturbed_df = recent_df.withColumns(
        {"order_id": -F.col("order_id"), "customer_id": F.col("customer_id") + 1}
    )
    return lines_df.union(perturbed_df).repartition(5)


@parametrize_jobs("forecast_store_demand")
def test_store_forecast_covers_every_store_and_held_out_day(outcome):
    daily_sql = f"SELECT store_id, order_date, count(DISTINCT order_id) FROM ({SALES_SQL}) WHERE store_id NOTNULL GROUP BY ALL"
    assert_same_rows(
        [row[:4] for row in outcome.rows],
        held_out_periods(query(outcome.data_dir, daily_sql), 1),
    )
    assert all(0 <= row.forecast_orders < np.inf for row in outcome.rows)


@parametrize_jobs("forecast_product_demand")
def test_product_forecast_covers_every_product_and_held_out_week(outcome):
    daily_sql = f"SELECT product_id, order_date, sum(quantity_ordered) FROM ({SALES_SQL}) WHERE quantity_ordered > 0"
    expected = held_out_periods(query(outcome.data_dir, f"{daily_sql} GROUP BY ALL"), 7)
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    assert all(0 <= row.forecast_units < np.inf for row in outcome.rows)


@parametrize_jobs("forecast_store_demand", "forecast_product_demand", on=["sample"])
def test_forecast_beats_seasonal_naive_and_zero_baselines(outcome):
    _, _, actual, naive, forecast = zip(*outcome.rows)
    assert squared_error(forecast, actual) <= min(
        squared_error(naive, actual), squared_error(0, actual)
    )


@parametrize_jobs("forecast_product_demand", on=["sample"])
def test_held_out_sales_do_not_leak_into_product_forecast(outcome):
    products_df = Inputs(outcome.warehouse.spark, outcome.data_dir).product_master
    rerun_rows = product_unit_forecast(
        perturb_recent_sales(outcome, 28), products_df
    ).collect()
    assert {row[:2]: row.forecast_units for row in rerun_rows} == {
        row[:2]: row.forecast_units for row in outcome.rows
    }


@parametrize_jobs("forecast_store_demand", on=["sample"])
def test_held_out_sales_do_not_leak_into_store_forecast(outcome):
    products_df = Inputs(outcome.warehouse.spark, outcome.data_dir).product_master
    rerun_rows = store_order_forecast(
        BookedSales(perturb_recent_sales(outcome, 28), products_df)
    ).collect()
    assert {row[:2]: row.forecast_orders for row in rerun_rows} == {
        row[:2]: row.forecast_orders for row in outcome.rows
    }


def test_training_includes_ten_year_old_sales(spark):
    def run_forecast(initial_quantity):
        weekly_sales = [
            (week, initial_quantity if week < 2 else 5 + week % 7)
            for week in range(520)
        ]
        lines = [
            make_order_line(
                week, str(date(2010, 1, 1) + timedelta(7 * week)), 1, quantity
            )
            for week, quantity in weekly_sales
        ]
        return product_unit_forecast(
            create_df(spark, lines, ORDER_LINE), create_df(spark, [product(1)], PRODUCT)
        ).first()

    assert run_forecast(5).forecast_units != run_forecast(15).forecast_units


def test_forecast_is_constant_for_steady_demand_and_zero_for_inactive_product(spark):
    steady_lines = [
        make_order_line(day, str(date(2019, 1, 1) + timedelta(day)), 1, 2)
        for day in range(28 * 6)
    ]
    lines_df = create_df(
        spark, [*steady_lines, make_order_line(-1, "0001-01-01", 2)], ORDER_LINE
    )
    forecast_df = product_unit_forecast(
        lines_df, create_df(spark, [product(1), product(2)], PRODUCT)
    )
    assert collect_multiset(forecast_df.select("product_id", "forecast_units")) == {
        (1, 14): 4,
        (2, 0): 4,
    }


@parametrize_jobs("predict_repeat_purchase")
def test_customer_features_are_computed_as_of_cutoff(outcome):
    expected = query(
        outcome.data_dir,
        f"""SELECT customer_id, min(age) FILTER (age >= 0) AS recency, count(DISTINCT order_id) FILTER (age >= 0),
                   min(age) < 0
            FROM (SELECT *, max(order_date) OVER () - order_date - 90 AS age FROM order_lines WHERE {PURCHASE_FILTER})
            GROUP BY 1 HAVING recency IS NOT NULL""",
    )
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    assert all(0 <= row.probability <= 1 for row in outcome.rows)


@parametrize_jobs("predict_repeat_purchase", on=["sample"])
def test_repeat_probabilities_beat_constant_baseline_without_leakage(outcome):
    *_, labels, probabilities = zip(*outcome.rows)
    assert squared_error(probabilities, labels) <= 0.8 * squared_error(
        np.mean(labels), labels
    )
    rerun_df = repeat_probabilities(perturb_recent_sales(outcome, 90)).select(
        "customer_id", "probability"
    )
    assert dict(rerun_df.collect()) == {
        row.customer_id: row.probability for row in outcome.rows
    }


@pytest.mark.parametrize("days", [175, 200])
def test_repeat_model_learns_from_history_of_about_two_horizons(spark, days):
    ((latest_date,),) = query(
        sample_dir("sf0.01"),
        f"SELECT max(order_date) FROM order_lines WHERE {PURCHASE_FILTER}",
    )
    recent_df = Inputs(spark, sample_dir("sf0.01")).order_lines.filter(
        F.col("order_date") > latest_date - timedelta(days)
    )
    *_, labels, probabilities = zip(*repeat_probabilities(recent_df).collect())
    assert squared_error(probabilities, labels) <= 0.87 * squared_error(
        np.mean(labels), labels
    )


def purchases_before_and_after_cutoff(data_dir):
    before, after = defaultdict(set), defaultdict(set)
    purchases_sql = f"SELECT customer_id, product_id, max(order_date) OVER () - order_date FROM ({SALES_SQL}) WHERE {PURCHASE_FILTER}"
    for customer_id, item, age_days in query(data_dir, purchases_sql):
        (before if age_days >= 90 else after)[customer_id].add(item)
    return before, after


@parametrize_jobs("recommend_products")
def test_every_customer_gets_five_ranked_unpurchased_products(outcome):
    train_items, holdout_items = purchases_before_and_after_cutoff(outcome.data_dir)
    candidates = set().union(*train_items.values())
    recommendations = defaultdict(list)
    for row in sorted(outcome.rows, key=lambda row: (-row.score, row.product_id)):
        recommendations[row.customer_id].append(row)
        assert np.isfinite(row.score) and row.was_bought == (
            row.product_id in holdout_items[row.customer_id]
        )
    assert set(recommendations) <= set(train_items)
    for customer_id, items in train_items.items():
        expected_count = min(5, len(candidates - items))
        assert [row.place for row in recommendations[customer_id]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len(
                {row.product_id for row in recommendations[customer_id]}
                & (candidates - items)
            )
            == expected_count
        )


@parametrize_jobs("recommend_products", on=["sample"])
def test_recommendations_match_or_beat_popularity_baseline_without_leakage(outcome):
    train_items, holdout_items = purchases_before_and_after_cutoff(outcome.data_dir)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout_items[customer_id].intersection(
                islice((item for item in popular_items if item not in items), 5)
            )
        )
        for customer_id, items in train_items.items()
    )
    assert sum(row.was_bought for row in outcome.rows) >= baseline_hits
    products_df = Inputs(outcome.warehouse.spark, outcome.data_dir).product_master
    rerun_rows = evaluate_recommendations(
        perturb_recent_sales(outcome, 90), products_df
    ).collect()
    assert {row[:4] for row in rerun_rows} == {row[:4] for row in outcome.rows}


@parametrize_jobs("segment_customers")
def test_segments_converge_and_have_lower_inertia_than_revenue_quintiles(outcome):
    outcome.assert_matches("customer_activity", ignoring=["segment"])
    rows = sorted(outcome.rows, key=lambda row: (row.revenue, row.customer_id))
    log_features = np.log1p(np.array([row[1:4] for row in rows], float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[np.arange(len(points)), labels], squared_distances.min(
            axis=1
        )

    assert {row.segment for row in rows} == {1, 2, 3, 4, 5}
    assigned_distances, nearest_distances = compute_distances(
        np.array([row.segment - 1 for row in rows])
    )
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_distances(np.arange(len(rows)) * 5 // len(rows))[0].sum()
    )


@pytest.mark.parametrize(
    ("quantities", "segments"), [([1] * 6, 1), ([1] * 40 + [2, 3, 4, 5], 5)]
)
def test_segment_count_matches_number_of_distinct_feature_vectors(
    spark, quantities, segments
):
    lines = [
        make_order_line(key, "2019-01-01", 1, quantity, customer=key)
        for key, quantity in enumerate(quantities)
    ]
    segments_df = customer_segments(
        create_df(spark, lines, ORDER_LINE), create_df(spark, [product(1)], PRODUCT)
    )
    assert {row.segment for row in segments_df.collect()} == set(range(1, segments + 1))


@parametrize_jobs("detect_unusual_orders")
def test_unusual_orders_match_numpy_mahalanobis_outliers(outcome):
    orders = query(
        outcome.data_dir,
        """SELECT order_id, count(*), sum(quantity_ordered), sum(quantity_ordered::DECIMAL(20, 0) * product_price)
           FROM order_lines JOIN product_master USING (product_id)
           WHERE quantity_ordered > 0 AND product_price > 0 GROUP BY 1""",
    )
    points = np.log(np.array([order[1:] for order in orders], float))
    centred = points - points.mean(axis=0)
    distances = (
        (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred)
        .sum(axis=1)
        .tolist()
    )
    expected = [
        (*order, distance)
        for order, distance in zip(orders, distances)
        if distance > 16.27
    ]
    assert expected
    assert_same_rows(outcome.rows, expected)


def test_no_outliers_when_revenue_and_units_are_collinear(spark):
    lines = [
        make_order_line(order_id, None, 1, order_id**3, line_no=n)
        for order_id in range(1, 60)
        for n in range(order_id % 3 + 1)
    ]
    assert unusual_orders(
        create_df(spark, lines, ORDER_LINE),
        create_df(spark, [product(1, "3.30")], PRODUCT),
        0,
    ).isEmpty()
