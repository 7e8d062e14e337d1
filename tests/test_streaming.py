"""Tests for streaming jobs whose feed grows between runs, so new rows must correct previously written results."""

import os
from datetime import date, datetime

import pytest

from tests.runs import STREAMING_JOBS, parametrize_jobs, stopped_after
from tests.support import (
    make_feed_row,
    make_order_line,
    product,
    collect_tuples,
    write_sources,
)
from tillhouse.sources.files import Location
from tillhouse.sources.inbox import parquet_format
from tillhouse.sources.replay import BATCHES_SETTING, replay_table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import Star
from tillhouse.streaming.loaders import (
    REJECTED_LINES,
    stream_enrich_feed,
    stream_unique_order_lines,
)
from tillhouse.streaming.monitors import stream_feed_health, stream_spike_alerts
from tillhouse.streaming.repricing import stream_reprice_feed
from tillhouse.streaming.runner import StreamRun
from tillhouse.streaming.sessions import stream_basket_sessions
from tillhouse.streaming.star_refresh import LIVE_STAR, stream_star_refresh
from tillhouse.streaming.totals import (
    DAILY_STORE_SALES_QUARANTINE,
    CUSTOMER_TOTALS_QUARANTINE,
    stream_customer_totals,
    stream_daily_store_sales,
)


@pytest.fixture
def run(spark, tmp_path, tmp_path_factory):
    """Return a function that runs a job on the given source rows, reusing one warehouse across calls."""

    def run_job(job, **tables):
        data_dir = write_sources(
            tmp_path_factory.mktemp("in"), **{"product_master": [product(1)], **tables}
        )
        return job(spark, data_dir, str(tmp_path / "out"))

    return run_job


@parametrize_jobs(*STREAMING_JOBS, on=["one_batch", "many_batches", "two_runs"])
def test_result_is_independent_of_batch_and_run_count(outcome):
    outcome.assert_matches(outcome.job)


def test_replay_preserves_arrival_order_regardless_of_file_mtime(spark, tmp_path):
    session, batches = spark.newSession(), []
    session.conf.set(BATCHES_SETTING, "12")
    df = session.range(600).selectExpr("id * 7 % 600 AS arrival_no")
    inbox = replay_table(df, Location(session, str(tmp_path / "inbox")))
    for age, file in enumerate(sorted(tmp_path.rglob("*"))):
        os.utime(file, (10**9 - age * 10**6,) * 2)
    stream = StreamRun(Warehouse(session, str(tmp_path / "out")), "test")
    stream.drain(
        inbox,
        parquet_format(df.schema),
        lambda batch_df, *_: batches.append(sorted(collect_tuples(batch_df))),
    )
    assert len(batches) == 12 and [
        number for batch in batches for (number,) in batch
    ] == list(range(600))


def test_incremental_run_loads_new_redelivered_and_late_rows(run):
    feed = [
        make_feed_row(number, make_order_line(number, "2021-01-01", 1))
        for number in (1, 1, 3, 3, 2, 4)
    ]
    for snapshot in feed[:3], feed, feed:
        loaded_df = run(stream_enrich_feed, transaction_feed=snapshot)
        assert sorted(row.arrival_no for row in loaded_df.collect()) == sorted(
            row[0] for row in snapshot
        )
        assert {
            row.row_count
            for row in run(stream_feed_health, transaction_feed=snapshot).collect()
        } == {len(snapshot)}


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (stream_unique_order_lines, REJECTED_LINES),
        (stream_daily_store_sales, DAILY_STORE_SALES_QUARANTINE),
        (stream_customer_totals, CUSTOMER_TOTALS_QUARANTINE),
    ],
)
def test_out_of_order_row_conflicting_with_committed_row_is_quarantined(
    spark, run, tmp_path, job, quarantine
):
    committed_row, late_row = (
        make_feed_row(number, make_order_line(7, "2021-01-01", 1, number))
        for number in (5, 2)
    )
    unrelated_row = make_feed_row(3, make_order_line(8, "2021-01-02", 1, customer=2))
    run(job, transaction_feed=[committed_row])
    result = run(
        job, transaction_feed=[committed_row, late_row, unrelated_row]
    ).collect()
    quarantined_rows = (
        Warehouse(spark, str(tmp_path / "out"))[quarantine].read().collect()
    )
    assert [
        (row.arrival_no, "out_of_order" in tuple(row)) for row in quarantined_rows
    ] == [(2, True)]
    assert sum("out_of_order" not in tuple(row) for row in result) == 2


def test_late_row_merges_two_sessions(run):
    times = ["2021-01-01 10:00", "2021-01-01 11:00", "2021-01-01 10:30"]
    feed = [
        make_feed_row(number, make_order_line(5, None, number), time)
        for number, time in enumerate(times, 1)
    ]
    assert run(stream_basket_sessions, transaction_feed=feed[:2]).count() == 2
    sessions = collect_tuples(run(stream_basket_sessions, transaction_feed=feed))
    assert sessions == [
        (5, datetime(2021, 1, 1, 10), datetime(2021, 1, 1, 11), 3, (1, 2, 3), 1)
    ]


def test_product_return_retracts_spike_alert(run):
    history = [
        make_order_line(1, "2020-01-01", 1, 1),
        make_order_line(2, "2020-01-02", 1, 3),
    ]
    feed = [
        make_feed_row(1, make_order_line(3, "2021-01-01", 1, 5)),
        make_feed_row(2, make_order_line(4, "2021-01-01", 1, -2)),
    ]
    alerts_df = run(stream_spike_alerts, order_lines=history, transaction_feed=feed[:1])
    assert collect_tuples(alerts_df) == [(1, date(2021, 1, 1), 5, 3, "CRITICAL SPIKE")]
    assert run(
        stream_spike_alerts, order_lines=history, transaction_feed=feed
    ).isEmpty()


def test_late_price_change_reprices_lines_from_effective_date(run):
    feed = [
        make_feed_row(1, make_order_line(1, "2021-01-01", 1, 2)),
        make_feed_row(2, make_order_line(2, "2021-01-05", 1, 2)),
    ]
    run(stream_reprice_feed, transaction_feed=feed)
    price_change = (9, date(2021, 1, 5), 1, None, "$3.00", None, None, None, None)
    repriced_df = run(
        stream_reprice_feed, transaction_feed=feed, product_staging=[price_change]
    )
    assert sorted(
        collect_tuples(repriced_df.select("arrival_no", "stage_no", "total_sales"))
    ) == [(1, None, 2), (2, 9, 6)]


def test_interrupted_batch_exposes_no_facts_and_resumes_with_original_master_data(
    spark, run, tmp_path
):
    output_dir = str(tmp_path / "out")
    updated_products = [product(1, store=2)]
    live_star = Warehouse(spark, output_dir).section(LIVE_STAR)
    feed = [
        make_feed_row(number, make_order_line(number, "2021-01-01", 1))
        for number in (1, 2)
    ]
    with stopped_after(output_dir, lambda folder, _: "dim_store" in folder):
        run(stream_star_refresh, transaction_feed=feed[:1])
    assert Star.read(live_star).fact.isEmpty()

    run(stream_star_refresh, transaction_feed=feed[:1], product_master=updated_products)
    run(stream_star_refresh, transaction_feed=feed, product_master=updated_products)
    stores = Star.read(live_star).joined("store").select("sales_sk", "store_name")
    assert sorted(collect_tuples(stores)) == [(1, "Store 1"), (2, "Store 2")]
