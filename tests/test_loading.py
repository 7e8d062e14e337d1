"""File ingestion tests. The input files are synthetic, and some lines are intentionally malformed."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.runs import parametrize_jobs, stopped_after
from tests.support import (
    assert_same_rows,
    create_df,
    product,
    query,
    collect_tuples,
    write_sources,
)
from tillhouse.cli import load_database
from tillhouse.loading.masters import (
    CUSTOMER_EXPORT,
    CUSTOMER_MASTER,
    PRODUCT_EXPORT,
    load_master,
)
from tillhouse.loading.transactions import ingest_transactions
from tillhouse.schemas import CUSTOMER, PRODUCT, TRANSACTION
from tillhouse.sources.database import embedded_database
from tillhouse.sources.deliveries import MAX_LISTED_HEADERS, RejectedLinesError
from tillhouse.sources.inbox import Inbox
from tillhouse.sources.replay import BATCHES_SETTING
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.loaders import (
    REJECTED_ORDERS,
    WIDE_ORDERS,
    load_transaction_files,
    stream_load_transaction_files,
)


def write_input_files(input_dir, **files):
    input_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    return str(input_dir)


def test_header_is_skipped_once_when_file_has_multiple_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = "".join(f"{order_id},2019-01-05,1,1,1,1\n" for order_id in range(400))
    loaded_df = ingest_transactions(
        write_input_files(tmp_path / "in", sales_3=lines),
        Warehouse(session, str(tmp_path / "out")),
    )
    assert sorted(collect_tuples(loaded_df.select("order_id", "file_no"))) == [
        (order_id, 3) for order_id in range(1, 400)
    ]


def test_headers_are_skipped_when_file_count_exceeds_max_listed_headers(
    spark, tmp_path
):
    file_numbers = range(1, MAX_LISTED_HEADERS + 5)
    files = {
        f"sales_{file_no}": f"0,2019-01-05,1,1,1,1\n{file_no},2019-01-05,1,1,1,1"
        for file_no in file_numbers
    }
    loaded_df = ingest_transactions(
        write_input_files(tmp_path / "in", **files),
        Warehouse(spark, str(tmp_path / "out")),
    )
    assert sorted(collect_tuples(loaded_df.select("order_id", "file_no"))) == [
        (file_no, file_no) for file_no in file_numbers
    ]


def test_strict_master_load_publishes_nothing_if_any_line_is_rejected(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse[CUSTOMER_MASTER].replace(
        create_df(spark, [(1, "Earlier", None)], CUSTOMER)
    )
    input_dir = write_input_files(
        tmp_path / "in", export_1='id,name,gender\r\n2,Fine,F\r\n3,"Unclosed,F\r\n'
    )
    with pytest.raises(RejectedLinesError, match="malformed"):
        load_master(CUSTOMER_EXPORT, input_dir, warehouse, strict=True)
    assert collect_tuples(warehouse[CUSTOMER_MASTER].read()) == [(1, "Earlier", None)]
    assert not warehouse[CUSTOMER_EXPORT.quarantine].exists()


def test_strict_stream_keeps_batches_committed_before_duplicate_order(spark, tmp_path):
    orders_by_file = {1: [10], 2: [11, 10], 3: [12]}
    csv_rows = [
        (file_no, row_no, f"{order_id},2019-01-05,1,1,1,1")
        for file_no, order_ids in orders_by_file.items()
        for row_no, order_id in enumerate(["order_id", *order_ids], 1)
    ]
    data_dir = write_sources(tmp_path / "in", transaction_csv=csv_rows)
    output_dir = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException, match="duplicate_key"):
        stream_load_transaction_files(spark, data_dir, output_dir, strict=True)
    assert collect_tuples(
        Warehouse(spark, output_dir)[WIDE_ORDERS].read().select("order_id")
    ) == [(10,)]


def test_file_is_loaded_regardless_of_modification_time(spark, tmp_path):
    master_dfs = (create_df(spark, [], CUSTOMER), create_df(spark, [], PRODUCT))
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    for order_id, age_seconds in (1, 0), (2, 365 * 86_400):
        input_dir = write_input_files(
            tmp_path / "in",
            **{f"sales_{order_id}": f"header\n{order_id},2019-01-05,1,1,1,1"},
        )
        os.utime(f"{input_dir}/sales_{order_id}.csv", (time.time() - age_seconds,) * 2)
        loaded_df = load_transaction_files(
            Inbox(input_dir), *master_dfs, warehouse, strict=True
        )
    assert sorted(collect_tuples(loaded_df.select("order_id"))) == [(1,), (2,)]


def test_rerun_loads_late_arriving_files_and_lines(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set(BATCHES_SETTING, "1")
    all_rows = [
        (file_no, row_no, f"{file_no}{row_no},2019-01-05,1,1,1,1")
        for file_no in (1, 2, 3)
        for row_no in (1, 2, 3)
    ]
    initial_rows = [
        entry for entry in all_rows if entry[0] != 2 and entry[:2] != (1, 2)
    ]
    for run, available_rows in enumerate([initial_rows, all_rows, all_rows]):
        data_dir = write_sources(tmp_path / f"in{run}", transaction_csv=available_rows)
        loaded_df = stream_load_transaction_files(
            session, data_dir, output_dir, strict=True
        )
    assert sorted(row.order_id for row in loaded_df.collect()) == [
        12,
        13,
        22,
        23,
        32,
        33,
    ]


def test_orders_are_written_to_database_exactly_once_across_restart(spark, tmp_path):
    header = ",".join(TRANSACTION.names)
    output_dir = str(tmp_path / "out")
    input_dir = write_input_files(
        tmp_path / "in",
        sales_1=f"{header}\n1,2019-01-05,1,2,1,1\n2,2019-01-05,9,1,9,1\n",
    )
    with embedded_database(spark) as database:
        database.append(
            create_df(spark, [(1, "Customer A", None)], CUSTOMER), "customers"
        )
        database.append(create_df(spark, [product(1, "1.25")], PRODUCT), "products")
        with stopped_after(output_dir, lambda saved, _: WIDE_ORDERS.name in saved):
            load_database(spark, input_dir, database.url, output_dir)
        write_input_files(
            tmp_path / "in",
            sales_2=f"{header}\n2,2019-01-06,1,1,1,1\n3,2019-01-06,1,4,1,1\n",
        )
        load_database(spark, input_dir, database.url, output_dir)
        orders = collect_tuples(
            database.read("wide_orders", "order_id").select(
                "order_id", "customer_name", "total_sales"
            )
        )
    assert sorted(orders) == [
        (1, "Customer A", 2.5),
        (2, None, None),
        (3, "Customer A", 5),
    ]


@parametrize_jobs("load_product_master", "load_customer_master", on=["odd"])
def test_master_and_quarantine_tables_match_load_result(outcome):
    export = PRODUCT_EXPORT if outcome.job == "load_product_master" else CUSTOMER_EXPORT
    loaded_rows = [row[: len(export.fields)] for row in outcome.rows if not row.reason]
    assert_same_rows(
        collect_tuples(outcome.warehouse[export.master].read()), loaded_rows
    )
    rejected_rows = [row[len(export.fields) :] for row in outcome.rows if row.reason]
    assert_same_rows(
        collect_tuples(outcome.warehouse[export.quarantine].read()), rejected_rows
    )
    assert {"malformed", "bad_id", "too_long", "duplicate_key"} <= {
        row.reason for row in outcome.rows
    }


@parametrize_jobs("stream_load_transaction_files", on=["odd"])
def test_every_streamed_line_is_loaded_or_quarantined(outcome):
    input_count = len(
        query(outcome.data_dir, "SELECT * FROM transaction_csv WHERE row_no > 1")
    )
    rejected_rows = outcome.warehouse[REJECTED_ORDERS].read().collect()
    assert len(outcome.rows) + len(rejected_rows) == input_count
    assert all(row.reason for row in rejected_rows)
    assert {row.reason for row in rejected_rows if not row.line_text} == {"short_line"}
