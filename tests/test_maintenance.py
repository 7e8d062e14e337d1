from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.runs import parametrize_jobs
from tests.support import (
    make_feed_row,
    assert_matches_spec,
    assert_same_rows,
    collect_multiset,
    create_df,
    make_order_line,
    product,
    write_sources,
)
from tillhouse.jobs import JOBS
from tillhouse.maintenance.housekeeping import find_superseded_folders
from tillhouse.maintenance.layout import (
    BUCKET_BITS,
    LOADED_FEED,
    LOOKUP_IDS,
    LOOKUP_WIDE,
    CompactionError,
    compact_by_month,
    find_lines,
    save_for_lookups,
)
from tillhouse.maintenance.totals import QUARTERLY_TOTALS
from tillhouse.schemas import CUSTOMER, PRODUCT
from tillhouse.sources.files import Location
from tillhouse.sources.tables import BY_MONTH, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.writes import FULL, PART, Write, WriteLog


def rerun_job(outcome):
    return JOBS[outcome.job](
        outcome.warehouse.spark, outcome.data_dir, outcome.warehouse.root.path
    ).collect()


@parametrize_jobs("merge_feed_corrections", "refresh_quarterly_totals", on=["odd"])
def test_applying_feed_is_idempotent(outcome):
    assert_same_rows(rerun_job(outcome), outcome.rows)


@parametrize_jobs("upsert_product_master", "upsert_customer_master", on=["odd"])
def test_repeated_upsert_leaves_attributes_unchanged(outcome):
    rerun_rows = rerun_job(outcome)
    assert_same_rows(
        [row[:-1] for row in rerun_rows], [row[:-1] for row in outcome.rows]
    )
    assert {row.action for row in rerun_rows} <= {"unchanged", "kept"}


@parametrize_jobs("refresh_quarterly_totals")
def test_refresh_writes_only_affected_quarters(outcome):
    _, refresh_dir = outcome.warehouse[QUARTERLY_TOTALS].folders()
    affected_count = sum(row.added_lines > 0 for row in outcome.rows)
    assert (
        pq.read_table(refresh_dir.path).num_rows == affected_count < len(outcome.rows)
    )


@parametrize_jobs("compact_wide_table")
def test_compaction_preserves_rows_and_writes_one_file_per_month(outcome):
    outcome.assert_matches("feed_totals_by_order_month", ignoring=["file_count"])
    assert {row.file_count for row in outcome.rows} == {1}
    table = outcome.warehouse[LOADED_FEED]
    assert len(table.read().inputFiles()) == len(outcome.rows)
    assert_matches_spec(
        table.read().drop("received_at"), "stream_enrich_feed", outcome.data_dir
    )


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        ("merge_feed_corrections",) * 2,
        ("compact_wide_table", "feed_totals_by_order_month"),
    ],
)
def test_incremental_run_matches_full_recompute(spark, tmp_path, job, spec):
    booked_lines = [
        make_order_line(1, "2020-01-01", 1),
        make_order_line(2, "2020-01-01", 1),
    ]
    changed_lines = [
        make_order_line(order_id, "2020-02-01", 1, 5) for order_id in (1, 2, 3)
    ]
    feed = [
        make_feed_row(seq, line)
        for seq, line in enumerate(
            [*changed_lines, changed_lines[0], booked_lines[1], changed_lines[2]]
        )
    ]
    for available_rows in feed[:3], [*feed, feed[0]]:
        tables = {
            "order_lines": booked_lines,
            "transaction_feed": available_rows,
            "product_master": [product(1)],
        }
        data_dir = write_sources(tmp_path / f"in{len(available_rows)}", **tables)
        assert_matches_spec(
            JOBS[job](spark, data_dir, str(tmp_path / "out")).drop("file_count"),
            spec,
            data_dir,
        )


def test_compaction_that_loses_rows_is_not_committed(spark, tmp_path):
    wide_df = spark.range(3).selectExpr(
        "date'2019-01-01' AS order_date", "decimal(id) AS total_sales"
    )
    target = Warehouse(spark, str(tmp_path))[
        TableSpec("wide", wide_df.schema, partition_by=BY_MONTH)
    ]
    target.append(wide_df)
    original_replace = target.replace
    with patch.object(
        target,
        "replace",
        lambda df, verify: original_replace(df.filter("total_sales > 0"), verify),
    ):
        with pytest.raises(CompactionError):
            compact_by_month(target)
    assert collect_multiset(target.read()) == collect_multiset(wide_df)


def test_lookup_layout_enables_data_skipping_on_each_id_column(spark, tmp_path):
    lines_df = spark.range(20_000).selectExpr(
        *[
            "id AS order_id",
            "date'2019-01-01' AS order_date",
            "id % 499 AS product_id",
            "1 AS quantity_ordered",
        ],
        *["id % 997 AS customer_id", "id % 101 AS time_id", "1 AS line_no"],
    )
    table = Warehouse(spark, str(tmp_path))[LOOKUP_WIDE]
    save_for_lookups(
        lines_df,
        create_df(spark, [(7, "A", None)], CUSTOMER),
        create_df(spark, [product(7)], PRODUCT),
        table,
    )
    saved_rows = table.read().collect()
    for id_column in LOOKUP_IDS:
        buckets = np.array([row[f"{id_column}_bucket"] for row in saved_rows])
        assert np.ptp(buckets.reshape(100, -1), axis=1).mean() < 2**BUCKET_BITS / 2
        assert (
            find_lines(table, id_column, 7).count()
            == lines_df.filter(f"{id_column} = 7").count()
        )


def test_only_replaced_and_abandoned_folders_are_listed_as_superseded(spark, tmp_path):
    root = Location(spark, str(tmp_path))
    write_log = WriteLog(root / "section" / "table")
    for write_no, kind in enumerate([FULL, PART, FULL, None, PART, None], 1):
        (write_log.folder(write_no) / "part-0").touch()
        if kind:
            write_log.publish(Write(write_no, kind))
    assert [folder.path for folder in find_superseded_folders(root)] == [
        write_log.folder(write_no).path for write_no in (1, 2, 4)
    ]
