"""Tests for task sizing and output compression."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.runs import SPLIT_SIZE_KEY, parametrize_jobs
from tillhouse.operators.sizing import bounded_tasks, shuffle_partitions


def test_large_source_increases_input_and_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    path = f"{tmp_path}/rows"
    session.range(400_000).selectExpr("xxhash64(id) AS id").write.option(
        "parquet.block.size", 8192
    ).parquet(path)
    df = session.read.parquet(path)
    with bounded_tasks(df.join(df, "id"), 1 << 15):
        assert df.rdd.getNumPartitions() > 90
        assert 90 < shuffle_partitions(session) < 1000


def test_outermost_bounded_tasks_restores_session_conf_on_failure(spark):
    session = spark.newSession()
    session.conf.set(SPLIT_SIZE_KEY, "1m")
    unknown_size_df = session.createDataFrame(
        session.sparkContext.emptyRDD(), "id BIGINT"
    )
    original_conf = session.conf.getAll
    with pytest.raises(ZeroDivisionError), bounded_tasks(unknown_size_df):
        outer_conf = session.conf.getAll
        with bounded_tasks(unknown_size_df):
            assert int(session.conf.get(SPLIT_SIZE_KEY)) == 1 << 20
            assert shuffle_partitions(session) == shuffle_partitions(spark)
        assert session.conf.getAll == outer_conf != original_conf
        raise ZeroDivisionError
    assert session.conf.getAll == original_conf


def codecs(outcome, table):
    footers = [
        pq.read_metadata(path)
        for path in Path(outcome.warehouse.root.path).glob(f"**/{table}/**/*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


@parametrize_jobs("build_warehouse_from_files", on=["sample"])
def test_wide_orders_use_zstd_compression(outcome):
    assert codecs(outcome, "wide_orders") == {"ZSTD"}
