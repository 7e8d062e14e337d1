"""Tests for warehouse tables, scratch directories, catalog registration and JDBC databases."""

import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.runs import without_broadcasts
from tests.support import create_df, collect_tuples
from tillhouse.schemas import BIGINT, INT, schema
from tillhouse.sources.catalog import register_tables
from tillhouse.sources.database import Database, embedded_database
from tillhouse.sources.scratch import ScratchDir, materialize, shared_folder
from tillhouse.sources.tables import TableSpec
from tillhouse.sources.warehouse import Warehouse

COUNTS_SPEC = TableSpec("counts", schema(id=BIGINT, amount=INT), key=["id"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def create_counts_df(spark, *rows):
    return create_df(spark, rows, COUNTS_SPEC.schema)


def test_missing_table_reads_as_empty(warehouse):
    assert not warehouse[COUNTS_SPEC].exists()
    assert collect_tuples(warehouse[COUNTS_SPEC].read()) == []


def test_failed_write_preserves_existing_table(spark, warehouse):
    def fail_validation(_):
        raise ValueError("refused")

    warehouse[COUNTS_SPEC].replace(create_counts_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="refused"):
        warehouse[COUNTS_SPEC].replace(
            create_counts_df(spark, (2, 2)), verify=fail_validation
        )
    assert collect_tuples(warehouse[COUNTS_SPEC].read()) == [(1, 1)]
    warehouse[COUNTS_SPEC].replace(create_counts_df(spark, (3, 3)))
    assert collect_tuples(warehouse[COUNTS_SPEC].read()) == [(3, 3)]


def test_read_returns_latest_upsert_before_and_after_compaction(spark, tmp_path):
    session = without_broadcasts(spark)
    table = Warehouse(session, str(tmp_path))[COUNTS_SPEC]
    table.replace(create_counts_df(session, *((key, 0) for key in range(2000))))
    table.upsert(create_counts_df(session, (1, 10), (2, 20), (5000, 50)))
    table.upsert(
        create_df(
            session,
            [(1, 11, False), (3, None, True)],
            "id BIGINT, amount INT, removed BOOLEAN",
        )
    )
    expected = sorted(
        ({key: 0 for key in range(2000) if key != 3} | {1: 11, 2: 20, 5000: 50}).items()
    )
    assert sorted(collect_tuples(table.read())) == expected
    table.compact()
    assert len(table.folders()) == 1
    assert sorted(collect_tuples(table.read())) == expected


def test_upserts_larger_than_base_table_trigger_compaction(spark, warehouse):
    spec = replace(COUNTS_SPEC, compact_after=2)
    for batch_id in 0, 1, 2, 2:
        Warehouse(spark, warehouse.root.path, f"feed-{batch_id}")[spec].upsert(
            create_counts_df(spark, (batch_id, 0), (9, batch_id))
        )
    assert len(warehouse[spec].folders()) == 1
    assert sorted(collect_tuples(warehouse[spec].read())) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (9, 2),
    ]


def test_appends_trigger_compaction(spark, warehouse):
    spec = replace(COUNTS_SPEC, key=(), compact_after=2)
    for batch_id in 0, 1, 2, 2:
        Warehouse(spark, warehouse.root.path, f"feed-{batch_id}")[spec].append(
            create_counts_df(spark, (9, batch_id))
        )
    assert len(warehouse[spec].folders()) == 1
    assert sorted(collect_tuples(warehouse[spec].read())) == [(9, 0), (9, 1), (9, 2)]


def test_retried_batch_reads_previous_state_and_skips_write(spark, warehouse):
    warehouse[COUNTS_SPEC].replace(create_counts_df(spark, (1, 1)))
    for attempt in 2, 3:
        table = Warehouse(spark, warehouse.root.path, batch="feed-0")[COUNTS_SPEC]
        assert collect_tuples(table.read()) == [(1, 1)]
        assert collect_tuples(table.upsert(create_counts_df(spark, (1, attempt)))) == [
            (1, 2)
        ]
    assert collect_tuples(warehouse[COUNTS_SPEC].read()) == [(1, 2)]


def test_release_is_visible_only_when_complete(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.release("pack")
    with warehouse.new_release("pack") as tables:
        tables[COUNTS_SPEC].replace(create_counts_df(spark, (1, 1)))
    with pytest.raises(InterruptedError), warehouse.new_release("pack") as tables:
        tables[COUNTS_SPEC].replace(create_counts_df(spark, (2, 2)))
        raise InterruptedError
    assert collect_tuples(warehouse.release("pack")[COUNTS_SPEC].read()) == [(1, 1)]


def test_scratch_dir_is_under_shared_folder_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with ScratchDir(spark) as scratch:
        scratch.save(spark.range(3))
        assert scratch.exists() and scratch.path.startswith(shared_folder(spark).path)
    assert not scratch.exists()
    assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_reregistering_table_updates_location_and_keeps_old_files(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "the team's tables"))
    table = warehouse[
        TableSpec("counts", COUNTS_SPEC.schema, partition_by={"parity": "amount % 2"})
    ]
    table.replace(create_counts_df(spark, (1, 1), (2, 2)))
    (first_folder,) = table.folders()
    register_tables("renewed", warehouse.root / "catalog", [table])
    table.replace(create_counts_df(spark, (3, 3)))
    register_tables("renewed", warehouse.root / "catalog", [table])
    assert collect_tuples(spark.table("renewed.counts").drop("write")) == [(3, 3, 1)]
    table.append(create_counts_df(spark, (4, None)))
    register_tables("renewed", warehouse.root / "catalog", [table])
    assert sorted(collect_tuples(spark.table("renewed.counts").drop("write"))) == [
        (3, 3, 1),
        (4, None, None),
    ]
    assert list(Path(first_folder.path).rglob("*.parquet"))


def test_register_tables_does_not_overwrite_managed_table(spark, warehouse):
    spark.sql("CREATE DATABASE managed")
    create_counts_df(spark, (1, 1)).write.saveAsTable("managed.counts")
    warehouse[COUNTS_SPEC].replace(create_counts_df(spark, (2, 2)))
    with pytest.raises(ValueError, match="not an external table"):
        register_tables("managed", warehouse.root / "catalog", [warehouse[COUNTS_SPEC]])
    assert collect_tuples(spark.table("managed.counts")) == [(1, 1)]


def test_append_once_inserts_only_new_keys(spark):
    with embedded_database(spark) as database:
        database.append_once(
            create_counts_df(spark, (1, 1), (2, None)), "counts", ["id"]
        )
        database.append_once(create_counts_df(spark, (2, 9), (3, 3)), "counts", ["id"])
        assert sorted(collect_tuples(database.read("counts", "id"))) == [
            (1, 1),
            (2, None),
            (3, 3),
        ]


def test_copy_once_resumes_interrupted_copy_and_skips_completed_copy(spark):
    class InterruptedDatabase(Database):
        def append_once(self, df, table, key):
            super().append_once(df.filter("id = 1"), table, key)
            raise InterruptedError

    session = spark.newSession()
    session.conf.set("spark.tillhouse.jdbc.connections", "2")
    with embedded_database(session) as database:
        with pytest.raises(InterruptedError):
            InterruptedDatabase(session, database.url).copy_once(
                create_counts_df(session, (1, 1), (9, 9)), "counts", ["id"]
            )
        database.copy_once(create_counts_df(session, (1, 1), (9, 9)), "counts", ["id"])
        database.copy_once(create_counts_df(session, (5, 5)), "counts", ["id"])
        copied_df = database.read("counts", "id")
        assert sorted(
            collect_tuples(copied_df.selectExpr("id", "spark_partition_id()"))
        ) == [(1, 0), (9, 1)]
