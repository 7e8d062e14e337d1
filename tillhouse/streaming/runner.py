"""Shared streaming utilities: the micro-batch loop, master table snapshots and running totals."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.schemas import FEED
from tillhouse.sources.inbox import BatchRows, Format, Inbox, parquet_format
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.replay import replay_table
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sources.writes import Write, WriteLog

BatchLoader = Callable[[DataFrame, Warehouse, ScratchDir], None]

FEED_FILES = parquet_format(FEED)


class StreamRun:
    """A single run of a warehouse's stream over all available input. An interrupted run is resumed on restart."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse = warehouse
        self._name = name
        self._home = warehouse.root / "streams" / name
        self._runs = WriteLog(self._home / "runs")
        self._number = len(self._runs.published()) + 1

    def snapshots(self, **tables: DataFrame) -> list[DataFrame]:
        """Return snapshots of `tables` taken when the run first started.

        Without snapshots, every micro-batch would re-read the source tables, and a batch interrupted between
        two writes could resume with different master data than it started with.
        """
        snapshot_store = Warehouse(
            self._warehouse.spark, self._runs.folder(self._number).path
        )
        tasks = [
            partial(snapshot_store[TableSpec(name, df.schema)].seed, df)
            for name, df in tables.items()
        ]
        return run_concurrently(snapshot_store.spark, *tasks)

    def drain(self, inbox: Inbox, file_format: Format, load_batch: BatchLoader) -> None:
        """Load all pending files in order as micro-batches, resuming from the checkpoint, then complete the run.

        `load_batch` receives the batch, the tables as of the start of the batch, and a per-batch scratch
        directory. A retried batch skips its completed writes, which gives exactly-once semantics.
        """
        stream, rows_of = inbox.in_order(self._warehouse.spark, file_format)
        self.drain_stream(stream, load_batch, rows_of=rows_of)

    def drain_stream(
        self,
        stream: DataFrame,
        load_batch: BatchLoader,
        output_mode: str = "append",
        rows_of: BatchRows | None = None,
    ) -> None:
        """Like `drain`, but for any streaming DataFrame, such as an aggregation or the union of two inboxes."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            tables = Warehouse(
                batch.sparkSession,
                self._warehouse.root.path,
                batch=f"{self._name}-{batch_id}",
            )
            with ScratchDir(batch.sparkSession) as scratch:
                load_batch(
                    rows_of(batch, batch_id) if rows_of else batch, tables, scratch
                )

        query = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", (self._home / "progress").path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self._runs.publish(Write(self._number))


def sync_feed_inbox(inputs: Inputs, warehouse: Warehouse) -> Inbox:
    """Sync the feed inbox with the feed table. The inbox can be shared by all of the warehouse's streams."""
    return replay_table(inputs.transaction_feed, warehouse.inbox("transaction_feed"))


def add_to_totals(totals: Table, increments: DataFrame) -> DataFrame:
    """Add `increments` (one row per key) to a table of running totals and return the upserted rows."""
    key = list(totals.spec.key)
    sums = [
        F.sum(name).alias(name) for name in totals.spec.schema.names if name not in key
    ]
    return totals.upsert(
        totals.matching(increments).unionByName(increments).groupBy(key).agg(*sums)
    )
