"""The output location for jobs: a directory of persisted tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.concurrency import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import new_folder
from tillhouse.sources.tables import Table, TableSpec
from tillhouse.sources.writes import WriteLog


class Warehouse:
    """A collection of tables under `root`, which defaults to a new path in the shared directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, batch: str = ""
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root) if root else new_folder(spark, "warehouse")
        self._batch = batch
        self._opened: dict[str, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec.name not in self._opened or self._opened[spec.name].spec is not spec:
            self._opened[spec.name] = Table(self.root / spec.name, spec, self._batch)
        return self._opened[spec.name]

    def append_all(self, *writes: tuple[TableSpec, DataFrame]) -> list[DataFrame]:
        """Append to multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self[spec].append, df) for spec, df in writes)
        )

    def replace_all(self, *writes: tuple[TableSpec, DataFrame]) -> list[DataFrame]:
        """Overwrite multiple tables concurrently. Each is published as soon as its own write completes."""
        return run_concurrently(
            self.spark, *(partial(self[spec].replace, df) for spec, df in writes)
        )

    def section(self, name: str) -> Warehouse:
        """Return a separate warehouse rooted at the subdirectory `name`."""
        return Warehouse(self.spark, (self.root / name).path)

    def inbox(self, table_name: str) -> Location:
        """Return the directory that a source table is replayed into for this warehouse's streams."""
        return self.root / "inboxes" / table_name

    @contextmanager
    def new_release(self, name: str) -> Iterator[Warehouse]:
        """Yield an empty warehouse that replaces the previous release of `name` if the block succeeds."""
        with WriteLog(self.root / name).new() as release_dir:
            yield Warehouse(self.spark, release_dir.path)

    def has_release(self, name: str) -> bool:
        """Return whether a release of `name` has been published."""
        return bool(WriteLog(self.root / name).published())

    def release(self, name: str) -> Warehouse:
        """Return the latest published release of `name`."""
        write_log = WriteLog(self.root / name)
        if not (published_writes := write_log.published()):
            raise FileNotFoundError(f"no {name} has been published in {self.root.path}")
        return Warehouse(self.spark, write_log.folder(published_writes[-1].number).path)
