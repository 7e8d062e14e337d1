"""Parquet tables with atomic writes, which stay readable even if the writing job fails."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.pruning import build_range_filter
from tillhouse.operators.sizing import estimated_bytes, fits_broadcast
from tillhouse.schemas import BIGINT, BOOLEAN, INT, schema
from tillhouse.sources.files import Location
from tillhouse.sources.writes import FULL, PART, Write, WriteLog, writes_since_last_full

Transform = Callable[[DataFrame], DataFrame]

BY_YEAR = {"year": "year(order_date)"}
BY_MONTH = {"year_month": "year(order_date) * 100 + month(order_date)"}

# Writer options for tables with one row per sale. Not used for master and dimension tables, because Spark relies
# on their file size to decide whether to broadcast them.
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage settings.

    `key` is set for tables that support upserts. After every `compact_after` appends or upserts, the table is
    compacted if their total size exceeds that of the last full write. `partition_by` maps partition column
    names to integer SQL expressions. `options` are passed to the Parquet writer.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    compact_after: int = 16
    partition_by: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    def folder_columns(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by name."""
        return {name: F.expr(sql) for name, sql in self.partition_by.items()}

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` to produce fewer, larger files. Spark splits large partitions across multiple tasks."""
        return df.withColumns(self.folder_columns()).hint(
            "rebalance", *self.partition_by
        )


def empty_dataframe(spark: SparkSession, output_schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in output_schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


class Table:
    """A persisted table. Every write method returns the written rows, read back from storage.

    A table opened for a streaming micro-batch exposes the snapshot from before that batch and accepts at
    most one write for it. Retries are therefore idempotent: a rerun batch computes the same rows as before
    and writes only to the tables it had not yet written.
    """

    def __init__(self, location: Location, spec: TableSpec, batch: str = "") -> None:
        self.location = location
        self.spec = spec
        self._batch = batch
        self._writes = WriteLog(location)
        # A micro-batch's snapshot cannot change while it runs, so cache the list of published writes.
        self._published = (
            cache(self._writes.published) if batch else self._writes.published
        )

    def exists(self) -> bool:
        """Return whether the current snapshot contains any published writes."""
        return bool(self.folders())

    def folders(self) -> list[Location]:
        """Return the directories in the current snapshot, oldest first. Housekeeping may expire all others."""
        writes = list(
            takewhile(lambda write: not self._is_own(write), self._published())
        )
        return [
            self._writes.folder(write.number)
            for write in writes_since_last_full(writes)
        ]

    def read(self, scan_filter: Transform = lambda df: df) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        `scan_filter` is applied to the file scan and can use partition columns. For a keyed table it runs
        before the latest row per key is selected, so it must keep or drop all versions of a key together.
        """
        write_dirs = self.folders()
        if not write_dirs:
            return empty_dataframe(self.location.spark, self.spec.schema)
        if not self.spec.key or len(write_dirs) == 1:
            return self._visible(scan_filter(self._scan(write_dirs)))
        key = list(self.spec.key)
        base_df = scan_filter(self._scan(write_dirs[:1]))
        upserts_df = scan_filter(self._scan(write_dirs[1:]))
        latest_df = (
            upserts_df
            if len(write_dirs) == 2
            else first_per_key(upserts_df, key, [F.desc("write")])
        )
        return self._visible(
            exclude_keys(base_df, upserts_df.select(key)).unionByName(latest_df)
        )

    def near(self, df: DataFrame, column: str) -> DataFrame:
        """Read the rows in the ID ranges that `df` covers in `column`. May include nearby IDs not in `df`."""
        if not self.exists():
            return self.read()
        range_filter = build_range_filter(df, column)
        return self.read(lambda stored_df: stored_df.filter(range_filter))

    def matching(self, df: DataFrame) -> DataFrame:
        """Read the rows whose key appears in `df`, pruning partitions that cannot contain those keys."""
        if not self.exists():
            return self.read()
        keys_df, partition_filter = df.select(*self.spec.key), F.lit(True)
        for name, partition_expr in self.spec.folder_columns().items():
            partition_filter &= F.col(name).isin(
                keys_df.agg(F.collect_set(partition_expr)).first()[0]
            )
        return self.read(
            lambda stored_df: stored_df.filter(partition_filter).join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        )

    def latest_writes(self) -> Iterator[DataFrame]:
        """Yield one DataFrame per write in the current snapshot, newest first."""
        return (
            self._visible(self._scan([write_dir]))
            for write_dir in reversed(self.folders())
        )

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with `df`. Nothing is published if `verify` raises on the written rows."""
        return self._write(df, FULL, verify)

    def seed(self, df: DataFrame) -> DataFrame:
        """Read the table, initializing it with `df` if it does not exist yet."""
        return self.read() if self.exists() else self.replace(df)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows without modifying existing ones."""
        return self._add(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace one row per key; a row with `removed` set to true is a tombstone that deletes its key."""
        return self._add(df)

    def compact(self) -> DataFrame:
        """Compact all appends and upserts into a single full write with fewer, larger files."""
        return self.replace(self.spec.rebalanced(self.read()))

    def _add(self, df: DataFrame) -> DataFrame:
        num_prior_writes = len(self.folders())
        written_df = self._write(df, PART)
        if num_prior_writes and num_prior_writes % self.spec.compact_after == 0:
            current_table = Table(self.location, self.spec)
            base_dir, *delta_dirs = current_table.folders()
            if sum(map(Location.size, delta_dirs)) > base_dir.size():
                current_table.compact()
        return written_df

    def _is_own(self, write: Write) -> bool:
        return bool(self._batch) and write.batch == self._batch

    def _stored_columns(self) -> StructType:
        return (
            schema(self.spec.schema, removed=BOOLEAN)
            if self.spec.key
            else self.spec.schema
        )

    def _scan(self, write_dirs: Sequence[Location]) -> DataFrame:
        read_schema = schema(
            self._stored_columns(),
            **dict.fromkeys(["write", *self.spec.partition_by], INT),
        )
        reader = self.location.spark.read.schema(read_schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*(write_dir.path for write_dir in write_dirs))

    def _visible(self, df: DataFrame) -> DataFrame:
        active_df = df.filter("removed IS NOT TRUE") if self.spec.key else df
        return active_df.selectExpr(*self.spec.schema.names)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Select columns by name, cast them to the table schema and add the partition columns."""
        target_schema = (
            self._stored_columns() if "removed" in df.columns else self.spec.schema
        )
        exprs = {
            column.name: f"CAST({column.name} AS {column.dataType.simpleString()})"
            for column in target_schema
        }
        exprs |= {
            name: name if name in df.columns else sql
            for name, sql in self.spec.partition_by.items()
        }
        return df.selectExpr(*(f"{sql} AS {name}" for name, sql in exprs.items()))

    def _write(
        self,
        df: DataFrame,
        kind: str,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        published_writes = self._published()
        if existing_dirs := [
            self._writes.folder(write.number)
            for write in published_writes
            if self._is_own(write)
        ]:
            return self._visible(self._scan(existing_dirs))
        write = Write(self._writes.next_number(published_writes), kind, self._batch)
        write_dir = self._writes.folder(write.number)
        writer = self._conformed(df).write.options(**self.spec.options)
        writer.partitionBy(*self.spec.partition_by).parquet(write_dir.path)
        written_df = self._visible(self._scan([write_dir]))
        if verify:
            verify(written_df)
        self._writes.publish(write)
        published_writes.append(write)
        return written_df


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join `df` with `keys_df`. Where worthwhile, rows outside the leading key's ranges skip the shuffle."""
    leading_key = keys_df.schema[0]
    if (
        leading_key.dataType != BIGINT
        or estimated_bytes(df) < estimated_bytes(keys_df)
        or fits_broadcast(keys_df)
    ):
        return df.join(keys_df, keys_df.columns, "left_anti")
    range_filter = build_range_filter(keys_df, leading_key.name)
    out_of_range_df = df.filter(~range_filter | F.isnull(leading_key.name))
    return (
        df.filter(range_filter)
        .join(keys_df, keys_df.columns, "left_anti")
        .unionByName(out_of_range_df)
    )
