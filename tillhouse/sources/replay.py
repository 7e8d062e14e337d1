"""Replay archived deliveries and feeds into the input directories that the loaders consume.

A replay publishes exactly the rows missing from its inbox (new, redelivered or backfilled) in a single atomic
write. Streams therefore never see a partial replay, and an interrupted replay is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import estimated_bytes
from tillhouse.sources.deliveries import read_lines
from tillhouse.sources.files import Location
from tillhouse.sources.inbox import BatchedInbox, parquet_format
from tillhouse.sources.scratch import ScratchDir
from tillhouse.sources.writes import PART, WriteLog

# Target number of micro-batches per replay. More are used if a batch would exceed FILES_PER_CORE files per core.
BATCHES_SETTING = "spark.tillhouse.replay.batches"
DEFAULT_BATCHES = "3"
FILES_PER_CORE = 4
SMALL_FILE_BYTES = 1 << 18
LARGE_FILE_BYTES = 1 << 27
LINES_PER_PART = 250_000

_BATCH_PREFIX = "batch="


def replay_table(
    df: DataFrame, inbox: Location, order_by: str = "arrival_no"
) -> BatchedInbox:
    """Write the rows missing from the inbox to it unchanged, as Parquet batches in ascending `order_by` order."""
    with ScratchDir(inbox.spark) as scratch:
        if WriteLog(inbox).published():
            df = scratch.save(
                df.exceptAll(
                    _opened(inbox).arrived(inbox.spark, parquet_format(df.schema))
                )
            )
        num_batches = _batch_count(df)
        batch_bytes = estimated_bytes(df) // num_batches
        num_cores = inbox.spark.sparkContext.defaultParallelism
        files_per_batch = max(
            1,
            min(num_cores, batch_bytes // SMALL_FILE_BYTES),
            ceil(batch_bytes / LARGE_FILE_BYTES),
        )

        # Break ties by source partition ID so that heavily duplicated values spread across files without skew.
        tagged_df = df.withColumn("_source", F.spark_partition_id())
        partitioned_df = tagged_df.repartitionByRange(
            num_batches * files_per_batch, order_by, "_source"
        ).drop("_source")
        batched_df = partitioned_df.withColumn(
            "batch", F.floor(F.spark_partition_id() / files_per_batch)
        )
        with _new_replay(inbox) as output_dir:
            batched_df.write.partitionBy("batch").parquet(output_dir.path)
    return _opened(inbox, files_per_batch)


def replay_deliveries(
    archive_df: DataFrame, fields: Sequence[str], inbox: Location
) -> BatchedInbox:
    """Write the archived lines missing from the inbox to it, in batches of whole deliveries ordered by `file_no`."""
    num_batches = _batch_count(archive_df)
    with ScratchDir(inbox.spark) as scratch:
        if WriteLog(inbox).published():
            archive_df = scratch.save(
                _missing_lines(
                    archive_df, fields, _opened(inbox).arrived(inbox.spark, read_lines)
                )
            )
        quantiles = F.percentile_approx(
            "file_no", [i / num_batches for i in range(1, num_batches + 1)]
        )
        max_lines, upper_bounds = (
            archive_df.groupBy("file_no").count().agg(F.max("count"), quantiles).first()
        )
        batch_number = _find_batch_number(
            F.col("file_no"), list(enumerate(sorted(set(upper_bounds or [0]))))
        )
        with _new_replay(inbox) as output_dir:
            _write_deliveries(
                archive_df, fields, output_dir, max_lines, batch=batch_number
            )
    return _opened(inbox)


def restore_deliveries(
    archive_df: DataFrame, fields: Sequence[str], output_dir: Location
) -> str:
    """Write archived lines as CSV files to a new directory and return its path."""
    _write_deliveries(
        archive_df,
        fields,
        output_dir,
        archive_df.groupBy("file_no").count().agg(F.max("count")).first()[0],
    )
    return output_dir.path


def _write_deliveries(
    archive_df: DataFrame,
    fields: Sequence[str],
    output_dir: Location,
    max_lines: int | None,
    **outer_partitions: Column,
) -> None:
    """Write deliveries as part files, each with a header, so that large deliveries are written in parallel."""
    num_parts = ceil((max_lines or 1) / LINES_PER_PART)
    partition_columns = [*outer_partitions, "file_no", "part"]
    headers_df = (
        archive_df.select("file_no")
        .distinct()
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(num_parts - 1))))
        .withColumn("line_text", F.lit(",".join(fields)))
    )
    data_df = archive_df.filter(F.col("row_no") != 1).withColumn(
        "part", F.pmod(F.hash("row_no"), F.lit(num_parts))
    )
    lines_df = (
        data_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_no", "part")
        .withColumns(outer_partitions)
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("row_no"))
        .select(*partition_columns, "line_text")
    )
    lines_df.write.option("maxRecordsPerFile", 0).partitionBy(*partition_columns).text(
        output_dir.path, lineSep="\r\n"
    )


def _missing_lines(
    archive_df: DataFrame, fields: Sequence[str], existing_df: DataFrame
) -> DataFrame:
    """Return the archived lines missing from `existing_df` (multiset difference per delivery), with a new `row_no`."""
    headers_df = (
        existing_df.select("file_no", "opens_file")
        .dropna()
        .distinct()
        .select("file_no", F.lit(",".join(fields)))
    )
    expected_df = (
        archive_df.filter(F.col("row_no") != 1)
        .select("file_no", "line_text")
        .union(headers_df)
    )
    return expected_df.exceptAll(existing_df.drop("opens_file")).withColumn(
        "row_no", F.monotonically_increasing_id() + 2
    )


def _batch_count(df: DataFrame) -> int:
    spark = df.sparkSession
    max_batch_bytes = (
        FILES_PER_CORE * spark.sparkContext.defaultParallelism * LARGE_FILE_BYTES
    )
    return max(
        int(spark.conf.get(BATCHES_SETTING, DEFAULT_BATCHES)),
        ceil(estimated_bytes(df) / max_batch_bytes),
    )


def _find_batch_number(
    file_no: Column, batch_bounds: Sequence[tuple[int, int]]
) -> Column:
    """Map `file_no` to its batch with a binary search over sorted (batch number, last `file_no`) pairs."""
    if len(batch_bounds) == 1:
        # Avoid a constant partition column: Spark would re-sort for the write and lose the line order.
        return F.when(file_no <= batch_bounds[0][1], batch_bounds[0][0])
    left = batch_bounds[: len(batch_bounds) // 2]
    right = batch_bounds[len(batch_bounds) // 2 :]
    return F.when(file_no <= left[-1][1], _find_batch_number(file_no, left)).otherwise(
        _find_batch_number(file_no, right)
    )


@contextmanager
def _new_replay(inbox: Location) -> Iterator[Location]:
    """Yield an output directory for batches. On success, write their manifests and publish the replay."""
    with WriteLog(inbox).new(PART) as replay_dir:
        yield replay_dir / "rows"
        for number in _batch_numbers(replay_dir):
            (replay_dir / "manifests" / str(number)).touch()


def _batch_numbers(replay_dir: Location) -> list[int]:
    return sorted(
        int(name.removeprefix(_BATCH_PREFIX))
        for name in (replay_dir / "rows").names()
        if name.startswith(_BATCH_PREFIX)
    )


def _opened(inbox: Location, files_per_batch: int = 1000) -> BatchedInbox:
    write_log = WriteLog(inbox)
    replay_dirs = [write_log.folder(write.number) for write in write_log.published()]
    published_glob = write_log.pattern()
    batch_paths = [
        f"{replay_dir.path}/rows/{_BATCH_PREFIX}{number}"
        for replay_dir in replay_dirs
        for number in _batch_numbers(replay_dir)
    ]
    return BatchedInbox(
        f"{published_glob}/rows",
        files_per_batch,
        manifests=f"{published_glob}/manifests",
        batches=batch_paths,
    )
