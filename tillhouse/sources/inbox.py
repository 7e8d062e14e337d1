"""Input directories for file-based streaming sources."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Reads the files under a path with a batch or streaming reader.
Format = Callable[[DataFrameReader | DataStreamReader, str], DataFrame]
# Maps a micro-batch and its batch ID to the rows to process.
BatchRows = Callable[[DataFrame, int], DataFrame]

# By default, Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "1000000d"


def parquet_format(schema: StructType) -> Format:
    """Return a `Format` that reads Parquet files with the given schema."""
    return lambda reader, path: reader.schema(schema).parquet(
        path, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class Inbox:
    """A landing directory or glob. Streams read all files under it regardless of age, `files_per_batch` at a time."""

    path: str
    files_per_batch: int = 1000

    def stream(self, spark: SparkSession, read_fn: Format) -> DataFrame:
        """Read the files as a stream, for queries whose result does not depend on file order."""
        return read_fn(
            spark.readStream.options(
                maxFilesPerTrigger=self.files_per_batch, maxFileAge=_MAX_FILE_AGE
            ),
            self.path,
        )

    def in_order(
        self, spark: SparkSession, read_fn: Format
    ) -> tuple[DataFrame, BatchRows]:
        """Return a stream that reads pending files oldest first, and a function to get each micro-batch's rows."""
        return self.stream(spark, read_fn), lambda batch_df, _: batch_df

    def arrived(self, spark: SparkSession, read_fn: Format) -> DataFrame:
        """Read all files currently in the inbox as a batch DataFrame."""
        return read_fn(spark.read, self.path)


@dataclass(frozen=True, kw_only=True)
class BatchedInbox(Inbox):
    """An inbox split into ordered directories (`batches`), each with one small manifest file under `manifests`.

    The nth micro-batch reads the nth directory, regardless of which manifest triggered it. Ordering therefore
    does not rely on modification times, which cannot be set on object stores.
    """

    manifests: str
    batches: Sequence[str]

    def in_order(
        self, spark: SparkSession, read_fn: Format
    ) -> tuple[DataFrame, BatchRows]:
        manifest_stream = Inbox(self.manifests, 1).stream(
            spark, lambda reader, path: reader.text(path)
        )
        return manifest_stream, lambda batch_df, batch_id: read_fn(
            batch_df.sparkSession.read, self.batches[batch_id]
        )
