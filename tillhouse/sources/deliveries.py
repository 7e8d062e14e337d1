"""Read delivered CSV files so that every line can be accounted for.

Spark's CSV source silently skips blank lines and repairs malformed quoting. Loads must report
both, so files are read as splittable text and their fields are parsed in a separate step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import BIGINT
from tillhouse.sources.scratch import ScratchDir

# Headers are removed with an `isin` filter for up to this many files, and with an anti join above that.
MAX_LISTED_HEADERS = 100


class RejectedLinesError(ValueError):
    """Raised when a load configured to fail on invalid input encounters a rejected line."""


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the `file_no` and `line_text` of every line in the files under `folder`, including headers.

    `file_no` comes from the `file_no=<n>` partition directory, falling back to the digits in the file name,
    so `sales-2019-03.csv` sorts before `sales-2019-04.csv`. Supports LF and CRLF line endings.
    """
    raw_df = reader.schema("value STRING").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    path = F.col("_metadata.file_path")
    value = F.col("value")
    partition_value = F.substring_index(
        F.substring_index(path, "/file_no=", -1), "/", 1
    )
    filename_digits = F.regexp_replace("_metadata.file_name", "%..|[^0-9]", "")
    return raw_df.select(
        F.when(path.contains("/file_no="), partition_value)
        .otherwise(filename_digits)
        .try_cast(BIGINT)
        .alias("file_no"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
        F.when(F.col("_metadata.file_block_start") == 0, path).alias("opens_file"),
    )


def stage_lines(
    lines_df: DataFrame,
    parse_fn: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse and materialize the output of `read_lines`, dropping headers and, unless `keep_empty`, empty lines.

    `position` uniquely identifies a line, even among duplicates. It increases monotonically within each
    file split, so the header is the line with the lowest position in a file's first split.
    """
    staged_df = scratch.save(
        parse_fn(lines_df.withColumn("position", F.monotonically_increasing_id()))
    )
    headers_df = (
        staged_df.dropna(subset=["opens_file"])
        .groupBy("opens_file")
        .agg(F.min("position").alias("position"))
    )
    data_df = (
        staged_df if keep_empty else staged_df.filter(F.col("line_text") != "")
    ).drop("opens_file")
    header_positions = [
        header.position for header in headers_df.take(MAX_LISTED_HEADERS + 1)
    ]
    if len(header_positions) <= MAX_LISTED_HEADERS:
        return data_df.filter(~F.col("position").isin(header_positions))
    return lookup_join(
        data_df, scratch.save(headers_df.select("position")), "position", "left_anti"
    )


def reject_duplicate_keys(
    lines_df: DataFrame, key: str, scratch: ScratchDir, taken: DataFrame | None = None
) -> DataFrame:
    """Keep one valid staged line (null `reason`) per key and flag the other valid lines as 'duplicate_key'.

    The line from the earliest delivery is kept. Ties are broken by text before position, so the result does not
    depend on how a delivery was split into files. All valid lines whose key already exists in `taken` are flagged.
    Only the small set of duplicated keys is joined back to the lines.
    """
    candidates_df = lines_df.filter(F.col("reason").isNull())
    if taken is not None:
        # Existing keys have a null file_no and line_text, so they sort before any incoming line.
        candidates_df = candidates_df.unionByName(
            taken.select(key, F.lit(-1).alias("position")), allowMissingColumns=True
        )
    first_position = F.min(F.struct("file_no", "line_text", "position"))["position"]
    duplicate_keys_df = (
        candidates_df.groupBy(key)
        .agg(F.when(F.count("*") > 1, first_position).alias("_winner"))
        .dropna()
    )
    reason = F.coalesce(
        "reason", F.when(F.col("_winner") != F.col("position"), "duplicate_key")
    )
    return (
        lookup_join(lines_df, scratch.save(duplicate_keys_df), key)
        .withColumn("reason", reason)
        .drop("_winner")
    )


def fail_on_rejects(rejected_df: DataFrame, source_name: str) -> None:
    """Raise `RejectedLinesError` with a sample line if any lines were rejected."""
    for sample in rejected_df.take(1):
        raise RejectedLinesError(
            f"{source_name} file {sample.file_no} has a rejected line ({sample.reason}): {sample.line_text!r}"
        )
