"""Helpers for reading corpus tables and joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.scratch import ScratchDir, materialize

# Composite key that identifies a document even with null or duplicate ids, and sorts documents by id.
KEY = ["id_order", "content_hash"]
KEY_FIELDS = "id_order long, content_hash long"

_NULL_ID_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table (`documents`, `labels`, `benchmark` or `pages`) from `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_order(column: str = "doc_id") -> Column:
    """Return the id column with nulls replaced by the maximum long value, so they sort last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_NULL_ID_SORT_KEY))


def key_columns(*extra_cols: Column) -> list[Column]:
    """Build the `KEY` columns. Rows with the same id, text and `extra_cols` values share a key."""
    return [
        id_order().alias("id_order"),
        F.xxhash64(text_or_empty(), F.isnull("doc_id"), *extra_cols).alias(
            "content_hash"
        ),
    ]


def pack_rows(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `KEY` and nest the input columns in a `row` struct to avoid name collisions with intermediate columns."""
    return documents.select(*key_columns(*extra_cols), F.struct("*").alias("row"))


def join_one_row_per_key(df: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Join each selected key to a single matching row of `df`.

    `selected_keys` must be materialized, with an `n_rows` column counting the rows of `df` for each key.
    """
    return DataFrame.unionByName(*join_unique_and_duplicate_keys(df, selected_keys))


def join_unique_and_duplicate_keys(
    df: DataFrame, selected_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the result of `join_one_row_per_key` as two DataFrames: unique keys and duplicate keys.

    Only duplicate keys incur the cost of deduplication, and each task deduplicates locally before the shuffle.
    """
    duplicate_keys = selected_keys.filter("n_rows > 1").select(KEY)
    unique_rows, deduplicated_rows = df, df.limit(0)
    if not duplicate_keys.isEmpty():
        duplicate_keys = materialize(duplicate_keys)
        unique_rows = lookup_join(df, duplicate_keys, KEY, "left_anti")
        deduplicated_rows = lookup_join(
            df, duplicate_keys, KEY, "left_semi"
        ).dropDuplicates(KEY)
    return unique_rows.join(selected_keys, KEY), deduplicated_rows.join(
        selected_keys, KEY
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory on shared storage for an operator's intermediate results, and delete it on exit.

    Materialized results no longer need their shuffle files, so shuffle cleanup is enabled to free them after each step.
    """
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with ScratchDir(spark) as scratch:
            yield scratch
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")
