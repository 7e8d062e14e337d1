"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per key, with a 1-based row number in `place`.

    Spark applies the limit in every task both before and after the shuffle, so each task shuffles
    at most `top_n` rows per key regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given sort order."""
    return top_per_key(df, key, order_by, 1).drop("place")
