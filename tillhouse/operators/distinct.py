"""Exact distinct counts of ids, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.idsets import id_bit, id_block, id_count


def count_distinct_ids(
    df: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    **id_cols: str,
) -> DataFrame:
    """Count distinct non-null ids per group. `id_cols` maps output names to integer input columns.

    The main shuffle is keyed by group and id block, so large groups are distributed across tasks. `sum_cols` are
    summed in the same pass, on the exploded rows of the first id column, which should have low cardinality.
    """
    bitmaps = (
        df.select(
            *group_cols,
            *sum_cols,
            F.posexplode(F.array(*id_cols.values())).alias("_column", "_id"),
        )
        .groupBy(*group_cols, "_column", id_block("_id"))
        .agg(
            F.bit_or(id_bit("_id")).alias("_word"),
            *(
                F.sum(F.when(F.col("_column") == 0, F.col(name))).alias(name)
                for name in sum_cols
            ),
        )
    )
    counts = [
        id_count(F.when(F.col("_column") == position, F.col("_word"))).alias(name)
        for position, name in enumerate(id_cols)
    ]
    return bitmaps.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols), *counts
    )
