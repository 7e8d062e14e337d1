"""Row numbers and running sums that avoid shuffling an entire table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import shuffle_partitions
from tillhouse.sources.scratch import ScratchDir

_MIN_PARTITION_ROWS = 50_000
# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_IDS_PER_PARTITION = 1 << 33
# Co-locate keys that differ only in their low bits so the output compresses well.
_RUN_BITS = 8


def number_rows(
    df: DataFrame, key: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at `after + 1` to a DataFrame with a unique integer `key`.

    Blocks of adjacent keys are hash partitioned and numbered within each partition, using offsets from a separate
    count pass. Row numbers depend only on the keys, so they are deterministic across task retries.
    """
    num_buckets = shuffle_partitions(df.sparkSession)
    block_hash = F.xxhash64(*(F.shiftright(column, _RUN_BITS) for column in key))
    bucket = F.pmod(block_hash, F.lit(num_buckets)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    sizes = [bucket_counts.get(index, 0) for index in range(num_buckets)]

    num_partitions = min(num_buckets, 1 + sum(sizes) // _MIN_PARTITION_ROWS)
    partition_id = bucket % num_partitions
    offsets = accumulate(
        (sum(sizes[index::num_partitions]) for index in range(num_partitions)),
        initial=after + 1,
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    sorted_df = df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        *key
    )
    return sorted_df.withColumn(
        output_col, offset + F.monotonically_increasing_id() % _IDS_PER_PARTITION
    )


class RangePartitionedRows:
    """A DataFrame evenly range partitioned by `group_cols` and then `order_by`.

    A large group spans multiple partitions. The result is materialized to fix the sampled range boundaries.
    Group columns must not be null, and `order_by` must not have ties within a group.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[Column | str],
        scratch: ScratchDir,
    ) -> None:
        self._groups = list(group_cols)
        self._order = list(order_by)
        partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
        self._sliced = scratch.save(partitioned)

    @property
    def rows(self) -> DataFrame:
        """The materialized rows, which are cheaper to reread than the input DataFrame."""
        return self._sliced.drop("_slice")

    def with_running_sums(self, **values: Column) -> DataFrame:
        """Add a per-group running sum column for each named, non-null expression in `values`.

        The only window that spans an entire group runs over per-partition subtotals, not individual rows.
        """
        subtotal_key = [*self._groups, "_slice"]
        offset_window = (
            Window.partitionBy(*self._groups)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            self._sliced.groupBy(subtotal_key)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(
                *subtotal_key,
                *(F.sum(name).over(offset_window).alias(f"_{name}") for name in values),
            )
            .dropna()
        )
        local_window = (
            Window.partitionBy(subtotal_key)
            .orderBy(self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        local_sums = self._sliced.withColumns(
            {name: F.sum(value).over(local_window) for name, value in values.items()}
        )
        # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
        return (
            local_sums.join(F.broadcast(offsets), subtotal_key, "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"_{name}", F.lit(0))
                    for name in values
                }
            )
            .drop("_slice", *(f"_{name}" for name in values))
        )
