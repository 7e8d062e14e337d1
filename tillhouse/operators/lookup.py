"""Skew-aware joins between large DataFrames and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
)
from tillhouse.sources.scratch import materialize

# Any key outside the 200 most frequent has under 0.5% of the rows, which adaptive query execution handles.
MAX_HOT_KEYS = 200
SAMPLE_FRACTION = 0.01
# Caps replication of a hot key's lookup rows, regardless of cluster parallelism.
MAX_SALTS = 1024
PREPARTITIONED_TASK_BYTES = 32 << 20
PREFILTER_BUCKETS = 1 << 20


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup `table` with few rows per key. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.

    The table is broadcast if it is within the session's threshold. If neither side is, both are
    shuffled and hot keys, including null, are salted: their rows are distributed across tasks,
    and the matching lookup rows are replicated for each salt.

    Hot keys are detected by sampling `skew_of`, which defaults to `df`. Pass the underlying
    table if `df` is streaming or expensive to compute. Sampling affects only the
    partitioning, never the result.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    sample_source = df if skew_of is None else skew_of
    if sample_source.isStreaming or fits_broadcast(df):
        return df.join(table, key, how)

    is_hot = _hot_key_predicate(sample_source.select(key))
    num_salts = min(4 * shuffle_partitions(df.sparkSession), MAX_SALTS)
    return (
        _add_salt(df, is_hot, num_salts)
        .join(_replicate_per_salt(table, is_hot, num_salts), [*key, "_salt"], how)
        .drop("_salt")
    )


class PrepartitionedRows:
    """A materialized DataFrame partitioned for repeated joins, such as the edges in an iterative graph algorithm.

    Rows are shuffled once, salted as in `lookup_join`, and cached on the executors until `close`. Each join then
    shuffles only the lookup table, which, unlike a broadcast, does not pass through the driver.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        spark = df.sparkSession
        self._key = [key, "_salt"]
        self._is_hot = _hot_key_predicate(df.select(key))
        parallelism = min(
            spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
        )
        self._tasks = max(parallelism, estimated_bytes(df) // PREPARTITIONED_TASK_BYTES)
        partitioned = _add_salt(df, self._is_hot, self._tasks).repartition(
            self._tasks, *self._key
        )
        self._rows = partitioned.sortWithinPartitions(self._key).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._rows.count()

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join with a lookup table that has few rows per key."""
        replicated = _replicate_per_salt(table, self._is_hot, self._tasks).repartition(
            self._tasks, *self._key
        )
        return self._rows.join(replicated.hint("shuffle_hash"), self._key).drop("_salt")

    def close(self) -> None:
        """Unpersist the cached rows."""
        self._rows.unpersist()


def flag_known_keys(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add a `known` flag for whether each row's key exists in the uniquely keyed `table`. Null keys never match.

    Unmatched keys are usually rare. If the table is too large to broadcast, join against the unmatched keys
    instead to avoid shuffling `df`.
    """
    keys = table.select(key)
    use_known_keys = fits_broadcast(keys) or broadcast_limit(df.sparkSession) < 0
    lookup_keys = (
        keys
        if use_known_keys
        else materialize(df.select(key).distinct().join(keys, key, "left_anti"))
    )
    is_known = F.col(key).isNotNull() & (
        F.col("_listed").isNotNull() if use_known_keys else F.col("_listed").isNull()
    )
    return lookup_join(df, lookup_keys.withColumn("_listed", F.lit(True)), key).select(
        *df.columns, is_known.alias("known")
    )


def filter_known_keys(
    df: DataFrame, table: DataFrame, key: str, num_buckets: int = PREFILTER_BUCKETS
) -> DataFrame:
    """Semi join a materialized `df` that is too wide to shuffle with `table`. Keys may repeat; nulls never match.

    If the table is too large to broadcast, only the keys are joined. Each is hashed to a known or unknown bit in a
    broadcast bitmap prefilter of at most `num_buckets` rows, which filters `df` map-side. Only rows whose bit is set
    in both bitmaps (a hash collision) are shuffled and joined, so the prefilter size does not affect the result.
    """
    keys = table.select(key)
    if fits_broadcast(keys) or broadcast_limit(df.sparkSession) < 0:
        return lookup_join(df, keys, key, "left_semi").select(df.columns)

    keys, key_hash = keys.distinct(), F.xxhash64(key)
    bucket = F.pmod(F.shiftright(key_hash, 6), F.lit(num_buckets))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    flagged_keys = (
        df.select(key)
        .distinct()
        .join(keys.withColumn("_listed", F.lit(True)), key, "left")
    )
    prefilter = flagged_keys.groupBy(bucket.alias("_cell")).agg(
        F.bit_or(F.when(F.col("_listed"), bit).otherwise(0)).alias("_known"),
        F.bit_or(F.when(F.col("_listed"), 0).otherwise(bit)).alias("_unknown"),
    )
    may_be_known, may_be_unknown = (
        bit.bitwiseAND(F.col(name)) != 0 for name in ("_known", "_unknown")
    )
    candidates = df.join(
        F.broadcast(materialize(prefilter)), bucket == F.col("_cell")
    ).filter(may_be_known)
    matched, ambiguous = (
        candidates.filter(cond).select(df.columns)
        for cond in (~may_be_unknown, may_be_unknown)
    )
    # Use an inner join because Spark would push a semi join below the prefilter.
    return matched.unionByName(lookup_join(ambiguous, keys, key, "inner", skew_of=df))


def _add_salt(df: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    # Unlike a random salt, the partition id is stable across task retries.
    return df.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )


def _replicate_per_salt(table: DataFrame, is_hot: Column, num_salts: int) -> DataFrame:
    return table.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )


def _hot_key_predicate(keys: DataFrame) -> Column:
    """Build a predicate that matches the most frequent `keys` consistently on both sides of the join."""
    casts = ", ".join(
        f"try_cast({column.name} AS {column.dataType.simpleString()})"
        for column in keys.schema
    )
    hash_expr = f"xxhash64({casts})"
    counts = keys.sample(SAMPLE_FRACTION, seed=0).groupBy(F.expr(hash_expr)).count()
    hot_keys = (
        counts.filter(F.col("count") > 1).orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    )
    return (
        F.expr(f"{hash_expr} IN ({', '.join(f'{row[0]}L' for row in hot_keys)})")
        if hot_keys
        else F.lit(False)
    )
