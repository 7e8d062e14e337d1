"""Session limits and DataFrame size estimates for choosing join strategies and file or task counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Compressed numeric data expands to 10-20x its on-disk size when sorted or grouped.
TASK_BYTES = 8 << 20
# Jobs that write tables use larger tasks to produce larger output files.
TABLE_TASK_BYTES = 24 << 20

_SIZE_PREFIXES = ["", "k", "m", "g", "t", "p"]
# Headroom for a job's largest shuffle, as a multiple of its input file size.
_SHUFFLE_GROWTH = 10
_PARTITIONS = "spark.sql.shuffle.partitions"

_lock = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold. Always false for streaming DataFrames."""
    return not df.isStreaming and estimated_bytes(df) <= broadcast_limit(
        df.sparkSession
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS))


@contextmanager
def bounded_tasks(source: DataFrame, task_bytes: int = TASK_BYTES) -> Iterator[None]:
    """Temporarily cap task input size for the whole session, so the task count scales with the size of `source`.

    By default Spark assigns one task per core until each reads 128 MB, which can exhaust memory and cause spills.
    Here a task reads about `task_bytes` from files (at least one row group), or twice that from a shuffle.
    Stricter existing settings are kept, and the original settings are restored when the last active context exits.
    """
    spark = source.sparkSession
    shuffle_bytes = 2 * task_bytes
    num_partitions = _SHUFFLE_GROWTH * _largest_source_bytes(source) // shuffle_bytes
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // 8,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    with _lock:
        _original_settings.setdefault(
            spark, {name: spark.conf.get(name, None) for name in [*limits, _PARTITIONS]}
        )
        _active_contexts[spark] += 1
        for name, limit in limits.items():
            spark.conf.set(
                name, min(limit, _parse_bytes(spark.conf.get(name, str(limit))))
            )
        spark.conf.set(_PARTITIONS, max(num_partitions, shuffle_partitions(spark)))
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for name, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _largest_source_bytes(df: DataFrame) -> int:
    """Return the largest known leaf relation size, since Spark estimates a join as the product of its inputs."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    default_size = _parse_bytes(
        df.sparkSession.conf.get("spark.sql.defaultSizeInBytes")
    )
    return max((size for size in sizes if size < default_size), default=0)


def _parse_bytes(setting: str) -> int:
    number, prefix = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)
