"""Range filters for skipping historical data that is irrelevant to an incoming batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of

MAX_RANGES = 16
_BLOCK_BITS = 16
_MAX_BLOCKS = 4096


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate from a few id ranges that cover every non-null value of `column` in `df`.

    Order ids and arrival numbers are sequential, so pushing this filter down to a history table lets
    Parquet min/max statistics skip nearly all of it. Scattered ids only widen the ranges.
    """
    ids = df.select(column).dropna()
    block_bits = _BLOCK_BITS
    while True:
        blocks = ids.groupBy(F.shiftright(column, block_bits)).agg(
            F.min(column), F.max(column)
        )
        ranges = sorted((low, high) for _, low, high in blocks.take(_MAX_BLOCKS + 1))
        if len(ranges) <= _MAX_BLOCKS:
            return any_of(
                F.col(column).between(low, high)
                for low, high in merge_ranges(ranges, MAX_RANGES)
            )
        id_span = ranges[-1][1] - ranges[0][0]
        block_bits = (4 * id_span // _MAX_BLOCKS).bit_length()


def merge_ranges(
    ranges: Sequence[tuple[int, int]], max_ranges: int
) -> list[tuple[int, int]]:
    """Merge `ranges` into at most `max_ranges` disjoint covering ranges, split at the widest gaps."""
    if not ranges:
        return []
    (min_low, max_high), *remaining = sorted(ranges)
    gaps = []
    for low, high in remaining:
        if low > max_high + 1:
            gaps.append((max_high, low))
        max_high = max(max_high, high)
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    return list(
        zip(
            [min_low, *(end for _, end in widest_gaps)],
            [*(start for start, _ in widest_gaps), max_high],
        )
    )
