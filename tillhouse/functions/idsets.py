"""Exact sets of integer ids, stored as one 64-bit bitmap per block of 64 consecutive ids.

Sequential ids share a bitmap, so grouping by block shuffles up to 64 times fewer rows
than grouping by id, and never more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import BIGINT, INT


def id_block(id_col: str) -> Column:
    """Return the block index for an id."""
    return F.shiftright(id_col, 6)


def id_bit(id_col: str) -> Column:
    """Return a bitmap with only this id's bit set within its block. Merge bitmaps with `bit_or`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast(BIGINT), F.col(id_col).bitwiseAND(63).cast(INT)
    )


def id_count(bitmap_col: Column | str) -> Column:
    """Count the ids in a group's bitmaps. Each bitmap must belong to a different block."""
    return F.coalesce(F.sum(F.bit_count(bitmap_col)), F.lit(0))
