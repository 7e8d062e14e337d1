"""Helpers for combining predicates and labeling rows by their first matching condition."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.col(column).isNull() for column in columns)


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
