"""Anomaly scores and labels for daily product sales."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.schemas import DOUBLE, MONEY

# Minimum z-scores for critical, high and moderate spikes.
CRITICAL_SCORE = 3
HIGH_SCORE = 2
MODERATE_SCORE = 1.5
# Units and revenue must diverge by more than this many percentage points to suggest a price event.
PRICE_EVENT_GAP = 10
NO_SPIKE = "NORMAL"
NO_PRICE_EVENT = "Normal Price Range"


def deviation(value: Column, over: WindowSpec | None = None) -> Column:
    """Compute the population standard deviation for a group or over a window.

    Returns exactly 0 when all values are equal. Merging partial aggregates can otherwise leave a small
    floating-point error, which would produce false spikes in a constant series.
    """
    value = value.cast(DOUBLE)
    aggregates = F.min(value), F.max(value), F.stddev_pop(value)
    min_value, max_value, stddev = (
        aggregates if over is None else (agg.over(over) for agg in aggregates)
    )
    return F.when(min_value == max_value, 0.0).otherwise(stddev)


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score, rounded half away from zero to two decimal places; null if `stddev` is zero or null.

    Small counts often produce exact rounding ties, such as 2.375. Adding an epsilon larger than the
    floating-point error makes the rounding independent of summation order.
    """
    score = F.try_divide(value.cast(DOUBLE) - mean, stddev)
    return (score + F.signum(score) * 1e-11).cast(MONEY)


def spike_category(*scores: Column) -> Column:
    """Classify a spike as critical or high if all scores meet that threshold, or moderate if any meets the lowest."""

    def all_at_least(threshold: float) -> Column:
        return ~any_of(score < threshold for score in scores)

    return (
        F.when(all_at_least(CRITICAL_SCORE), "CRITICAL SPIKE")
        .when(all_at_least(HIGH_SCORE), "HIGH SPIKE")
        .when(any_of(score >= MODERATE_SCORE for score in scores), "MODERATE SPIKE")
        .otherwise(NO_SPIKE)
    )


def price_pattern(units_pct: Column, revenue_pct: Column) -> Column:
    """Flag a possible discount when units outpace revenue, or premium sales when revenue outpaces units."""
    pct_diff = units_pct - revenue_pct
    return (
        F.when(pct_diff > PRICE_EVENT_GAP, "Possible Discount Event")
        .when(pct_diff < -PRICE_EVENT_GAP, "Possible Premium Sales")
        .otherwise(NO_PRICE_EVENT)
    )
