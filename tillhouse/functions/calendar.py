"""Calendar period expressions used as grouping keys in reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months in each season. Key order defines the season sort order in reports.
SEASON_MONTHS = {
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
    "Winter": (12, 1, 2),
}
_SATURDAY = 5


def in_year(date_col: str, year: int) -> Column:
    """Build a year filter as a date range so it can be pushed down to Parquet scans."""
    return F.col(date_col).between(date(year, 1, 1), date(year, 12, 31))


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Return year, month and day-of-month expressions, keyed by column name."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def year_and_quarter(date_col: Column | str) -> dict[str, Column]:
    """Return year and calendar quarter expressions, keyed by column name."""
    return {"year": F.year(date_col), "quarter": F.quarter(date_col)}


def day_type(date_col: Column | str) -> Column:
    """Return 'Weekend' for Saturday and Sunday, and 'Weekday' for Monday to Friday."""
    weekday = F.weekday(date_col)
    return F.when(weekday < _SATURDAY, "Weekday").when(weekday >= _SATURDAY, "Weekend")


def half_year(date_col: Column | str) -> Column:
    """Return 'H1' for January to June, and 'H2' for July to December."""
    month = F.month(date_col)
    return F.when(month <= 6, "H1").when(month > 6, "H2")


def season(date_col: Column | str) -> Column:
    """Return the season name for a date."""
    season_by_month = {
        month: name for name, months in SEASON_MONTHS.items() for month in months
    }
    return F.element_at(
        F.lit([season_by_month[month] for month in range(1, 13)]), F.month(date_col)
    )


def season_order(season_col: str) -> Column:
    """Return a sort key that orders season names chronologically, starting with spring."""
    return F.array_position(F.lit(list(SEASON_MONTHS)), F.col(season_col))
