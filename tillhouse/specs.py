"""Reference SQL queries for validating job output on sample data with DuckDB.

Each query is stored next to its job's code as `<name>.sql`. In these files, `${name}` expands to the query in
`<name>.sql`, and `${a / b}` to the exact quotient of the two expressions, rounded to two decimal places.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

# DuckDB divides decimals in floating point, so use integer division in thousandths instead.
_QUOTIENT_TEMPLATE = (
    "(((100000 * ({dividend}))::HUGEINT // nullif((100 * ({divisor}))::HUGEINT, 0))::DECIMAL(35, 0) * 0.001)"
    "::DECIMAL(38, 2)"
)


def has_spec(name: str) -> bool:
    """Return whether a reference query exists for `name`. Jobs whose output is not fully specified have none."""
    return name in _SQL_FILES


def spec_sql(name: str) -> str:
    """Render the spec as a self-contained DuckDB query over views named after the source tables."""
    return re.sub(
        r"\$\{(.+?)\}",
        _expand_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def _expand_placeholder(placeholder: re.Match) -> str:
    dividend, is_quotient, divisor = placeholder[1].partition(" / ")
    return (
        _QUOTIENT_TEMPLATE.format(dividend=dividend, divisor=divisor)
        if is_quotient
        else f"(\n{spec_sql(placeholder[1])})"
    )
