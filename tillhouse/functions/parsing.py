"""Strict parsers for raw text fields. Invalid input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.schemas import BIGINT, DATE, PRICE

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DATE_OR_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?\z"
)
# Matches one RFC 4180 field. Possessive quantifiers prevent a stack overflow on long lines.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def whole_number(text: Column, data_type: DataType = BIGINT) -> Column:
    """Parse digits with an optional minus sign as an integer that fits `data_type`; '007' becomes 7."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def clean_price(text: Column) -> Column:
    """Parse a price, stripping dollar signs and surrounding spaces and rounding half away from zero to cents."""
    stripped = F.trim(F.replace(text, F.lit("$")))
    return F.when(stripped.rlike(_DECIMAL_PATTERN), stripped.try_cast(PRICE))


def calendar_day(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date. A valid HH:mm:ss suffix is accepted and discarded."""
    return F.when(text.rlike(_DATE_OR_TIMESTAMP_PATTERN), text.try_cast(DATE))


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Split a CSV line into unquoted fields. Return null if quoting is invalid or the field count is not `n_fields`.

    Empty fields become null, quoted or not. Spark's built-in parser is unsuitable: it silently repairs
    malformed quoting, and a line containing U+FFFF leaks into subsequent lines.
    """
    terminated = F.concat(line, F.lit(","))
    well_formed = terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},){{{n_fields}}}\z")
    return F.when(
        well_formed,
        F.transform(
            F.regexp_extract_all(terminated, F.lit(f"({_CSV_FIELD_PATTERN}),")),
            _unquote,
        ),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def is_unparseable(text: Column, parsed_value: Column) -> Column:
    """Check whether a non-empty field failed to parse."""
    return (text != "") & parsed_value.isNull()
