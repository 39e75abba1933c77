"""Parse raw export cells into IDs, dates and counts. Malformed values never raise an error.

These expressions run on every cell of every feed row, so each has a fast path for the common format.
Only the few values that miss it are trimmed and matched against the full pattern.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Whitespace matching is Unicode-aware, so it includes tabs and non-breaking spaces. Digits are ASCII only.
_PADDING = r"(?U:\s*+)"
_NON_WHITESPACE = r"(?U:\S)"
_PLAIN_ID = r"\A\w{4,}+\z"
_ID = rf"(?s)\A{_PADDING}(?!(?i:nan){_PADDING}\z)(.*{_NON_WHITESPACE})"
_PLAIN_NUMBER = r"\A\d{1,15}+\z"
_NUMBER = (
    rf"\A{_PADDING}([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+){_PADDING}\z"
)
_DATE_BOUNDARY = rf"(?=[ T]|{_PADDING}\z)"
_PLAIN_DAY = rf"\A[12]\d\d\d-\d\d-\d\d{_DATE_BOUNDARY}"
_YEAR_FIRST = rf"\A{_PADDING}(?!0000)(\d\d\d\d-\d\d?-\d\d?){_DATE_BOUNDARY}"
_MONTH_FIRST = rf"\A{_PADDING}(\d\d?)/(\d\d?)/(\d\d\d\d){_DATE_BOUNDARY}"

_MONTHS = "january february march april may june july august september october november december".split()
_DATE_FIELDS = {
    "yyyy": r"(?!0000)\d{4}",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "MMM": f"(?i:{'|'.join(month[:3] for month in _MONTHS)})",
    "MMMM": f"(?i:{'|'.join(_MONTHS)})",
    "d": r"\d\d?",
    "dd": r"\d\d",
}

DATE_TYPES = (DateType, TimestampType, TimestampNTZType)

_TEXT = StringType()


def is_blank(column: str) -> Column:
    """Check whether the value is null, empty or only whitespace."""
    return F.expr(
        f"{column} IS NULL OR string({column}) NOT RLIKE r'{_NON_WHITESPACE}'"
    )


def to_id(column: str, data_type: DataType = _TEXT) -> Column:
    """Normalise an ID by removing commas and trimming whitespace; return null if it is empty or `nan`.

    Case, inner spaces and leading zeros are preserved. IDs that a spreadsheet coerced to numbers are
    formatted as integer strings; non-integer numbers become null.
    """
    if isinstance(data_type, DecimalType):
        return F.expr(
            f"if({column} % 1 = 0, string(CAST({column} AS DECIMAL(38, 0))), NULL)"
        )
    if isinstance(data_type, FractionalType):
        digits = f"coalesce(string(try_cast({column} AS BIGINT)), format_string('%.0f', {column}))"
        return F.expr(f"if({column} % 1 = 0, {digits}, NULL)")
    text = f"string({column})"
    return F.expr(f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_ID}' THEN {text}
             ELSE nullif(regexp_extract(replace({text}, ','), r'{_ID}'), '') END""")


def to_day(column: str, data_type: DataType = _TEXT) -> Column:
    """Parse a date in `yyyy-M-d` or `M/d/yyyy` format; return null if parsing fails.

    Any suffix starting with a space or `T` is ignored, so a time zone offset never shifts a row to another date.
    """
    if isinstance(data_type, DATE_TYPES):
        return F.expr(f"date({column})")
    text = f"string({column})"
    year_first = f"regexp_replace({text}, r'{_MONTH_FIRST}', '$3-$1-$2')"
    return F.expr(
        f"""
        try_cast(CASE WHEN {text} RLIKE r'{_PLAIN_DAY}' THEN substring({text}, 1, 10)
                      ELSE nullif(regexp_extract({year_first}, r'{_YEAR_FIRST}'), '') END AS DATE)"""
    )


def to_day_as(column: str, date_format: str) -> Column:
    """Parse a date in a custom format, using the same rules as `to_day`; return null if parsing fails.

    The format needs `yyyy`, a month and a day, separated by punctuation or spaces. `M` and `d` match one or two
    digits, `MM` and `dd` exactly two, and `MMM` and `MMMM` a short or full English month name (case-insensitive).
    """
    tokens = [match[0] for match in re.finditer(r"(?s)(.)\1*", date_format)]
    fields = [token for token in tokens if token.isalpha()]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or not set(
        fields
    ) <= set(_DATE_FIELDS):
        raise ValueError(
            f"'{date_format}' must have a year, a month and a day out of {', '.join(_DATE_FIELDS)}"
        )
    pattern = "".join(
        f"({_DATE_FIELDS[token]})" if token in fields else re.escape(token)
        for token in tokens
    )
    text = F.col(column).cast("string")
    pattern = rf"\A{_PADDING}{pattern}{_DATE_BOUNDARY}"
    year_group, month_group, day_group = (
        [field[0] for field in fields].index(letter) + 1 for letter in "yMd"
    )
    if fields[month_group - 1].startswith("MMM"):
        parts = F.regexp_replace(
            text, rf"{pattern}(?s:.*)", f"${year_group}-${month_group}-${day_group}"
        )
        month_number = F.array_position(
            F.lit([name[:3] for name in _MONTHS]), F.lower(parts.substr(6, 3))
        )
        year_first = F.concat_ws(
            "-", parts.substr(1, 4), month_number, F.substring_index(parts, "-", -1)
        )
    else:
        year_first = F.regexp_replace(
            text, rf"{pattern}(?s:.*)", f"${year_group}-${month_group}-${day_group}"
        )
    return F.when(text.rlike(pattern), year_first.try_cast("date"))


def to_number(column: str, data_type: DataType = _TEXT) -> Column:
    """Parse a finite decimal number as a double; return null for any other value."""
    return F.expr(_number_sql(column, data_type))


def to_count(column: str, data_type: DataType = _TEXT) -> Column:
    """Parse a finite decimal number as a double; return 0 for any other value, including `1,200`."""
    return F.expr(f"coalesce({_number_sql(column, data_type)}, 0D)")


def _number_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return _finite_or_null_sql(column)
    text = f"string({column})"
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN double(bigint({text}))
             WHEN {text} RLIKE r'{_NUMBER}' THEN {_finite_or_null_sql(f"regexp_extract({text}, r'{_NUMBER}')")} END"""


def _finite_or_null_sql(value: str) -> str:
    """Build SQL that nulls non-finite values. Modulo infinity preserves finite ones and evaluates `value` once."""
    return f"nanvl(try_cast({value} AS DOUBLE) % double('infinity'), NULL)"
