"""Predicates for detecting data quality defects.

A string is missing if it is null or ''; whitespace counts as a value. Only `is_blank` is true for a
missing value, so a value that has been cleared is never reported a second time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_date,
    isnan,
    lit,
    lower,
    trim,
    typeof,
    when,
)

from listwright.functions import values
from listwright.functions.columns import ColumnOrName, any_of, as_column, null_as_false

Bounds = tuple[float | None, float | None]


def is_filled(column: ColumnOrName) -> Column:
    """Check whether a value is neither null nor ''. Never returns null."""
    return null_as_false(as_column(column).cast("string") != "")


def is_blank(column: ColumnOrName) -> Column:
    """Check whether a value is null or ''."""
    return ~is_filled(column)


def null_as_empty(column: ColumnOrName) -> Column:
    """Replace null with '' so that both kinds of missing value group together."""
    return coalesce(column, lit(""))


def is_full_match(column: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, the end anchor rejects a trailing newline."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")


def is_malformed(column: ColumnOrName, pattern: str) -> Column:
    """Check whether a value is populated but does not fully match `pattern`."""
    return is_filled(column) & ~is_full_match(column, pattern)


def is_digits(column: ColumnOrName) -> Column:
    """Check whether a value consists only of ASCII digits."""
    return is_full_match(column, values.DIGITS)


def is_null_token(
    column: ColumnOrName, tokens: Iterable[str] = values.NULL_TOKENS
) -> Column:
    """Check whether the trimmed value is a null token. Case-sensitive, because Na and Null are real names."""
    return trim(column).isin(*tokens)


def is_header(column: str, headers: Iterable[str] = ()) -> Column:
    """Detect a header loaded as data: a case-insensitive match on `headers`, or on the column name by default."""
    return lower(column).isin(
        [header.lower() for header in headers] or [column.lower()]
    )


def is_placeholder_date(
    column: ColumnOrName, placeholder: date = values.EPOCH
) -> Column:
    """Check whether a date or timestamp falls on the placeholder date used for unknown values."""
    return as_column(column).cast("date") == lit(placeholder)


def resolve_today(today: date | None) -> Column:
    """Return `today` as a literal, or the current date if it is None."""
    return current_date() if today is None else lit(today)


def is_future(column: ColumnOrName, today: date | None = None) -> Column:
    """Check whether a date or timestamp falls on a day after `today`."""
    return as_column(column).cast("date") > resolve_today(today)


def valid_date_or_null(column: ColumnOrName, today: date | None = None) -> Column:
    """Return the date, or null if it is the placeholder or in the future."""
    return when(
        ~is_placeholder_date(column) & ~is_future(column, today), as_column(column)
    )


def is_overflow(column: ColumnOrName) -> Column:
    """Check whether a numeric or string value equals the minimum or maximum 32-bit integer."""
    value = as_column(column)
    string_match = value.cast("string").isin(
        [str(number) for number in values.OVERFLOW_NUMBERS]
    )
    numeric_match = value.try_cast("double").isin(*values.OVERFLOW_NUMBERS)
    return when(typeof(value) == "string", string_match).otherwise(numeric_match)


def is_out_of_bounds(column: ColumnOrName, bounds: Bounds) -> Column:
    """Check whether a value is outside the inclusive bounds (None is unbounded). NaN exceeds any upper bound."""
    value, (low, high) = as_column(column), bounds
    too_low = lit(False) if low is None else value < low
    too_high = lit(False) if high is None else value > high
    return too_low | too_high


def any_out_of_bounds(bounds_by_column: Mapping[str, Bounds]) -> Column:
    """Check whether any of the columns is outside its bounds."""
    return any_of(
        is_out_of_bounds(column, bounds) for column, bounds in bounds_by_column.items()
    )


def nan_as_null(column: ColumnOrName) -> Column:
    """Replace NaN with null; Spark would otherwise sort it above every number."""
    return when(~isnan(column), as_column(column))
