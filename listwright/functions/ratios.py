"""Ratios rounded with integer arithmetic to avoid floating-point errors on ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, concat, lit, raise_error, when

from listwright.functions.columns import ColumnOrName, as_column


def wide(count: ColumnOrName) -> Column:
    """Cast a count to decimal(38,0) so that it can be multiplied by another count without overflow."""
    return as_column(count).cast("decimal(38,0)")


def as_bigint(count: str) -> Column:
    """Cast a `wide` column to bigint. On overflow, the query fails and reports the exact count."""
    error_message = concat(
        lit(f"{count} is "),
        col(count).cast("string"),
        lit(", which does not fit in a bigint"),
    )
    return when(col(count) > 2**63 - 1, raise_error(error_message)).otherwise(
        col(count).try_cast("bigint")
    )


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round to the nearest integer, with ties away from zero. A zero denominator returns null."""
    dividend = wide(numerator)
    divisor = wide(denominator)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function(
        "div", dividend * 2 + rounding_offset, when(divisor > 0, divisor * 2)
    )


def pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimals, or null if `total` is zero."""
    return rounded_ratio(wide(part) * 10_000, total) / 100
