"""Data cleaning rules.

Cleared strings become '', dates become null and amounts become 0. No rule matches a null value or
its own replacement, so cleaning is idempotent and cleaned data must have no remaining matches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from listwright.functions import contacts, defects, values
from listwright.functions.columns import null_as_false
from listwright.operators.identity import refresh_identity


@dataclass(frozen=True, eq=False)
class Rule:
    """A rule that sets `column` to `replacement` where `matches` is true, or deletes the row if `column` is None.

    Stored identity columns are recomputed when their source column is updated.
    """

    label: str
    matches: Column
    column: str | None = None
    replacement: object = None

    @classmethod
    def parse(cls, text: str) -> Rule:
        """Parse a rule from a JSON object of its fields, where `matches` is a Spark SQL condition."""
        fields = json.loads(text)
        return cls(
            **{
                name: expr(value) if name == "matches" else value
                for name, value in fields.items()
            }
        )

    @property
    def action(self) -> str:
        """The operation this rule performs: 'update' or 'delete'."""
        return "update" if self.column else "delete"

    def called(self, label: str) -> Rule:
        """Return a copy of this rule with a new label."""
        return replace(self, label=label)

    def __call__(self, df: DataFrame) -> DataFrame:
        """Apply this rule to a DataFrame, e.g. `df.transform(null_placeholder_dates("date_of_birth"))`."""
        if self.column is None:
            return df.filter(~null_as_false(self.matches))
        cleaned = when(self.matches, lit(self.replacement)).otherwise(df[self.column])
        return refresh_identity(df.withColumn(self.column, cleaned), self.column)


def _update_rule(
    label_suffix: str, column: str, matches: Column, replacement: object = ""
) -> Rule:
    return Rule(f"{column}_{label_suffix}", matches, column, replacement)


def delete_rows(label: str, condition: Column) -> Rule:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept."""
    return Rule(label, condition)


def clear_placeholders(column: str, placeholders: Iterable[str]) -> Rule:
    """Clear values that exactly match one of the placeholders."""
    return _update_rule("placeholder", column, col(column).isin(*placeholders))


def clear_header_leaks(column: str, *headers: str) -> Rule:
    """Clear header names that were loaded as data. `headers` defaults to the column name."""
    return _update_rule("header", column, defects.is_header(column, headers))


def clear_junk_tokens(column: str, tokens: Iterable[str] = values.NULL_TOKENS) -> Rule:
    """Clear null tokens, or custom `tokens` such as fake names. Matching is case-sensitive, on trimmed values."""
    return _update_rule("junk", column, defects.is_null_token(column, tokens))


def clear_numeric_text(
    column: str, max_digits: int | None = None, *, trim: bool = True
) -> Rule:
    """Clear digit-only strings, optionally limited to those with at most `max_digits` digits."""
    pattern = values.DIGITS if max_digits is None else f"[0-9]{{1,{max_digits}}}"
    return _update_rule(
        "numeric",
        column,
        defects.is_full_match(F.trim(column) if trim else column, pattern),
    )


def clear_invalid_format(column: str, pattern: str, *, trim: bool = False) -> Rule:
    """Clear values that do not fully match the pattern. `trim` only affects the comparison."""
    is_valid = defects.is_full_match(F.trim(column) if trim else column, pattern)
    return _update_rule("format", column, defects.is_filled(column) & ~is_valid)


def clear_fake_emails(column: str) -> Rule:
    """Clear malformed emails and the sign-up placeholder. Valid emails retain their case and whitespace."""
    return _update_rule(
        "fake", column, defects.is_filled(column) & ~contacts.is_usable_email(column)
    )


def clear_misplaced_values(column: str, pattern: str) -> Rule:
    """Clear values that fully match another field's pattern, such as a URL or a phone number."""
    return _update_rule("misplaced", column, defects.is_full_match(column, pattern))


def clear_invalid_urls(column: str, allowed_sites: Iterable[str]) -> Rule:
    """Clear values that are not URLs of a page under one of `allowed_sites`, each given as host and path."""
    prefix_pattern = "|".join(
        re.escape(site.rstrip("/") + "/") for site in allowed_sites
    )
    return _update_rule(
        "link",
        column,
        defects.is_malformed(
            column, rf"(?i)https?://(?:www\.)?(?:{prefix_pattern})[!-~]+"
        ),
    )


def enforce_domain(column: str, allowed_values: Iterable[str]) -> Rule:
    """Clear codes that do not exactly match one of `allowed_values`.

    Use with caution on compliance flags: an empty flag allows contact.
    """
    return _update_rule("code", column, ~col(column).isin("", *allowed_values))


def null_placeholder_dates(column: str, placeholder: date = values.EPOCH) -> Rule:
    """Replace the placeholder date (1970-01-01 by default) with null."""
    return _update_rule(
        "placeholder", column, defects.is_placeholder_date(column, placeholder), None
    )


def null_future_dates(column: str, today: date | None = None) -> Rule:
    """Replace dates after `today` with null. Intended for columns that record past events."""
    return _update_rule("future", column, defects.is_future(column, today), None)


def reset_numeric_sentinels(
    column: str,
    sentinels: Iterable[int] = values.OVERFLOW_NUMBERS,
    replacement: int | None = 0,
) -> Rule:
    """Replace numeric sentinels that indicate an overflow or a missing value."""
    return _update_rule("sentinel", column, col(column).isin(*sentinels), replacement)


def clear_out_of_range(
    column: str,
    low: float | None = None,
    high: float | None = None,
    replacement: int | None = None,
) -> Rule:
    """Clear numbers outside the inclusive range from `low` to `high`."""
    return _update_rule(
        "range", column, defects.is_out_of_bounds(column, (low, high)), replacement
    )


def reset_overflow(column: str, limit: int) -> Rule:
    """Reset amounts to 0 if they overflowed 32 bits or exceed `limit`."""
    return _update_rule(
        "overflow", column, defects.is_overflow(column) | (col(column) > limit), 0
    )
