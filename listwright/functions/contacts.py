"""Validation of email addresses, phone numbers, ZIP codes and states, plus contact compliance checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim, when

from listwright.functions import values
from listwright.functions.columns import ColumnOrName, all_of, as_column
from listwright.functions.defects import is_filled, is_full_match

# Compliance flag values that allow contact. Any other value, including null, forbids it.
CONTACT_ALLOWED = {"dnc": ""}
CALL_ALLOWED = {"donotcall": "False", "dnc": ""}
FAX_ALLOWED = {"is_valid": 1, "dnf": 0}


def is_allowed(flags: Mapping[str, object] = CONTACT_ALLOWED) -> Column:
    """Check whether every compliance flag equals its required value. Never returns null."""
    return all_of(col(flag).eqNullSafe(value) for flag, value in flags.items())


def normalize_email(column: ColumnOrName = "email_address") -> Column:
    """Trim and lowercase an email address for comparison."""
    return lower(trim(column))


def is_well_formed_email(column: ColumnOrName = "email_address") -> Column:
    """Check whether a value matches the email format, ignoring case and surrounding spaces."""
    return is_full_match(normalize_email(column), values.EMAIL_FORMAT)


def is_usable_email(column: ColumnOrName = "email_address") -> Column:
    """Check whether an email address is well formed and not the sign-up form placeholder."""
    return (normalize_email(column) != values.FILLER_EMAIL) & is_well_formed_email(
        column
    )


def is_usable_phone(column: ColumnOrName = "phone_number") -> Column:
    """Check whether a phone number is ten ASCII digits and not a known placeholder."""
    phone = as_column(column)
    return ~phone.isin(*values.PLACEHOLDER_PHONES) & is_full_match(
        phone, values.PHONE_FORMAT
    )


def is_invalid_phone(column: ColumnOrName = "phone_number") -> Column:
    """Check whether a phone number is populated (so it counts toward coverage) but unusable."""
    return is_filled(column) & ~is_usable_phone(column)


def usable_phone_or_null(column: ColumnOrName = "phone_number") -> Column:
    """Return the phone number if it is usable, otherwise null."""
    return when(is_usable_phone(column), as_column(column))


def email_match_key(column: ColumnOrName = "email_address") -> Column:
    """Return the normalized email address as an identity match key, or null if it is unusable."""
    return when(is_usable_email(column), normalize_email(column))


def phone_match_key(column: ColumnOrName = "phone_number") -> Column:
    """Return the phone number as an identity match key, or null if it is unusable or a single repeated digit."""
    return when(
        is_usable_phone(column) & ~is_full_match(column, r"(.)\1{9}"), as_column(column)
    )


def valid_zip_or_null(column: ColumnOrName = "zip5") -> Column:
    """Return the ZIP code if it is five ASCII digits and not the placeholder, otherwise null."""
    zip_code = as_column(column)
    return when(
        (zip_code != values.ZERO_ZIP) & is_full_match(zip_code, values.ZIP_FORMAT),
        zip_code,
    )


def state_code(column: ColumnOrName = "state") -> Column:
    """Return the state if it is two uppercase letters, otherwise 'unknown'. Caps cardinality at 677."""
    return when(
        is_full_match(column, values.STATE_FORMAT), as_column(column)
    ).otherwise(values.UNKNOWN)
