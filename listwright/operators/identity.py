"""The composite join key that matches contacts to purchased profiles: first name, last name and ZIP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, trim

from listwright.functions import values
from listwright.functions.defects import null_as_empty
from listwright.functions.hashing import key_hash

FIRST_NAME, LAST_NAME, ZIP = IDENTITY_PARTS = (
    "first_name_norm",
    "last_name_norm",
    "zip_norm",
)
# Joins compare the hash first, which resolves almost all comparisons, then the key parts to rule out hash collisions.
IDENTITY = ("join_key", *IDENTITY_PARTS)


def identity_columns(
    first_name_col: str = "first_name",
    last_name_col: str = "last_name",
    zip_col: str = "zip5",
) -> dict[str, Column]:
    """Return expressions for the three normalized key columns and the `join_key` derived from them."""
    return {
        FIRST_NAME: null_as_empty(lower(trim(first_name_col))),
        LAST_NAME: null_as_empty(lower(trim(last_name_col))),
        ZIP: null_as_empty(trim(zip_col)),
        "join_key": key_hash(*IDENTITY_PARTS),
    }


def normalize_identity(
    df: DataFrame,
    first_name_col: str = "first_name",
    last_name_col: str = "last_name",
    zip_col: str = "zip5",
) -> DataFrame:
    """Add normalized name and ZIP columns: trimmed, with names lowercased and nulls replaced by ''."""
    columns = identity_columns(first_name_col, last_name_col, zip_col)
    return df.withColumns({part: columns[part] for part in IDENTITY_PARTS})


def add_join_key(df: DataFrame) -> DataFrame:
    """Add a 64-bit hash of the normalized key parts that is stable across tables and runs."""
    return df.withColumn("join_key", key_hash(*IDENTITY_PARTS))


def with_identity(df: DataFrame) -> DataFrame:
    """Add the identity columns unless they are already present."""
    return (
        df if set(IDENTITY) <= set(df.columns) else add_join_key(normalize_identity(df))
    )


def refresh_identity(df: DataFrame, changed_col: str) -> DataFrame:
    """Recompute any stored identity columns derived from `changed_col` to prevent matches on stale values."""
    part = {"first_name": FIRST_NAME, "last_name": LAST_NAME, "zip5": ZIP}.get(
        changed_col.lower()
    )
    if part not in df.columns:
        return df
    refreshed = df.withColumn(part, identity_columns()[part])
    return add_join_key(refreshed) if set(IDENTITY) <= set(df.columns) else refreshed


def has_blank_part() -> Column:
    """Check whether the first name, last name or ZIP is empty."""
    return (col(FIRST_NAME) == "") | (col(LAST_NAME) == "") | (col(ZIP) == "")


def has_placeholder_zip() -> Column:
    """Check whether the ZIP is the all-zero placeholder."""
    return col(ZIP) == values.ZERO_ZIP


def is_complete() -> Column:
    """Check that the identity has no blank or placeholder parts, which would produce millions of false matches."""
    return ~has_blank_part() & ~has_placeholder_zip()


def filter_matchable(df: DataFrame) -> DataFrame:
    """Add the identity columns and return only rows with a complete identity."""
    return with_identity(df).filter(is_complete())
