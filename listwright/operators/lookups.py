"""Build lookup tables with one row per key, and update large tables from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from listwright.functions.defects import is_filled
from listwright.operators.joins import skew_join, apply_join_hint
from listwright.operators.shape import alias_columns, keep_one_per_key

LOOKUP_KEY = "lookup_key"


def build_lookup(
    df: DataFrame,
    key: str,
    mapping: Mapping[str, str],
    order_by: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Deduplicate the rows matching `where` to one per non-empty key.

    `mapping` maps each lookup column to its source column. The row with the greatest values in the
    `order_by` lookup columns is kept, with nulls ranked lowest. The remaining columns break ties in order.
    """
    filtered = df.filter(is_filled(key) if where is None else is_filled(key) & where)
    return keep_one_per_key(
        filtered.select(*alias_columns({LOOKUP_KEY: key, **mapping})),
        LOOKUP_KEY,
        order_by,
        greatest=True,
    )


def filter_by_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Return the rows whose `on` column matches a lookup key."""
    return skew_join(
        df, lookup.select(col(LOOKUP_KEY).alias(on)), on, "left_semi"
    ).select(*df.columns)


def update_from_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Update matching rows with the lookup's values, including null and ''. Unmatched rows are unchanged."""
    update_cols = [name for name in lookup.columns if name != LOOKUP_KEY]
    struct_lookup = lookup.select(
        col(LOOKUP_KEY).alias(on), struct(*update_cols).alias("_new")
    )
    new_values = col("_new")
    updates = {
        name: when(new_values.isNotNull(), new_values[name]).otherwise(col(name))
        for name in update_cols
    }
    return skew_join(df, struct_lookup, on).withColumns(updates).select(*df.columns)


def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace whole lookup rows and insert new keys. `action` is 'kept', 'inserted' or 'updated'."""
    combined = existing.withColumn("_new", lit(False)).unionByName(
        changes.withColumn("_new", lit(True))
    )
    action = (
        when(F.min("_new"), "inserted").when(F.max("_new"), "updated").otherwise("kept")
    )
    return keep_one_per_key(
        combined, LOOKUP_KEY, ["_new"], action.alias("action"), greatest=True
    ).drop("_new")


def resolve_changes(
    existing: DataFrame, changes: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the higher-ranked of the new and existing row for each key in `changes`, ordered as in `build_lookup`."""
    matched = existing.join(
        apply_join_hint(changes.select(LOOKUP_KEY)), LOOKUP_KEY, "left_semi"
    )
    return keep_one_per_key(
        matched.unionByName(changes), LOOKUP_KEY, order_by, greatest=True
    )


def with_row_counts(
    lookup: DataFrame, df: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Add each key's row count in `df` to the lookup, aggregating before the join."""
    key_counts = df.groupBy(col(on).alias(LOOKUP_KEY)).agg(count("*").alias(count_col))
    return lookup.join(apply_join_hint(key_counts), LOOKUP_KEY, "left").fillna(
        {count_col: 0}
    )
