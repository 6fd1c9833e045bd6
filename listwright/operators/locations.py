"""Impute coordinates and ZIP codes from the valid values of related rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, trim, when

from listwright.functions import values
from listwright.functions.columns import null_as_false, total
from listwright.functions.contacts import valid_zip_or_null
from listwright.functions.defects import is_filled, is_full_match, null_as_empty
from listwright.functions.geo import is_plausible_us_location
from listwright.functions.ratios import pct
from listwright.operators.joins import skew_join, apply_join_hint
from listwright.operators.medians import exact_medians

AXES = ("latitude", "longitude")


def repair_coordinates(df: DataFrame) -> DataFrame:
    """Replace invalid coordinates with the medians of the valid ones in the same ZIP.

    `status` is 'kept', 'repaired', or 'cleared' if the ZIP has no valid row and both coordinates are set to null.
    """
    is_valid = is_plausible_us_location()
    with_zip = df.withColumn("_zip", valid_zip_or_null(trim("zip5")))
    valid_coords = with_zip.filter(is_valid & col("_zip").isNotNull()).unpivot(
        "_zip", list(AXES), "axis", "degrees"
    )
    medians = exact_medians(valid_coords, ["_zip", "axis"], "degrees")
    zip_medians = medians.groupBy("_zip").agg(
        *[
            F.max(when(col("axis") == axis, col("degrees"))).alias(f"_{axis}")
            for axis in AXES
        ]
    )
    repaired = {
        axis: when(is_valid, col(axis)).otherwise(col(f"_{axis}")) for axis in AXES
    }
    status = (
        when(is_valid, "kept")
        .when(col("_latitude").isNotNull(), "repaired")
        .otherwise("cleared")
    )
    # Safe to broadcast: there are fewer than 100,000 five-digit ZIPs, regardless of table size.
    return (
        with_zip.join(broadcast(zip_medians), "_zip", "left")
        .withColumns({**repaired, "status": status})
        .select(*df.columns, "status")
    )


def firm_zips(business: DataFrame, *group_cols: str) -> DataFrame:
    """Return the lowest valid ZIP (`firm_zip`) per domain and `group_cols`, and whether it is the only one (`only_zip`)."""
    valid_zip = valid_zip_or_null()
    grouped = business.filter(is_filled("domain") & valid_zip.isNotNull()).groupBy(
        "domain", *group_cols
    )
    return grouped.agg(
        F.min("zip5").alias("firm_zip"),
        (F.min("zip5") == F.max("zip5")).alias("only_zip"),
    )


def placeholder_zip_scope(
    df: DataFrame, business: DataFrame, by: str = "state"
) -> DataFrame:
    """Count placeholder ZIPs per group, and how many belong to a firm with one known ZIP or with several."""
    is_zero_zip = null_as_false(col("zip5") == values.ZERO_ZIP)
    grouped = df.groupBy(
        null_as_empty(by).alias(by),
        is_zero_zip.alias("zero"),
        when(is_zero_zip, col("domain")).alias("domain"),
    )
    zero_zip_rows = total("count", where=col("zero"))
    return (
        grouped.count()
        .join(apply_join_hint(firm_zips(business)), "domain", "left")
        .groupBy(by)
        .agg(
            total("count").alias("total_rows"),
            zero_zip_rows.alias("zero_zip_rows"),
            pct(zero_zip_rows, total("count")).alias("zero_zip_pct"),
            total("count", where=col("only_zip")).alias("repairable_rows"),
            total("count", where=~col("only_zip")).alias("ambiguous_rows"),
        )
    )


def repair_placeholder_zips(df: DataFrame, business: DataFrame) -> DataFrame:
    """Replace a placeholder ZIP with the firm's ZIP if the row's state is well-formed and the firm has only one there.

    `status` is 'kept', 'repaired', or 'cleared' if the placeholder is replaced with ''.
    """
    keep_zip = ~null_as_false(col("zip5") == values.ZERO_ZIP)
    zip_lookup = firm_zips(
        business.filter(is_full_match("state", values.STATE_FORMAT)), "state"
    ).filter("only_zip")
    updates = {
        "zip5": when(keep_zip, col("zip5")).otherwise(null_as_empty("firm_zip")),
        "status": when(keep_zip, "kept")
        .when(col("firm_zip").isNotNull(), "repaired")
        .otherwise("cleared"),
    }
    return (
        skew_join(df, zip_lookup, ["domain", "state"])
        .withColumns(updates)
        .select(*df.columns, "status")
    )
