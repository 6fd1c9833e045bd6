"""Validate a target table against its source and repair mismatched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from listwright.audit import require
from listwright.functions.columns import total
from listwright.functions.hashing import row_digest
from listwright.operators.joins import skew_join
from listwright.operators.overlap import count_rows_per_key
from listwright.operators.shape import alias_columns, union_tables


def compare_counts(
    source: DataFrame, target: DataFrame, key: str | None = None
) -> DataFrame:
    """Return `row_count` per `side`, plus distinct key, duplicate row and distinct row counts if `key` is given."""
    sides = {"source": source, "target": target.select(*source.columns)}
    if key is None:
        return union_tables(
            {side: df.agg(count("*").alias("row_count")) for side, df in sides.items()},
            "side",
        )

    def compute_counts(df: DataFrame) -> DataFrame:
        digest_counts = df.groupBy(key, *row_digest(df.columns)).agg(
            count("*").alias("_rows")
        )
        key_counts = digest_counts.groupBy(key).agg(
            F.sum("_rows").alias("_rows"), count("*").alias("_versions")
        )
        return key_counts.agg(
            total("_rows").alias("row_count"),
            count(key).alias("unique_ids"),
            (total("_rows") - count(key)).alias("duplicate_rows"),
            total("_versions").alias("distinct_rows"),
        )

    return union_tables(
        {side: compute_counts(df) for side, df in sides.items()}, "side"
    )


def validate_migration(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return a summary row where `passed` is true if row counts match and the target has no duplicate keys.

    `source_duplicates` shows whether duplicates originate in the source. This check does not detect
    modified or substituted rows; use `row_differences` for those.
    """
    metrics = {"source_rows": total("main_rows"), "target_rows": total("other_rows")}
    for side, row_count in (
        ("source", col("main_rows")),
        ("target", col("other_rows")),
    ):
        metrics[f"{side}_duplicates"] = total(row_count) - count_if(
            (row_count > 0) & col(key).isNotNull()
        )
    passed = (col("source_rows") == col("target_rows")) & (
        col("target_duplicates") == 0
    )
    return (
        count_rows_per_key(source, target, key)
        .agg(*alias_columns(metrics))
        .withColumn("passed", passed)
    )


def require_valid_migration(
    source: DataFrame, target: DataFrame, unique_key: str | None
) -> None:
    """Raise `AuditError` if `validate_migration` fails. Without a unique key, compare row counts only."""
    if unique_key is None:
        result = dict(compare_counts(source, target).collect())
        passed = result["source"] == result["target"]
    else:
        result = validate_migration(source, target, unique_key).collect()[0].asDict()
        passed = result.pop("passed")
    require(
        passed,
        f"the copy must have as many rows as its source and no unique key twice: {result}",
    )


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return one row per key whose column values or row counts differ between source and target.

    The `problem` is 'missing', 'unexpected', 'duplicated' or 'changed'. Only keys and digests are
    shuffled. Columns must have the same types on both sides; null equals null and differs from ''.
    """
    source_count = col("source_rows")
    target_count = col("target_rows")
    problem = (
        when(target_count == 0, "missing")
        .when(source_count == 0, "unexpected")
        .when(target_count > source_count, "duplicated")
        .otherwise("changed")
    )
    return (
        count_rows_per_key(source, target, key, *row_digest(source.columns))
        .groupBy(key)
        .agg(
            F.sum("main_rows").alias("source_rows"),
            F.sum("other_rows").alias("target_rows"),
            bool_or(col("main_rows") != col("other_rows")).alias("_differs"),
        )
        .filter("_differs")
        .select(key, problem.alias("problem"), source_count, target_count)
    )


def repair_rows(
    source: DataFrame, target: DataFrame, differences: DataFrame, key: str
) -> DataFrame:
    """Return the target with all rows for the keys in `differences` replaced by the source rows."""
    # Wrap the key in a struct to make the joins null-safe.
    null_safe_key = struct(key).alias("_key")
    mismatched_keys = differences.select(null_safe_key)
    unchanged_df = skew_join(
        target.select(*source.columns, null_safe_key),
        mismatched_keys,
        "_key",
        "left_anti",
    )
    replacement_df = skew_join(
        source.select("*", null_safe_key), mismatched_keys, "_key", "left_semi"
    )
    return unchanged_df.unionByName(replacement_df).drop("_key")
