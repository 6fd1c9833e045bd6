"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from listwright.functions.columns import quoted, total
from listwright.functions.hashing import row_digest
from listwright.functions.ratios import pct
from listwright.operators.joins import skew_join
from listwright.operators.overlap import count_rows_per_key, is_sampled
from listwright.operators.shape import count_aggregates, alias_columns
from listwright.sources.workspace import stage


def version_gap(old: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Count the rows and keys in each version that are missing from the other.

    Rows with a null key always count as missing, and null keys in the other version do not mask missing rows.
    """
    is_null_key = col(key).isNull()

    def build_metrics(row_count: Column, other_count: Column) -> dict[str, Column]:
        return {
            "total_rows": total(row_count),
            "missing_rows": total(row_count, where=is_null_key | (other_count == 0)),
            "missing_keys": count_if(~is_null_key & (other_count == 0)),
            "null_rows": total(row_count, where=is_null_key),
        }

    return _aggregate_both_directions(
        count_rows_per_key(old, current, key), build_metrics
    )


def sampled_version_gap(
    old: DataFrame, current: DataFrame, key: str, sampling_factor: int = 10
) -> DataFrame:
    """Estimate the missing key counts of `version_gap`, shuffling only one in every `sampling_factor` keys."""

    def build_metrics(row_count: Column, other_count: Column) -> dict[str, Column]:
        missing_count = count_if(col(key).isNotNull() & (other_count == 0))
        return {
            "total_rows": total(row_count),
            "sample_missing": missing_count,
            "missing_estimate": missing_count * sampling_factor,
        }

    sampled_key = when(is_sampled(key, sampling_factor), col(key)).alias(key)
    return _aggregate_both_directions(
        count_rows_per_key(old, current, sampled_key), build_metrics
    )


def _aggregate_both_directions(
    key_counts: DataFrame,
    build_metrics: Callable[[Column, Column], Mapping[str, Column]],
) -> DataFrame:
    old_count = col("main_rows")
    current_count = col("other_rows")
    directions = {
        "only_in_old": build_metrics(old_count, current_count),
        "only_in_current": build_metrics(current_count, old_count),
    }
    report_rows = [
        struct(lit(name).alias("direction"), *alias_columns(metrics))
        for name, metrics in directions.items()
    ]
    return key_counts.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def lost_rows(old: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the rows in the old version whose key is missing from the current version."""
    return skew_join(old, current.select(key).distinct(), key, "left_anti").select(
        *old.columns
    )


def loss_rate_by(
    old: DataFrame, current: DataFrame, key: str, group_column: Column
) -> DataFrame:
    """Return `total_rows`, `lost_rows` and `lost_pct` for each group in the old version."""
    current_keys = current.select(key).distinct().withColumn("_kept", lit(True))
    projected_df = old.select(key, group_column)
    joined_df = skew_join(projected_df, current_keys, key)
    loss_counts = joined_df.groupBy(projected_df.columns[1]).agg(
        *count_aggregates({"lost_rows": col("_kept").isNull()})
    )
    return loss_counts.withColumn("lost_pct", pct("lost_rows", "total_rows"))


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per 'removed', 'added' or 'changed' key, with its `changed_columns`.

    Keys need not be unique: a column counts as changed when its set of values for the key differs.
    Rows are compared by digest first, and only mismatched keys are then compared column by column.
    """
    in_one_version = (col("main_rows") == 0) | (col("other_rows") == 0)
    in_both_versions = (col("old_rows") > 0) & (col("new_rows") > 0)
    key_counts = (
        count_rows_per_key(old, new, key, *row_digest(old.columns))
        .groupBy(key)
        .agg(
            F.sum("main_rows").alias("old_rows"),
            F.sum("other_rows").alias("new_rows"),
            bool_or(in_one_version).alias("_differs"),
        )
    )
    mismatched_keys = stage(
        key_counts.filter("_differs").drop("_differs"), "differing-keys"
    )

    candidate_keys = mismatched_keys.filter(in_both_versions)
    unpivoted_dfs = [
        _unpivot_values(
            skew_join(df, candidate_keys, key, "inner"), candidate_keys.columns
        )
        for df in (old, new)
    ]
    changed_df = (
        count_rows_per_key(*unpivoted_dfs, *unpivoted_dfs[0].columns)
        .filter(in_one_version)
        .groupBy(*candidate_keys.columns)
        .agg(
            array_join(sort_array(collect_set("_column")), ",").alias("changed_columns")
        )
    )
    change_type = (
        when(in_both_versions, "changed")
        .when(col("new_rows") == 0, "removed")
        .otherwise("added")
    )
    return (
        mismatched_keys.filter(~in_both_versions)
        .withColumn("changed_columns", lit(""))
        .unionByName(changed_df)
        .select(
            key,
            change_type.alias("change_type"),
            "changed_columns",
            "old_rows",
            "new_rows",
        )
    )


def _unpivot_values(df: DataFrame, id_columns: list[str]) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in id_columns]
    stringified_df = df.selectExpr(
        *map(quoted, id_columns), *map(_as_text, value_fields)
    )
    return stringified_df.unpivot(id_columns, None, "_column", "_value")


def _as_text(field: StructField) -> str:
    """Return SQL that casts the field to a string, preserving equality. Adding zero normalizes -0.0 to 0.0."""
    name = quoted(field.name)
    return f"string({name}{' + 0' if isinstance(field.dataType, FloatType | DoubleType) else ''}) AS {name}"
