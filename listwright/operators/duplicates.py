"""Duplicate key metrics and deduplication. Every shuffle is preceded by a partial aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    row_number,
    struct,
    trim,
    when,
)

from listwright.functions import contacts, values
from listwright.functions.columns import ColumnOrName, all_of, total
from listwright.functions.hashing import SKETCH_BITS, row_digest
from listwright.functions.ratios import pct
from listwright.operators.estimates import distinct_estimate, distinct_sketches
from listwright.operators.shape import (
    Tables,
    explode_rows,
    alias_columns,
    keep_one_per_key,
    select_and_union,
    union_tables,
)


def duplicates_approx(
    df: DataFrame, key: str, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate the number of duplicate rows without shuffling the keys.

    For a table without duplicates, the estimate can be positive or negative. It is not clamped
    to zero; use `duplicates_exact` for decisions.
    """
    return (
        distinct_sketches(df, {"ids": key}, bits=sketch_bits)
        .agg(
            total("row_count").alias("total_rows"),
            distinct_estimate("ids").alias("unique_ids"),
        )
        .withColumn("duplicate_count", col("total_rows") - col("unique_ids"))
        .withColumn("duplicate_pct", pct("duplicate_count", "total_rows"))
    )


def duplicates_exact(df: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows exactly. A key occurring three times adds two, and each row with a null key adds one."""
    occurrences = when(col(key).isNotNull(), col("count"))
    duplicate_rows = total("count") - count(key)
    metrics = {
        "total_rows": total("count"),
        "unique_ids": count(key),
        "duplicate_rows": duplicate_rows,
        "duplicate_pct": pct(duplicate_rows, total("count")),
        "repeated_ids": count_if(occurrences > 1),
        "max_occurrences": coalesce(F.max(occurrences), lit(0)),
        "null_key_rows": total("count", where=col(key).isNull()),
    }
    return df.groupBy(key).count().agg(*alias_columns(metrics))


def top_duplicates(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """Return the `k` most duplicated keys, ranked by `occurrences` and then by key."""
    sort_order = [desc("occurrences"), asc(key)]
    duplicate_keys = (
        df.groupBy(key)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    return (
        duplicate_keys.orderBy(*sort_order)
        .limit(k)
        .withColumn("id_rank", row_number().over(Window.orderBy(*sort_order)))
    )


def id_conflicts(
    df: DataFrame, key: str, names: Sequence[str] = ("first_name", "last_name")
) -> DataFrame:
    """Classify each duplicate key as an exact 'copy', an 'update', or a 'collision' between different people.

    `dnc_conflict` flags keys whose rows disagree on whether contact is allowed. Rows are aggregated
    by version, then by name, then by key, so no task has to hold all rows for a key.
    """
    name_parts = [lower(trim(name)) for name in names]
    full_name = when(all_of(part != "" for part in name_parts), struct(*name_parts))
    versions = df.groupBy(key, full_name.alias("_name"), *row_digest(df.columns)).agg(
        count("*").alias("_rows"), count_if(contacts.is_allowed()).alias("_allowed")
    )
    per_name = versions.groupBy(key, "_name").agg(
        F.sum("_rows").alias("_rows"),
        count("*").alias("_versions"),
        F.sum("_allowed").alias("_allowed"),
    )
    conflict_type = (
        when(F.sum("_versions") == 1, "copy")
        .when(count("_name") > 1, "collision")
        .otherwise("update")
    )
    per_key = per_name.groupBy(key).agg(
        F.sum("_rows").alias("occurrences"),
        F.sum("_versions").alias("distinct_rows"),
        count("_name").alias("distinct_names"),
        conflict_type.alias("kind"),
        F.sum("_allowed").between(1, F.sum("_rows") - 1).alias("dnc_conflict"),
    )
    return per_key.filter(col("occurrences") > 1)


def _suppressed_agg() -> Column:
    return bool_or(~contacts.is_allowed()).alias("suppressed")


def _propagate_opt_out(deduplicated: DataFrame) -> DataFrame:
    """Set `dnc` on a retained row if a dropped duplicate opted out, so filtering on `dnc` alone remains safe."""
    return deduplicated.withColumn(
        "dnc",
        when(col("suppressed") & contacts.is_allowed(), "Y").otherwise(col("dnc")),
    )


def deduplicate(df: DataFrame, key: str, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the first row per key by ascending `order_by`, adding `occurrences` and `suppressed` (any row opted out)."""
    return _propagate_opt_out(
        keep_one_per_key(
            df, key, order_by, count("*").alias("occurrences"), _suppressed_agg()
        )
    )


def merge_lists(
    tables: Tables, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate across tables with the same columns, as in `deduplicate`.

    Earlier tables take precedence. `<table>_rows` counts each table's rows for the key.
    """
    priority = array_position(lit(list(tables)), col("table_name"))
    return _propagate_opt_out(
        keep_one_per_key(
            union_tables(tables),
            key,
            [priority, *order_by],
            *_rows_per_table(tables),
            _suppressed_agg(),
        )
    )


def merge_fields(
    tables: Tables, key: str, validity_rules: Mapping[str, Column]
) -> DataFrame:
    """Merge to one row per key, taking each field independently from the first table with a valid value for it.

    Ties resolve to the minimum valid value, and fields with no valid value default to ''. As in `merge_lists`,
    the result includes per-table row counts and a `suppressed` flag that is set if any row opted out.
    """
    fields = {}
    for field, is_valid in validity_rules.items():
        candidates = [
            F.min(when((col("table_name") == table) & is_valid, col(field)))
            for table in tables
        ]
        fields[field] = coalesce(*candidates, lit(""))
    return (
        select_and_union(tables, key, "dnc", *validity_rules)
        .groupBy(key)
        .agg(*alias_columns(fields), *_rows_per_table(tables), _suppressed_agg())
    )


def _rows_per_table(tables: Tables) -> list[Column]:
    return [
        count_if(col("table_name") == table).alias(f"{table}_rows") for table in tables
    ]


def send_savings(sends: Tables, keys: Mapping[str, Column]) -> DataFrame:
    """Report the remaining sends and the percentage saved when deduplicating by each labelled key.

    Returns one row per table plus an 'all' row, in which a value found in several tables counts once.
    A single shuffle of the keys covers every table and label.
    """
    key_rows = [
        {"kind": lit(key_index), "value": key.cast("string")}
        for key_index, key in enumerate(keys.values())
    ]
    key_counts = select_and_union(sends, explode_rows(key_rows)).groupBy(
        "kind", "value"
    )
    key_counts = key_counts.agg(
        *_rows_per_table(sends), count("*").alias(f"{values.ALL}_rows")
    )
    report_rows = []
    for table in [*sends, values.ALL]:
        row_count = col(f"{table}_rows")
        report_row = {
            "table_name": lit(table),
            "raw_sends": total(row_count, where=col("kind") == 0),
        }
        for key_index, label in enumerate(keys):
            report_row[f"sends_by_{label}"] = count_if(
                (col("kind") == key_index) & (row_count > 0)
            )
        report_rows.append(struct(*alias_columns(report_row)))
    savings = {
        f"saved_by_{k}_pct": pct(col("raw_sends") - col(f"sends_by_{k}"), "raw_sends")
        for k in keys
    }
    return (
        key_counts.agg(array(*report_rows).alias("lines"))
        .select(inline("lines"))
        .withColumns(savings)
    )
