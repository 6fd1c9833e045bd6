"""Row-level data quality checks. All checks on a table run in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, when

from listwright.functions import defects, values
from listwright.functions.columns import any_of, total
from listwright.functions.ratios import pct
from listwright.operators.shape import (
    Tables,
    count_aggregates,
    explode_rows,
    union_tables,
)
from listwright.sources.tables import read_table, sort_key


@dataclass(frozen=True, eq=False)
class Check:
    """A named predicate that is true for failing rows, with the columns it references."""

    name: str
    columns: Sequence[str]
    fails: Column

    def called(self, name: str) -> Check:
        """Return a copy of this check with a new name."""
        return replace(self, name=name)

    def __call__(self, df: DataFrame) -> DataFrame:
        """Run only this check, as in `df.transform(check_negative("latitude"))`."""
        return run_checks(df, [self])


def _build_check(
    check_type: str, columns: Sequence[str], failure_condition: Column
) -> Check:
    return Check("_".join([*columns, check_type]), columns, failure_condition)


def check_empty(column: str) -> Check:
    """Flag nulls and empty strings."""
    return _build_check("empty", [column], defects.is_blank(column))


def check_length(column: str, length: int) -> Check:
    """Flag non-empty values that are not exactly `length` characters long."""
    return _build_check(
        "length", [column], defects.is_filled(column) & (F.length(column) != length)
    )


def check_pattern(column: str, pattern: str) -> Check:
    """Flag non-empty values that do not fully match a regular expression."""
    return _build_check("format", [column], defects.is_malformed(column, pattern))


def check_numeric_text(column: str) -> Check:
    """Flag digit-only values in a column that should hold a name or code."""
    return _build_check("numeric", [column], defects.is_digits(column))


def check_range(bounds: Mapping[str, defects.Bounds]) -> Check:
    """Flag rows where any of the columns is outside its inclusive bounds. Each row counts once."""
    return _build_check("range", list(bounds), defects.any_out_of_bounds(bounds))


def check_placeholder(column: str, placeholders: Iterable[object]) -> Check:
    """Flag values that exactly match one of `placeholders`."""
    return _build_check("placeholder", [column], col(column).isin(*placeholders))


def check_placeholder_date(column: str, placeholder: date = values.EPOCH) -> Check:
    """Flag values that fall on the placeholder date used for "unknown"."""
    return _build_check(
        "placeholder", [column], defects.is_placeholder_date(column, placeholder)
    )


def check_overflow(*columns: str) -> Check:
    """Flag rows where any of the columns holds the minimum or maximum 32-bit integer, as a number or string."""
    return _build_check("overflow", columns, any_of(map(defects.is_overflow, columns)))


def check_negative(*columns: str) -> Check:
    """Flag rows where any of the columns is negative."""
    return _build_check(
        "negative", columns, any_of(col(column) < 0 for column in columns)
    )


def check_future_dates(column: str, today: date | None = None) -> Check:
    """Flag dates after `today`."""
    return _build_check("future", [column], defects.is_future(column, today))


def check_header_leak(column: str, *headers: str) -> Check:
    """Flag headers loaded as data: case-insensitive matches of `headers`, which defaults to the column name."""
    return _build_check("header", [column], defects.is_header(column, headers))


def check_hex_artifacts(
    column: str, pattern: str = values.HEX_ARTIFACT_PATTERN
) -> Check:
    """Flag values containing hex byte escapes left by a broken export."""
    return _build_check("hex", [column], col(column).rlike(pattern))


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with `check_name`, `total_rows`, `failed_rows` and `failed_pct`."""
    return _count_failures(df, checks).withColumn(
        "failed_pct", pct("failed_rows", "total_rows")
    )


def run_checklist(
    tables: Tables, checklist: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return the `run_checks` results for each table in the checklist, labelled with `table_name`."""
    failures = union_tables(
        {
            name: _count_failures(tables[name], checks)
            for name, checks in checklist.items()
            if checks
        }
    )
    failed_pct = pct("failed_rows", "total_rows").alias("failed_pct")
    return failures.select(
        "check_name", "table_name", "total_rows", "failed_rows", failed_pct
    )


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    counts_df = df.agg(
        *count_aggregates(
            {f"_{index}": check.fails for index, check in enumerate(checks)}
        )
    )
    rows = [
        {"check_name": lit(check.name), "failed_rows": f"_{index}"}
        for index, check in enumerate(checks)
    ]
    return counts_df.select("total_rows", explode_rows(rows)).select(
        "check_name", "total_rows", "failed_rows"
    )


def count_defects_across_tables(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Run each check on every table that has its columns.

    Each check also gets a summary row for table 'all', with the overall rate and the min and max per-table rates.
    """
    checklist = {
        name: [c for c in checks if set(c.columns) <= set(df.columns)]
        for name, df in tables.items()
    }
    is_summary_row = grouping("table_name") == 1
    return (
        run_checklist(tables, checklist)
        .groupingSets(
            [["check_name", "table_name"], ["check_name"]], "check_name", "table_name"
        )
        .agg(
            total("total_rows").alias("total_rows"),
            total("failed_rows").alias("defect_rows"),
            pct(F.sum("failed_rows"), F.sum("total_rows")).alias("defect_pct"),
            when(is_summary_row, F.min("failed_pct")).alias("min_pct"),
            when(is_summary_row, F.max("failed_pct")).alias("max_pct"),
        )
        .fillna(values.ALL, ["table_name"])
    )


def count_key_column_defects(
    spark: SparkSession, table: str, checks: Sequence[Check]
) -> DataFrame:
    """Count the defects in each column of a stored table and report the required fix.

    Fixing a sort key column moves rows between files, so it needs a 'rebuild' with a full sort.
    Any other column needs only an 'update', which rewrites each file without a shuffle.
    """
    df = read_table(spark, table)
    sort_columns = sort_key(spark, table)
    column_checks = [
        Check(name, [name], any_of(c.fails for c in checks if name in c.columns))
        for name in df.columns
    ]
    in_sort_key = col("check_name").isin(sort_columns)
    return _count_failures(df, column_checks).select(
        col("check_name").alias("column_name"),
        in_sort_key.alias("in_sort_key"),
        col("failed_rows").alias("defect_rows"),
        when(col("failed_rows") == 0, "none")
        .when(in_sort_key, "rebuild")
        .otherwise("update")
        .alias("remedy"),
    )
