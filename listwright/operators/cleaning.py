"""Preview, apply and audit an ordered list of cleaning rules.

Each rule operates on the output of the previous one. All rules share each scan and need no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from listwright.audit import require, require_rows
from listwright.functions import defects, demographics
from listwright.functions.columns import null_as_false
from listwright.operators.rules import Rule
from listwright.operators.shape import (
    count_aggregates,
    explode_rows,
    materialize_columns,
)
from listwright.sources.tables import create_table, literal_table

logger = logging.getLogger(__name__)

PREVIEW_SCHEMA = (
    "rule_no int, label string, action string, rows_seen bigint, affected_rows bigint"
)
AUDIT_SCHEMA = (
    "rule_no int, label string, action string, "
    "rows_before bigint, affected_before bigint, rows_after bigint, affected_after bigint, blank_after bigint"
)


class CleaningResult(NamedTuple):
    """The cleaned table read back from storage, and one audit row per rule with before and after counts."""

    table: DataFrame
    audit: DataFrame


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply the rules in order without counting or writing rows. Also supports streaming DataFrames."""
    for rule in rules:
        df = rule(df)
    return df


def dry_run(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Preview the `rows_seen` and `affected_rows` of each rule without writing anything."""
    if not rules:
        return literal_table(df.sparkSession, [], PREVIEW_SCHEMA)
    preview_rows, rows_seen = [], col("total_rows")
    for rule_no, rule in enumerate(rules, 1):
        rule_metadata = {
            "rule_no": lit(rule_no),
            "label": lit(rule.label),
            "action": lit(rule.action),
        }
        preview_rows.append(
            {
                **rule_metadata,
                "rows_seen": rows_seen,
                "affected_rows": _hit_column_name(rule_no),
            }
        )
        if rule.action == "delete":
            rows_seen = rows_seen - col(_hit_column_name(rule_no))
    return _count_rule_hits(df, rules).select(explode_rows(preview_rows))


def clean_with_audit(
    df: DataFrame, rules: Sequence[Rule], path: str, *, watch_write: bool = False
) -> CleaningResult:
    """Write the cleaned table and validate the result.

    Affected rows are counted before the write, as in `dry_run`, and again on the written table; both counts read
    only the columns the rules reference. Raises `AuditError` if a defect remains or row counts do not reconcile.
    With `watch_write`, rule hits are also observed during the write and must match the preview. This
    detects non-deterministic or time-dependent rules, and concurrent changes to the source table.
    """
    hit_cols = [_hit_column_name(rule_no) for rule_no in range(1, len(rules) + 1)]
    counts_before = _count_rule_hits(df, rules).collect()[0].asDict()
    if watch_write and counts_before["total_rows"]:
        flagged_df, is_retained, count_exprs = _flag_rule_hits(df, rules)
        observation = Observation()
        table = create_table(
            flagged_df.observe(observation, *count_exprs)
            .filter(is_retained)
            .drop(*hit_cols),
            path,
        )
        require(
            observation.get == counts_before,
            f"writing {path} touched {observation.get} instead of the previewed {counts_before}",
        )
    else:
        table = create_table(apply_rules(df, rules), path)
    counts_after = _recount(table, rules)

    audit_rows = []
    for rule_no, (hit_col, rule) in enumerate(zip(hit_cols, rules), 1):
        metrics = (
            counts_before["total_rows"],
            counts_before[hit_col],
            counts_after["total_rows"],
            counts_after[hit_col],
            counts_after.get(f"blank_{rule.column}"),
        )
        audit_rows.append((rule_no, rule.label, rule.action, *metrics))
        logger.info(
            "%s: %s rows before cleaning, %s after",
            rule.label,
            counts_before[hit_col],
            counts_after[hit_col],
        )
    deleted_count = sum(
        counts_before[hit_col]
        for hit_col, rule in zip(hit_cols, rules)
        if rule.action == "delete"
    )
    _validate_recount(
        path, rules, counts_after, counts_before["total_rows"] - deleted_count
    )
    return CleaningResult(
        table, literal_table(df.sparkSession, audit_rows, AUDIT_SCHEMA)
    )


def rebuild_table(
    df: DataFrame,
    rules: Sequence[Rule],
    path: str,
    sort_by: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Rebuild a table: clean it, recompute its `derived` columns, write it sorted and validate the counts.

    Use this to fix defects in sort key columns. The source table is not modified.
    """
    cleaned_df = apply_rules(df, rules)
    rebuilt_df = materialize_columns(cleaned_df, derived or {})
    table = create_table(
        rebuilt_df.to(StructType.fromDDL(schema)) if schema else rebuilt_df,
        path,
        sort_by=sort_by,
    )
    _validate_recount(path, rules, _recount(table, rules), cleaned_df.count())
    return table


def standardize_demographics(df: DataFrame, today: date | None = None) -> DataFrame:
    """Standardize `date_of_birth`, `gender` and `ownrent` in any consumer table.

    Falls back to `home_owner_flag` if there is no `ownrent` column. Missing columns are treated as unknown.
    """

    def resolve_column(*names: str) -> Column:
        return next((df[name] for name in names if name in df.columns), lit(None))

    return df.withColumns(
        {
            "date_of_birth": defects.valid_date_or_null(
                resolve_column("date_of_birth").try_cast("date"), today
            ),
            "gender": demographics.standardize_code(
                resolve_column("gender"), demographics.GENDER_SPELLINGS
            ),
            "ownrent": demographics.standardize_code(
                resolve_column("ownrent", "home_owner_flag"),
                demographics.TENURE_SPELLINGS,
            ),
        }
    )


def _hit_column_name(rule_no: int) -> str:
    return f"_hit_{rule_no}"


def _count_rule_hits(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    flagged_df, _, count_exprs = _flag_rule_hits(df, rules)
    return flagged_df.agg(*count_exprs)


def _flag_rule_hits(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Column, list[Column]]:
    """Return the updated rows with a hit flag per rule, a predicate for non-deleted rows, and hit count aggregates.

    Rows flagged for deletion stay in the DataFrame but are excluded from later rules.
    """
    is_retained, hits = lit(True), {}
    for rule_no, rule in enumerate(rules, 1):
        df = df.withColumn(
            _hit_column_name(rule_no), is_retained & null_as_false(rule.matches)
        )
        is_hit = hits[_hit_column_name(rule_no)] = col(_hit_column_name(rule_no))
        if rule.action == "delete":
            is_retained = is_retained & ~is_hit
        else:
            df = replace(rule, matches=is_hit)(df)
    return df, is_retained, count_aggregates(hits)


def _recount(table: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    hit_conditions = {
        _hit_column_name(rule_no): rule.matches for rule_no, rule in enumerate(rules, 1)
    }
    blank_conditions = {
        f"blank_{column}": defects.is_blank(column)
        for column in {rule.column for rule in rules} - {None}
    }
    return (
        table.agg(*count_aggregates(hit_conditions | blank_conditions))
        .collect()[0]
        .asDict()
    )


def _validate_recount(
    path: str, rules: Sequence[Rule], counts: Mapping[str, int], expected_rows: int
) -> None:
    failed_rules = [
        rule.label
        for rule_no, rule in enumerate(rules, 1)
        if counts[_hit_column_name(rule_no)]
    ]
    require(
        not failed_rules, f"{path} still has rows that match the rules {failed_rules}"
    )
    require_rows(path, counts["total_rows"], expected_rows)
