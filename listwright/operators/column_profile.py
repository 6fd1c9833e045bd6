"""Column-level statistics for tables of any width.

Running a dozen aggregates on each of several hundred columns produces a large, slow query plan.
Instead, non-empty cells are unpivoted into rows so that one set of aggregates covers all columns.
Each column is read once, and each task shuffles one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lower,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from listwright.functions import defects, values
from listwright.functions.columns import any_of, collection_literal, quoted
from listwright.operators.shape import Tables, alias_columns, union_all
from listwright.sources.tables import literal_table

# Limit the columns per scan to stay within whole-stage code generation and JIT compiler limits.
TEXT_COLUMNS_PER_SCAN = 90
TYPED_COLUMNS_PER_SCAN = 16


class _Cells(NamedTuple):
    """Non-empty cells unpivoted into rows of `position`, `text`, `number`, `day` and `digest`.

    `parts` holds DataFrames with disjoint positions, which are aggregated separately. `positions` maps
    each position to its (table, column). Every table also has one unnamed position that is populated
    in all rows and provides the row count.
    """

    parts: list[DataFrame]
    positions: list[tuple[str, str | None]]

    def of(self, column: str) -> Column:
        """Return a predicate matching the cells of all columns with the given name."""
        return col("position").isin(
            [
                position
                for position, (_, name) in enumerate(self.positions)
                if name == column
            ]
        )


def profile_tables(
    tables: Tables,
    formats: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    today: date | None = None,
) -> DataFrame:
    """Compute each column's min/max and counts of empty, malformed, placeholder, negative, future and header values.

    Metrics that do not apply to a column's data type are 0 or null. `formats` maps column names to
    the pattern their values must match. `headers` maps column names to their header in the source
    files, where the two differ.
    """
    cells = _extract_non_empty_cells(tables)
    names = [(name or "").lower() for _, name in cells.positions]
    number = defects.nan_as_null("number")
    length = F.length("text")
    # Compare lengths first to skip lowercasing for almost all cells.
    matches_length = length == get(
        collection_literal(list(map(len, names)), "array<int>"), "position"
    )
    matches_name = matches_length & (
        lower("text") == get(collection_literal(names, "array<string>"), "position")
    )
    matches_header = any_of(
        cells.of(name) & defects.is_header("text", [h])
        for name, h in (headers or {}).items()
    )
    bad_format = any_of(
        cells.of(name) & ~defects.is_full_match("text", p)
        for name, p in (formats or {}).items()
    )
    metrics = {
        "bad_format_count": count_if(bad_format),
        "min_number": F.min(number),
        "max_number": F.max(number),
        "min_date": F.min("day"),
        "max_date": F.max("day"),
        "min_length": F.min(length),
        "max_length": F.max(length),
        "placeholder_count": count_if(_is_placeholder()),
        "negative_count": count_if(col("number") < 0),
        "future_count": count_if(defects.is_future("day", today)),
        "header_count": count_if(matches_name | matches_header),
    }
    return _aggregate_cells(cells, metrics)


def profile_table(
    df: DataFrame,
    formats: Mapping[str, str] | None = None,
    headers: Mapping[str, str] | None = None,
    today: date | None = None,
) -> DataFrame:
    """Run `profile_tables` on a single table."""
    return profile_tables({"": df}, formats, headers, today).drop("table_name")


def find_uninformative_columns(tables: Tables) -> DataFrame:
    """Find columns that carry no information and label them 'empty', 'placeholder' or 'constant'.

    Constant columns are detected with 64-bit hashes, because min/max on strings would require sorting all cells.
    """
    digest = coalesce("digest", xxhash64("text"))
    metrics = {
        "placeholder_count": count_if(_is_placeholder()),
        "uniform": F.min(digest) == F.max(digest),
    }
    total_rows = col("total_rows")
    empty_count = col("empty_count")
    reason = (
        when(empty_count == total_rows, "empty")
        .when(empty_count + col("placeholder_count") == total_rows, "placeholder")
        .when((empty_count == 0) & col("uniform"), "constant")
    )
    return (
        _aggregate_cells(_extract_non_empty_cells(tables, hashed=True), metrics)
        .select("table_name", "column_name", reason.alias("reason"), "total_rows")
        .filter((total_rows > 0) & col("reason").isNotNull())
    )


def _is_placeholder() -> Column:
    is_placeholder_text = col("text").isin(*values.PLACEHOLDER_TEXTS)
    return (
        is_placeholder_text
        | col("number").isin(*values.OVERFLOW_NUMBERS)
        | defects.is_placeholder_date("day")
    )


def _aggregate_cells(cells: _Cells, metrics: Mapping[str, Column]) -> DataFrame:
    """Aggregate to one row per column, including empty columns. Metrics ending in `_count` default to 0."""
    aggregates = alias_columns({"filled_count": count("*"), **metrics})
    metrics_df = union_all(
        part.groupBy("position").agg(*aggregates) for part in cells.parts
    )
    positions = [
        (position, *source_column)
        for position, source_column in enumerate(cells.positions)
    ]
    columns_df = literal_table(
        metrics_df.sparkSession,
        positions,
        "position int, table_name string, column_name string",
    )
    return (
        columns_df.join(metrics_df, "position", "left")
        .fillna(0, [name for name in metrics_df.columns if name.endswith("_count")])
        .withColumn(
            "total_rows", F.max("filled_count").over(Window.partitionBy("table_name"))
        )
        .withColumn("empty_count", col("total_rows") - col("filled_count"))
        .filter(col("column_name").isNotNull())
        .select("table_name", "column_name", "total_rows", "empty_count", *metrics)
    )


def _extract_non_empty_cells(tables: Tables, hashed: bool = False) -> _Cells:
    """Unpivot the non-empty cells of all tables into rows.

    Narrow tables are unioned into shared parts to avoid compiling a plan for each. Each scan of a wide
    table is a separate part, so its many empty cells are filtered out in the stage that reads them.
    Unless `hashed` is set, the `digest` of a non-string cell only indicates that it is not null.
    """
    positions = []

    def build_scans(
        table: str, cell_exprs: Mapping[str | None, str], batch_size: int
    ) -> list[DataFrame]:
        scans = []
        for names in batched(cell_exprs, batch_size):
            array_expr = f"array({', '.join(cell_exprs[name] for name in names)})"
            scans.append(
                tables[table].selectExpr(
                    f"{len(positions)} AS first", f"{array_expr} AS cells"
                )
            )
            positions.extend((table, name) for name in names)
        return scans

    narrow_text_scans = []
    wide_text_scans = []
    typed_scans = []
    for table, df in tables.items():
        text_exprs = {
            field.name: quoted(field.name)
            for field in df.schema
            if isinstance(field.dataType, StringType)
        }
        typed_exprs = {
            f.name: _typed_cell_sql(quoted(f.name), f.dataType, hashed)
            for f in df.schema
            if f.name not in text_exprs
        }
        text_scans = build_scans(table, text_exprs, TEXT_COLUMNS_PER_SCAN)
        (wide_text_scans if len(text_scans) > 1 else narrow_text_scans).extend(
            text_scans
        )
        typed_scans += build_scans(
            table,
            {**typed_exprs, None: _typed_cell_sql("true", BooleanType(), False)},
            TYPED_COLUMNS_PER_SCAN,
        )

    text_dfs = (
        [*wide_text_scans, union_all(narrow_text_scans)]
        if narrow_text_scans
        else wide_text_scans
    )
    null_exprs = [
        "double(NULL) AS number",
        "date(NULL) AS day",
        "bigint(NULL) AS digest",
    ]
    parts = [
        _unpivot_cells(text_df, "col AS text", *null_exprs) for text_df in text_dfs
    ]
    return _Cells(
        [
            *parts,
            _unpivot_cells(union_all(typed_scans), "string(NULL) AS text", "col.*"),
        ],
        positions,
    )


def _unpivot_cells(df: DataFrame, *value_exprs: str) -> DataFrame:
    cells = df.selectExpr("first", "posexplode(cells)").selectExpr(
        "first + pos AS position", *value_exprs
    )
    return cells.filter("text <> '' OR digest IS NOT NULL")


def _typed_cell_sql(value: str, data_type: DataType, hashed: bool) -> str:
    number_expr = value if isinstance(data_type, NumericType) else "NULL"
    date_expr = (
        value
        if isinstance(data_type, DateType | TimestampType | TimestampNTZType)
        else "NULL"
    )
    # Maps cannot be hashed directly, but any value can be hashed once cast to string.
    hash_input = value if value in (number_expr, date_expr) else f"string({value})"
    digest_expr = f"if({value} IS NULL, NULL, xxhash64({hash_input if hashed else 0}))"
    return f"struct(double({number_expr}) AS number, date({date_expr}) AS day, {digest_expr} AS digest)"
