"""Helpers for reshaping, combining and deduplicating tables and reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    unix_date,
)

from listwright.functions import values
from listwright.functions.columns import (
    ColumnOrName,
    ColumnNames,
    as_column,
    as_column_names,
    quoted,
    total,
)
from listwright.sources.catalog import NewColumn

Tables = Mapping[str, DataFrame]


def add_columns(df: DataFrame, columns: Sequence[NewColumn]) -> DataFrame:
    """Add typed columns with their default values, skipping columns that already exist."""
    existing_names = {name.lower() for name in df.columns}
    missing_columns = [
        column for column in columns if column.name.lower() not in existing_names
    ]
    return df.select(
        "*", *[expr(c.default).cast(c.data_type).alias(c.name) for c in missing_columns]
    )


def materialize_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite derived columns in order, so later expressions can reference earlier ones."""
    for name, expression in columns.items():
        df = df.withColumn(name, expression)
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tables(tables: Tables, label_column: str = "table_name") -> DataFrame:
    """Union the tables, adding the source table name as the first column."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in tables.items()
    )


def apply_per_table(
    tables: Tables, operator: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Apply an operator to each table and combine the results with `union_tables`."""
    return union_tables({name: operator(df, *args) for name, df in tables.items()})


def select_and_union(tables: Tables, *columns: ColumnOrName) -> DataFrame:
    """Select the given columns from each table and combine the results with `union_tables`."""
    return apply_per_table(tables, DataFrame.select, *map(as_column, columns))


def with_total(report: DataFrame, label_column: str = "table_name") -> DataFrame:
    """Add a total row labelled 'all'. Every column other than `label_column` must be a count."""
    sums = [total(name).alias(name) for name in report.columns if name != label_column]
    labels = explode(array(label_column, lit(values.ALL)))
    return report.withColumn(label_column, labels).groupBy(label_column).agg(*sums)


def single_row(spark: SparkSession, literals: Mapping[str, object]) -> DataFrame:
    """Create a single-row DataFrame of literals. Union it in before a grouped sum to retain an empty group."""
    return spark.range(1, numPartitions=1).select(
        *[lit(value).alias(name) for name, value in literals.items()]
    )


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression in the mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def count_aggregates(conditions: Mapping[str, Column]) -> list[Column]:
    """Build aggregate expressions for `total_rows` and the count of rows matching each named condition."""
    return [
        count("*").alias("total_rows"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    ]


def explode_rows(rows: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Build a generator column that emits one row per mapping of column names to expressions."""
    return inline(array(*[struct(*alias_columns(row)) for row in rows]))


def keep_one_per_key(
    df: DataFrame,
    key: ColumnNames,
    order_by: Sequence[ColumnOrName],
    *aggregates: Column,
    greatest: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`, or the last if `greatest` is true.

    `aggregates` are computed over all rows of each key. Nulls sort first, and the remaining columns
    break ties deterministically. Unlike a window function, this uses map-side partial aggregation
    to reduce hot keys before the shuffle.
    """
    keys = as_column_names(key)
    payload = expr(
        f"struct({', '.join(quoted(name) for name in df.columns if name not in keys)})"
    )
    sort_struct = struct(
        *alias_columns({f"_{i}": column for i, column in enumerate(order_by)}),
        payload.alias("row"),
    )
    selected_row = (F.max if greatest else F.min)(sort_struct).getField("row")
    deduplicated_df = df.groupBy(*keys).agg(selected_row.alias("_row"), *aggregates)
    return deduplicated_df.select(
        *keys, "_row.*", *deduplicated_df.columns[len(keys) + 1 :]
    )


def latest_first(date_column: ColumnOrName) -> Column:
    """Return an ascending sort key that puts the latest date first and nulls last."""
    return coalesce(-unix_date(date_column), lit(values.INT_MAX))
