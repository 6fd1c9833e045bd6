"""Data profiling for selected columns: row counts, fill rates, min/max, frequent values, freshness and drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    row_number,
    trim,
    trunc,
    when,
)
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, StructField

from listwright.functions import contacts, defects, values
from listwright.functions.columns import null_as_false
from listwright.functions.hashing import hash_bucket
from listwright.functions.ratios import pct, wide
from listwright.operators.checks import check_empty, run_checks
from listwright.operators.estimates import approximate_quantiles
from listwright.operators.shape import (
    Tables,
    count_aggregates,
    explode_rows,
    alias_columns,
    apply_per_table,
    with_total,
)
from listwright.sources.tables import literal_table

COLUMN = ("table_name", "column_name")


def table_inventory(tables: Tables) -> DataFrame:
    """Return row count, column count and share of rows per table and in total. Parquet counts come from file footers."""
    row_count = count("*").alias("row_count")
    sizes = apply_per_table(
        tables, lambda df: df.agg(row_count, lit(len(df.columns)).alias("column_count"))
    )
    inventory = with_total(sizes).withColumn(
        "all_rows", sizes.agg(F.sum("row_count")).scalar()
    )
    return inventory.select(
        "table_name",
        "row_count",
        col("column_count").cast("int"),
        pct("row_count", "all_rows").alias("share_pct"),
        (col("row_count") == 0).alias("is_empty"),
    )


def profile_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `total_rows`, `empty_rows` and `empty_pct` for each column."""
    report = run_checks(df, [check_empty(name).called(name) for name in columns])
    return report.toDF("column_name", "total_rows", "empty_rows", "empty_pct")


def profile_gaps(
    df: DataFrame, headers: Mapping[str, str], today: date | None = None
) -> DataFrame:
    """Count missing values per column, split into `empty_rows` and non-empty `placeholder_rows`.

    Placeholders are zero, negative or overflowed amounts, dates that are 1970-01-01 or in the future, and strings
    that are only spaces, a null token or a leaked header (the column's name or its entry in `headers`).
    """

    def is_placeholder(field: StructField) -> Column:
        name = field.name
        if isinstance(field.dataType, NumericType):
            return (col(name) <= 0) | defects.is_overflow(name)
        if isinstance(field.dataType, DateType):
            return defects.is_placeholder_date(name) | defects.is_future(name, today)
        is_header = defects.is_header(name, [name, headers.get(name, name)])
        return is_header | defects.is_null_token(name, ["", *values.NULL_TOKENS])

    report_rows = [
        {
            "column_name": lit(field.name),
            "total_rows": count("*"),
            "empty_rows": count_if(defects.is_blank(field.name)),
            "placeholder_rows": count_if(
                defects.is_filled(field.name) & is_placeholder(field)
            ),
        }
        for field in df.schema
    ]
    unknown_rows = col("empty_rows") + col("placeholder_rows")
    return df.select(explode_rows(report_rows)).withColumns(
        {"unknown_rows": unknown_rows, "unknown_pct": pct(unknown_rows, "total_rows")}
    )


def fill_rate_by_source(
    df: DataFrame, source_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Return `total_records` and each labelled column's `<label>_fill_pct` per source, largest source first."""
    rates = {
        f"{label}_fill_pct": pct(count_if(defects.is_filled(c)), count("*"))
        for label, c in columns.items()
    }
    return (
        df.groupBy(defects.null_as_empty(source_col).alias(source_col))
        .agg(count("*").alias("total_records"), *alias_columns(rates))
        .orderBy(desc("total_records"), source_col)
    )


def contact_coverage(tables: Tables) -> DataFrame:
    """Count filled and usable phone numbers and email addresses per table, with the gap in percentage points."""
    conditions = {
        "phone_filled": defects.is_filled("phone_number"),
        "phone_usable": contacts.is_usable_phone(),
        "email_filled": defects.is_filled("email_address"),
        "email_usable": contacts.is_usable_email(),
    }
    columns = []
    for channel in ("phone", "email"):
        filled = col(f"{channel}_filled")
        usable = col(f"{channel}_usable")
        columns += [
            filled,
            usable,
            pct(filled - usable, "total_rows").alias(f"{channel}_inflation_pct"),
        ]
    return apply_per_table(tables, DataFrame.agg, *count_aggregates(conditions)).select(
        "table_name", "total_rows", *columns
    )


def profile_min_max(
    df: DataFrame,
    columns: Mapping[str, str],
    also_count: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row with `total_rows`, `min_<label>` and `max_<label>` (ignoring NaN), and extra counts from the same scan."""
    min_max_aggs = []
    for label, name in columns.items():
        value = (
            defects.nan_as_null(name)
            if isinstance(df.schema[name].dataType, FloatType | DoubleType)
            else name
        )
        min_max_aggs += [
            F.min(value).alias(f"min_{label}"),
            F.max(value).alias(f"max_{label}"),
        ]
    total_rows, *extra_counts = count_aggregates(also_count or {})
    return df.agg(total_rows, *min_max_aggs, *extra_counts)


def profile_freshness(
    df: DataFrame, column: str, today: date | None = None, max_age_days: int = 90
) -> DataFrame:
    """Return one row with the fresh, stale, future and unknown counts for a date or timestamp column."""
    age_days = when(
        ~defects.is_placeholder_date(column),
        datediff(defects.resolve_today(today), col(column).cast("date")),
    )
    conditions = {
        "fresh_rows": age_days.between(0, max_age_days),
        "stale_rows": age_days > max_age_days,
        "future_rows": age_days < 0,
        "unknown_rows": age_days.isNull(),
    }
    fresh_pct = pct("fresh_rows", "total_rows").alias("fresh_pct")
    return df.agg(*count_aggregates(conditions)).select(
        lit(column).alias("column_name"), "*", fresh_pct
    )


def _values(tables: Tables, data_type: str) -> DataFrame:
    """Unpivot the tables into `table_name`, `column_name` and a `value` cast to `data_type`."""

    def unpivot_table(df: DataFrame) -> DataFrame:
        cast_df = df.select(*[df[name].cast(data_type) for name in df.columns])
        return cast_df.unpivot([], df.columns, "column_name", "value")

    return apply_per_table(tables, unpivot_table)


def value_distribution(tables: Tables, k: int = 10) -> DataFrame:
    """Return the `k` most frequent non-empty values of each column, with their share of all rows.

    Spark keeps a local top `k` in each task before shuffling a column's values to one partition.
    """
    frequencies = (
        _values(tables, "string")
        .groupBy(*COLUMN, "value")
        .agg(count("*").alias("row_count"))
    )
    table_totals = apply_per_table(
        tables, DataFrame.agg, count("*").alias("total_rows")
    )
    rank_window = Window.partitionBy(*COLUMN).orderBy(desc("row_count"), "value")
    return (
        frequencies.filter(col("value") != "")
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= k)
        .join(broadcast(table_totals), "table_name")
        .select(
            *COLUMN,
            "value_rank",
            "value",
            "row_count",
            pct("row_count", "total_rows").alias("share_pct"),
        )
    )


def frequent_values(
    tables: Tables, one_in: int = 1000, min_rows: int = 10
) -> DataFrame:
    """Return the trimmed, lowercased values that occur in at least `min_rows` rows and at least 1/`one_in` of all rows.

    Counting every value of a high-cardinality column would shuffle the whole column, so the first pass counts
    a fixed number of hash slots instead. A frequent value always hashes to a frequent slot, and a
    column has at most `one_in` of those, so the second pass counts few values and has no false negatives.
    """
    value = lower(trim("value"))
    slot = when(value != "", hash_bucket(8 * one_in, value))
    unpivoted = _values(tables, "string").select(
        *COLUMN, value.alias("value"), slot.alias("slot")
    )
    is_frequent = (col("count") >= min_rows) & (
        col("count") * one_in >= col("total_rows")
    )
    frequent_slots = (
        unpivoted.groupBy(*COLUMN, "slot")
        .count()
        .withColumn("total_rows", F.sum("count").over(Window.partitionBy(*COLUMN)))
        .filter(is_frequent)
        .drop("count")
    )
    return (
        unpivoted.join(broadcast(frequent_slots), [*COLUMN, "slot"])
        .groupBy(*COLUMN, "value", "total_rows")
        .count()
        .filter(is_frequent)
        .select(
            *COLUMN,
            "value",
            col("count").alias("row_count"),
            pct("count", "total_rows").alias("share_pct"),
        )
    )


def amount_quantiles(tables: Tables, percentiles: Sequence[int]) -> DataFrame:
    """Return approximate percentiles for each integer column, or null for a column with no valid amounts.

    Zero, negative and overflowed amounts mean "unknown" and are excluded.
    """
    amounts = _values(tables, "bigint").filter(
        (col("value") > 0) & (col("value") != values.INT_MAX)
    )
    report_keys = [
        (table, name, percentile)
        for table, df in tables.items()
        for name in df.columns
        for percentile in percentiles
    ]
    keys_df = literal_table(
        amounts.sparkSession,
        report_keys,
        "table_name string, column_name string, percentile int",
    )
    quantiles = approximate_quantiles(amounts, COLUMN, "value", percentiles)
    return keys_df.join(quantiles, keys_df.columns, "left").fillna({"value_count": 0})


def defect_drift(
    df: DataFrame,
    source_col: str,
    loaded_at_col: str,
    has_defect: Column,
    *,
    min_rows: int = 20,
    max_rise_points: int = 20,
) -> DataFrame:
    """Compare each source's monthly defect rate with its baseline over all previous months.

    A month has `drifted` when both rates are based on at least `min_rows` rows and the increase exceeds
    `max_rise_points` percentage points. The window runs over monthly aggregates, not the raw rows.
    """
    month = trunc(col(loaded_at_col).cast("date"), "month").alias("load_month")
    monthly = df.groupBy(
        defects.null_as_empty(source_col).alias(source_col), month
    ).agg(*count_aggregates({"defect_rows": has_defect}))
    past_window = (
        Window.partitionBy(source_col)
        .orderBy("load_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_totals = {
        "past_rows": F.sum("total_rows").over(past_window),
        "past_defects": F.sum("defect_rows").over(past_window),
    }
    total_rows, defect_rows, past_rows, past_defects = map(
        wide, ["total_rows", "defect_rows", *past_totals]
    )
    exceeds_threshold = (
        defect_rows * past_rows - past_defects * total_rows
    ) * 100 > total_rows * past_rows * max_rise_points
    return monthly.withColumns(past_totals).select(
        *monthly.columns,
        pct(defect_rows, total_rows).alias("defect_pct"),
        pct(past_defects, past_rows).alias("baseline_pct"),
        null_as_false(
            (total_rows >= min_rows) & (past_rows >= min_rows) & exceeds_threshold
        ).alias("drifted"),
    )
