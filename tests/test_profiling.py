"""Tests for data quality checks and profiling against hand-computed results. All contact details are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from listwright.functions import values
from listwright.operators import checks, column_profile, profile
from listwright.plans.profiling import jobs
from tests.comparison import connect_duckdb, rows

PHONES = (
    "",
    None,
    "5551234567",
    "55512",
    "abcdefghij",
    "0000000000",
    "2147483647",
    " ",
)


def count_failed_rows(df, check):
    return df.transform(check).first().failed_rows


def test_phone_checks_run_together(table):
    phone_checks = [
        checks.check_empty("phone"),
        checks.check_length("phone", 10),
        checks.check_overflow("phone"),
        checks.check_placeholder("phone", [values.ZERO_PHONE]),
    ]
    assert rows(checks.run_checks(table("phone string", *PHONES), phone_checks)) == [
        ("phone_empty", 8, 2, 25.0),
        ("phone_length", 8, 2, 25.0),
        ("phone_overflow", 8, 1, 12.5),
        ("phone_placeholder", 8, 1, 12.5),
    ]


def test_pattern_check_rejects_trailing_newline(table):
    codes_df = table("sic string", "0111", "", "12A4", "12345", "1234\n")
    assert (
        count_failed_rows(codes_df, checks.check_pattern("sic", values.SIC_FORMAT)) == 3
    )


def test_range_check_counts_each_failing_row_once(table):
    points_df = table(
        "latitude double, longitude double",
        (90, 180),
        (-90, -180),
        (91, 0),
        (196400, 2011),
        (None, 0),
    )
    assert (
        count_failed_rows(points_df, checks.check_range(values.COORDINATE_BOUNDS)) == 2
    )
    assert (
        count_failed_rows(points_df, checks.check_negative("latitude", "longitude"))
        == 1
    )


def test_detects_placeholder_and_future_dates(table):
    dates_df = table(
        "d date",
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(1970, 1, 3),
        None,
    )
    assert count_failed_rows(dates_df, checks.check_placeholder_date("d")) == 2
    assert (
        count_failed_rows(
            dates_df, checks.check_future_dates("d", today=date(1970, 1, 2))
        )
        == 1
    )


def test_detects_header_leaks_and_hex_artifacts(table):
    cities_df = table(
        "city string",
        "city",
        "CITY",
        "Elm City",
        " city",
        "Town",
        "0x4A",
        "a\\xc2",
        "0xZZ",
    )
    assert count_failed_rows(cities_df, checks.check_header_leak("city")) == 2
    assert count_failed_rows(cities_df, checks.check_header_leak("city", "TOWN")) == 1
    assert count_failed_rows(cities_df, checks.check_hex_artifacts("city")) == 2


def test_checklist_and_reference_date_are_configurable(spark, sample_dir):
    custom_report_df = jobs.quality_checklist_run(
        spark, sample_dir, checklist={"fax_contacts": [checks.check_empty("fax_list")]}
    )
    assert [
        (row.check_name, row.failed_rows) for row in custom_report_df.collect()
    ] == [("fax_list_empty", 0)]
    future_report_df = jobs.quality_checklist_run(
        spark, sample_dir, today=date(9999, 12, 31)
    )
    assert (
        future_report_df.filter("check_name = 'future_registration'")
        .first()
        .failed_rows
        == 0
    )


def test_profile_handles_arbitrary_column_names_and_types(table):
    schema = "`a.b` string, `Text` string, pos decimal(12,1), `it``s` boolean"
    df = table(
        schema, ("A.B", "text", Decimal("-2147483648"), True), ("", "😀", None, None)
    )
    profile_df = column_profile.profile_table(df, formats={"Text": "[a-z]+"})
    columns = [
        "column_name",
        "empty_count",
        "bad_format_count",
        "min_length",
        "placeholder_count",
        "header_count",
    ]
    assert rows(profile_df.select(*columns)) == [
        ("Text", 0, 1, 1, 0, 1),
        ("a.b", 1, 0, 3, 0, 1),
        ("it`s", 1, 0, None, 0, 0),
        ("pos", 1, 0, None, 1, 0),
    ]


def test_column_is_uninformative_only_when_all_rows_qualify(table):
    schema = (
        "blank string, epoch date, nan double, same string, gappy string, space string"
    )
    nan = float("nan")
    df = table(
        schema,
        ("", date(1970, 1, 1), nan, "x", "x", " "),
        (None, None, nan, "x", "", " "),
    )
    assert rows(
        column_profile.find_uninformative_columns({"t": df}).select(
            "column_name", "reason"
        )
    ) == [
        ("blank", "empty"),
        ("epoch", "placeholder"),
        ("nan", "constant"),
        ("same", "constant"),
        ("space", "constant"),
    ]


def test_detects_uninformative_nested_columns(spark):
    nested_df = spark.range(3).selectExpr(
        "map('a', 1) AS same", "array(id) AS varied", "id = 1 AS flag"
    )
    assert rows(column_profile.find_uninformative_columns({"t": nested_df})) == [
        ("t", "same", "constant", 3)
    ]


def test_frequent_values_threshold_is_exact_and_inclusive(spark):
    value = (
        when(col("id") < 20, " AT limit")
        .when(col("id") < 39, "below")
        .otherwise(col("id").cast("string"))
    )
    frequent_df = profile.frequent_values(
        {"t": spark.range(20_000).select(value.alias("v"))}
    )
    assert rows(frequent_df) == [("t", "v", "at limit", 20, 0.1)]


@pytest.mark.parametrize(
    ("bad", "month_rows", "drifted"), [(6, 20, False), (7, 20, True), (19, 19, False)]
)
def test_drift_requires_min_row_count_and_over_twenty_percentage_points(
    table, bad, month_rows, drifted
):
    january = [("v", datetime(2026, 1, 31), n < 2) for n in range(20)]
    february = [("v", datetime(2026, 2, 1), n < bad) for n in range(month_rows)]
    loads_df = table(
        "source string, at timestamp_ntz, bad boolean", *january, *february
    )
    report_df = profile.defect_drift(loads_df, "source", "at", col("bad"))
    assert rows(report_df.select("baseline_pct", "drifted")) == [
        (None, False),
        (10.0, drifted),
    ]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_within_rank_error_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    conn = connect_duckdb(data_dir)
    quantile_rows = rows(jobs.numeric_quantiles_approx(spark, data_dir))
    assert len(quantile_rows) == 6 * 5
    for table_name, column, percentile, count, value in quantile_rows:
        source_rows = conn.sql(f"SELECT {column} FROM {table_name}").fetchall()
        amounts = [a for (a,) in source_rows if a and 0 < a != values.INT_MAX]
        assert count == len(amounts)
        if not amounts:
            assert value is None
            continue
        min_rank = sum(a < value for a in amounts) + 1
        max_rank = sum(a <= value for a in amounts)
        tolerance = 0.001 * count + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
