"""Tests for column expressions. All contact details are synthetic."""

import itertools
import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from listwright.functions import contacts, defects, demographics, geo, hashing
from listwright.functions.ratios import pct
from tests.comparison import create_df


def evaluate(df, expression):
    return [row[0] for row in df.select(expression).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**11), 10**11), st.integers(0, 2**63 - 1)),
        min_size=1,
        max_size=50,
    )
)
@example([(201, 20_000), (-201, 20_000), (0, 0), (1, 3), (2**62, 2**63 - 1)])
def test_pct_is_exact_and_rounds_half_away_from_zero(spark, ratios):
    def exact_pct(numerator, denominator):
        hundredths = math.floor(
            Fraction(abs(numerator) * 10_000, denominator) + Fraction(1, 2)
        )
        return math.copysign(hundredths / 100, numerator)

    actual = evaluate(
        create_df(spark, ratios, "part bigint, whole bigint"), pct("part", "whole")
    )
    assert actual == [
        exact_pct(numerator, denominator) if denominator else None
        for numerator, denominator in ratios
    ]


def test_key_hash_distinguishes_column_boundaries_order_and_null_position(table):
    keys = [
        ("ab", "c", ""),
        ("a", "bc", ""),
        ("c", "ab", ""),
        ("a", None, "b"),
        ("a", "b", None),
    ]
    assert (
        len(
            set(
                evaluate(
                    table("x string, y string, z string", *keys),
                    hashing.key_hash("x", "y", "z"),
                )
            )
        )
        == 5
    )


def test_row_digest_matches_grouping_equality(table):
    strings = [None, "", "a", "aa"]
    numbers = [None, 0.0, -0.0, 1.0, math.nan]
    df = table(
        "x string, y string, z double", *itertools.product(strings, strings, numbers)
    )
    for digest_part in hashing.row_digest(df.columns):
        assert df.select(digest_part).distinct().count() == df.distinct().count() == 64


def test_hash_bucket_depends_only_on_string_value_and_uses_all_buckets(spark):
    ids = spark.range(-500, 500)
    buckets = [
        evaluate(ids, hashing.hash_bucket(10, col("id").cast(dtype)))
        for dtype in ("int", "bigint", "string")
    ]
    assert buckets[0] == buckets[1] == buckets[2]
    assert set(buckets[0]) == set(range(10))
    with pytest.raises(ValueError):
        hashing.hash_bucket(0, "id")


def test_distinct_estimate_ignores_order_and_partitioning(spark):
    dfs = [
        spark.range(0, 200_000, 1, 1),
        spark.range(199_999, -1, -1, 1),
        spark.range(0, 200_000, 1, 64),
    ]
    estimates = {
        df.agg(hashing.estimate_distinct_count(hashing.distinct_sketch("id"))).first()[
            0
        ]
        for df in dfs
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(200_000, rel=0.02)


def test_overflow_is_detected_in_numeric_and_string_columns(table):
    strings = table(
        "v string", "2147483647", "-2147483648", " 2147483647", "2147483647.0", "abc"
    )
    assert evaluate(strings, defects.is_overflow("v")) == [
        True,
        True,
        False,
        False,
        False,
    ]
    numbers = table("v bigint", 2147483647, -2147483648, 2147483648)
    assert evaluate(numbers, defects.is_overflow("v")) == [True, True, False]


def test_phone_match_key_is_stricter_than_usability_check(table):
    numbers = (
        "0555010001",
        "1111111111",
        "0000000000",
        "2147483647",
        "0555010001\n",
        "５" * 10,
    )
    phones = table("phone_number string", *numbers)
    assert evaluate(phones, contacts.is_usable_phone()) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert evaluate(phones, contacts.phone_match_key()) == [
        "0555010001",
        None,
        None,
        None,
        None,
        None,
    ]


def test_age_cohort_is_null_for_epoch_future_and_missing_birth_dates(table):
    dates = table(
        "d date",
        date(1970, 1, 1),
        date(1970, 1, 2),
        date(2001, 1, 1),
        date(2001, 1, 2),
        None,
    )
    assert evaluate(dates, demographics.age_cohort("d", date(2001, 1, 1))) == [
        None,
        "gen_x",
        "younger",
        None,
        None,
    ]


def test_is_future_defaults_to_current_date(table):
    assert evaluate(
        table("d date", date(2000, 1, 1), date(9000, 1, 1)), defects.is_future("d")
    ) == [False, True]


def test_distance_matches_known_great_circle_arcs(table):
    points = table(
        "lat double, lon double",
        (0.0, 179.0),
        (90.0, 0.0),
        (0.0, -179.0),
        (0.0, -1.0),
        (None, 0.0),
    )
    km_per_degree = math.pi * geo.EARTH_RADIUS_KM / 180
    *distances, null_distance = evaluate(points, geo.distance_km("lat", "lon", 0, 179))
    assert distances == pytest.approx(
        [0, 90 * km_per_degree, 2 * km_per_degree, 180 * km_per_degree]
    )
    assert null_distance is None
