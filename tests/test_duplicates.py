"""Tests for deduplication, sampling and version comparison. All contact details are synthetic."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from listwright.functions import values
from listwright.functions.ratios import as_bigint
from listwright.operators import duplicates, overlap, versions
from listwright.operators.shape import latest_first
from listwright.plans.duplicates import jobs
from listwright.sources.contact_tables import EMAIL_LISTS, PHONE_VERSIONS, load
from tests.comparison import sort_records, rows


def column(spark, data_dir, table_name, column_name):
    return [
        row[0]
        for row in load(spark, data_dir, table_name).select(column_name).collect()
    ]


def test_duplicate_count_excludes_first_occurrence(table):
    keys = table("k string", *"aaabbc", None)
    assert rows(duplicates.duplicates_exact(keys, "k")) == [(7, 3, 4, 57.14, 2, 3, 1)]
    assert rows(duplicates.top_duplicates(keys, "k")) == [("a", 3, 1), ("b", 2, 2)]


def test_top_duplicates_breaks_ties_by_ascending_key(table):
    assert rows(duplicates.top_duplicates(table("k string", *"ccbbaa"), "k", k=2)) == [
        ("a", 2, 1),
        ("b", 2, 2),
    ]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_distinct_id_estimate_is_within_three_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for row in jobs.duplicates_approx(spark, data_dir).collect():
        ids = column(spark, data_dir, row.table_name, "record_id")
        assert row.unique_ids == pytest.approx(len(set(ids)), rel=0.03, abs=3)
        assert (row.total_rows, row.duplicate_count) == (
            len(ids),
            len(ids) - row.unique_ids,
        )


def test_deduplicate_preserves_opt_out_from_dropped_row(table):
    signups = (1, date(2020, 1, 1), None), (1, date(2021, 1, 1), ""), (2, None, "")
    deduped = duplicates.deduplicate(
        table("id int, day date, dnc string", *signups), "id", [latest_first("day")]
    )
    assert rows(deduped) == [
        (1, date(2021, 1, 1), "Y", 2, True),
        (2, None, "", 1, False),
    ]


def test_deduplicate_breaks_ties_independently_of_row_order(table):
    tied_rows = [(1, None, "", name) for name in "bca"]
    for input_rows in (tied_rows, tied_rows[::-1]):
        df = table("id int, day date, dnc string, name string", *input_rows)
        assert (
            duplicates.deduplicate(df, "id", [latest_first("day")]).first().name == "a"
        )


def test_blank_keys_match_only_when_enabled(table):
    left = table("k string", "x", "x", "y", "", None)
    right = table("k string", "x", "x", "x", "", None)
    assert rows(overlap.sampled_overlap(left, right, "k", one_in=1)) == [(3, 3, 6, 6)]
    assert rows(
        overlap.sampled_overlap(left, right, "k", one_in=1, match_blank=True)
    ) == [(4, 4, 7, 7)]


def test_large_pair_count_is_exact_and_bigint_cast_reports_overflow(table):
    result = overlap.overlap_from_counts(
        table("main_rows bigint, other_rows bigint", (4 * 10**9, 4 * 10**9), (1, 3))
    )
    assert result.first().row_pairs == 16 * 10**18 + 3
    with pytest.raises(
        Exception, match="row_pairs is 16000000000000000003, which does not fit"
    ):
        result.select(as_bigint("row_pairs")).collect()


def test_sample_buckets_are_disjoint_and_complete(spark):
    ids = [
        row.id
        for bucket in range(4)
        for row in overlap.hash_sample(spark.range(500), "id", 4, bucket).collect()
    ]
    assert sorted(ids) == list(range(500))


def test_email_sample_is_aligned_and_matches_overlap_estimate(spark, large_dir):
    sample = rows(jobs.aligned_email_sample(spark, large_dir))
    sampled_emails = {address for *_, address in sample}
    lists = {
        name: load(spark, large_dir, name)
        .select("record_id", "email_address")
        .collect()
        for name in EMAIL_LISTS
    }
    assert sample == sort_records(
        (name, *row)
        for name, records in lists.items()
        for row in records
        if row[1] in sampled_emails
    )

    main, supp = (
        Counter(address for _, address in records if address)
        for records in lists.values()
    )
    expected_size = len(main | supp) / 100
    assert abs(len(sampled_emails) - expected_size) <= 5 * math.sqrt(expected_size) + 1

    del main[values.FILLER_EMAIL], supp[values.FILLER_EMAIL]
    pairs = sum(main[address] * supp[address] for address in sampled_emails)
    assert rows(jobs.sampled_email_overlap(spark, large_dir)) == [
        (main.total(), supp.total(), pairs, 100 * pairs)
    ]


def test_null_keys_count_as_missing_without_masking_other_missing_keys(table):
    gap = versions.version_gap(
        table("k int", 1, 2, 2, None), table("k int", 1, None), "k"
    )
    assert rows(gap) == [("only_in_current", 2, 1, 0, 1), ("only_in_old", 4, 3, 1, 1)]


def test_sampled_version_gap_is_about_ten_percent_of_exact_gap(spark, large_dir):
    old, current = (
        column(spark, large_dir, name, "phone_number") for name in PHONE_VERSIONS
    )
    keys_by_direction = {
        "only_in_old": (old, current),
        "only_in_current": (current, old),
    }
    for row in jobs.sampled_version_gap(spark, large_dir).collect():
        left_keys, right_keys = keys_by_direction[row.direction]
        expected_missing = len(set(left_keys) - set(right_keys) - {None}) / 10
        assert (
            abs(row.sample_missing - expected_missing)
            <= 5 * math.sqrt(expected_missing) + 2
        )
        assert (row.total_rows, row.missing_estimate) == (
            len(left_keys),
            10 * row.sample_missing,
        )


def test_diff_compares_sets_of_values_per_column(table):
    schema = "id int, a string, b double"
    nan = float("nan")
    old = table(
        schema,
        (1, "x", nan),
        (2, None, 0.0),
        (3, "x", 1.0),
        (3, "y", 2.0),
        (4, "x", 1.0),
    )
    new = table(
        schema,
        (1, "x", nan),
        (1, "x", nan),
        (2, "", -0.0),
        (3, "y", 1.0),
        (3, "x", 2.0),
        (5, "x", 1.0),
    )
    assert rows(versions.version_diff(old, new, "id")) == [
        (2, "changed", "a", 1, 1),
        (4, "removed", "", 1, 0),
        (5, "added", "", 0, 1),
    ]


def test_restore_lost_phone_rows_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = rows(jobs.restore_lost_phone_rows(spark, awkward_dir, str(tmp_path)))
    assert any(row[-1] for row in first_run)
    assert (
        rows(jobs.restore_lost_phone_rows(spark, awkward_dir, str(tmp_path)))
        == first_run
    )


def test_dedupe_writes_all_columns_and_reports_removed_row_counts(
    spark, awkward_dir, tmp_path
):
    jobs.dedupe_consumer_emails(spark, awkward_dir, str(tmp_path))
    for row in spark.read.parquet(f"{tmp_path}/rows_removed").collect():
        raw = load(spark, awkward_dir, row.table_name)
        stored = spark.read.parquet(f"{tmp_path}/{row.table_name}")
        assert stored.columns == [*raw.columns, "occurrences", "suppressed"]
        assert row.rows_removed == raw.count() - stored.count() > 0
        assert stored.filter(col("suppressed") & (col("dnc") == "")).isEmpty()
