"""Test cleaning rules, dry runs, audits and table rebuilds. All contact details are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from listwright.audit import AuditError
from listwright.functions import values
from listwright.operators import cleaning, identity, rules
from listwright.operators.rules import Rule
from listwright.plans.cleaning import jobs, rulebooks
from listwright.sources.contact_tables import PROFILES, SNAPSHOT_DAY, load
from listwright.sources.tables import create_table, sort_key
from tests.comparison import sort_records, rows

RULE_SETS = {
    "consumer_emails": lambda: rulebooks.consumer_emails(SNAPSHOT_DAY)
    + rulebooks.consumer_email_sort_key_rules(),
    "consumer_emails_supp": rulebooks.supplemental_emails,
    "business_contacts": rulebooks.proposed_business_rules,
    "business_contacts_supp": rulebooks.supplemental_business,
    "seniority_contacts": rulebooks.seniority_contacts,
    "consumer_phones_v0": lambda: [
        *rulebooks.phone_list_rules(SNAPSHOT_DAY),
        rulebooks.old_phone_number_rule(),
    ],
    PROFILES: rulebooks.profiles,
}


@pytest.mark.parametrize("name", RULE_SETS)
def test_dry_run_matches_audit_and_cleaning_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    raw = load(spark, awkward_dir, name)
    rule_set = RULE_SETS[name]()
    cleaned = cleaning.clean_with_audit(raw, rule_set, f"{tmp_path}/clean")
    dry_run_counts = rows(
        cleaning.dry_run(raw, rule_set).select("rule_no", "affected_rows")
    )
    assert dry_run_counts == rows(cleaned.audit.select("rule_no", "affected_before"))
    assert all(affected > 0 for _, affected in dry_run_counts)
    assert rows(cleaning.apply_rules(cleaned.table, rule_set)) == rows(cleaned.table)


def test_rules_apply_sequentially(table):
    codes = table("sic string", "SIC", "12A4", "0111", "x", None)
    rule_set = [
        rules.delete_rows("drop_x", col("sic") == "x"),
        rules.clear_header_leaks("sic"),
        rules.clear_invalid_format("sic", values.SIC_FORMAT),
    ]
    assert rows(cleaning.dry_run(codes, rule_set)) == [
        (1, "drop_x", "delete", 5, 1),
        (2, "sic_header", "update", 4, 1),
        (3, "sic_format", "update", 4, 1),
    ]
    assert rows(cleaning.apply_rules(codes, rule_set)) == [
        (None,),
        ("",),
        ("",),
        ("0111",),
    ]


def test_null_predicate_does_not_delete_row(table):
    filtered = table("gender string", "F", "7", None).transform(
        rules.delete_rows("bad", ~col("gender").isin("F", "M"))
    )
    assert rows(filtered) == [(None,), ("F",)]


def test_rules_preserve_column_types(table):
    df = table(
        "income int, day date, lat double", (values.INT_MAX, date(1970, 1, 1), -1.0)
    )
    rule_set = [
        rules.reset_numeric_sentinels("income"),
        rules.null_placeholder_dates("day"),
        rules.clear_out_of_range("lat", low=0),
    ]
    cleaned = cleaning.apply_rules(df, rule_set)
    assert (cleaned.dtypes, rows(cleaned)) == (df.dtypes, [(0, None, None)])


def test_audit_fails_when_violations_remain(table, tmp_path):
    conflicting_rules = [
        rules.clear_placeholders("zip5", ["00000"]),
        Rule("refill", col("zip5") == "", "zip5", "00000"),
    ]
    with pytest.raises(AuditError, match="zip5_placeholder"):
        cleaning.clean_with_audit(
            table("zip5 string", "00000"), conflicting_rules, f"{tmp_path}/clean"
        )


def test_cleaning_does_not_overwrite_source_table(table, tmp_path):
    source = create_table(table("zip5 string", "00000"), f"{tmp_path}/raw")
    with pytest.raises(AnalysisException, match="already exists"):
        cleaning.clean_with_audit(
            source, [rules.clear_placeholders("zip5", ["00000"])], f"{tmp_path}/raw"
        )
    assert rows(source) == [("00000",)]


def test_placeholder_dry_run_writes_nothing(spark, awkward_dir, tmp_path):
    preview = jobs.placeholder_cleanup_audit(
        spark, awkward_dir, str(tmp_path), dry_run=True
    )
    assert sorted(row.label for row in preview.collect()) == [
        "epoch_birth",
        "overflow_phone",
        "zero_phone",
    ]
    assert not list(tmp_path.iterdir())


def test_cleaning_wide_table_preserves_schema_and_writes_audit(
    spark, awkward_dir, tmp_path
):
    cleaned_count = jobs.clean_enrichment_reference(
        spark, awkward_dir, str(tmp_path)
    ).count()
    raw = load(spark, awkward_dir, PROFILES)
    assert spark.read.parquet(f"{tmp_path}/{PROFILES}").dtypes == raw.dtypes
    audit = spark.read.parquet(f"{tmp_path}/{PROFILES}_audit").collect()
    assert (
        cleaned_count
        + sum(row.affected_before for row in audit if row.action == "delete")
        == raw.count()
    )


def read_rows_in_file_order(table_dir: Path, columns):
    files = sorted(table_dir.glob("*.parquet"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=columns).to_pylist()
    ]


def test_rebuilt_email_list_is_stored_in_sort_key_order(spark, awkward_dir, tmp_path):
    jobs.rebuild_consumer_emails(spark, awkward_dir, str(tmp_path))
    sort_columns = ["state", "city", "record_id"]
    stored = read_rows_in_file_order(tmp_path / "consumer_emails", sort_columns)
    assert stored == sort_records(stored)
    assert sort_key(spark, f"{tmp_path}/consumer_emails") == sort_columns


def test_rebuilt_profiles_have_one_join_key_per_identity(spark, awkward_dir, tmp_path):
    rebuilt = rows(jobs.rebuild_enrichment_reference(spark, awkward_dir, str(tmp_path)))

    def build_expected_row(row):
        state = (
            ""
            if row.state and row.state.isascii() and row.state.isdigit()
            else row.state
        )
        date_of_birth = None if row.date_of_birth == values.EPOCH else row.date_of_birth
        first_name, last_name, zip_code = (
            (part or "").strip(" ")
            for part in (row.first_name, row.last_name, row.zip5)
        )
        return (
            row.person_id,
            state,
            date_of_birth,
            first_name.lower(),
            last_name.lower(),
            zip_code,
        )

    raw = load(spark, awkward_dir, PROFILES)
    assert [row[:-1] for row in rebuilt] == sort_records(
        map(build_expected_row, raw.collect())
    )
    assert (
        len({row[3:] for row in rebuilt})
        == len({row[3:6] for row in rebuilt})
        == len({row[6] for row in rebuilt})
    )
    assert spark.read.parquet(f"{tmp_path}/{PROFILES}").columns == [
        *raw.columns,
        *identity.IDENTITY_PARTS,
        "join_key",
    ]
    stored = read_rows_in_file_order(tmp_path / PROFILES, ["state", "join_key"])
    assert stored == sort_records(stored)


@pytest.mark.parametrize("name", ["consumer_emails", "postal_consumers"])
def test_standardize_demographics_is_idempotent(spark, awkward_dir, name):
    standardized = cleaning.standardize_demographics(
        load(spark, awkward_dir, name), SNAPSHOT_DAY
    )
    assert rows(cleaning.standardize_demographics(standardized, SNAPSHOT_DAY)) == rows(
        standardized
    )
