"""Tests for reports on small inputs against hand-computed results. All contact details are synthetic."""

from datetime import date

import pytest

from listwright.cli import discover_jobs
from listwright.sources.contact_tables import SCHEMAS
from tests.awkward_tables import write_table
from tests.comparison import rows


@pytest.fixture
def report(spark, tmp_path):
    """Return a job runner. Pass each table as a space-separated header followed by rows; omitted tables are empty."""

    def run_job(job_name, **tables):
        for table_name in SCHEMAS:
            header, *records = tables.get(table_name, [""])
            write_table(
                tmp_path,
                table_name,
                [dict(zip(header.split(), record)) for record in records],
            )
        return discover_jobs()[job_name](spark, str(tmp_path))

    return run_job


def test_placeholders_count_as_attribute_gaps(report):
    join_keys = [(first_name, "lee", "01234") for first_name in ("a", "b", "c", "d")]
    attributes = [("A", 5, date(2020, 1, 1)), ("NET_WORTH", 0, date(1970, 1, 1))]
    attributes += [(" ", 2147483647, None), ("", -1, date(2030, 1, 1))]
    profiles = [
        "first_name last_name zip5 net_worth_segment mortgage_amount mortgage_date"
    ]
    profiles += [
        (*key, *attribute_values)
        for key, attribute_values in zip(join_keys, attributes)
    ]
    postal = [
        "first_name last_name zip5",
        *join_keys,
        join_keys[0],
        ("unmatched", "lee", "01234"),
    ]
    report_df = report(
        "enriched_attribute_gaps",
        postal_consumers=postal,
        enrichment_reference=profiles,
    )
    gaps = {attribute: metrics for attribute, *metrics in rows(report_df)}
    assert gaps["net_worth_segment"] == [5, 1, 2, 3, 60.0]
    assert gaps["mortgage_amount"] == [5, 0, 3, 3, 60.0]
    assert gaps["mortgage_date"] == [5, 1, 2, 3, 60.0]
    assert gaps["hhincome"] == [5, 5, 0, 5, 100.0]


def test_each_email_has_exactly_one_deliverability_category(report):
    contacts = [("v", "a@firm.example", mx_result) for mx_result in (1, 1, 6, 10, None)]
    contacts += [("v", "broken", 1), (None, None, 1)]
    report_df = report(
        "deliverability_by_source",
        business_contacts_supp=["source email_address mxcheck", *contacts],
    )
    assert rows(report_df) == [("", 1, 1, 0, 0, 0, 0.0), ("v", 6, 1, 2, 1, 2, 33.33)]


def test_zip_repair_requires_unique_zip_for_domain_and_state(report):
    offices = [("f", "CA", "90001"), ("f", "CA", "00000")]
    offices += [("f", "NY", "10001"), ("f", "NY", "10002"), ("f", "", "55555")]
    profiles = [
        (n, "f", state, "00000") for n, state in enumerate(["CA", "NY", "TX", ""])
    ] + [(4, "f", "CA", "123")]
    report_df = report(
        "repair_seniority_zips",
        business_contacts=["domain state zip5", *offices],
        seniority_contacts=["profile_id domain state zip5", *profiles],
    )
    assert [row[3:] for row in rows(report_df)] == [
        ("90001", "repaired"),
        *[("", "cleared")] * 3,
        ("123", "kept"),
    ]


def test_phone_loss_by_state(report):
    previous_phones = [
        ("0555010001", "CA"),
        ("0555010002", "CA"),
        ("0000000000", "CA"),
        ("0555010003", "ca"),
    ]
    report_df = report(
        "phone_loss_by_state",
        consumer_phones_v0=["phone_number state", *previous_phones],
        consumer_phones=["phone_number state", ("0555010001", "NY")],
    )
    assert rows(report_df) == [("CA", 2, 1, 50.0), ("unknown", 1, 1, 100.0)]


def test_overflowed_and_zero_incomes_are_unknown(report):
    incomes = [
        (amount,)
        for amount in (34_999, 35_000, 74_999, 150_000, 2147483647, 0, -1, None)
    ]
    report_df = report(
        "income_brackets", consumer_phones=["hhincome", *incomes]
    ).filter("table_name = 'consumer_phones'")
    assert sorted(row[2:] for row in rows(report_df)) == [
        (1, 12.5),
        (1, 12.5),
        (2, 25.0),
        (4, 50.0),
    ]
    assert report_df.filter("bracket = 'unknown'").first()[2] == 4


def test_malformed_industry_codes_are_unknown_and_opt_outs_are_excluded(report):
    contacts = [("2000", ""), ("3999", ""), ("200", ""), ("2000\n", ""), ("2000", "Y")]
    report_df = report(
        "industry_divisions", business_contacts=["sic_code dnc", *contacts]
    )
    assert [row[1:] for row in rows(report_df)] == [
        ("manufacturing", 2, 50.0),
        ("unknown", 2, 50.0),
    ]
