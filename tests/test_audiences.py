"""Test audience compliance and reach. All contact details are synthetic."""

from pathlib import Path

import pytest

from listwright.operators import compliance, segments
from listwright.operators.segments import Fence
from listwright.plans.audiences import jobs
from tests.comparison import connect_duckdb, rows


def test_contactable_filter_requires_exact_flag_values(table):
    flags = (
        ("False", ""),
        ("True", ""),
        ("False", "Y"),
        (None, ""),
        ("False", None),
        ("false", ""),
        ("False", " "),
    )
    assert rows(
        compliance.filter_contactable(table("DONOTCALL string, DNC string", *flags))
    ) == [("False", "")]


def test_do_not_call_suppresses_phone_but_not_email(table):
    schema = "email_address string, phone_number string, dnc string"
    signups = table(
        schema,
        ("a@mail.example", "0555010001", ""),
        ("b@mail.example", "0555010002", ""),
    )
    opt_outs = ("a@mail.example", "0555010001", "", "True"), (
        " B@mail.example",
        "",
        None,
        "False",
    )
    postal = table(f"{schema}, donotcall string", *opt_outs)
    permissions = compliance.apply_suppression_lists(signups, [signups, postal]).select(
        "email_address", "may_email", "may_call"
    )
    assert rows(permissions) == [
        ("a@mail.example", True, False),
        ("b@mail.example", False, True),
    ]


def test_geofence_crosses_antimeridian_and_excludes_out_of_range_coordinates(table):
    records = [
        ("0555010001", 0.0, -179.9, ""),
        ("0555010002", 0.0, 180.1, ""),
        ("0555010003", 0.0, 179.9, ""),
    ]
    records.append(("0555010003", None, None, "Y"))
    phones = table(
        "phone_number string, latitude double, longitude double, dnc string", *records
    )
    audience = segments.phones_in_geofences(phones, [Fence.parse("pacific,0,179.9,25")])
    assert rows(audience) == [
        ("pacific", "0555010001", pytest.approx(22.239, abs=0.001))
    ]


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_estimated_reach_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = (
        Path(jobs.__file__)
        .with_name("unique_reach_exact.sql")
        .read_text(encoding="utf-8")
    )
    exact_rows = sorted(connect_duckdb(data_dir).sql(sql).fetchall())
    for estimated, exact in zip(
        rows(jobs.unique_reach_approx(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=3)
