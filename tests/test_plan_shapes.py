"""Tests that physical plans scale to large tables."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import patch

import pytest

from listwright.cli import discover_jobs
from listwright.plans.enrichment import jobs as enrichment_jobs
from listwright.session import configured
from listwright.sources.contact_tables import PROFILES, load


def get_physical_plan(df):
    no_truncation_conf = {
        "spark.sql.maxMetadataStringLength": "99999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with configured(df.sparkSession, no_truncation_conf):
        return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def operator_input_columns(operator_name, df):
    """Return the input columns of each physical plan operator with the given name."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    inputs = re.findall(rf"\) {operator_name}\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


@pytest.fixture
def enriched_postal(spark, awkward_dir, as_if_large):
    """Capture the DataFrame that the national enrichment job passes to `create_table`."""
    with patch.object(
        enrichment_jobs, "create_table", wraps=enrichment_jobs.create_table
    ) as create_table_spy:
        enrichment_jobs.enrich_postal_national(spark, awkward_dir)
    return create_table_spy.call_args.args[0]


def test_extract_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    extract_df = discover_jobs()["regional_contact_extract"](spark, sample_dir)
    plan = get_physical_plan(extract_df)
    assert re.search(r"PushedFilters: \[In\(state.*dnc", plan)
    assert scanned_columns(plan) == [[*extract_df.columns, "dnc"]]


def test_wide_profile_reads_each_column_once(spark, sample_dir):
    scans = scanned_columns(
        get_physical_plan(discover_jobs()["profile_wide_reference"](spark, sample_dir))
    )
    assert sorted(name for scan in scans for name in scan) == sorted(
        load(spark, sample_dir, PROFILES).columns
    )


def test_checklist_scans_each_table_once(spark, sample_dir):
    assert (
        len(
            scanned_columns(
                get_physical_plan(
                    discover_jobs()["quality_checklist_run"](spark, sample_dir)
                )
            )
        )
        == 4
    )


def test_match_rate_reads_only_join_key_columns(spark, sample_dir):
    scans = scanned_columns(
        get_physical_plan(discover_jobs()["match_rate_overall"](spark, sample_dir))
    )
    assert scans == [["first_name", "last_name", "zip5"]] * 2


def test_national_enrichment_shuffles_full_contact_rows_once_without_derived_keys(
    enriched_postal,
):
    contact_shuffles = [
        columns
        for columns in operator_input_columns("Exchange", enriched_postal)
        if "address" in columns
    ]
    assert len(contact_shuffles) == 1
    assert "join_key" not in contact_shuffles[0]


def test_national_enrichment_avoids_sorting_unpacked_rows(enriched_postal):
    # Spark's writer always sorts by a nullable partition column, regardless of the existing row order.
    assert not enriched_postal.schema["state_code"].nullable
    sort_inputs = operator_input_columns(
        "Sort", enriched_postal.sortWithinPartitions("state_code")
    )
    assert sort_inputs and not any("matched" in columns for columns in sort_inputs)


READ_ONLY_JOBS = [
    name
    for name, job in discover_jobs().items()
    if "data_dir" in job.__annotations__ and "output" not in job.__annotations__
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_reports_avoid_cartesian_joins_and_python_stages(spark, sample_dir, name):
    plan = get_physical_plan(discover_jobs()[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD", plan
    )
