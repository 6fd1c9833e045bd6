"""Tests that dry runs match actual runs of the same cleaning plan. All contact details are synthetic."""

import pytest
from pyspark.sql.functions import col, udf

from listwright.audit import AuditError
from listwright.operators import cleaning, identity, rules
from listwright.plans.cleaning import jobs
from listwright.plans.profiling.jobs import quality_checklist_run
from listwright.sources.tables import create_table
from tests.comparison import rows

CLEANING_JOBS = [job for name, job in vars(jobs).items() if name.startswith("clean_")]


@pytest.mark.parametrize("job", CLEANING_JOBS, ids=lambda job: job.__name__)
def test_dry_run_writes_nothing_and_matches_audit(spark, awkward_dir, tmp_path, job):
    preview = rows(
        job(spark, awkward_dir, str(tmp_path), dry_run=True).select(
            "rule_no", "label", "affected_rows"
        )
    )
    assert not list(tmp_path.iterdir())
    job(spark, awkward_dir, str(tmp_path))
    assert (
        rows(
            spark.read.parquet(f"{tmp_path}/*_audit").select(
                "rule_no", "label", "affected_before"
            )
        )
        == preview
    )


def test_dry_run_defaults_to_table_cleaning_plan(spark, awkward_dir):
    strict_preview = jobs.clean_business_contacts(
        spark, awkward_dir, dry_run=True, strict=True
    )
    assert rows(jobs.cleaning_dry_run(spark, awkward_dir)) == rows(strict_preview)
    seniority_preview = jobs.clean_seniority_contacts(spark, awkward_dir, dry_run=True)
    assert rows(
        jobs.cleaning_dry_run(spark, awkward_dir, "seniority_contacts")
    ) == rows(seniority_preview)
    with pytest.raises(ValueError, match="no standing plan"):
        jobs.cleaning_dry_run(spark, awkward_dir, "fax_contacts")


def test_empty_plan_is_noop(spark, table, awkward_dir, tmp_path):
    assert jobs.cleaning_dry_run(spark, awkward_dir, rules=[]).isEmpty()
    assert quality_checklist_run(spark, awkward_dir, checklist={}).isEmpty()
    stored = create_table(table("v string", "NA", None), f"{tmp_path}/table")
    assert rows(
        jobs.run_cleaning_plan(spark, f"{tmp_path}/table", [], dry_run=False)
    ) == rows(stored)


def test_clearing_name_recomputes_identity_columns(spark, table, tmp_path):
    people = table(
        "first_name string, last_name string, zip5 string",
        ("123", "Lee", "01234"),
        ("Ann", "Lee", "01234"),
    )
    create_table(identity.with_identity(people), f"{tmp_path}/people")
    rule = rules.clear_numeric_text("first_name")
    cleaned = jobs.run_cleaning_plan(spark, f"{tmp_path}/people", [rule], dry_run=False)
    assert rows(cleaned) == rows(identity.with_identity(rule(people)))
    assert rows(identity.filter_matchable(cleaned).select("first_name")) == [("Ann",)]


def test_audit_fails_when_write_differs_from_preview(spark, tmp_path):
    target = tmp_path / "cleaned"
    is_writing = udf(lambda _: target.exists(), "boolean")
    nondeterministic_rule = rules.Rule(
        "fickle", is_writing("id") & (col("id") > 0), "id", 0
    )
    with pytest.raises(AuditError, match="instead of the previewed"):
        cleaning.clean_with_audit(
            spark.range(5), [nondeterministic_rule], str(target), watch_write=True
        )
