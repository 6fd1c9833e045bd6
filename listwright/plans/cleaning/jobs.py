"""Cleaning jobs. Each writes a new table and its audit, leaving the raw table unchanged.

With `dry_run`, a job writes nothing and returns the number of rows each rule would affect.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listwright.audit import require, require_rows
from listwright.functions import defects, values
from listwright.functions.ratios import pct
from listwright.operators import cleaning, identity, locations
from listwright.operators.cleaning import CleaningResult
from listwright.operators.rules import Rule
from listwright.operators.shape import union_tables
from listwright.plans.cleaning import rulebooks
from listwright.session import run_concurrently
from listwright.sources.contact_tables import (
    CONSUMER_LISTS,
    PROFILES,
    SCHEMAS,
    SNAPSHOT_DAY,
    load,
    load_as_stored,
)
from listwright.sources.tables import create_table, read_table
from listwright.sources.workspace import output_folder

log = logging.getLogger(__name__)


def _clean(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    rules: Sequence[Rule],
) -> CleaningResult:
    path = f"{output_folder(spark, output)}/{name}"
    result = cleaning.clean_with_audit(
        load_as_stored(spark, data_dir, name), rules, path
    )
    return CleaningResult(result.table, create_table(result.audit, f"{path}_audit"))


def _run_default_plan(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    name: str,
    dry_run: bool,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    plan = rulebooks.for_table(name, today)
    if dry_run:
        return cleaning_dry_run(spark, data_dir, name, plan)
    return _clean(spark, data_dir, output, name, plan).table


def cleaning_dry_run(
    spark: SparkSession,
    data_dir: str,
    table: str = "business_contacts",
    rules: Sequence[Rule] | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Count the rows each rule in a plan would affect, without writing anything.

    If `rules` is omitted, use the table's default plan, or the proposed strict plan for the main business table.
    """
    if rules is None:
        strict = table == "business_contacts"
        rules = (
            rulebooks.proposed_business_rules()
            if strict
            else rulebooks.for_table(table, today)
        )
    return cleaning.dry_run(load(spark, data_dir, table), rules)


def run_cleaning_plan(
    spark: SparkSession,
    table: str,
    rules: Sequence[Rule],
    output: str | None = None,
    dry_run: bool = True,
) -> DataFrame:
    """Preview custom rules on a table given by path or catalog name, or apply them if `dry_run` is false.

    Applying the rules writes `cleaned` and `audit` under `output`. The job fails if the affected rows differ
    from the dry run, any defects remain, or rows are lost other than through a delete rule.
    """
    df = read_table(spark, table)
    if dry_run:
        return cleaning.dry_run(df, rules)
    output_dir = output_folder(spark, output)
    result = cleaning.clean_with_audit(
        df, rules, f"{output_dir}/cleaned", watch_write=True
    )
    create_table(result.audit, f"{output_dir}/audit")
    return result.table


def placeholder_cleanup_audit(
    spark: SparkSession, data_dir: str, output: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Clear the most common placeholder in each of three tables sequentially, reporting before and after counts.

    With `dry_run`, only count the rows each rule would affect.
    """
    plan = rulebooks.placeholder_rules()
    if dry_run:
        return union_tables(
            {
                name: cleaning_dry_run(spark, data_dir, name, [rule])
                for name, rule in plan.items()
            }
        )
    output_dir = output_folder(spark, output)
    audits = union_tables(
        {
            name: _clean(spark, data_dir, output_dir, name, [rule]).audit
            for name, rule in plan.items()
        }
    )
    before_cols = [
        "rows_before",
        "affected_before",
        pct("affected_before", "rows_before").alias("affected_pct"),
    ]
    after_cols = ["rows_after", "affected_after", "blank_after"]
    return audits.select(
        col("label").alias("rule_name"), "table_name", *before_cols, *after_cols
    )


def clean_consumer_emails(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
    dry_run: bool = False,
) -> DataFrame:
    """Clear numeric names and addresses, malformed phones, junk counties and future dates in the main email list."""
    return _run_default_plan(spark, data_dir, output, "consumer_emails", dry_run, today)


def clean_supplemental_emails(
    spark: SparkSession, data_dir: str, output: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Clear placeholder birth dates, invalid codes and leaked header values in the supplemental email list."""
    return _run_default_plan(spark, data_dir, output, "consumer_emails_supp", dry_run)


def clean_business_contacts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dry_run: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Reset invalid company sizes in the main business table and clear invalid SIC codes after logging a preview.

    `strict` runs the plan that `cleaning_dry_run` previews, which also deletes rows with no email address.
    """
    name = "business_contacts"
    plan = (
        rulebooks.proposed_business_rules()
        if strict
        else rulebooks.for_table(name, SNAPSHOT_DAY)
    )
    if dry_run:
        return cleaning_dry_run(spark, data_dir, name, plan)
    for row in cleaning_dry_run(
        spark, data_dir, name, [rulebooks.industry_code_rule()]
    ).collect():
        log.info(
            "preview: %s would touch %d of %d rows",
            row.label,
            row.affected_rows,
            row.rows_seen,
        )
    return _clean(spark, data_dir, output, name, plan).table


def clean_supplemental_business(
    spark: SparkSession, data_dir: str, output: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Clear overflowed values, junk tokens and misplaced phone numbers in the multi-vendor business table."""
    return _run_default_plan(spark, data_dir, output, "business_contacts_supp", dry_run)


def clean_seniority_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Clear misplaced and invalid URLs, numeric counties and invalid SIC codes in the professional profiles."""
    return _run_default_plan(spark, data_dir, output, "seniority_contacts", dry_run)


def clean_phone_versions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
    dry_run: bool = False,
) -> DataFrame:
    """Clean both phone list versions with the same rules, and also clear malformed numbers in the old version."""
    output_dir = None if dry_run else output_folder(spark, output)
    tables_by_version = {"current": "consumer_phones", "old": "consumer_phones_v0"}

    def clean_version(version: str) -> DataFrame:
        return _run_default_plan(
            spark, data_dir, output_dir, tables_by_version[version], dry_run, today
        )

    return union_tables(
        run_concurrently(spark, clean_version, tables_by_version), "list_version"
    )


def clean_enrichment_reference(
    spark: SparkSession, data_dir: str, output: str | None = None, dry_run: bool = False
) -> DataFrame:
    """Delete corrupt rows from the third-party profiles and clear values that distort joins and segmentation.

    All columns are written, but only the identifying columns and those checked by the rules are returned.
    """
    result = _run_default_plan(spark, data_dir, output, PROFILES, dry_run)
    if dry_run:
        return result
    person_cols = ["person_id", "first_name", "last_name", "gender"]
    return result.select(
        *person_cols,
        "city",
        "zip5",
        "phone_number",
        "net_worth_segment",
        "ethnic_code",
        "latitude",
    )


def rebuild_consumer_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the main email list with cleaned sort keys, sorted by state, city and record ID."""
    return cleaning.rebuild_table(
        load(spark, data_dir, "consumer_emails"),
        rulebooks.consumer_email_sort_key_rules(),
        f"{output_folder(spark, output)}/consumer_emails",
        sort_by=["state", "city", "record_id"],
        schema=SCHEMAS["consumer_emails"],
    )


def rebuild_enrichment_reference(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the third-party profiles with materialized identity columns, sorted by state and join key."""
    table = cleaning.rebuild_table(
        load_as_stored(spark, data_dir, PROFILES),
        rulebooks.profile_sort_key_rules(),
        f"{output_folder(spark, output)}/{PROFILES}",
        sort_by=["state", "join_key"],
        derived=identity.identity_columns(),
    )
    return table.select(
        "person_id", "state", "date_of_birth", *identity.IDENTITY_PARTS, "join_key"
    )


def standardize_demographics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Write every consumer table with standardized birth date, gender and home ownership values."""
    output_dir = output_folder(spark, output)

    def standardize(name: str) -> DataFrame:
        standardized = cleaning.standardize_demographics(
            load_as_stored(spark, data_dir, name), today
        )
        table = create_table(standardized, f"{output_dir}/{name}")
        return table.select(
            table[0].cast("string").alias("source_id"),
            "date_of_birth",
            "gender",
            "ownrent",
        )

    return union_tables(
        run_concurrently(spark, standardize, [*CONSUMER_LISTS, PROFILES])
    )


def repair_phone_coordinates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the phone list with invalid and missing coordinates imputed from the ZIP centroid."""
    path = f"{output_folder(spark, output)}/consumer_phones"
    table = create_table(
        locations.repair_coordinates(
            load_as_stored(spark, data_dir, "consumer_phones")
        ),
        path,
    )
    out_of_bounds_count = table.filter(
        defects.any_out_of_bounds(values.COORDINATE_BOUNDS)
    ).count()
    require(
        out_of_bounds_count == 0,
        f"{path} still has {out_of_bounds_count} impossible coordinates",
    )
    return table.select("phone_id", "zip5", "latitude", "longitude", "status")


def repair_seniority_zips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the professional profiles with placeholder ZIPs set to the company's ZIP in the same state, or cleared."""
    profiles = load_as_stored(spark, data_dir, "seniority_contacts")
    companies = load(spark, data_dir, "business_contacts")
    path = f"{output_folder(spark, output)}/seniority_contacts"
    table = create_table(locations.repair_placeholder_zips(profiles, companies), path)
    require_rows(path, table.count(), profiles.count())
    return table.select("profile_id", "domain", "state", "zip5", "status")
