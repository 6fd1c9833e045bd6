"""Jobs that size and select audiences for campaigns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from listwright.functions import contacts, defects, demographics
from listwright.functions.ratios import pct
from listwright.operators import compliance, lookups, segments, verification
from listwright.operators.joins import apply_join_hint
from listwright.operators.segments import Fence
from listwright.operators.shape import Tables, select_and_union, union_tables
from listwright.sources.contact_tables import (
    BUSINESS_LISTS,
    CONSUMER_LISTS,
    EMAIL_LISTS,
    PROFILES,
    SNAPSHOT_DAY,
    load,
    load_all,
    table_path,
)
from listwright.sources.tables import create_table, scan_table
from listwright.sources.workspace import output_folder

# The states with the most email contacts.
TOP_STATES = ("CA", "FL", "TX", "NY", "IL", "PA", "OH", "MI", "GA", "NJ")
EXTRACT_COLUMNS = (
    "record_id",
    "email_address",
    "first_name",
    "last_name",
    "city",
    "state",
    "zip5",
)
SENIORITY_LEVELS = ("C-Level", "VP", "Director", "Manager", "Staff")
# Required columns for each channel. Only the postal list has mailable addresses.
CHANNELS = {
    "email": ["email_address"],
    "phone": ["phone_number"],
    "dual": ["email_address", "phone_number"],
    "post": ["postal_id", "address"],
    "fax": ["fax_number"],
}
CAMPAIGN_FENCES = (
    Fence("west", 36, -119, 250),
    Fence("east", 41, -75, 250),
    Fence("capital", 39, -77, 250),
)


def regional_contact_extract(
    spark: SparkSession,
    data_dir: str,
    table: str = "consumer_emails",
    columns: Sequence[str] = EXTRACT_COLUMNS,
    where: str | Column | None = None,
) -> DataFrame:
    """Extract selected columns and rows from a table, defaulting to contactable email sign-ups in the top states."""
    if where is None:
        where = col("state").isin(*TOP_STATES) & contacts.is_allowed()
    return scan_table(spark, table_path(data_dir, table), columns, where)


def compliant_postal_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the postal contacts whose own compliance flags allow contact."""
    contactable_df = compliance.filter_contactable(
        load(spark, data_dir, "postal_consumers")
    )
    has_email = defects.is_filled("email_address").alias("has_email")
    return contactable_df.select(
        "postal_id",
        "first_name",
        "last_name",
        "state",
        "phone_number",
        "email_address",
        has_email,
    )


def cross_table_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows in the main email list whose email address or phone number is suppressed by any consumer list."""
    tables = load_all(spark, data_dir, *CONSUMER_LISTS)
    signups = tables["consumer_emails"].select(
        "record_id", "email_address", "phone_number"
    )
    return compliance.apply_suppression_lists(signups, tables.values())


def fax_send_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated list of contactable fax numbers, each with a phone number for the follow-up call."""
    send_list_df = compliance.build_fax_send_list(load(spark, data_dir, "fax_contacts"))
    return create_table(send_list_df, f"{output_folder(spark, output)}/fax_send_list")


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contactable records for each channel, per list and overall, before deduplication."""
    tables = load_all(
        spark,
        data_dir,
        *CONSUMER_LISTS,
        *BUSINESS_LISTS,
        "seniority_contacts",
        "fax_contacts",
    )
    coverage = {
        f"{channel}_pct": pct(f"{channel}_rows", "total_rows")
        for channel in ("email", "phone")
    }
    return segments.channel_reach(tables, CHANNELS).withColumns(coverage)


def _filter_contactable(tables: Tables) -> Tables:
    return {
        name: compliance.filter_contactable(df, compliance.get_compliance_flags(df))
        for name, df in tables.items()
    }


def unique_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contactable emails and phone numbers in the consumer lists, by state and overall."""
    tables = load_all(spark, data_dir, *CONSUMER_LISTS)
    contactable_df = select_and_union(
        _filter_contactable(tables),
        contacts.state_code().alias("state"),
        "email_address",
        "phone_number",
    )
    distinct_columns = {
        "unique_emails": contacts.normalize_email(),
        "unique_phones": contacts.usable_phone_or_null(),
    }
    return segments.approximate_reach(contactable_df, "state", distinct_columns)


def revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts per company size band, from small to enterprise, in both business tables."""
    return segments.segment_bands(
        load_all(spark, data_dir, *BUSINESS_LISTS), demographics.company_band()
    )


def age_cohorts(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count contacts per age cohort in the tables with birth dates, treating placeholder dates as unknown."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS, PROFILES)
    return segments.segment_bands(
        tables, demographics.age_cohort(today=today), "cohort"
    )


def income_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts per household income bracket in the tables with incomes, treating overflows as unknown."""
    tables = load_all(spark, data_dir, "consumer_phones", PROFILES)
    return segments.segment_bands(tables, demographics.income_bracket(), "bracket")


def industry_divisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contactable records per industry division, treating malformed codes as unknown."""
    tables = load_all(
        spark, data_dir, "business_contacts", "seniority_contacts", "fax_contacts"
    )
    return segments.segment_bands(
        _filter_contactable(tables), demographics.industry_division(), "division"
    )


def segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts, and those reachable by both email and phone, by seniority and by home ownership."""
    seniority_df, postal_df = load_all(
        spark, data_dir, "seniority_contacts", "postal_consumers"
    ).values()
    has_email_and_phone = defects.is_filled("email_address") & defects.is_filled(
        "phone_number"
    )
    is_call_allowed = contacts.is_allowed(contacts.CALL_ALLOWED)
    sizes_by_attribute = {
        "seniority": segments.segment_sizes(
            seniority_df, "title_level", SENIORITY_LEVELS, has_email_and_phone
        ),
        "home_ownership": segments.segment_sizes(
            postal_df,
            "home_owner_flag",
            ["H", "R"],
            has_email_and_phone & is_call_allowed,
        ),
    }
    return union_tables(sizes_by_attribute, "attribute")


def audience_counts(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Count email recipients for each combination of state, age cohort and home ownership."""
    signups = select_and_union(
        load_all(spark, data_dir, *EMAIL_LISTS),
        "email_address",
        "dnc",
        "state",
        "date_of_birth",
        "ownrent",
    )
    email = contacts.normalize_email()
    tenure = demographics.standardize_code("ownrent", demographics.TENURE_SPELLINGS)
    dimensions = {
        "state": contacts.state_code(),
        "cohort": demographics.age_cohort(today=today),
        "tenure": when(tenure == "O", "own").when(tenure == "R", "rent"),
    }
    return segments.recipient_cube(
        signups.filter(contacts.is_allowed() & (email != "")), email, dimensions
    )


def executive_account_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies with a working mail server and reachable C-level executives, including company size."""
    tables = load_all(
        spark, data_dir, "seniority_contacts", "verified_domains", "business_contacts"
    )
    seniority_df, domain_checks, business_df = tables.values()
    email = contacts.normalize_email()
    accounts = (
        seniority_df.filter(
            (col("title_level") == "C-Level")
            & contacts.is_usable_phone()
            & (email != "")
        )
        .groupBy("domain")
        .agg(count_distinct(email).alias("executives"))
    )
    valid_mx_lookup = verification.domain_lookup(
        domain_checks.filter(col("mx_valid") == 1)
    )
    company_sizes = business_df.groupBy("domain").agg(
        count("*").alias("business_rows"),
        F.max(demographics.valid_revenue_or_null()).alias("annual_revenue"),
    )
    verified_accounts = lookups.filter_by_lookup(accounts, valid_mx_lookup, "domain")
    return verified_accounts.join(
        apply_join_hint(company_sizes), "domain", "left"
    ).fillna({"business_rows": 0})


def geofence_sms_audience(
    spark: SparkSession, data_dir: str, fences: Sequence[Fence] = CAMPAIGN_FENCES
) -> DataFrame:
    """List the phone numbers eligible for SMS within each campaign geofence."""
    return segments.phones_in_geofences(
        load(spark, data_dir, "consumer_phones"), fences
    )


def premium_campaign_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply compliance filters, then write call lists for the high net worth, card holder and home owner segments."""
    required_columns = [
        "postal_id",
        "first_name",
        "last_name",
        "zip5",
        "phone_number",
        *contacts.CALL_ALLOWED,
    ]
    postal_df = load(spark, data_dir, "postal_consumers").select(*required_columns)
    premium_segments = {
        "high_net_worth": col("net_worth_segment").isin("G", "H", "I"),
        "card_holder": col("credit_card") == "Y",
        "home_owner": col("home_owner_flag") == "H",
    }
    callable_df = compliance.get_callable_contacts(postal_df)
    members = segments.profile_segments(
        callable_df,
        load(spark, data_dir, PROFILES),
        premium_segments,
        keys_like=postal_df,
    )
    audiences = members.groupBy("segment", "phone_number").agg(
        F.min("postal_id").alias("postal_id")
    )
    return create_table(
        audiences,
        f"{output_folder(spark, output)}/premium_audiences",
        partition_by=["segment"],
    )
