"""Declared schemas, storage layout and readers for the contact tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listwright.session import run_concurrently

# Date the tables were extracted. Jobs use it as the default for `today`.
SNAPSHOT_DAY = date(2026, 6, 1)

# Column groups in the third-party profiles table.
WEALTH_ATTRIBUTES = (
    "person_id",
    "net_worth_segment",
    "credit_rating",
    "home_owner_flag",
)
INTERESTS = tuple(f"interest_{number:03}" for number in range(1, 330))

_SIGNUP_SCHEMA = """record_id string, email_address string, first_name string, last_name string, address string,
    city string, county string, state string, zip5 string, phone_number string, gender string, ownrent string,
    date_of_birth date, registration_date date, dnc string"""
_PHONE_LINE_SCHEMA = """phone_id bigint, phone_number string, email_address string, first_name string, last_name string,
    address string, city string, state string, zip5 string, latitude double, longitude double, carrier string,
    gender string, ownrent string, hhincome int, dnc string, uploaded_date date"""

_CONTACT_SCHEMAS = {
    "consumer_emails": f"{_SIGNUP_SCHEMA}, source string, sourced_at timestamp_ntz, loaded_at timestamp_ntz",
    "consumer_emails_supp": f"""{_SIGNUP_SCHEMA}, interest_ids string, main_interest string, sub_interest string,
        sourced_at timestamp_ntz, last_verified_at timestamp_ntz""",
    "consumer_phones": _PHONE_LINE_SCHEMA,
    "consumer_phones_v0": _PHONE_LINE_SCHEMA,
    "postal_consumers": """postal_id bigint, first_name string, last_name string, address string, city string,
        state string, zip5 string, email_address string, phone_number string, home_owner_flag string,
        donotcall string, dnc string""",
    "enrichment_reference": f"""person_id bigint, first_name string, last_name string, address string, city string,
        state string, zip5 string, phone_number string, gender string, date_of_birth date, latitude double,
        longitude double, net_worth_segment string, credit_rating string, home_owner_flag string, credit_card string,
        education string, occupation string, ethnic_code string, hhincome int, mortgage_amount bigint,
        mortgage_date date, {", ".join(f"{interest} string" for interest in INTERESTS)}""",
    "business_contacts": """contact_id bigint, email_address string, domain string, first_name string,
        last_name string, title string, company_name string, phone_number string, city string, state string,
        zip5 string, industry string, sic_code string, annual_revenue bigint, employee_count bigint, dnc string""",
    "business_contacts_supp": """record_id string, source string, email_address string, first_name string,
        last_name string, contact_name string, title string, company_name string, phone_number string,
        address string, state string, industry string, annual_revenue bigint, employee_count bigint, mxcheck int,
        mail_provider string, dnc string, sourced_at timestamp_ntz, last_verified_at timestamp_ntz""",
    "seniority_contacts": """profile_id bigint, first_name string, last_name string, email_address string,
        phone_number string, title_level string, profile_url string, company_name string, domain string,
        industry string, sic_code string, mail_provider string, city string, county_name string, state string,
        zip5 string""",
    "fax_contacts": """record_id string, fax_list string, fax_number string, phone_number string,
        company_name string, sic_code string, state string, latitude double, longitude double, is_valid int,
        dnf int, validated_date date""",
    "verified_domains": """domain string, normalized_name string, city string, phone string, mx_valid int,
        confidence_score float, last_verified_at timestamp_ntz""",
    "crm_customers": """customer_id bigint, company_name string, email_address string, state string,
        is_active boolean, loaded_at timestamp_ntz""",
}
SCHEMAS = _CONTACT_SCHEMAS | {
    "campaign_sends": """send_id bigint, campaign_id bigint, recipient_id bigint, channel string, segment string,
        destination string, sent_date date, cost_cents int, outcome string""",
    "campaign_sales": "sale_id bigint, recipient_id bigint, sale_date date, amount_cents int",
}

CONTACT_TABLES = tuple(_CONTACT_SCHEMAS)
EMAIL_LISTS = ("consumer_emails", "consumer_emails_supp")
CONSUMER_LISTS = (*EMAIL_LISTS, "consumer_phones", "postal_consumers")
BUSINESS_LISTS = ("business_contacts", "business_contacts_supp")
PHONE_VERSIONS = ("consumer_phones_v0", "consumer_phones")
PROFILES = "enrichment_reference"


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple tables with `load` and return them keyed by name."""
    return {name: load(spark, data_dir, name) for name in names}


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must include undeclared columns."""
    return spark.read.parquet(table_path(data_dir, name))


def load_all_as_stored(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables concurrently with `load_as_stored` and return them keyed by name."""
    return run_concurrently(
        spark, lambda name: load_as_stored(spark, data_dir, name), names
    )
