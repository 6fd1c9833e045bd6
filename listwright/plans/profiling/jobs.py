"""Profiling jobs that read the raw tables without modifying them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
)

from listwright.functions import contacts, defects, geo, values
from listwright.functions.columns import null_as_false
from listwright.functions.ratios import pct
from listwright.operators import checks, column_profile, locations, profile
from listwright.operators.checks import Check
from listwright.operators.shape import count_aggregates, apply_per_table, union_tables
from listwright.sources.contact_tables import (
    BUSINESS_LISTS,
    CONSUMER_LISTS,
    CONTACT_TABLES,
    PHONE_VERSIONS,
    PROFILES,
    SNAPSHOT_DAY,
    load,
    load_all,
    load_all_as_stored,
    load_as_stored,
)
from listwright.sources.jdbc import scan_jdbc
from listwright.sources.tables import create_table, literal_table, read_table
from listwright.sources.workspace import output_folder

# Required format by column name, applied across all tables.
FORMATS = {
    "phone_number": values.PHONE_FORMAT,
    "fax_number": values.PHONE_FORMAT,
    "phone": values.PHONE_FORMAT,
    "zip5": values.ZIP_FORMAT,
    "sic_code": values.SIC_FORMAT,
}
CHECKLIST_SCHEMA = "check_name string, table_name string, total_rows bigint, failed_rows bigint, failed_pct double"


def default_checks(today: date) -> dict[str, list[Check]]:
    """Return the data quality checks to run on each raw table before cleaning."""
    return {
        "consumer_emails": [
            checks.check_empty("phone_number").called("empty_phone"),
            checks.check_length("phone_number", 10).called("phone_length"),
            checks.check_placeholder_date("date_of_birth").called("epoch_birth"),
            checks.check_future_dates("registration_date", today).called(
                "future_registration"
            ),
            checks.check_header_leak("city"),
        ],
        "business_contacts": [
            checks.check_pattern("sic_code", values.SIC_FORMAT).called("sic_format"),
            checks.check_overflow("annual_revenue", "employee_count").called(
                "int_overflow"
            ),
        ],
        "consumer_phones": [
            checks.check_range(values.COORDINATE_BOUNDS).called("coordinate_range")
        ],
        PROFILES: [
            checks.check_placeholder("phone_number", [values.ZERO_PHONE]).called(
                "zero_phone"
            ),
            checks.check_negative("latitude").called("negative_latitude"),
            checks.check_header_leak("net_worth_segment", "NET_WORTH").called(
                "net_worth_header"
            ),
        ],
    }


def quality_checklist_run(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    checklist: Mapping[str, Sequence[Check]] | None = None,
) -> DataFrame:
    """Count the rows that fail each check in a checklist, with one scan per table."""
    checklist = default_checks(today) if checklist is None else checklist
    if not any(checklist.values()):
        return literal_table(spark, [], CHECKLIST_SCHEMA)
    return checks.run_checklist(load_all(spark, data_dir, *checklist), checklist)


def profile_all_tables(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the seven profiling checks on every column of every contact table except the wide reference table."""
    tables = load_all_as_stored(
        spark, data_dir, *[name for name in CONTACT_TABLES if name != PROFILES]
    )
    return column_profile.profile_tables(tables, FORMATS, today=today)


def profile_wide_reference(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Run the seven profiling checks on the several hundred columns of the third-party profiles table."""
    profiles = load_as_stored(spark, data_dir, PROFILES)
    return column_profile.profile_table(
        profiles, FORMATS, values.PROFILE_HEADERS, today
    )


def profile_any_table(
    spark: SparkSession, table: str, today: date | None = None
) -> DataFrame:
    """Run the seven profiling checks on a table given by path or catalog name."""
    return column_profile.profile_table(read_table(spark, table), FORMATS, today=today)


def dead_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are unusable for targeting because they are empty, placeholder-only or constant."""
    return column_profile.find_uninformative_columns(
        load_all_as_stored(spark, data_dir, *CONTACT_TABLES)
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables with their sizes and the grand total."""
    return profile.table_inventory(load_all_as_stored(spark, data_dir, *CONTACT_TABLES))


def fill_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column fill rates for each business contact vendor, largest first."""
    columns = {
        "phone": "phone_number",
        "company_name": "company_name",
        "industry": "industry",
    }
    return profile.fill_rate_by_source(
        load(spark, data_dir, "business_contacts_supp"), "source", columns
    )


def deliverability_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report email deliverability for each business contact vendor."""
    is_usable = null_as_false(contacts.is_usable_email())
    mx_result = col("mxcheck")
    conditions = {
        "unusable_rows": ~is_usable,
        "unchecked_rows": is_usable
        & ~null_as_false(mx_result.isin(values.MX_DOUBTFUL, values.MX_DELIVERABLE)),
        "doubtful_rows": is_usable & (mx_result == values.MX_DOUBTFUL),
        "deliverable_rows": is_usable & (mx_result == values.MX_DELIVERABLE),
    }
    grouped = load(spark, data_dir, "business_contacts_supp").groupBy(
        defects.null_as_empty("source").alias("source")
    )
    return grouped.agg(*count_aggregates(conditions)).withColumn(
        "deliverable_pct", pct("deliverable_rows", "total_rows")
    )


def _load_columns(
    spark: SparkSession, data_dir: str, columns: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    return {
        name: load(spark, data_dir, name).select(*column_names)
        for name, column_names in columns.items()
    }


def top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequent states, carriers, industries, mail providers and MX check results."""
    columns = {
        "consumer_emails": ["state"],
        "consumer_phones": ["carrier"],
        "seniority_contacts": ["industry", "mail_provider"],
        "business_contacts_supp": ["industry", "mail_provider", "mxcheck"],
    }
    return profile.value_distribution(_load_columns(spark, data_dir, columns), k)


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of revenue, employee count and income to help choose thresholds and bins."""
    columns = dict.fromkeys(BUSINESS_LISTS, ["annual_revenue", "employee_count"])
    columns |= dict.fromkeys(["consumer_phones", PROFILES], ["hhincome"])
    return profile.amount_quantiles(
        _load_columns(spark, data_dir, columns), [1, 25, 50, 75, 99]
    )


def placeholder_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unknown placeholders by finding frequent values in columns that should be nearly unique."""
    high_cardinality = ("email_address", "phone_number", "address", "date_of_birth")
    tables = load_all(spark, data_dir, *CONSUMER_LISTS, PROFILES)
    return profile.frequent_values(
        {
            name: df.select(
                *[column for column in high_cardinality if column in df.columns]
            )
            for name, df in tables.items()
        }
    )


def coordinate_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's min and max coordinates and count out-of-range, missing and suspicious values."""
    conditions = {
        "out_of_range_rows": defects.any_out_of_bounds(values.COORDINATE_BOUNDS),
        "missing_rows": isnull("latitude") | isnull("longitude"),
        "negative_latitude_rows": col("latitude") < 0,
        "zero_rows": geo.is_origin(),
    }
    tables = load_all(spark, data_dir, *PHONE_VERSIONS, PROFILES, "fax_contacts")
    return apply_per_table(
        tables,
        profile.profile_min_max,
        {"lat": "latitude", "lon": "longitude"},
        conditions,
    )


def record_freshness(
    spark: SparkSession,
    data_dir: str,
    today: date = SNAPSHOT_DAY,
    max_age_days: int = 90,
) -> DataFrame:
    """Count each table's fresh, stale, future-dated and undated records."""
    date_columns = {
        "consumer_emails": "sourced_at",
        "consumer_emails_supp": "last_verified_at",
        "business_contacts_supp": "last_verified_at",
        "fax_contacts": "validated_date",
        "verified_domains": "last_verified_at",
    }
    tables = load_all(spark, data_dir, *date_columns)
    return union_tables(
        {
            name: profile.profile_freshness(df, date_columns[name], today, max_age_days)
            for name, df in tables.items()
        }
    )


def defects_across_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defects common to multiple tables, per table and overall."""
    shared_checks = [
        checks.check_placeholder_date("date_of_birth").called("epoch_birth"),
        checks.check_placeholder("zip5", [values.ZERO_ZIP]).called("zero_zip"),
        checks.check_placeholder("phone_number", values.PLACEHOLDER_PHONES).called(
            "placeholder_phone"
        ),
        checks.check_numeric_text("state").called("numeric_state"),
    ]
    tables = load_all(
        spark,
        data_dir,
        *CONSUMER_LISTS,
        PROFILES,
        *BUSINESS_LISTS,
        "seniority_contacts",
        "fax_contacts",
    )
    return checks.count_defects_across_tables(tables, shared_checks)


def true_contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each list's phone and email coverage comes from placeholders and malformed values."""
    return profile.contact_coverage(
        load_all(
            spark, data_dir, *CONSUMER_LISTS, *BUSINESS_LISTS, "seniority_contacts"
        )
    )


def zip_placeholder_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placeholder ZIPs in professional profiles by state, and how many the company ZIP could backfill."""
    tables = load_all(spark, data_dir, "seniority_contacts", "business_contacts")
    return locations.placeholder_zip_scope(*tables.values())


def fax_asset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable rows and defects, per fax list and overall."""
    conditions = {
        "usable_rows": contacts.is_allowed(contacts.FAX_ALLOWED),
        "sic_coded_rows": defects.is_full_match("sic_code", values.SIC_FORMAT),
        "phone_rows": defects.is_filled("phone_number"),
        "empty_company_rows": defects.is_blank("company_name"),
        "hex_rows": checks.check_hex_artifacts("company_name").fails,
    }
    agg_exprs = [
        *count_aggregates(conditions),
        (count("*") - count_distinct("record_id")).alias("duplicate_rows"),
        count_if(defects.any_out_of_bounds(values.COORDINATE_BOUNDS)).alias(
            "bad_coordinate_rows"
        ),
    ]
    fax_df = load(spark, data_dir, "fax_contacts")
    return (
        fax_df.groupBy("fax_list")
        .agg(*agg_exprs)
        .union(fax_df.agg(lit(values.ALL), *agg_exprs))
    )


def vendor_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a vendor's invalid phone rate is well above its historical baseline."""
    signups = load(spark, data_dir, "consumer_emails")
    drift_df = profile.defect_drift(
        signups, "source", "loaded_at", contacts.is_invalid_phone()
    )
    return drift_df.withColumnsRenamed(
        {"defect_rows": "bad_phone_rows", "defect_pct": "bad_phone_pct"}
    )


def sort_key_defects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Write the main email list with its serving sort key and report which defects would require a rebuild."""
    path = f"{output_folder(spark, output)}/consumer_emails"
    signups = load_as_stored(spark, data_dir, "consumer_emails")
    create_table(
        signups, path, sort_by=["state", "city", "date_of_birth"], if_not_exists=True
    )
    column_checks = [
        *map(checks.check_numeric_text, ["state", "first_name", "last_name"]),
        *map(checks.check_header_leak, ["city", "address", "county"]),
        checks.check_placeholder_date("date_of_birth"),
        checks.check_future_dates("registration_date", today),
        checks.check_pattern("phone_number", values.PHONE_FORMAT),
    ]
    return checks.count_key_column_defects(spark, path, column_checks)


def profile_crm_database(
    spark: SparkSession, url: str, tables: Sequence[str], split_by: str | None = None
) -> DataFrame:
    """Profile customer tables over JDBC and flag those that are empty or contain only a single test load."""
    conditions = {
        "active_rows": col("is_active"),
        "blank_email_rows": defects.is_blank("email_address"),
    }
    agg_exprs = [
        *count_aggregates(conditions),
        count_distinct(nullif("company_name", lit(""))).alias("distinct_companies"),
        count_distinct("loaded_at").alias("load_times"),
        F.max("loaded_at").alias("last_loaded_at"),
    ]
    stats_df = apply_per_table(
        {name: scan_jdbc(spark, url, name, split_by) for name in tables},
        DataFrame.agg,
        *agg_exprs,
    )
    return stats_df.withColumns(
        {"is_empty": col("total_rows") == 0, "single_load": col("load_times") == 1}
    )
