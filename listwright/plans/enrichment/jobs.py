"""Jobs that enrich contacts with third-party profiles, measure match rates and predict missing attributes."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    right,
)

from listwright.audit import require_rows
from listwright.functions import contacts, defects, demographics, values
from listwright.functions.ratios import as_bigint
from listwright.operators import classifiers, enrichment, identity, near_names, profile
from listwright.operators.joins import repartition_for_write
from listwright.operators.shape import select_and_union
from listwright.session import run_concurrently
from listwright.sources.catalog import create_bucketed_table
from listwright.sources.contact_tables import (
    INTERESTS,
    PROFILES,
    SNAPSHOT_DAY,
    WEALTH_ATTRIBUTES,
    load,
    load_all,
)
from listwright.sources.tables import create_table, literal_table, read_table
from listwright.sources.workspace import output_folder, stage

log = logging.getLogger(__name__)

ENRICHED_LISTS = ("consumer_phones", "consumer_emails_supp", "postal_consumers")
HOUSEHOLD_ATTRIBUTES = (
    "credit_card",
    "mortgage_amount",
    "mortgage_date",
    "education",
    "occupation",
)


def _load_with_profiles(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, name), load(spark, data_dir, PROFILES)


def _load_enrichment_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_and_union(
        load_all(spark, data_dir, *ENRICHED_LISTS),
        "first_name",
        "last_name",
        "zip5",
        "state",
    )


def store_by_identity(
    spark: SparkSession, source: str, name: str, path: str, buckets: int
) -> DataFrame:
    """Add identity columns to a table of people and save it as a catalog table bucketed by those columns.

    Useful for profiles that are joined repeatedly: tables with the same bucket count are enriched
    without normalization or a shuffle, unless a skewed join key requires salting.
    """
    keyed = identity.with_identity(read_table(spark, source))
    # Use the same bucket ID as Spark so that each task writes to only a few buckets.
    bucketed = keyed.withColumn(
        "_bucket", pmod(F.hash(*identity.IDENTITY), lit(buckets))
    )
    return create_bucketed_table(
        repartition_for_write(bucketed, "_bucket").drop("_bucket"),
        name,
        path,
        identity.IDENTITY,
        buckets,
    )


def join_key_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false matches that placeholders would cause in a join on phone number or ZIP."""
    signups, profiles = _load_with_profiles(spark, data_dir, "consumer_emails")
    report = enrichment.key_contamination(
        profiles, signups, enrichment.JOIN_PLACEHOLDERS
    )
    return report.withColumn("false_pairs", as_bigint("false_pairs"))


def enrich_phone_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the phone contacts that match a profile, enriched with net worth, credit rating and home ownership.

    Reports invalid join keys in both tables before the join and match rates after it. Each raw table is
    scanned once to stage its normalized keys and required columns. Match rates are computed from the join output.
    """
    output_dir = output_folder(spark, output)
    output_cols = ["phone_id", "email_address", "state"]
    required_cols = {
        "consumer_phones": [
            *output_cols,
            "phone_number",
            monotonically_increasing_id().alias("contact_row"),
        ],
        PROFILES: WEALTH_ATTRIBUTES,
    }

    def stage_with_identity(name: str) -> DataFrame:
        table = identity.with_identity(load(spark, data_dir, name))
        return stage(table.select(*identity.IDENTITY, *required_cols[name]), name)

    tables = run_concurrently(spark, stage_with_identity, required_cols)
    phones, profiles = tables.values()
    create_table(enrichment.identity_defects(tables), f"{output_dir}/key_defects")
    joined = enrichment.enrich(phones, profiles, WEALTH_ATTRIBUTES).drop(
        *identity.IDENTITY
    )
    enriched = create_table(joined, f"{output_dir}/enriched_phones")
    rates = create_table(
        enrichment.match_rate_from_enriched(phones, enriched, "contact_row"),
        f"{output_dir}/match_rate_by_state",
    )
    create_table(enrichment.pooled_match_rate(rates), f"{output_dir}/match_rate")
    return enriched.select(*output_cols, *WEALTH_ATTRIBUTES)


def enrich_postal_national(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every postal contact with its best matching profile, if any, partitioned by state code.

    Rows with a malformed state share one partition. The original `state` column is left unchanged.
    """
    postal, profiles = _load_with_profiles(spark, data_dir, "postal_consumers")
    postal = postal.withColumn("state_code", contacts.state_code())
    profiles = profiles.withColumns(
        {
            "interest_count": enrichment.flag_count(INTERESTS),
            "profile_home_owner_flag": col("home_owner_flag"),
        }
    )
    summary_cols = [
        "person_id",
        "net_worth_segment",
        "credit_rating",
        "hhincome",
        "interest_count",
    ]
    best_profiles = enrichment.select_best_profiles(
        profiles,
        [*summary_cols, "profile_home_owner_flag", *HOUSEHOLD_ATTRIBUTES, *INTERESTS],
    )
    enriched = enrichment.enrich_for_partitioned_write(
        postal, best_profiles, "state_code"
    )
    flattened = enriched.select(
        *postal.columns, isnotnull("profile").alias("matched"), "profile.*"
    )

    path = f"{output_folder(spark, output)}/enriched_postal"
    table = create_table(flattened, path, partition_by=["state_code"])
    require_rows(path, table.count(), postal.count())
    return table.select("postal_id", "state", "matched", *summary_cols)


def enrich_with_phone_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the supplemental email list to profiles on name and ZIP, falling back to phone number."""
    signups, profiles = _load_with_profiles(spark, data_dir, "consumer_emails_supp")
    keys = ["first_name", "last_name", "zip5", "phone_number"]
    attributes = ["person_id", "net_worth_segment"]
    return enrichment.enrich_with_fallback(
        signups.select("record_id", *keys), profiles, attributes
    ).drop(*keys)


def match_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the profile match rate of the phone list, both by joined rows and by contacts."""
    return enrichment.match_rate(
        *_load_with_profiles(spark, data_dir, "consumer_phones")
    )


def match_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by match rate within each list, to show where profiles are worth purchasing."""
    contacts_df = _load_enrichment_inputs(spark, data_dir)
    profiles = load(spark, data_dir, PROFILES)
    rates = enrichment.match_rate_by(
        contacts_df, profiles, "state", within=["table_name"]
    )
    return rates.select(
        "table_name",
        "state",
        "total_records",
        "matched_records",
        "match_rate_pct",
        "state_rank",
    )


def match_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize enrichment per list: match rates, best and worst states, and projected profile count."""
    contacts_df = _load_enrichment_inputs(spark, data_dir)
    profiles = load(spark, data_dir, PROFILES)
    summary = enrichment.match_rate_summary(contacts_df, profiles, "table_name")
    table_names_df = literal_table(
        spark, [[name] for name in ENRICHED_LISTS], "table_name string"
    )
    return table_names_df.join(summary, "table_name", "left")


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count phone contacts with no matching profile by state and reason."""
    return enrichment.unmatched_reasons(
        *_load_with_profiles(spark, data_dir, "consumer_phones")
    )


def near_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched phone contacts to profiles, allowing a single typo in a name."""
    return near_names.near_name_matches(
        *_load_with_profiles(spark, data_dir, "consumer_phones"),
        "phone_id",
        "person_id",
    )


def lifestyle_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and email-marketable postal audience for each lifestyle interest."""
    is_marketable = defects.is_filled("email_address") & contacts.is_allowed(
        contacts.CALL_ALLOWED
    )
    return enrichment.interest_audiences(
        *_load_with_profiles(spark, data_dir, "postal_consumers"),
        INTERESTS,
        is_marketable,
    )


def enriched_attribute_gaps(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report how often each attribute is empty or a placeholder even though the postal contact matched a profile."""
    attributes = [
        "net_worth_segment",
        "credit_rating",
        "hhincome",
        *HOUSEHOLD_ATTRIBUTES,
    ]
    postal, profiles = _load_with_profiles(spark, data_dir, "postal_consumers")
    best_profiles = enrichment.select_best_profiles(
        profiles, ["person_id", *attributes]
    )
    enriched = enrichment.enrich_with_best_profile(
        postal.select("first_name", "last_name", "zip5"), best_profiles
    )
    matched = enriched.dropna(subset="profile").select("profile.*").drop("person_id")
    return profile.profile_gaps(matched, values.PROFILE_HEADERS, today)


def _store_predictions(
    predictions: DataFrame, label: str, output_dir: str
) -> DataFrame:
    table = create_table(predictions, f"{output_dir}/{label}_predictions")
    for row in create_table(
        classifiers.held_out_accuracy(table), f"{output_dir}/{label}_accuracy"
    ).collect():
        log.info(
            "test accuracy %s%%, against %s%% for the commonest %s",
            row.accuracy_pct,
            row.baseline_pct,
            label,
        )
    return table.withColumnsRenamed(
        {"actual": f"actual_{label}", "predicted": f"predicted_{label}"}
    )


def predict_revenue_band(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each business contact's revenue band from employee count, industry, state and vendor.

    Accuracy is reported on a holdout set of 3/16 of the labeled rows.
    """
    companies = load(spark, data_dir, "business_contacts_supp")
    is_holdout = right("record_id", lit(1)).isin("0", "1", "2")
    features = {"staff_scale": floor(log2(demographics.valid_employees_or_null()))}
    features |= {c: col(c) for c in ("industry", "state", "source")}
    dataset = classifiers.with_split(companies, demographics.revenue_band(), is_holdout)
    predictions = classifiers.predict_from_categories(
        dataset, "record_id", features, fallback="mid_market"
    )
    return _store_predictions(predictions, "band", output_folder(spark, output))


def predict_age_cohort(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Predict each profile's age cohort from its lifestyle flags, since most birth dates are placeholders.

    Accuracy is reported on a holdout set of 20% of the labeled rows.
    """
    is_holdout = col("person_id") % 5 == 0
    dataset = classifiers.with_split(
        load(spark, data_dir, PROFILES),
        demographics.age_cohort(today=today),
        is_holdout,
    )
    predictions = classifiers.predict_from_flags(
        dataset, "person_id", INTERESTS, fallback="senior"
    )
    return _store_predictions(predictions, "cohort", output_folder(spark, output))
