"""Jobs that measure and remove duplicates within a list, across lists and between versions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit

from listwright.audit import require
from listwright.functions import contacts, defects, values
from listwright.functions.columns import total
from listwright.functions.ratios import as_bigint
from listwright.operators import components, duplicates, linkage, overlap, versions
from listwright.operators.compliance import filter_contactable
from listwright.operators.shape import (
    latest_first,
    apply_per_table,
    select_and_union,
    union_tables,
)
from listwright.session import run_concurrently
from listwright.sources.contact_tables import (
    BUSINESS_LISTS,
    CONSUMER_LISTS,
    EMAIL_LISTS,
    PHONE_VERSIONS,
    PROFILES,
    SNAPSHOT_DAY,
    load,
    load_all,
)
from listwright.sources.tables import COMPRESSION_OPTIONS, create_table, insert_select
from listwright.sources.workspace import output_folder

log = logging.getLogger(__name__)


def duplicates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicate record ID counts for the large tables in a single scan, without shuffling the IDs."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS, "business_contacts_supp")
    return apply_per_table(tables, duplicates.duplicates_approx, "record_id")


def duplicate_identity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duplicate record ID counts for each table."""
    tables = load_all(
        spark, data_dir, *EMAIL_LISTS, "business_contacts_supp", "fax_contacts"
    )
    return apply_per_table(tables, duplicates.duplicates_exact, "record_id").drop(
        "null_key_rows"
    )


def top_duplicate_ids(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the `k` most duplicated record IDs in the main email list."""
    return duplicates.top_duplicates(
        load(spark, data_dir, "consumer_emails"), "record_id", k
    )


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate ID by whether deduplication would drop a copy, an update or a different person."""
    return apply_per_table(
        load_all(spark, data_dir, *EMAIL_LISTS), duplicates.id_conflicts, "record_id"
    )


def duplicate_send_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email sends that deduplicating by ID or by email address would save."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS)
    email = contacts.normalize_email()
    sends = {
        name: filter_contactable(df, contacts.CONTACT_ALLOWED).filter(email != "")
        for name, df in tables.items()
    }
    return duplicates.send_savings(sends, {"id": col("record_id"), "address": email})


def dedupe_consumer_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each email list deduplicated by ID, keeping the latest registration and preserving all opt-outs."""
    output_dir = output_folder(spark, output)

    def dedupe(name: str) -> DataFrame:
        signups = load(spark, data_dir, name)
        deduplicated = duplicates.deduplicate(
            signups, "record_id", [latest_first("registration_date")]
        )
        return create_table(deduplicated, f"{output_dir}/{name}")

    tables = run_concurrently(spark, dedupe, EMAIL_LISTS)
    aggs = [
        count("*").alias("rows_kept"),
        (total("occurrences") - count("*")).alias("rows_removed"),
        count_distinct("record_id").alias("unique_ids"),
    ]
    for row in create_table(
        apply_per_table(tables, DataFrame.agg, *aggs), f"{output_dir}/rows_removed"
    ).collect():
        log.info(
            "%s: removed %d rows and kept %d",
            row.table_name,
            row.rows_removed,
            row.rows_kept,
        )
        require(
            row.unique_ids == row.rows_kept, f"{row.table_name} still has an id twice"
        )
    contact_cols = [
        "record_id",
        "registration_date",
        "email_address",
        "first_name",
        "last_name",
        "phone_number",
    ]
    return select_and_union(tables, *contact_cols, "occurrences", "suppressed")


def _rename_row_counts(df: DataFrame, table_names: tuple[str, str]) -> DataFrame:
    return df.withColumnsRenamed(
        {f"{table_names[0]}_rows": "main_rows", f"{table_names[1]}_rows": "supp_rows"}
    )


def merge_email_assets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge both email lists and write one record per email address, preferring the main list's latest record."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS)
    common_cols = [
        c
        for c in tables["consumer_emails"].columns
        if c in tables["consumer_emails_supp"].columns
    ]
    email = contacts.normalize_email().alias("email")
    keyed_tables = {
        name: df.select(email, *common_cols).filter(col("email") != "")
        for name, df in tables.items()
    }
    merged = duplicates.merge_lists(
        keyed_tables, "email", [latest_first("registration_date"), "record_id"]
    )
    table = create_table(
        _rename_row_counts(merged, EMAIL_LISTS),
        f"{output_folder(spark, output)}/email_contacts",
    )
    return table.select(
        "email",
        "table_name",
        "record_id",
        "registration_date",
        "main_rows",
        "supp_rows",
        "suppressed",
    )


def merge_business_assets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one record per business email, filling the main table's missing values from the supplemental table."""
    keyed_tables = {
        name: df.filter(contacts.is_well_formed_email()).withColumn(
            "email", contacts.normalize_email()
        )
        for name, df in load_all(spark, data_dir, *BUSINESS_LISTS).items()
    }
    validity_checks = {"phone_number": contacts.is_usable_phone()}
    validity_checks |= {
        c: ~defects.is_null_token(c, ["", *values.NULL_TOKENS])
        for c in ("company_name", "industry")
    }
    merged = _rename_row_counts(
        duplicates.merge_fields(keyed_tables, "email", validity_checks), BUSINESS_LISTS
    )
    return create_table(
        merged, f"{output_folder(spark, output)}/business_universe"
    ).drop("suppressed")


def email_overlap_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses that each supplemental list shares with its main list."""
    overlaps = {
        pair_name: overlap.exact_overlap(
            *load_all(spark, data_dir, *table_names).values(),
            contacts.normalize_email(),
        )
        for pair_name, table_names in {
            "consumer": EMAIL_LISTS,
            "business": BUSINESS_LISTS,
        }.items()
    }
    renames = {
        "main_keys": "main_addresses",
        "other_keys": "supp_addresses",
        "shared_keys": "shared_addresses",
    }
    return (
        union_tables(overlaps, "pair_name")
        .withColumnsRenamed(renames)
        .withColumn("row_pairs", as_bigint("row_pairs"))
    )


def aligned_email_sample(
    spark: SparkSession, data_dir: str, key: str = "email_address", one_in: int = 100
) -> DataFrame:
    """Take a deterministic hash sample of both email lists, so the same keys are selected in each."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS)
    samples = {
        name: overlap.hash_sample(df, key, one_in) for name, df in tables.items()
    }
    return select_and_union(samples, "record_id", "email_address")


def sampled_email_overlap(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Estimate the overlap between the email lists from a hash sample, excluding the placeholder address."""
    is_not_placeholder = col("email_address") != values.FILLER_EMAIL
    main, supp = (
        df.filter(is_not_placeholder)
        for df in load_all(spark, data_dir, *EMAIL_LISTS).values()
    )
    estimate = overlap.sampled_overlap(
        main, supp, "email_address", one_in
    ).withColumnRenamed("other_rows", "supp_rows")
    return estimate.withColumns(
        {c: as_bigint(c) for c in ("sample_pairs", "overlap_estimate")}
    )


def phone_version_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows whose phone number appears in only one version of the phone list."""
    old, current = load_all(spark, data_dir, *PHONE_VERSIONS).values()
    return versions.version_gap(old, current, "phone_number").withColumnRenamed(
        "missing_keys", "missing_numbers"
    )


def sampled_version_gap(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate from a sample how many phone numbers were removed and added between phone list versions."""
    old, current = load_all(spark, data_dir, *PHONE_VERSIONS).values()
    return versions.sampled_version_gap(old, current, "phone_number", one_in)


def phone_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were removed, added or changed between phone list versions."""
    old, current = load_all(spark, data_dir, *PHONE_VERSIONS).values()
    return versions.version_diff(old, current, "phone_id")


def phone_loss_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usable phone numbers lost between versions by state, to distinguish a failed load from churn."""
    old, current = load_all(spark, data_dir, *PHONE_VERSIONS).values()
    state = contacts.state_code().alias("state")
    return versions.loss_rate_by(
        old.filter(contacts.is_usable_phone()), current, "phone_number", state
    )


def restore_lost_phone_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing rows from the old version into a stored copy of the phone list. The job is idempotent."""
    old, current = load_all(spark, data_dir, *PHONE_VERSIONS).values()
    usable_old = old.filter(contacts.is_usable_phone())
    path = f"{output_folder(spark, output)}/consumer_phones"
    target = create_table(
        current.withColumn("restored", lit(False)), path, if_not_exists=True
    )
    missing_rows = versions.lost_rows(usable_old, target, "phone_number").distinct()
    merged = insert_select(missing_rows, path, {"restored": lit(True)})
    [overlap_counts] = overlap.exact_overlap(
        merged, usable_old, "phone_number"
    ).collect()
    require(
        overlap_counts.shared_keys == overlap_counts.other_keys,
        f"{path} still lacks usable old numbers",
    )
    return merged


def identity_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write identity clusters for the email lists: connected components of IDs linked by a shared email or phone."""
    tables = load_all(spark, data_dir, *EMAIL_LISTS)
    node = col("record_id").alias("node")
    match_key = explode(
        array(contacts.email_match_key(), contacts.phone_match_key())
    ).alias("value")
    edges = components.link_by_shared_values(
        select_and_union(tables, node, match_key).drop("table_name")
    )
    clusters = components.connected_components(
        select_and_union(tables, node).select("node").distinct(), edges
    )
    path = f"{output_folder(spark, output)}/identity_clusters"
    return create_table(clusters.toDF("record_id", "cluster_id", "cluster_size"), path)


def probabilistic_identity_linkage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.9,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Run probabilistic record linkage across all consumer tables, tolerating typos, initials and address changes.

    Writes one row per table, ID and distinct set of personal details, so two people who share an ID
    can resolve to separate entities. The accepted links and learned weights are written to the same directory.
    """

    def select_fields(df: DataFrame) -> DataFrame:
        return df.select(
            df[0].cast("string").alias("source_id"), *linkage.person_fields(df, today)
        )

    result = linkage.link_people(
        apply_per_table(
            load_all(spark, data_dir, *CONSUMER_LISTS, PROFILES), select_fields
        ),
        threshold,
    )
    output_dir = output_folder(spark, output)
    create_table(result.links, f"{output_dir}/links", options=COMPRESSION_OPTIONS)
    create_table(result.model.as_table(spark), f"{output_dir}/match_weights")
    return create_table(
        result.people, f"{output_dir}/people", options=COMPRESSION_OPTIONS
    )
