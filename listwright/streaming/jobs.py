"""Incremental streaming jobs. Each processes the files added since its last run with the same `output`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listwright.functions import contacts
from listwright.operators import enrichment, ingest, lookups, verification
from listwright.operators.identity import IDENTITY
from listwright.operators.joins import shuffle_partitions
from listwright.session import clone_session
from listwright.sources.contact_tables import (
    PROFILES,
    SNAPSHOT_DAY,
    WEALTH_ATTRIBUTES,
    load,
)
from listwright.sources.parts import read_parts
from listwright.sources.snapshots import (
    publish,
    publish_bucketed_once,
    read_current,
    replace_rows,
)
from listwright.sources.workspace import output_folder, stage
from listwright.streaming import transforms
from listwright.streaming.runner import (
    LARGE_STATE_SETTINGS,
    append_batches,
    append_to_table,
    update_per_batch,
    read_stream,
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
    state_partitions: int = 8,
) -> DataFrame:
    """Maintain a table of defect counts and alerts per vendor and capture day.

    Each state partition writes a file per micro-batch, so use few partitions for a few thousand counters.
    """
    path = f"{output_folder(spark, output)}/quality_metrics"
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    metrics_df = transforms.quality_metrics(
        read_stream(session, data_dir, "consumer_emails"), today
    )
    update_per_batch(metrics_df, path, publish, mode="complete")
    return read_current(spark, path, metrics_df.schema)


def stream_clean_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Append cleaned sign-ups to the contact table and quarantine invalid ones unchanged.

    Both outputs are partitions of one sink, so each micro-batch commits to them atomically. Read from
    the table root and filter on `destination` so that Spark uses the sink's metadata log.
    """
    classified_df = ingest.classify_signups(
        read_stream(spark, data_dir, "consumer_emails"), contacts.is_usable_email()
    )
    path = f"{output_folder(spark, output)}/signups"
    stored_df = append_to_table(
        ingest.normalize_accepted(classified_df, today), path, ingest.DESTINATION
    )
    cleaned_columns = [
        "email_address",
        "phone_number",
        "date_of_birth",
        "registration_date",
    ]
    return stored_df.select("record_id", "loaded_at", *cleaned_columns, "status")


def stream_drop_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append sign-ups, deduplicated by record ID across all runs."""
    signups_df = read_stream(
        clone_session(spark, LARGE_STATE_SETTINGS), data_dir, "consumer_emails"
    )
    path = f"{output_folder(spark, output)}/unique_signups"
    append_to_table(transforms.deduplicate_stream(signups_df, "record_id"), path)
    stored_df = spark.read.schema(signups_df.schema).parquet(path)
    return stored_df.select("record_id", "email_address", "phone_number", "loaded_at")


def stream_enrich_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append sign-ups enriched with net worth, credit rating and home ownership from the matching profile.

    The first run deduplicates profiles by identity and stores them bucketed, so no micro-batch
    shuffles them. Hot identity keys are detected per micro-batch, never from earlier sign-ups.
    """
    output_dir = output_folder(spark, output)
    profiles_df = enrichment.select_best_profiles(
        load(spark, data_dir, PROFILES), WEALTH_ATTRIBUTES
    )
    lookup_df = publish_bucketed_once(
        profiles_df,
        f"{output_dir}/profile_lookup",
        IDENTITY,
        shuffle_partitions(profiles_df),
    )

    def enrich_batch(df: DataFrame) -> DataFrame:
        return enrichment.enrich_with_best_profile(df, lookup_df, bucketed=True).select(
            *df.columns, "profile.*"
        )

    signups_df = read_stream(spark, data_dir, "consumer_emails")
    path = f"{output_dir}/enriched_signups"
    append_batches(signups_df, path, enrich_batch)
    fields = [
        signups_df.schema["record_id"],
        signups_df.schema["loaded_at"],
        *profiles_df.schema["profile"].dataType,
    ]
    return read_parts(spark, path, StructType(fields))


def stream_verification_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each domain's latest check into the lookup table, tolerating out-of-order and duplicate checks.

    Each micro-batch writes only the domains it contains.
    """

    def upsert(checks_df: DataFrame, path: str) -> None:
        updates_df = stage(
            verification.domain_lookup(checks_df, verification.ORDER_BY_RECENCY),
            "arrived-checks",
        )
        current_df = read_current(checks_df.sparkSession, path, updates_df.schema)
        replace_rows(
            lookups.resolve_changes(
                current_df, updates_df, verification.ORDER_BY_RECENCY
            ),
            path,
            lookups.LOOKUP_KEY,
        )

    stream_df = read_stream(spark, data_dir, "verified_domains")
    lookup_path = f"{output_folder(spark, output)}/domain_lookup"
    update_per_batch(stream_df, lookup_path, upsert)
    return read_current(
        spark, lookup_path, verification.domain_lookup(stream_df).schema
    )
