"""Ingestion, append and migration jobs, with row count validation between source and target."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from listwright.audit import require, require_rows
from listwright.functions import contacts
from listwright.operators import ingest, migration, reconciliation
from listwright.sources import catalog
from listwright.sources.catalog import NewColumn
from listwright.sources.contact_tables import (
    EMAIL_LISTS,
    SCHEMAS,
    SNAPSHOT_DAY,
    load,
    load_all,
    table_path,
)
from listwright.sources.delimited import read_delivery
from listwright.sources.tables import create_table, insert_select, read_table
from listwright.sources.workspace import output_folder

SUPPLEMENTAL_COLUMNS = (
    NewColumn("main_interest", "string", "''"),
    NewColumn("last_verified_at", "timestamp_ntz"),
)
# Tag appended rows with their delivery so the load marker is committed together with the data.
DELIVERY = NewColumn("delivery", "string")


def ingest_delivery(
    spark: SparkSession,
    delivery: str,
    output: str | None = None,
    expected_rows: int | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Ingest a vendor's sign-up CSV files, quarantining leaked header rows and malformed email addresses."""
    signups = read_delivery(spark, delivery, SCHEMAS["consumer_emails"], crlf)
    classified_df = ingest.classify_signups(signups, contacts.is_well_formed_email())
    stored_df = ingest.write_classified(
        classified_df, f"{output_folder(spark, output)}/signups", expected_rows
    )
    return stored_df.drop(ingest.DESTINATION)


def append_supplemental_emails(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Add columns to a catalog copy of the main email list and idempotently append the supplemental list."""
    main_df, supplemental_df = load_all(spark, data_dir, *EMAIL_LISTS).values()
    path = f"{output_folder(spark, output)}/consumer_emails"
    table = table or f"consumer_emails_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    catalog.create_named_table(main_df, table, path)
    target_df = catalog.widen_table(spark, table, [*SUPPLEMENTAL_COLUMNS, DELIVERY])
    delivery = lit(EMAIL_LISTS[1])
    if target_df.filter(col(DELIVERY.name) == delivery).isEmpty():
        audit_columns = {
            "source": lit("supplemental"),
            "loaded_at": lit(today).cast("timestamp_ntz"),
        }
        target_df = insert_select(
            supplemental_df, table, {**audit_columns, DELIVERY.name: delivery}
        )
    require_rows(table, target_df.count(), main_df.count() + supplemental_df.count())
    return target_df.drop(DELIVERY.name)


def batch_balance(
    spark: SparkSession, data_dir: str, batches: int = migration.DEFAULT_BATCHES
) -> DataFrame:
    """Compare batch sizes under hash and id-modulo partitioning to show the skew that hashing avoids."""
    return migration.batch_balance(
        load(spark, data_dir, "business_contacts"), "contact_id", batches
    )


def migrate(
    spark: SparkSession,
    source: str,
    target: str,
    key: str,
    batches: int = migration.DEFAULT_BATCHES,
    portions: int = migration.DEFAULT_CHUNKS,
    repeated_keys: bool = False,
) -> DataFrame:
    """Copy a table in resumable batches, failing if any row is lost or duplicated."""
    source_df = read_table(spark, source)
    return migration.migrate_table(
        source_df, target, key, batches, portions=portions, unique_key=not repeated_keys
    )


def migrate_tables(
    spark: SparkSession,
    sources: Sequence[str],
    target: str,
    batches: int = migration.DEFAULT_BATCHES,
) -> DataFrame:
    """Copy tables, given by path or catalog name, into one directory. Rerun to resume after a failure."""
    tables = {
        source.rstrip("/").rpartition("/")[2].removesuffix(".parquet"): source
        for source in sources
    }
    if len(tables) < len(sources):
        raise ValueError(f"two of {sources} would get the same name in the target")
    return migration.copy_tables(
        spark,
        {name: read_table(spark, src) for name, src in tables.items()},
        target,
        batches,
    )


def migrate_batch(
    spark: SparkSession,
    source: str,
    target: str,
    key: str,
    batch: int,
    batches: int = migration.DEFAULT_BATCHES,
) -> DataFrame:
    """Copy a single batch of a table, skipping it if already complete."""
    return migration.copy_batch(read_table(spark, source), target, key, batch, batches)


def migrate_business_contacts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the multi-vendor business table in ten batches and return the validated copy."""
    table_name = "business_contacts_supp"
    target = f"{output_folder(spark, output)}/{table_name}"
    return migrate(spark, table_path(data_dir, table_name), target, "record_id").drop(
        migration.RUN
    )


def migrate_consumer_emails(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the main email list in twenty batches, keeping duplicate ids, and compare source and target counts."""
    source_df = read_table(spark, table_path(data_dir, "consumer_emails"))
    target = f"{output_folder(spark, output)}/consumer_emails"
    target_df = migration.migrate_table(
        source_df, target, "record_id", batches=20, unique_key=False
    )
    return reconciliation.compare_counts(source_df, target_df, "record_id")


def validate_copy(spark: SparkSession, source: str, target: str, key: str) -> DataFrame:
    """Report whether the target matches the source row count and has no duplicate keys."""
    return reconciliation.validate_migration(
        read_table(spark, source), read_table(spark, target), key
    )


def reconcile_copy(
    spark: SparkSession, source: str, target: str, key: str, output: str | None = None
) -> DataFrame:
    """Return the keys whose rows differ between source and target, and write and validate a repaired copy."""
    output_dir = output_folder(spark, output)
    source_df = read_table(spark, source)
    target_df = read_table(spark, target)
    diff_df = create_table(
        reconciliation.row_differences(source_df, target_df, key),
        f"{output_dir}/differences",
    )
    repaired_df = create_table(
        reconciliation.repair_rows(source_df, target_df, diff_df, key),
        f"{output_dir}/repaired",
    )
    mismatch_count = reconciliation.row_differences(source_df, repaired_df, key).count()
    require(mismatch_count == 0, f"{mismatch_count} keys still differ after the repair")
    return diff_df
