"""Sign-up validation for ingestion into the contact table. Supports both batch and streaming input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit, when

from listwright.audit import require_rows
from listwright.functions import contacts, defects
from listwright.functions.columns import any_of
from listwright.sources.delimited import UNREADABLE_RECORD
from listwright.sources.tables import create_table

ACCEPTED = "accepted"
# Partition column: `destination=contacts` and `destination=quarantine` can each be read as a separate table.
DESTINATION = "destination"
HEADER_PRONE_COLUMNS = ("address", "city", "county")


def classify_signups(signups: DataFrame, is_valid_email: Column) -> DataFrame:
    """Add each row's validation `status` and corresponding `destination`, leaving input values unchanged."""
    is_unreadable = (
        col(UNREADABLE_RECORD).isNotNull()
        if UNREADABLE_RECORD in signups.columns
        else lit(False)
    )
    status = (
        when(is_unreadable, "unreadable")
        .when(any_of(map(defects.is_header, HEADER_PRONE_COLUMNS)), "header_leak")
        .when(is_valid_email, ACCEPTED)
        .otherwise("bad_email")
    )
    destination = when(col("status") == ACCEPTED, "contacts").otherwise("quarantine")
    return signups.withColumn("status", status).withColumn(DESTINATION, destination)


def normalize_accepted(classified: DataFrame, today: date | None = None) -> DataFrame:
    """Normalize emails and clear unusable phones and dates in accepted rows. Quarantined rows keep their raw values."""
    normalized_columns = {
        "email_address": contacts.normalize_email(),
        "phone_number": defects.null_as_empty(contacts.usable_phone_or_null()),
        "date_of_birth": defects.valid_date_or_null("date_of_birth", today),
        "registration_date": defects.valid_date_or_null("registration_date", today),
    }
    is_accepted = col("status") == ACCEPTED
    return classified.withColumns(
        {
            name: when(is_accepted, expr).otherwise(col(name))
            for name, expr in normalized_columns.items()
        }
    )


def write_classified(
    classified: DataFrame, path: str, expected_rows: int | None = None
) -> DataFrame:
    """Write the contacts and quarantine partitions in one pass and return both, read back from storage.

    Fails unless the written row count matches the input row count and the sender's `expected_rows`, if provided.
    """
    input_metrics = Observation()
    written = create_table(
        classified.observe(input_metrics, count("*").alias("rows")),
        path,
        partition_by=[DESTINATION],
    )
    row_count = written.count()
    require_rows(path, row_count, input_metrics.get["rows"])
    require_rows(path, row_count, row_count if expected_rows is None else expected_rows)
    return written
