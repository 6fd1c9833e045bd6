"""Catalog views of the verified audience segments, persisted across Spark sessions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listwright.operators.verification import (
    SEGMENTS,
    timestamp_sql,
    segment_conditions,
)
from listwright.sources.catalog import create_view, qualified
from listwright.sources.snapshots import register_current


@dataclass(frozen=True)
class SegmentViews:
    """Manage the `<prefix>_mail_server`, `<prefix>_high_confidence` and `<prefix>_premium` views.

    The views read rows from `<prefix>_contacts` and the reference time from `<prefix>_clock`, so either
    can be updated without recreating them. The prefix may be qualified with a database name.
    """

    spark: SparkSession
    prefix: str = "verified"

    def point_at(self, path: str, schema: StructType) -> None:
        """Register the current rows of a versioned table of verified contacts as the source for the views."""
        register_current(self.spark, path, self._name("contacts"), schema)

    def set_clock(self, as_of: date | datetime | None = None) -> None:
        """Set the premium view's reference time to `as_of` (UTC). If None, each query uses the current time."""
        create_view(
            self.spark, self._name("clock"), f"SELECT {timestamp_sql(as_of)} AS now"
        )

    def define(self, as_of: date | datetime | None = None) -> None:
        """Create or replace the clock view and the three segment views. Call `point_at` first."""
        self.set_clock(as_of)
        contacts_name = self._name("contacts")
        now_sql = f"(SELECT now FROM {qualified(self._name('clock'))})"
        for segment, condition in segment_conditions(
            self.spark.table(contacts_name), now_sql
        ).items():
            create_view(
                self.spark,
                self._name(segment),
                f"SELECT * FROM {qualified(contacts_name)} WHERE {condition}",
            )

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each segment view, keyed by segment name."""
        return {segment: self.spark.table(self._name(segment)) for segment in SEGMENTS}

    def _name(self, suffix: str) -> str:
        return f"{self.prefix}_{suffix}"
