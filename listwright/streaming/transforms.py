"""Transformations for sign-up streams. None uses a watermark, because late data must never be dropped."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from listwright.functions import contacts, defects
from listwright.operators.shape import count_aggregates

ALERT_MIN_ROWS = 5
ALERT_BAD_PHONE_SHARE = 0.25


def quality_metrics(signups_df: DataFrame, today: date | None = None) -> DataFrame:
    """Compute running defect counts and an `alert` flag per vendor and capture day, with one state row per group.

    Falls back to the load date when the capture time is null, a placeholder or later than the load time.
    """
    is_valid_capture = ~defects.is_placeholder_date("sourced_at") & (
        col("sourced_at") <= col("loaded_at")
    )
    capture_day = (
        when(is_valid_capture, col("sourced_at"))
        .otherwise(col("loaded_at"))
        .cast("date")
    )
    defect_conditions = {
        "blank_email_rows": defects.is_blank("email_address"),
        "bad_phone_rows": contacts.is_invalid_phone(),
        "epoch_birth_rows": defects.is_placeholder_date("date_of_birth"),
        "future_rows": defects.is_future("registration_date", today),
        "header_rows": defects.is_header("city"),
    }
    total_rows = col("total_rows")
    alert = (total_rows >= ALERT_MIN_ROWS) & (
        col("bad_phone_rows") > total_rows * ALERT_BAD_PHONE_SHARE
    )
    grouped = signups_df.groupBy(
        defects.null_as_empty("source").alias("source"),
        capture_day.alias("capture_day"),
    )
    return grouped.agg(*count_aggregates(defect_conditions)).withColumn("alert", alert)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, keeping one row from the first micro-batch that contains each key.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    A stateless pass first deduplicates each Arrow batch. The state store holds each key once, without its row.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
