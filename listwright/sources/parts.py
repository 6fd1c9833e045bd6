"""Append-only tables of `load_part=N` partitions, readable as a single table by any Parquet reader.

Each partition is staged in `<path>_unfinished` and committed, together with its metadata file, by a single
rename. Readers therefore never see uncommitted rows, and the table serves as its own checkpoint.
This requires a file system with atomic directory renames and a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listwright.sources import files
from listwright.sources.tables import literal_table, read_table

PART = "load_part"
_METADATA_FILE = "_note.json"


def write_to_staging(df: DataFrame, path: str) -> str:
    """Write `df` to a new staging directory outside the table and return its path."""
    staging_dir = f"{_staging_path(path)}/{uuid.uuid4().hex}"
    df.write.parquet(staging_dir)
    return staging_dir


def add_part(
    df: DataFrame, path: str, part_id: int, metadata: Mapping[str, object] | None = None
) -> None:
    """Atomically commit `df` and its metadata to the table as partition `part_id`."""
    staging_dir = write_to_staging(df, path)
    files.write_text(
        df.sparkSession, f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata)
    )
    files.rename(df.sparkSession, staging_dir, f"{path}/{PART}={part_id}")


def has_part(spark: SparkSession, path: str, part_id: int) -> bool:
    """Return whether partition `part_id` has been committed."""
    return files.exists(spark, f"{path}/{PART}={part_id}")


def notes(spark: SparkSession, path: str) -> dict[int, dict]:
    """Return each partition's metadata, keyed by partition number."""
    part_ids = files.list_partition_numbers(spark, path, PART)
    return {
        part_id: json.loads(
            files.read_text(spark, f"{path}/{PART}={part_id}/{_METADATA_FILE}")
        )
        for part_id in part_ids
    }


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all committed partitions, or return an empty DataFrame if there are none."""
    if not files.list_partition_numbers(spark, path, PART):
        return literal_table(spark, [], schema)
    return read_table(spark, path, schema).drop(PART)


def list_uncommitted_parts(spark: SparkSession, path: str) -> list[str]:
    """List staging directories that were never committed. Nothing reads them, so they are safe to delete."""
    return [
        f"{_staging_path(path)}/{name}"
        for name in files.list_entries(spark, _staging_path(path))
    ]


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}_unfinished"
