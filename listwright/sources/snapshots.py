"""Versioned merge-on-read tables. Each `version=N` directory holds a full snapshot or a delta of upserted rows.

Parquet cannot be updated in place. Versioning lets a writer read the state it replaces, keeps small updates
cheap, and hides partial writes from readers. The current state is the latest full snapshot (the base)
plus all later deltas. Expiring older versions is left to the owner of the directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from listwright.functions.columns import quoted
from listwright.sources import catalog, files
from listwright.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    create_table,
    literal_table,
    read_table,
)

VERSION = "version"
# Thresholds for compacting deltas into a new snapshot: the number of deltas, or their ratio of rows to the base.
MAX_CHANGE_VERSIONS = 32
MAX_CHANGED_SHARE = 0.5
# Marker file that identifies a version as a delta and stores the name of its merge key.
_KEY_FILE = "_replaces_by"


class _ActiveVersions(NamedTuple):
    """The base snapshot (`whole`), deltas (`changes`) and merge key that define a table's current state."""

    whole: int
    changes: list[int]
    key: str | None

    def query(self, versions_table: str) -> str:
        """Build SQL that selects the current rows from a table of all versions with a `version` column."""
        version_list = ", ".join(map(str, [self.whole, *self.changes]))
        active_sql = (
            f"(SELECT * FROM {versions_table} WHERE {VERSION} IN ({version_list}))"
        )
        select_sql = f"SELECT * EXCEPT ({VERSION}) FROM {active_sql} AS stored"
        if not self.changes:
            return select_sql
        key = quoted(self.key)
        return f"""{select_sql}
            ANTI JOIN (SELECT DISTINCT {key}, {VERSION} FROM {active_sql} WHERE {VERSION} > {self.whole}) AS later
            ON stored.{key} = later.{key} AND stored.{VERSION} < later.{VERSION}"""


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a new full snapshot, creating the table if needed, and read it back."""
    return create_table(rows, _next_version_path(rows.sparkSession, path))


def replace_rows(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert `rows`, replacing all stored rows with matching keys, and return the full table. Keys must be non-null.

    Only `rows` are written, as a delta. Earlier deltas are periodically compacted first to keep reads cheap.
    """
    spark = rows.sparkSession
    active = _get_active_versions(spark, path)
    if active is None:
        return publish(rows, path)
    if active.changes and (
        active.key != key or _needs_compaction(spark, path, active, rows.schema)
    ):
        publish(read_current(spark, path, rows.schema), path)
    version_dir = _next_version_path(spark, path)
    files.write_text(spark, f"{version_dir}/{_KEY_FILE}", key)
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(version_dir, "append")
    return read_current(spark, path, rows.schema)


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table's current rows. If `schema` is given, an unpublished table reads as empty."""
    active = _get_active_versions(spark, path)
    if active is None:
        if schema is None:
            raise FileNotFoundError(f"{path} has no complete version")
        return literal_table(spark, [], schema)
    base_df = read_table(spark, _version_path(path, active.whole), schema)
    if not active.changes:
        return base_df
    return spark.sql(
        active.query("{versions}"),
        versions=_read_versions(spark, path, active, base_df.schema),
    )


def register_current(
    spark: SparkSession, path: str, view_name: str, schema: StructType
) -> DataFrame:
    """Register the table in the catalog and atomically point `view_name` at its current rows."""
    active = _get_active_versions(spark, path)
    versions_table = f"{view_name}_{_hash_text(path + schema.simpleString())}"
    version_dirs = {
        version: _version_path(path, version)
        for version in [active.whole, *active.changes]
    }
    catalog.register_partitions(
        spark, versions_table, path, schema, VERSION, version_dirs
    )
    return catalog.create_view(
        spark, view_name, active.query(catalog.qualified(versions_table))
    )


def publish_bucketed_once(
    rows: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return the table bucketed by `keys` for shuffle-free joins, writing `rows` only if no version is committed."""
    spark = rows.sparkSession
    active = _get_active_versions(spark, path)
    version_dir = (
        _next_version_path(spark, path)
        if active is None
        else _version_path(path, active.whole)
    )
    name = f"bucketed_{_hash_text(version_dir)}"
    if active is None:
        return catalog.create_bucketed_table(
            rows.repartition(num_buckets, *keys), name, version_dir, keys, num_buckets
        )
    return catalog.register_bucketed_table(spark, name, version_dir, keys)


def _version_path(path: str, version: int) -> str:
    return f"{path}/{VERSION}={version}"


def _next_version_path(spark: SparkSession, path: str) -> str:
    return _version_path(
        path, max(files.list_partition_numbers(spark, path, VERSION), default=0) + 1
    )


def _hash_text(text: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, text).hex


def _get_active_versions(spark: SparkSession, path: str) -> _ActiveVersions | None:
    delta_versions, key = [], None
    for version in reversed(files.list_partition_numbers(spark, path, VERSION)):
        version_dir = _version_path(path, version)
        if not files.exists(spark, f"{version_dir}/_SUCCESS"):
            continue
        if not files.exists(spark, f"{version_dir}/{_KEY_FILE}"):
            return _ActiveVersions(version, delta_versions, key)
        delta_versions.append(version)
        key = key or files.read_text(spark, f"{version_dir}/{_KEY_FILE}")
    return None


def _read_versions(
    spark: SparkSession, path: str, active: _ActiveVersions, schema: StructType
) -> DataFrame:
    version_dirs = [
        _version_path(path, version) for version in [active.whole, *active.changes]
    ]
    return spark.read.schema(schema).option("basePath", path).parquet(*version_dirs)


def _needs_compaction(
    spark: SparkSession, path: str, active: _ActiveVersions, schema: StructType
) -> bool:
    is_base = col(VERSION) == active.whole
    base_count, delta_count = (
        _read_versions(spark, path, active, schema)
        .agg(count_if(is_base), count_if(~is_base))
        .first()
    )
    return (
        len(active.changes) >= MAX_CHANGE_VERSIONS
        or delta_count > MAX_CHANGED_SHARE * base_count
    )
