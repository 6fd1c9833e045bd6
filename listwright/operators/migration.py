"""Resumable table migration using incremental commits.

The source is split into chunks of consecutive rows, so each file is read once. Each chunk is committed
independently as a part of the target, which is a regular Parquet table at all times. Nothing is shuffled,
and the target has about as many files as the source has splits. Only one run may write to a target at a time.
"""

from __future__ import annotations

import hashlib
import logging
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from listwright.audit import require
from listwright.functions.columns import total
from listwright.functions.hashing import hash_bucket, row_digest
from listwright.operators.reconciliation import (
    require_valid_migration,
    validate_migration,
)
from listwright.operators.shape import Tables, explode_rows
from listwright.session import run_concurrently
from listwright.sources import parts
from listwright.sources.tables import literal_table, read_table

log = logging.getLogger(__name__)

BATCH, RUN = "batch", "written_by_run"
DEFAULT_BATCHES = 10
DEFAULT_CHUNKS = 10
MIGRATION_REPORT_SCHEMA = "table_name string, source_rows bigint, target_rows bigint, target_duplicates bigint, kept_rows bigint"


def assign_batches(
    df: DataFrame, key: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Add a `batch` column by hashing the key. The assignment depends only on the key's string value."""
    if BATCH in df.columns:
        raise ValueError(f"the table already has a column called {BATCH}")
    return df.withColumn(BATCH, hash_bucket(batches, key))


class _MigrationState:
    """The chunk plan for a source and the commit metadata from previous runs."""

    def __init__(
        self, source: DataFrame, target: str, portions: int, **settings: object
    ) -> None:
        self.spark = source.sparkSession
        self.target = target
        self.portions, files_digest = _plan_chunks(source, portions)
        self.plan = {
            "columns": source.schema.simpleString(),
            "files": files_digest,
            "portions": portions,
            **settings,
        }
        self.notes = parts.notes(self.spark, target)
        if any(metadata["plan"] != self.plan for metadata in self.notes.values()):
            raise ValueError(
                f"{target} was started with another key, batch count, set of columns or source"
            )
        self.run = (
            max((metadata["run"] for metadata in self.notes.values()), default=0) + 1
        )
        for part_dir in parts.list_uncommitted_parts(self.spark, target):
            log.warning(
                "discarding the unfinished rows in %s; the folder can be removed",
                part_dir,
            )

    def commit(self, pending_parts: Sequence[tuple[DataFrame, dict]]) -> None:
        """Write each part to the target with its metadata. A failed part does not affect the others."""
        parts_by_id = dict(enumerate(pending_parts, max(self.notes, default=-1) + 1))

        def commit_part(part_id: int) -> None:
            part_df, description = parts_by_id[part_id]
            metadata = {"plan": self.plan, "run": self.run, **description}
            parts.add_part(part_df, self.target, part_id, metadata)
            self.notes[part_id] = metadata
            log.info("committed %s to %s", description, self.target)

        run_concurrently(self.spark, commit_part, parts_by_id)


class BatchCopy(_MigrationState):
    """A single copy run for a table whose rows are hashed into batches by key."""

    def __init__(
        self,
        source: DataFrame,
        target: str,
        key: str,
        batches: int = DEFAULT_BATCHES,
        portions: int = DEFAULT_CHUNKS,
    ) -> None:
        super().__init__(source, target, portions, key=key, batches=batches)
        self.batches = batches
        self.rows = assign_batches(source, key, batches).withColumn(RUN, lit(self.run))

    def copy(self, batch_ids: Iterable[int]) -> DataFrame:
        """Copy the uncommitted rows of the given batches, and return the target with `batch` and `written_by_run`."""
        batch_ids = sorted(set(batch_ids))
        if not all(0 <= batch < self.batches for batch in batch_ids):
            raise ValueError(
                f"batches run from 0 to {self.batches - 1}, got {batch_ids}"
            )
        committed = {
            (metadata["portion"], batch)
            for metadata in self.notes.values()
            for batch in metadata["batches"]
        }
        pending_parts, updated_batches = [], set()
        for chunk_id, chunk_filter in enumerate(self.portions):
            if missing := [
                batch for batch in batch_ids if (chunk_id, batch) not in committed
            ]:
                part_df = self.rows.filter(chunk_filter & col(BATCH).isin(missing))
                pending_parts.append(
                    (part_df, {"portion": chunk_id, "batches": missing})
                )
                updated_batches.update(missing)
        self.commit(pending_parts)

        target_df = parts.read_parts(self.spark, self.target, self.rows.schema)
        batch_sizes = dict(target_df.groupBy(BATCH).count().collect())
        for batch in sorted(updated_batches):
            log.info(
                "finished batch %d of 0..%d with %d rows",
                batch,
                self.batches - 1,
                batch_sizes.get(batch, 0),
            )
        return target_df


def copy_batch(
    source: DataFrame, target: str, key: str, batch: int, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Copy one batch unless it is already committed, and return the current target."""
    return BatchCopy(source, target, key, batches).copy([batch])


def migrate_table(
    source: DataFrame,
    target: str,
    key: str,
    batches: int = DEFAULT_BATCHES,
    *,
    portions: int = DEFAULT_CHUNKS,
    unique_key: bool = True,
) -> DataFrame:
    """Copy the uncommitted rows of every batch, then validate and return the target. This is idempotent.

    An interruption loses only the chunks being written. Raises `AuditError` if the row counts
    differ or, with `unique_key`, if the target contains duplicate keys.
    """
    migrated = BatchCopy(source, target, key, batches, portions).copy(range(batches))
    require_valid_migration(source, migrated, key if unique_key else None)
    return migrated


def copy_tables(
    spark: SparkSession, tables: Tables, target: str, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Copy tables sequentially to `<target>/<name>`, using one chunk per batch and adding no columns.

    Returns, per table, the source and target row counts, the target's duplicate count on the first column,
    and the `kept_rows` from previous runs. Raises `AuditError` if a count differs from the source's.
    """
    report_rows = []
    for name, source in tables.items():
        state = _MigrationState(source, f"{target}/{name}", batches)
        committed = {
            metadata["batch"]: part_id for part_id, metadata in state.notes.items()
        }
        state.commit(
            [
                (source.filter(chunk_filter), {"batch": i})
                for i, chunk_filter in enumerate(state.portions)
                if i not in committed
            ]
        )

        target_df = read_table(spark, state.target, source.schema)
        counts = validate_migration(source, target_df, source.columns[0]).first()
        counts_match = (counts.source_rows, counts.source_duplicates) == (
            counts.target_rows,
            counts.target_duplicates,
        )
        require(
            counts_match,
            f"{state.target} must have as many rows and duplicates as its source: {counts}",
        )
        kept_rows = (
            target_df.filter(col(parts.PART).isin(list(committed.values()))).count()
            if committed
            else 0
        )
        report_rows.append(
            (
                name,
                counts.source_rows,
                counts.target_rows,
                counts.target_duplicates,
                kept_rows,
            )
        )
    return literal_table(spark, report_rows, MIGRATION_REPORT_SCHEMA)


def _plan_chunks(source: DataFrame, num_chunks: int) -> tuple[list[Column], str]:
    """Return filters that deterministically split a table into even chunks, and a digest of its file listing.

    Parquet is split by file and row index, so each chunk opens only its own files. Any other source is
    split by row hash and scanned once per chunk.
    """
    if num_chunks < 1:
        raise ValueError(f"need at least one portion, got {num_chunks}")
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    try:
        rows_per_file = sorted(
            source.groupBy(file_path).agg(F.max(row_index) + 1).collect()
        )
    except AnalysisException:
        rows_per_file = []
    if not rows_per_file:
        return [
            pmod(row_digest(source.columns)[0], lit(num_chunks)) == chunk_id
            for chunk_id in range(num_chunks)
        ], ""

    file_offsets = [0, *accumulate(row_count for _, row_count in rows_per_file)]
    filters = [lit(True)] * num_chunks
    for chunk_id in range(1, num_chunks):
        first_row = file_offsets[-1] * chunk_id // num_chunks
        file_index = bisect_right(file_offsets, first_row) - 1
        path, offset = (
            rows_per_file[file_index][0],
            first_row - file_offsets[file_index],
        )
        # Spark prunes files only on conjuncts that reference nothing but the file.
        filters[chunk_id - 1] &= (
            (file_path <= path) & ((file_path < path) | (row_index < offset))
            if offset
            else file_path < path
        )
        filters[chunk_id] &= (file_path >= path) & (
            (file_path > path) | (row_index >= offset)
        )
    listing = "".join(
        f"{path.rpartition('/')[2]}:{row_count}\n" for path, row_count in rows_per_file
    )
    return filters, hashlib.sha256(listing.encode()).hexdigest()


def batch_balance(df: DataFrame, key: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Compare each batch's row count under modulo bucketing of a numeric key with its row and key counts under hashing.

    IDs allocated in fixed increments or blocks skew the modulo buckets and leave some empty.
    """
    zero = lit(0).cast("bigint")
    modulo_batch = pmod(key, lit(batches)).cast("int")
    assignments = [
        {
            BATCH: modulo_batch,
            "modulo_rows": "count",
            "hash_rows": zero,
            "hash_ids": zero,
        },
        {
            BATCH: hash_bucket(batches, key),
            "modulo_rows": zero,
            "hash_rows": "count",
            "hash_ids": zero + 1,
        },
    ]
    all_batches = df.sparkSession.range(batches, numPartitions=1).select(
        col("id").cast("int").alias(BATCH)
    )
    partial_counts = (
        df.groupBy(key)
        .count()
        .select(explode_rows(assignments))
        .unionByName(all_batches, allowMissingColumns=True)
    )
    return partial_counts.groupBy(BATCH).agg(
        *[total(name).alias(name) for name in partial_counts.columns[1:]]
    )
