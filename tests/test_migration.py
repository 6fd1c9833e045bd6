"""Tests for batch migration, restart recovery and validation."""

import logging
import math
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, udf, when

from listwright.audit import AuditError
from listwright.operators import migration, reconciliation
from listwright.plans.loading import jobs
from listwright.session import configured
from listwright.sources import files, parts
from listwright.sources.contact_tables import load
from listwright.sources.tables import create_table
from tests.comparison import rows


def assert_balanced(sizes):
    mean_size = sum(sizes) / len(sizes)
    assert all(abs(size - mean_size) <= 5 * math.sqrt(mean_size) + 1 for size in sizes)


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_migration_is_an_exact_copy_in_balanced_batches(spark, request, folder, caplog):
    data_dir = request.getfixturevalue(folder)
    with caplog.at_level(logging.INFO, "listwright"):
        migrated_df = jobs.migrate_business_contacts(spark, data_dir)
    source_df = load(spark, data_dir, "business_contacts_supp")
    assert migrated_df.dtypes == [*source_df.dtypes, ("batch", "int")]
    assert rows(migrated_df) == rows(
        migration.assign_batches(source_df.repartition(3), "record_id")
    )
    batch_sizes = Counter(row.batch for row in migrated_df.collect())
    assert_balanced([batch_sizes[batch] for batch in range(10)])
    assert caplog.text.count("finished batch") == 10


def test_restart_ignores_uncommitted_parts_from_failed_run(
    spark, tmp_path, monkeypatch
):
    source_df = spark.range(1000).union(spark.range(10))
    target_path = str(tmp_path)
    first_run = migration.BatchCopy(source_df, target_path, "id")
    committed_rows = rows(first_run.copy(range(4)))

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(files, "rename", raise_connection_error)
        first_run.copy([4])
    assert rows(
        spark.read.parquet(*parts.list_uncommitted_parts(spark, target_path))
        .select("batch")
        .distinct()
    ) == [(4,)]
    assert rows(spark.read.parquet(target_path).drop(parts.PART)) == committed_rows
    mtimes_after_failure = get_file_mtimes(tmp_path)

    migrated_df = migration.migrate_table(
        source_df, target_path, "id", unique_key=False
    )
    assert rows(spark.read.parquet(target_path).select("id")) == rows(source_df)
    assert rows(migrated_df.select("id")) == rows(source_df)
    assert rows(migrated_df.select("batch", "written_by_run").distinct()) == [
        (n, 1 if n < 4 else 2) for n in range(10)
    ]
    mtimes_after_restart = get_file_mtimes(tmp_path)
    assert mtimes_after_failure.items() <= mtimes_after_restart.items()

    assert rows(
        migration.migrate_table(source_df, target_path, "id", unique_key=False)
    ) == rows(migrated_df)
    assert get_file_mtimes(tmp_path) == mtimes_after_restart


def test_default_migration_keeps_committed_progress_when_last_row_fails(
    spark, tmp_path
):
    source_df = create_table(spark.range(1000, numPartitions=3), f"{tmp_path}/source")
    target_path = f"{tmp_path}/target"
    failing_df = source_df.withColumn(
        "same", when(col("id") == 999, raise_error("late")).otherwise(col("id"))
    )
    with pytest.raises(Exception, match="late"):
        migration.migrate_table(failing_df, target_path, "id", batches=20)
    assert rows(spark.read.parquet(target_path).select("id")) == rows(spark.range(900))
    migrated_df = migration.migrate_table(
        source_df.withColumn("same", col("id")), target_path, "id", batches=20
    )
    assert rows(migrated_df.groupBy("written_by_run").count()) == [(1, 900), (2, 100)]


def test_each_chunk_scans_only_its_own_files_and_batching_adds_no_output_files(
    spark, tmp_path
):
    source_df = create_table(spark.range(3000, numPartitions=30), f"{tmp_path}/source")
    batch_copy = migration.BatchCopy(source_df, f"{tmp_path}/target", "id", batches=20)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert [
            source_df.filter(chunk_filter).rdd.getNumPartitions()
            for chunk_filter in batch_copy.portions
        ] == [3] * 10
    batch_copy.copy(range(20))
    assert len(list(tmp_path.glob("target/*/*.parquet"))) <= 30


def test_migrate_tables_skips_completed_tables_and_rejects_changed_source(
    spark, table, tmp_path
):
    source_paths = [f"{tmp_path}/one.parquet", f"{tmp_path}/none"]
    source_df = create_table(
        table("id int, v string", (1, ""), (1, None), (None, "a"), (2, "b")),
        source_paths[0],
    )
    create_table(table("id int"), source_paths[1])
    assert rows(jobs.migrate_tables(spark, source_paths[:1], f"{tmp_path}/db")) == [
        ("one", 4, 4, 2, 0)
    ]
    initial_mtimes = get_file_mtimes(tmp_path / "db" / "one")
    assert rows(jobs.migrate_tables(spark, source_paths, f"{tmp_path}/db")) == [
        ("none", 0, 0, 0, 0),
        ("one", 4, 4, 2, 4),
    ]
    assert get_file_mtimes(tmp_path / "db" / "one") == initial_mtimes
    assert rows(spark.read.parquet(f"{tmp_path}/db/one").drop(parts.PART)) == rows(
        source_df
    )
    source_df.write.parquet(source_paths[0], "append")
    with pytest.raises(ValueError, match="or source"):
        jobs.migrate_tables(spark, source_paths, f"{tmp_path}/db")


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    @udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return row_id

    source_df = spark.range(2000, numPartitions=4).select(
        "id", fail_on_first_attempt("id").alias("same")
    )
    migrated_df = migration.migrate_table(source_df, str(tmp_path), "id")
    assert rows(migrated_df.select("same")) == rows(spark.range(2000))


def test_batch_migration_is_idempotent_and_rejects_incompatible_arguments(
    spark, tmp_path
):
    source_path = f"{tmp_path}/source"
    target_path = f"{tmp_path}/target"
    create_table(spark.range(100), source_path)
    first_run_rows = rows(jobs.migrate_batch(spark, source_path, target_path, "id", 3))
    assert {batch for _, batch, _ in first_run_rows} == {3}
    assert (
        rows(jobs.migrate_batch(spark, source_path, target_path, "id", 3))
        == first_run_rows
    )
    assert not jobs.validate_copy(spark, source_path, target_path, "id").first().passed
    with pytest.raises(ValueError, match="another key, batch count"):
        jobs.migrate(spark, source_path, target_path, "id", batches=20)
    with pytest.raises(ValueError, match="0 to 9"):
        jobs.migrate_batch(spark, source_path, target_path, "id", 10)
    jobs.migrate(spark, source_path, target_path, "id")
    assert jobs.validate_copy(spark, source_path, target_path, "id").first().passed


def test_migration_fails_on_duplicate_keys_or_added_source_rows(spark, table, tmp_path):
    with pytest.raises(AuditError, match="'target_duplicates': 1"):
        migration.migrate_table(table("id int", 1, 1), f"{tmp_path}/repeated", "id")
    migration.copy_batch(spark.range(100), f"{tmp_path}/grown", "id", 0)
    with pytest.raises(AuditError):
        migration.migrate_table(
            spark.range(200), f"{tmp_path}/grown", "id", unique_key=False
        )


@pytest.mark.parametrize(
    ("target", "passed", "problems"),
    [
        ((1, 2, 3), True, []),
        ((1, 2), False, [(3, "missing")]),
        ((1, 2, 2), False, [(2, "duplicated"), (3, "missing")]),
        ((1, 2, 4), True, [(3, "missing"), (4, "unexpected")]),
    ],
)
def test_row_diff_detects_mismatches_missed_by_count_validation(
    table, target, passed, problems
):
    source_df = table("id int", 1, 2, 3)
    target_df = table("id int", *target)
    assert (
        reconciliation.validate_migration(source_df, target_df, "id").first().passed
        == passed
    )
    assert (
        rows(
            reconciliation.row_differences(source_df, target_df, "id").select(
                "id", "problem"
            )
        )
        == problems
    )


def test_reconciled_copy_matches_source_with_null_and_duplicate_keys(
    spark, table, tmp_path, as_if_large
):
    schema = "id int, v string"
    source_df = create_table(
        table(schema, (1, ""), (2, "a"), (2, "a"), (3, None), (None, "a")),
        f"{tmp_path}/source",
    )
    create_table(
        table(schema, (1, None), (2, "a"), (3, None), (None, "b"), (9, "")),
        f"{tmp_path}/copy",
    )
    diff_df = jobs.reconcile_copy(
        spark, f"{tmp_path}/source", f"{tmp_path}/copy", "id", str(tmp_path)
    )
    assert rows(diff_df) == [
        (None, "changed", 1, 1),
        (1, "changed", 1, 1),
        (2, "changed", 2, 1),
        (9, "unexpected", 0, 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/repaired")) == rows(source_df)


def test_hash_batching_balances_ids_that_skew_modulo_batching(spark):
    ids_df = spark.range(-30_000, 30_000, 10)
    batches, modulo_rows, hash_rows, hash_ids = zip(
        *rows(migration.batch_balance(ids_df.union(ids_df), "id"))
    )
    assert batches == tuple(range(10))
    assert modulo_rows == (12_000, *[0] * 9)
    assert sum(hash_ids) == 6000 and hash_rows == tuple(
        2 * id_count for id_count in hash_ids
    )
    assert_balanced(hash_ids)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_batch_balance_reports_exact_modulo_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    modulo_counts = Counter(
        row.contact_id % 10
        for row in load(spark, data_dir, "business_contacts").collect()
    )
    report_df = jobs.batch_balance(spark, data_dir)
    assert rows(report_df.select("batch", "modulo_rows")) == [
        (n, modulo_counts[n]) for n in range(10)
    ]
