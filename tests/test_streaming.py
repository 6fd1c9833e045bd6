"""Tests that streaming results do not depend on how rows are split across input files or where a run stops."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from listwright.sources.contact_tables import PROFILES, load, table_path
from listwright.streaming import jobs
from tests.comparison import rows

SOURCES = {
    jobs.stream_quality_monitor: "consumer_emails",
    jobs.stream_clean_ingest: "consumer_emails",
    jobs.stream_enrich_contacts: "consumer_emails",
    jobs.stream_verification_upsert: "verified_domains",
}


class StreamingSourceDir:
    """A streaming source directory that receives one table incrementally as Parquet files."""

    def __init__(self, tmp_path, data_dir, name):
        self.data_dir = f"{tmp_path}/in"
        self.output = f"{tmp_path}/out"
        self.table, self.folder = pq.read_table(table_path(data_dir, name)), Path(
            table_path(self.data_dir, name)
        )
        self.folder.mkdir(parents=True)
        shutil.copy(table_path(data_dir, PROFILES), self.data_dir)

    def deliver(self, start, stop=None):
        pq.write_table(
            self.table[start:stop],
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def forget_last_commit(self):
        """Delete the last commit log entry to simulate a crash between the sink write and the checkpoint commit."""
        [commits_dir] = Path(self.output).glob("*_checkpoint/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("job", SOURCES, ids=lambda job: job.__name__)
def test_restarts_and_replays_do_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job
):
    source = StreamingSourceDir(tmp_path, awkward_dir, SOURCES[job])
    assert job(spark, source.data_dir, source.output).isEmpty()
    source.deliver(300)
    job(spark, source.data_dir, source.output)
    source.deliver(100, 300)
    job(spark, source.data_dir, source.output)
    source.forget_last_commit()
    source.deliver(0, 100)
    assert rows(job(spark, source.data_dir, source.output)) == rows(
        job(spark, awkward_dir)
    )


def test_enrichment_recovers_from_interrupted_profile_lookup_write(
    spark, awkward_dir, tmp_path
):
    uncommitted_dir = tmp_path / "profile_lookup" / "version=1"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    enriched_df = jobs.stream_enrich_contacts(spark, awkward_dir, str(tmp_path))
    assert rows(enriched_df) == rows(jobs.stream_enrich_contacts(spark, awkward_dir))


def test_verification_upsert_is_idempotent_on_redelivery(spark, awkward_dir, tmp_path):
    source = StreamingSourceDir(tmp_path, awkward_dir, "verified_domains")
    source.deliver(0)
    first_run_rows = rows(
        jobs.stream_verification_upsert(spark, source.data_dir, source.output)
    )
    source.deliver(50, 150)
    assert (
        rows(jobs.stream_verification_upsert(spark, source.data_dir, source.output))
        == first_run_rows
    )


def test_deduplication_emits_each_id_once_from_its_first_delivery(
    spark, awkward_dir, tmp_path
):
    source = StreamingSourceDir(tmp_path, awkward_dir, "consumer_emails")
    source.deliver(0, 200)
    first_run_df = jobs.stream_drop_duplicates(spark, source.data_dir, source.output)
    output_columns = first_run_df.columns
    first_run_rows = set(rows(first_run_df))
    source.forget_last_commit()
    source.deliver(0)
    deduplicated_rows = rows(
        jobs.stream_drop_duplicates(spark, source.data_dir, source.output)
    )

    signups_df = load(spark, awkward_dir, "consumer_emails")
    assert [row[:1] for row in deduplicated_rows] == rows(
        signups_df.select("record_id").distinct()
    )
    assert (
        first_run_rows
        < set(deduplicated_rows)
        <= set(rows(signups_df.select(*output_columns)))
    )
    assert (
        spark.read.parquet(f"{source.output}/unique_signups").dtypes
        == signups_df.dtypes
    )
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{source.output}/unique_signups_checkpoint"
    )
    assert rows(state_metadata_df.select("operatorName")) == [("dedupe",)]
    source.deliver(0)
    assert (
        rows(jobs.stream_drop_duplicates(spark, source.data_dir, source.output))
        == deduplicated_rows
    )


def test_late_verification_rewrites_only_its_own_domain(spark, sample_dir, tmp_path):
    source = StreamingSourceDir(tmp_path, sample_dir, "verified_domains")
    for row_range in ((0,), (0, 1)):
        source.deliver(*row_range)
        jobs.stream_verification_upsert(spark, source.data_dir, source.output)
    assert spark.read.parquet(f"{source.output}/domain_lookup/version=2").count() <= 1


def test_enrichment_does_not_reread_processed_files(
    spark, awkward_dir, tmp_path, as_if_large
):
    source = StreamingSourceDir(tmp_path, awkward_dir, "consumer_emails")
    source.deliver(0, 200)
    jobs.stream_enrich_contacts(spark, source.data_dir, source.output)
    (source.folder / "0.parquet").write_text("no longer readable")
    source.deliver(200)
    enriched_df = jobs.stream_enrich_contacts(spark, source.data_dir, source.output)
    assert rows(enriched_df) == rows(jobs.stream_enrich_contacts(spark, awkward_dir))


@pytest.mark.parametrize(
    "job", [jobs.stream_quality_monitor, jobs.stream_drop_duplicates]
)
def test_streams_do_not_modify_caller_session_config(
    spark, empty_dir, monkeypatch, job
):
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    assert job(spark, empty_dir).isEmpty()
