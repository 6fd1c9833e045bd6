"""Tests for table I/O, CSV deliveries, the catalog and the shared staging directory. All contact details are synthetic."""

import itertools
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from listwright.audit import AuditError
from listwright.operators.shape import materialize_columns
from listwright.plans.loading import jobs
from listwright.sources import delimited, snapshots, tables, workspace
from listwright.sources.contact_tables import load
from tests.comparison import create_df, sort_records, rows


def test_literal_table_handles_edge_case_values_and_empty_input(spark):
    records = [('"é😀\\\n', 2**63 - 1, 0.1), ("", None, -1e300), (None, 0, None)]
    for input_records in (records, []):
        assert rows(
            tables.literal_table(spark, input_records, "s string, n bigint, x double")
        ) == sort_records(input_records)


def test_create_table_if_not_exists_keeps_existing_table(table, tmp_path):
    tables.create_table(table("n int", 1), f"{tmp_path}/t")
    assert rows(
        tables.create_table(table("n int", 2), f"{tmp_path}/t", if_not_exists=True)
    ) == [(1,)]


def test_sort_key_metadata_does_not_propagate_to_unsorted_table(spark, table, tmp_path):
    sorted_df = tables.create_table(
        table("a int, b int, c int", (1, 2, 3)),
        f"{tmp_path}/ordered",
        sort_by=["c", "a"],
    )
    tables.create_table(sorted_df, f"{tmp_path}/plain")
    assert tables.sort_key(spark, f"{tmp_path}/ordered") == ["c", "a"]
    assert tables.sort_key(spark, f"{tmp_path}/plain") == []


def test_bucketed_table_sort_key_is_read_from_catalog(spark, table):
    writer = table("a int, b int, c int, d int", (1, 2, 3, 4)).write
    writer.partitionBy("d").bucketBy(2, "b").sortBy("c", "a").saveAsTable("bucketed")
    assert tables.sort_key(spark, "bucketed") == ["d", "c", "a"]
    assert rows(tables.scan_table(spark, "bucketed", ["b"], "a = 1")) == [(2,)]


@pytest.mark.parametrize("partition_by", [[], ["state"]])
def test_insert_matches_columns_by_name(table, tmp_path, partition_by):
    path = f"{tmp_path}/t"
    tables.create_table(
        table("n bigint, state string", (1, "CA")), path, partition_by=partition_by
    )
    incoming_df = table("extra int, region string, n int", (0, "NY", 2))
    with pytest.raises(ValueError, match="state"):
        tables.insert_select(incoming_df, path)
    assert rows(tables.insert_select(incoming_df, path, {"state": col("region")})) == [
        (1, "CA"),
        (2, "NY"),
    ]


def test_derived_columns_are_computed_in_order_and_overwrite_existing_columns(table):
    derived_columns = {"double": col("n") * 2, "more": col("double") + 1}
    assert rows(
        materialize_columns(table("n int, double int", (2, 0)), derived_columns)
    ) == [(2, 4, 5)]


def test_supplemental_append_is_idempotent_across_catalog_entries(
    spark, awkward_dir, tmp_path
):
    first_run_rows = rows(
        jobs.append_supplemental_emails(spark, awkward_dir, str(tmp_path))
    )
    assert (
        rows(jobs.append_supplemental_emails(spark, awkward_dir, str(tmp_path)))
        == first_run_rows
    )
    assert (
        rows(
            jobs.append_supplemental_emails(
                spark, awkward_dir, str(tmp_path), table="emails_again"
            )
        )
        == first_run_rows
    )


def test_uncommitted_snapshot_is_never_read(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        snapshots.read_current(spark, str(tmp_path))
    snapshots.publish(table("n int", 1), str(tmp_path))
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part-0.parquet").write_text("cut off")
    current_df = snapshots.read_current(spark, str(tmp_path))
    snapshots.publish(current_df.selectExpr("n + 1 AS n"), str(tmp_path))
    assert rows(snapshots.read_current(spark, str(tmp_path))) == [(2,)]


def test_upsert_replaces_all_rows_for_key_and_compacts_accumulated_deltas(
    spark, table, tmp_path
):
    path, schema = str(tmp_path), "k int, v string"
    expected = {None: ["null"], **{key: ["old", "old"] for key in range(4)}}
    snapshots.replace_rows(
        table(schema, *[(key, v) for key in expected for v in expected[key]]), path, "k"
    )
    for step, key in enumerate([1, 7, 1, 2, 3, 1, 0]):
        expected[key] = [f"new {step}"]
        current_df = snapshots.replace_rows(
            table(schema, (key, f"new {step}")), path, "k"
        )
        assert rows(current_df) == sort_records(
            (key, v) for key in expected for v in expected[key]
        )
    assert rows(
        snapshots.register_current(spark, path, "changing", current_df.schema)
    ) == rows(current_df)
    assert [
        spark.read.parquet(f"{path}/version={n}").count() for n in range(1, 10)
    ] == [9, 1, 1, 1, 1, 1, 7, 1, 1]


def test_bucketed_table_is_reregistered_after_catalog_entry_is_dropped(
    spark, tmp_path, as_if_large
):
    snapshots.publish_bucketed_once(spark.range(100), str(tmp_path), ["id"], 5)
    for entry in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {entry.name}")
    bucketed_df = snapshots.publish_bucketed_once(
        spark.range(1), str(tmp_path), ["id"], 3
    )
    joined_df = spark.range(0, 200, 2).join(bucketed_df, "id")
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert rows(joined_df) == rows(spark.range(0, 100, 2))


def test_staged_results_are_written_to_checkpoint_dir(spark):
    staged_df = workspace.stage(spark.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(cluster_session)


SPECIAL_CHARS = '",\\\r\n\0#\ufeff a'
TEXT_STRATEGY = (
    st.none()
    | st.text(SPECIAL_CHARS + "\té😀0", max_size=6)
    | st.sampled_from(["NA", "null", "a", "b"])
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            TEXT_STRATEGY,
            st.none() | st.dates(),
            st.none() | st.datetimes(),
            TEXT_STRATEGY,
        ),
        max_size=40,
    )
)
@example(
    [
        (None, None, None, None),
        ('""', date(1582, 10, 10), datetime(1, 1, 1, 0, 0, 0, 1), '\r\n"\\'),
    ]
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, records):
    schema = "a string, day date, at timestamp_ntz, b string"
    path = f"{tmp_path_factory.mktemp('csv')}/delivery"
    delimited.write_delivery(create_df(spark, records, schema), path, rows_per_file=3)
    expected = sort_records(
        (a or "", day, timestamp, b or "", None) for a, day, timestamp, b in records
    )
    assert rows(delimited.read_delivery(spark, path, schema)) == expected


def test_csv_round_trip_preserves_short_special_character_sequences(
    spark, table, tmp_path
):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product(SPECIAL_CHARS, repeat=length)
    ]
    df = table("first string, last string", *zip(texts, texts))
    delimited.write_delivery(df, f"{tmp_path}/delivery")
    assert rows(
        delimited.read_delivery(spark, f"{tmp_path}/delivery", df.schema)
    ) == sort_records((text, text, None) for text in texts)


def test_read_delivery_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "delivery.csv").write_bytes(b'a,b\r\n007,"two\r\nlines"\r\nNA, x\r\n')
    delivery_df = delimited.read_delivery(
        spark, str(tmp_path), "a string, b string", crlf=True
    )
    assert rows(delivery_df) == [("007", "two\r\nlines", None), ("NA", " x", None)]


def test_read_delivery_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "delivery.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="delivery.csv"):
        delimited.read_delivery(spark, str(tmp_path), "a string, b string").collect()


def test_ingest_quarantines_invalid_records(spark, empty_dir, tmp_path):
    columns = load(spark, empty_dir, "consumer_emails").columns
    valid_record = {"email_address": " A@mail.example"}
    header = dict(zip(columns, columns))
    records = [
        header,
        valid_record,
        {**valid_record, "city": "CITY"},
        {"email_address": "a@b"},
        {"date_of_birth": "?"},
    ]
    csv_path = tmp_path / "delivery.csv"
    csv_path.write_text(
        "".join(
            ",".join(record.get(column, "") for column in columns) + "\n"
            for record in records
        )
    )

    jobs.ingest_delivery(spark, str(csv_path), f"{tmp_path}/out", expected_rows=4)
    accepted_df = spark.read.parquet(f"{tmp_path}/out/signups/destination=contacts")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/signups/destination=quarantine")
    assert rows(accepted_df.select("email_address")) == [(" A@mail.example",)]
    assert rows(
        quarantine_df.select("status", col("unreadable_record").contains("?"))
    ) == [
        ("bad_email", None),
        ("header_leak", None),
        ("unreadable", True),
    ]
    with pytest.raises(AuditError, match="4 rows instead of 5"):
        jobs.ingest_delivery(spark, str(csv_path), expected_rows=5)
