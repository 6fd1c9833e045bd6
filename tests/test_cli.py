"""Tests for the command-line interface."""

from datetime import date

from listwright import cli
from listwright.operators.segments import Fence
from listwright.sources.contact_tables import load, table_path
from listwright.sources.tables import create_table
from tests.comparison import rows


def test_job_parameters_are_parsed_as_typed_options():
    start_date = date.today()
    parse = cli.build_parser().parse_args
    args = parse(
        ["record_freshness", "/data", "--today", "2027-01-31", "--max-age-days", "7"]
    )
    assert (args.data_dir, args.today, args.max_age_days) == (
        "/data",
        date(2027, 1, 31),
        7,
    )
    assert parse(["record_freshness", "/data"]).today >= start_date
    assert parse(["geofence_sms_audience", "/data", "--fences", "a,1,-2,3"]).fences == [
        Fence("a", 1, -2, 3)
    ]
    assert parse(["placeholder_cleanup_audit", "/data", "--dry-run"]).dry_run


def test_help_lists_every_job():
    assert set(cli.discover_jobs()) <= set(cli.build_parser().format_help().split())


def test_extract_is_saved_and_printed(spark, sample_dir, tmp_path, capsys):
    options = [
        "--table",
        "fax_contacts",
        "--columns",
        "fax_list",
        "dnf",
        "--where",
        "fax_list = 'b'",
    ]
    command = [
        "regional_contact_extract",
        sample_dir,
        *options,
        "--save",
        f"{tmp_path}/b",
    ]
    cli.run(spark, cli.build_parser().parse_args(command))
    saved = spark.read.parquet(f"{tmp_path}/b")
    assert saved.columns == ["fax_list", "dnf"]
    assert (
        saved.count()
        == load(spark, sample_dir, "fax_contacts").filter("fax_list = 'b'").count()
    )
    assert "fax_list" in capsys.readouterr().out


def test_migrate_accepts_source_target_key_and_batches(spark, sample_dir, tmp_path):
    source = table_path(sample_dir, "crm_customers")
    cli.run(
        spark,
        cli.build_parser().parse_args(
            ["migrate", source, str(tmp_path), "customer_id", "--batches", "3"]
        ),
    )
    assert rows(spark.read.parquet(str(tmp_path)).select("batch").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_plan_file_defaults_to_dry_run_and_writes_with_no_dry_run(
    spark, table, tmp_path, capsys
):
    create_table(table("code string", "ok", "n/a", None), f"{tmp_path}/codes")
    (tmp_path / "plan").write_text(
        """{"label": "no_code", "matches": "code IS NULL"}\n"""
        """{"label": "not_given", "matches": "code = 'n/a'", "column": "code", "replacement": ""}\n"""
    )
    command = [
        "run_cleaning_plan",
        f"{tmp_path}/codes",
        f"@{tmp_path}/plan",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.run(spark, cli.build_parser().parse_args(command))
    assert "not_given" in capsys.readouterr().out and not (tmp_path / "out").exists()
    cli.run(spark, cli.build_parser().parse_args([*command, "--no-dry-run"]))
    assert rows(spark.read.parquet(f"{tmp_path}/out/cleaned")) == [("",), ("ok",)]
