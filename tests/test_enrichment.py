"""Tests for enrichment, lookups and prediction models. All contact details are synthetic."""

from collections import Counter
from contextlib import nullcontext
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from listwright.operators import enrichment, identity, lookups, verification
from listwright.operators.segment_views import SegmentViews
from listwright.plans.enrichment import jobs
from listwright.plans.verification import jobs as verification_jobs
from listwright.session import configured
from listwright.sources.contact_tables import (
    INTERESTS,
    PROFILES,
    SCHEMAS,
    load,
    table_path,
)
from listwright.sources.snapshots import read_current
from listwright.sources.tables import create_table
from tests import awkward_tables
from tests.comparison import sort_records, rows
from tests.conftest import large_table_paths

NAMES_SCHEMA = "first_name string, last_name string, zip5 string"
OUTPUT_COLUMNS = ("contact_id", "domain", "verified_name")


@pytest.fixture
def contacts(table):
    people = (
        (" Ann ", "LEE", "19901", "DE"),
        ("bob", "ray", "19902", "DE"),
        ("cy", "fox", "84101", "UT"),
    )
    return table(f"{NAMES_SCHEMA}, state string", *people)


@pytest.fixture
def profiles(table):
    return table(
        f"{NAMES_SCHEMA}, worth string",
        ("ann", "lee", "19901", "B"),
        ("ann", "lee", "19901", None),
    )


def test_duplicate_profiles_inflate_only_joined_match_rate(contacts, profiles):
    assert rows(enrichment.match_rate(contacts, profiles)) == [
        (4, 2, 50.0, 3, 1, 33.33)
    ]
    assert rows(enrichment.match_rate_by(contacts, profiles)) == [
        ("DE", 3, 2, 66.67, 2, 1, 50.0, 1),
        ("UT", 1, 0, 0.0, 1, 0, 0.0, 2),
    ]


def test_profile_with_null_attributes_counts_as_match(contacts, profiles):
    enriched = enrichment.enrich_with_best_profile(
        contacts, enrichment.select_best_profiles(profiles, ["worth"])
    )
    assert rows(enriched.select("last_name", "profile")) == [
        ("LEE", (None,)),
        ("fox", None),
        ("ray", None),
    ]


def test_enrich_accepts_identity_precomputed_from_custom_columns(contacts, profiles):
    renamed = contacts.toDF("given", "family", "postcode", "state")
    keyed = identity.add_join_key(
        identity.normalize_identity(renamed, "given", "family", "postcode")
    )
    enriched = enrichment.enrich(keyed, profiles, ["worth"])
    assert rows(enriched.select("family", "worth")) == [("LEE", None), ("LEE", "B")]


def test_phone_enrichment_reports_key_defects_and_match_rates(
    spark, awkward_dir, tmp_path
):
    enriched = jobs.enrich_phone_contacts(spark, awkward_dir, str(tmp_path))
    overall_rate = spark.read.parquet(f"{tmp_path}/match_rate")
    assert rows(overall_rate) == rows(jobs.match_rate_overall(spark, awkward_dir))
    assert overall_rate.first().matched_records == enriched.count()
    for row in spark.read.parquet(f"{tmp_path}/key_defects").collect():
        assert (
            row.matchable_rows
            == identity.filter_matchable(
                load(spark, awkward_dir, row.table_name)
            ).count()
        )
        assert row.blank_key_rows > 0 and row.placeholder_key_rows > 0


def test_national_enrichment_writes_intact_profiles_partitioned_by_state(
    spark, awkward_dir, tmp_path
):
    jobs.enrich_postal_national(spark, awkward_dir, str(tmp_path))
    partition_dirs = {
        path.name for path in (tmp_path / "enriched_postal").glob("state_code=*")
    }
    assert partition_dirs == {
        f"state_code={state}" for state in ("AE", "CA", "DE", "NY", "UT", "unknown")
    }
    stored = spark.read.parquet(f"{tmp_path}/enriched_postal")
    postal = load(spark, awkward_dir, "postal_consumers")
    assert rows(stored.select(*postal.columns)) == rows(postal)
    attributes = ["person_id", *jobs.HOUSEHOLD_ATTRIBUTES, *INTERESTS]
    source_profiles = set(rows(load(spark, awkward_dir, PROFILES).select(*attributes)))
    assert (
        set()
        < set(rows(stored.filter("matched").select(*attributes)))
        <= source_profiles
    )


@pytest.mark.parametrize("conditions", [nullcontext, large_table_paths])
def test_national_enrichment_preserves_duplicate_unmatched_and_multi_state_rows(
    spark, tmp_path, conditions
):
    ann = {"first_name": " Ann", "last_name": "LEE", "zip5": "19901"}
    unmatchable = [
        {**ann, "first_name": None},
        {**ann, "last_name": ""},
        {**ann, "zip5": "00000"},
        {},
    ]
    states = ["DE", "DE", "UT", "de", "", None]
    postal_rows = [{"postal_id": 1, **ann, "state": state} for state in states]
    postal_rows += [
        {"postal_id": 2, **person, "state": "DE"}
        for person in [*unmatchable, {**ann, "zip5": "19902"}]
    ]
    # These profiles tie on every column except the last interest flag.
    profile_rows = [
        {"person_id": 7, **ann, "interest_329": flag} for flag in ("y", "N", "N", "Y ")
    ]
    profile_rows += [
        {"person_id": 8, **ann},
        *({"person_id": 3, **person} for person in unmatchable),
    ]
    awkward_tables.write_table(tmp_path, "postal_consumers", postal_rows)
    with conditions(spark):
        jobs.enrich_postal_national(
            spark,
            awkward_tables.write_table(tmp_path, PROFILES, profile_rows),
            f"{tmp_path}/out",
        )
    stored = spark.read.parquet(f"{tmp_path}/out/enriched_postal")
    expected = [(1, state, True, 7, "N") for state in states] + [
        (2, "DE", False, None, None)
    ] * 5
    assert rows(
        stored.select("postal_id", "state", "matched", "person_id", "interest_329")
    ) == sort_records(expected)


def test_contacts_with_missing_partition_value_are_enriched(table, profiles):
    contacts = table(
        f"{NAMES_SCHEMA}, state string",
        *[("ann", "lee", "19901", state) for state in (None, "", "DE")],
    )
    enriched = enrichment.enrich_for_partitioned_write(
        contacts, enrichment.select_best_profiles(profiles, ["worth"]), "state"
    )
    assert rows(enriched.select("state", "profile")) == [
        ("", (None,)),
        ("", (None,)),
        ("DE", (None,)),
    ]


def make_domain_check(domain, score, name="", checked=None):
    return domain, name, "", "", 1, score, checked


def test_domain_lookup_keeps_highest_confidence_check(table):
    scores = [
        ("a", 0.5),
        ("a", 0.875),
        ("b", 0.49),
        ("c", 0.5),
        ("c", float("nan")),
        ("", 1.0),
        (None, 1.0),
    ]
    lookup = verification.domain_lookup(
        table(
            SCHEMAS["verified_domains"],
            *(make_domain_check(*score) for score in scores),
        )
    )
    assert rows(lookup.select("lookup_key", "confidence_score")) == [
        ("a", 0.875),
        ("c", 0.5),
    ]


def test_confidence_threshold_is_compared_at_score_precision(table):
    checks = table(SCHEMAS["verified_domains"], make_domain_check("a", 0.7))
    assert verification.domain_lookup(checks, min_confidence=0.7).count() == 1


def test_update_overwrites_with_null_or_blank_and_preserves_unmatched_rows(table):
    companies = table(
        "name string, domain string",
        ("old", "a"),
        ("old", "b"),
        ("old", "z"),
        ("old", None),
    )
    lookup = table("lookup_key string, name string", ("a", ""), ("b", None))
    updated = lookups.update_from_lookup(companies, lookup, "domain")
    assert rows(updated) == [(None, "b"), ("", "a"), ("old", None), ("old", "z")]
    assert rows(lookups.filter_by_lookup(companies, lookup, "domain")) == [
        ("old", "a"),
        ("old", "b"),
    ]


def test_upsert_is_idempotent(table):
    schema = "lookup_key string, score int"
    changes = table(schema, ("b", None), ("c", 1))
    upserted = lookups.upsert(table(schema, ("a", 9), ("b", 9)), changes)
    assert rows(upserted) == [
        ("a", 9, "kept"),
        ("b", None, "updated"),
        ("c", 1, "inserted"),
    ]
    assert rows(
        lookups.upsert(upserted.drop("action"), changes).drop("action")
    ) == rows(upserted.drop("action"))


def test_premium_segment_includes_day_90_and_does_not_require_name(table):
    cutoff = datetime(2000, 10, 3)
    stale = datetime(2000, 10, 2, 23, 59, 59)
    checks = table(
        SCHEMAS["verified_domains"],
        make_domain_check("a", 0.8, checked=cutoff),
        make_domain_check("b", 0.8, checked=stale),
    )
    verified = verification.verify_contacts(
        table("domain string", "a", "b"), verification.domain_lookup(checks)
    )
    assert verification.segment_high_confidence(verified).isEmpty()
    for as_of in (date(2001, 1, 1), datetime(2001, 1, 1)):
        assert rows(verification.segment_premium(verified, as_of).select("domain")) == [
            ("a",)
        ]


def test_verification_publishes_views_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = rows(
        verification_jobs.verify_business_contacts(spark, awkward_dir, str(tmp_path))
    )
    assert (
        rows(
            verification_jobs.verify_business_contacts(
                spark, awkward_dir, str(tmp_path)
            )
        )
        == first_run
    )
    stored, lookup, counts = (
        read_current(spark, f"{tmp_path}/{name}")
        for name in ("business_contacts", "domain_lookup", "verification_counts")
    )
    assert rows(verification.verify_contacts(stored, lookup)) == rows(stored)
    assert rows(counts) == rows(
        verification_jobs.verification_summary(spark, awkward_dir).drop("matched_rows")
    )
    assert (
        spark.newSession().table("verified_mail_server").count()
        == counts.first().is_verified_count
    )


def test_incremental_refresh_matches_full_update(spark, awkward_dir, tmp_path):
    verification_jobs.verification_refresh_upsert(spark, awkward_dir, str(tmp_path))
    lookup = read_current(spark, f"{tmp_path}/domain_lookup").drop("action")
    expected = verification.verify_contacts(
        load(spark, awkward_dir, "business_contacts"), lookup
    )
    assert rows(read_current(spark, f"{tmp_path}/business_contacts")) == rows(expected)


def test_refresh_updates_only_contacts_with_checked_domain(
    spark, table, awkward_dir, tmp_path
):
    before = rows(
        verification_jobs.verify_business_contacts(
            spark, awkward_dir, str(tmp_path)
        ).select(*OUTPUT_COLUMNS)
    )
    create_table(
        table(
            SCHEMAS["verified_domains"],
            make_domain_check("firm1.example", 0.5, "Renamed"),
        ),
        f"{tmp_path}/checks",
    )
    expected = sort_records(
        (key, domain, "Renamed" if domain == "firm1.example" else name)
        for key, domain, name in before
    )
    for _ in range(2):
        verification_jobs.refresh_verification(
            spark, f"{tmp_path}/checks", str(tmp_path)
        )
        assert (
            rows(
                read_current(spark, f"{tmp_path}/business_contacts").select(
                    *OUTPUT_COLUMNS
                )
            )
            == expected
            != before
        )
    for name, key in (("business_contacts", "domain"), ("domain_lookup", "lookup_key")):
        rewritten = spark.read.parquet(
            *(f"{tmp_path}/{name}/version={version}" for version in (2, 3))
        )
        assert rows(rewritten.select(key).distinct()) == [("firm1.example",)]


def test_views_reflect_refresh_and_current_time_in_other_sessions(
    spark, table, awkward_dir, tmp_path
):
    verification_jobs.verify_business_contacts(
        spark, awkward_dir, str(tmp_path), today=date.today(), views="watched"
    )
    views = SegmentViews(spark.newSession(), "watched")
    for days_ago, score, expected in [
        (1, 0.9, [1, 1, 1]),
        (100, 0.9, [1, 1, 0]),
        (1, 0.6, [1, 0, 0]),
    ]:
        check = make_domain_check(
            "firm1.example",
            score,
            "Renamed",
            checked=datetime.now() - timedelta(days_ago),
        )
        create_table(
            table(SCHEMAS["verified_domains"], check),
            f"{tmp_path}/checks_{days_ago}_{score}",
        )
        verification_jobs.refresh_verification(
            spark, f"{tmp_path}/checks_{days_ago}_{score}", str(tmp_path), "watched"
        )
        assert [
            not df.filter("verified_name = 'Renamed'").isEmpty()
            for df in views.read().values()
        ] == expected


def test_phone_enrichment_reads_each_raw_table_once(
    spark, sample_dir, tmp_path, as_if_large, monkeypatch
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    raw = {
        name: load(spark, sample_dir, name).drop(*INTERESTS)
        for name in ("consumer_phones", PROFILES)
    }
    monkeypatch.setattr(
        jobs,
        "load",
        lambda _spark, _dir, name: raw[name].mapInArrow(count_rows, raw[name].schema),
    )
    jobs.enrich_phone_contacts(spark, sample_dir, str(tmp_path)).collect()
    assert rows_scanned.value == sum(df.count() for df in raw.values())
    expected = enrichment.match_rate_by(*raw.values()).drop("state_rank")
    assert rows(spark.read.parquet(f"{tmp_path}/match_rate_by_state")) == rows(expected)


def test_tables_bucketed_by_identity_are_enriched_without_a_shuffle(
    spark, sample_dir, tmp_path
):
    raw = {
        name: load(spark, sample_dir, name) for name in ("postal_consumers", PROFILES)
    }
    postal, profiles = (
        jobs.store_by_identity(
            spark,
            table_path(sample_dir, name),
            f"bucketed_{name}",
            f"{tmp_path}/{name}",
            4,
        )
        for name in raw
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        enriched = enrichment.enrich_with_best_profile(
            postal, enrichment.select_best_profiles(profiles, ["person_id"])
        )
        assert (
            "Exchange" not in enriched._jdf.queryExecution().executedPlan().toString()
        )
        unbucketed = enrichment.enrich_with_best_profile(
            raw["postal_consumers"],
            enrichment.select_best_profiles(raw[PROFILES], ["person_id"]),
        )
        assert rows(enriched.select("postal_id", "profile")) == rows(
            unbucketed.select("postal_id", "profile")
        )


@pytest.mark.parametrize(
    ("job", "label", "lift"),
    [(jobs.predict_revenue_band, "band", 10), (jobs.predict_age_cohort, "cohort", 15)],
)
def test_models_beat_majority_class_baseline_on_test_split(
    spark, large_dir, tmp_path, job, label, lift
):
    predictions = job(spark, large_dir, str(tmp_path)).collect()
    [(majority_class, _)] = Counter(
        actual for _, split, actual, _ in predictions if split == "train"
    ).most_common(1)
    test_pairs = [
        (actual, predicted)
        for _, split, actual, predicted in predictions
        if split == "test"
    ]
    accuracy = (
        100
        * sum(actual == predicted for actual, predicted in test_pairs)
        / len(test_pairs)
    )
    baseline = (
        100
        * sum(actual == majority_class for actual, _ in test_pairs)
        / len(test_pairs)
    )
    assert len(test_pairs) >= 100
    assert accuracy >= baseline + lift
    assert all(predicted for *_, predicted in predictions)
    report = spark.read.parquet(f"{tmp_path}/{label}_accuracy").first()
    assert (report.accuracy_pct, report.baseline_pct) == pytest.approx(
        (accuracy, baseline), abs=0.005
    )


@pytest.mark.parametrize(
    ("job", "name", "label", "altered"),
    [
        (
            jobs.predict_revenue_band,
            "business_contacts_supp",
            "annual_revenue",
            "if(record_id RLIKE '[012]$', 5, {})",
        ),
        (
            jobs.predict_age_cohort,
            PROFILES,
            "date_of_birth",
            "if(person_id % 5 = 0, DATE '2000-01-01', {})",
        ),
    ],
)
def test_predictions_ignore_held_out_labels_and_row_order(
    spark, awkward_dir, tmp_path, job, name, label, altered
):
    relabeled = load(spark, awkward_dir, name).withColumn(
        label, expr(altered.format(label))
    )
    relabeled.repartition(3).write.parquet(table_path(str(tmp_path), name))
    before, after = (job(spark, data_dir) for data_dir in (awkward_dir, str(tmp_path)))
    assert rows(before.select(before[0], before[3])) == rows(
        after.select(after[0], after[3])
    )


@pytest.mark.parametrize(
    ("record_id", "predicted"), [("held-out-0", "mid_market"), ("train-f", "small")]
)
def test_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, record_id, predicted
):
    company = {"record_id": record_id, "annual_revenue": 5}
    data_dir = awkward_tables.write_table(tmp_path, "business_contacts_supp", [company])
    assert (
        jobs.predict_revenue_band(spark, data_dir).first().predicted_band == predicted
    )
