"""Jobs that apply domain verification results to business contacts."""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from listwright.audit import require_rows
from listwright.functions.columns import null_as_false
from listwright.operators import lookups, segments, verification
from listwright.operators.joins import apply_join_hint
from listwright.operators.lookups import LOOKUP_KEY
from listwright.operators.segment_views import SegmentViews
from listwright.operators.shape import select_and_union, union_tables
from listwright.session import clone_session
from listwright.sources.contact_tables import SNAPSHOT_DAY, load, load_as_stored
from listwright.sources.snapshots import publish, read_current, replace_rows
from listwright.sources.tables import read_table
from listwright.sources.workspace import output_folder, stage

log = logging.getLogger(__name__)

LAST_REFRESH = date(2026, 3, 1)
# Serialize catalog access across threads so that no job reads partially updated views.
_PUBLISH_LOCK = threading.Lock()


def _load_domain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return verification.domain_lookup(load(spark, data_dir, "verified_domains"))


def _publish_views(
    verified_df: DataFrame, path: str, prefix: str, today: date
) -> dict[str, DataFrame]:
    """Publish and read the segment views. The premium view tracks the current date unless `today` differs from it."""
    views = SegmentViews(verified_df.sparkSession, prefix)
    with _PUBLISH_LOCK:
        views.point_at(path, verified_df.schema)
        views.define(None if today == date.today() else today)
        return views.read()


def verified_lookup_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the highest-confidence check for each domain, creating the lookup table if needed."""
    return publish(
        _load_domain_lookup(spark, data_dir),
        f"{output_folder(spark, output)}/domain_lookup",
    )


def verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count business contacts by lookup result: matched, name resolved, verified and high confidence."""
    return verification.verification_summary(
        load(spark, data_dir, "business_contacts"), _load_domain_lookup(spark, data_dir)
    )


def verified_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
    views: str = "verified",
) -> DataFrame:
    """Publish and read the catalog views `<views>_mail_server`, `_high_confidence` and `_premium`."""
    path = f"{output_folder(spark, output)}/business_contacts"
    contacts = load(spark, data_dir, "business_contacts")
    verified_df = publish(
        verification.verify_contacts(contacts, _load_domain_lookup(spark, data_dir)),
        path,
    )
    segments_df = union_tables(
        _publish_views(verified_df, path, views, today), "segment"
    )
    return segments_df.select("segment", "contact_id", "email_address", "domain")


def verify_business_contacts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
    views: str = "verified",
) -> DataFrame:
    """Write the domain lookup and the enriched business contacts, then publish the counts and segment views."""
    output_dir = output_folder(spark, output)
    contacts = load_as_stored(spark, data_dir, "business_contacts")
    path = f"{output_dir}/business_contacts"
    verified_df = publish(
        verification.verify_contacts(
            contacts, verified_lookup_build(spark, data_dir, output_dir)
        ),
        path,
    )
    for row in publish(
        verification.verification_counts(verified_df),
        f"{output_dir}/verification_counts",
    ).collect():
        log.info("verified business contacts: %s", row.asDict())
        require_rows("business_contacts", row.total_rows, contacts.count())
    _publish_views(verified_df, path, views, today)
    return verified_df.select("contact_id", "domain", *verification.CHECK_COLUMNS)


def live_segment_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    refreshes: Sequence[date] = (LAST_REFRESH, SNAPSHOT_DAY),
    outlook: Sequence[date] = (date(2026, 8, 1),),
    views: str = "replayed",
) -> DataFrame:
    """Replay domain checks and report how segment membership changes over time.

    The views are defined once. On each date in `refreshes`, contacts are updated from their domain's latest
    check before that date; on the later dates in `outlook`, only the as-of date advances. Each snapshot is
    read from a new session, as a downstream user would read it. The views are reset to the current date at the end.
    """
    output_dir = output_folder(spark, output)
    segment_views = SegmentViews(spark, views)
    checks = load(spark, data_dir, "verified_domains")
    contacts = load_as_stored(spark, data_dir, "business_contacts")
    path = f"{output_dir}/business_contacts"
    days = sorted({*refreshes, *outlook})
    snapshots = {}
    if not refreshes or days[0] not in refreshes:
        raise ValueError("the first reading needs a refresh to store the contacts")
    for day in days:
        if day in refreshes:
            lookup = verification.domain_lookup(
                checks.filter(col("last_verified_at") < day),
                verification.ORDER_BY_RECENCY,
            )
            segment_views.point_at(
                path,
                publish(verification.verify_contacts(contacts, lookup), path).schema,
            )
        if not snapshots:
            segment_views.define()
        segment_views.set_clock(day)
        # All contacts in a domain share one check, so they enter and leave a segment together.
        members_df = select_and_union(
            SegmentViews(clone_session(spark, {}), views).read(), "domain"
        ).toDF("segment", "domain")
        schema = publish(
            members_df.groupBy("segment", "domain").count(), f"{output_dir}/reading"
        ).schema
        snapshots[day] = read_current(spark, f"{output_dir}/reading", schema)
    segment_views.set_clock()
    return segments.segment_movements(snapshots, verification.SEGMENTS, "domain")


def _upsert_checks(checks: DataFrame, output_dir: str) -> DataFrame:
    """Upsert only the checked domains and their contacts, and return the full lookup with each domain's action."""
    spark = checks.sparkSession
    lookup_path = f"{output_dir}/domain_lookup"
    contacts_path = f"{output_dir}/business_contacts"
    updates_df = stage(verification.domain_lookup(checks), "changed-domains")
    existing_df = lookups.filter_by_lookup(
        read_current(spark, lookup_path, updates_df.schema), updates_df, LOOKUP_KEY
    )
    affected_contacts = lookups.filter_by_lookup(
        read_current(spark, contacts_path), updates_df, "domain"
    )
    lookup = replace_rows(updates_df, lookup_path, LOOKUP_KEY)
    replace_rows(
        verification.verify_contacts(affected_contacts, updates_df),
        contacts_path,
        "domain",
    )

    actions_df = lookups.upsert(existing_df, updates_df).select(LOOKUP_KEY, "action")
    counts_df = lookups.with_row_counts(
        actions_df, affected_contacts, "domain", "contacts_refreshed"
    )
    report_df = lookup.drop("verified_city", "verified_phone").join(
        apply_join_hint(counts_df), LOOKUP_KEY, "left"
    )
    return report_df.fillna({"action": "kept", "contacts_refreshed": 0})


def refresh_verification(
    spark: SparkSession, checks: str, output: str, views: str = "verified"
) -> DataFrame:
    """Upsert a table of new checks into the output of `verify_business_contacts`, and refresh contacts and views.

    A new check replaces the old one even if its score is lower, since it reflects the domain's current
    state. Contacts in other domains are not rewritten. After a failure, rerun with the same checks.
    """
    report_df = _upsert_checks(read_table(spark, checks), output)
    path = f"{output}/business_contacts"
    with _PUBLISH_LOCK:
        SegmentViews(spark, views).point_at(path, read_current(spark, path).schema)
    return report_df


def verification_refresh_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: date = LAST_REFRESH,
) -> DataFrame:
    """Publish a baseline lookup and contacts from the checks before `since`, then upsert the later checks."""
    output_dir = output_folder(spark, output)
    checks = load(spark, data_dir, "verified_domains")
    contacts = load_as_stored(spark, data_dir, "business_contacts")
    is_new = null_as_false(col("last_verified_at") >= lit(since))
    lookup = publish(
        verification.domain_lookup(checks.filter(~is_new)),
        f"{output_dir}/domain_lookup",
    )
    publish(
        verification.verify_contacts(contacts, lookup),
        f"{output_dir}/business_contacts",
    )
    return _upsert_checks(checks.filter(is_new), output_dir)
