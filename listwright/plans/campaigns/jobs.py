"""Jobs that analyze campaign send and sales logs."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listwright.audit import require_rows
from listwright.operators import attribution, campaigns
from listwright.operators.shape import apply_per_table, union_tables
from listwright.session import run_concurrently
from listwright.sources.contact_tables import (
    CONSUMER_LISTS,
    SNAPSHOT_DAY,
    load,
    load_all,
    load_as_stored,
)
from listwright.sources.tables import create_table, read_table
from listwright.sources.workspace import output_folder, stage

log = logging.getLogger(__name__)

# Destination column and channel used to match each list to its delivery results.
DELIVERY_CHANNELS = {
    "consumer_emails": ("email_address", "email"),
    "consumer_emails_supp": ("email_address", "email"),
    "fax_contacts": ("fax_number", "fax"),
}


def campaign_returns(
    spark: SparkSession, sends: str, sales: str, window_days: int = 30
) -> DataFrame:
    """Attribute sales to campaign sends from the given tables and report ROI by segment and channel."""
    return attribution.campaign_roi(
        read_table(spark, sends), read_table(spark, sales), window_days=window_days
    )


def campaign_roi_by_segment(
    spark: SparkSession,
    data_dir: str,
    window_days: int = 30,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Compute ROI by audience segment and channel using last-touch attribution.

    Each sale is attributed to the last send that reached the buyer in the preceding `window_days`. Sales with no
    matching send are reported as 'unattributed'. Sales are deduplicated and overflowed amounts are excluded.
    """
    sends = campaigns.prepare_sends_for_attribution(
        load(spark, data_dir, "campaign_sends"), today
    )
    sales = campaigns.get_usable_sales(load(spark, data_dir, "campaign_sales"), today)
    sales = sales.withColumnsRenamed(
        {"recipient_id": "recipient", "sale_date": "sold_on"}
    )
    return attribution.campaign_roi(sends, sales, window_days=window_days)


def campaign_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's sends to destinations that opted out in any list, and compute the penalties."""
    tables = load_all(spark, data_dir, *CONSUMER_LISTS).values()
    suppression_list = campaigns.get_suppressed_destinations(
        tables, load(spark, data_dir, "fax_contacts")
    )
    return campaigns.audit_compliance(
        load(spark, data_dir, "campaign_sends"), suppression_list
    )


def revalidate_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Write the email and fax lists with a delivery status derived from send history, and report deliverability.

    `status` is 'live', 'stale', 'dead', 'complained' or 'untested'. Contacts that are not 'live' are candidates
    for suppression.
    """
    output_dir = output_folder(spark, output)
    channels = sorted({channel for _, channel in DELIVERY_CHANNELS.values()})
    sends = load(spark, data_dir, "campaign_sends").filter(
        col("channel").isin(channels)
    )
    results = stage(campaigns.get_delivery_results(sends, today), "delivery-results")

    def revalidate(name: str) -> DataFrame:
        column, channel = DELIVERY_CHANNELS[name]
        status_df = campaigns.with_delivery_status(
            load_as_stored(spark, data_dir, name), column, channel, results
        )
        destination = campaigns.normalize_destination(column).alias("destination")
        return create_table(status_df, f"{output_dir}/{name}").select(
            "record_id", destination, "last_tested", "status"
        )

    tables = run_concurrently(spark, revalidate, DELIVERY_CHANNELS)
    for row in create_table(
        apply_per_table(tables, campaigns.deliverability),
        f"{output_dir}/deliverability",
    ).collect():
        log.info("revalidated: %s", row.asDict())
        require_rows(
            row.table_name,
            row.total_rows,
            load(spark, data_dir, row.table_name).count(),
        )
    return union_tables(tables)


def buyer_cohort_value(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Report repeat purchases, churn and value per buyer for cohorts defined by first-purchase month."""
    return campaigns.cohort_value(load(spark, data_dir, "campaign_sales"), today)
