"""Analysis of campaign send and sales logs.

Sends have `campaign_id`, `recipient_id`, `channel`, `segment`, `destination`, `sent_date`, `cost_cents` and
`outcome`. Sales have `sale_id`, `recipient_id`, `sale_date` and `amount_cents`.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    map_from_entries,
    months_between,
    nullif,
    sequence,
    struct,
    trim,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from listwright.functions import contacts, defects, values
from listwright.functions.columns import ColumnOrName, null_as_false, total
from listwright.functions.ratios import pct
from listwright.operators.compliance import get_compliance_flags
from listwright.operators.joins import skew_join, apply_join_hint
from listwright.operators.shape import count_aggregates, explode_rows, union_all

# Placeholder destinations that do not identify a real contact.
PLACEHOLDER_DESTINATIONS = ("", values.FILLER_EMAIL, *values.PLACEHOLDER_PHONES)
CALL_CHANNELS = ("phone", "sms")
# Statutory damages in dollars per unsolicited call or text. The maximum applies to wilful violations.
CALL_PENALTIES = {"min_penalty": 500, "max_penalty": 1500}
DELIVERY_STATUSES = ("live", "stale", "dead", "complained", "untested")
FRESH_DAYS = 90
CHURN_MONTHS = 3


def normalize_destination(column: ColumnOrName = "destination") -> Column:
    """Normalize a destination for comparison: trim, lowercase and replace null with ''."""
    return defects.null_as_empty(lower(trim(column)))


def _is_valid_destination(destination: Column) -> Column:
    return ~destination.isin(*PLACEHOLDER_DESTINATIONS)


def get_usable_sales(sales: DataFrame, today: date) -> DataFrame:
    """Drop sales with overflowed amounts, deduplicate, and null out placeholder or future dates."""
    valid_sales = sales.filter(~defects.is_overflow("amount_cents")).distinct()
    return valid_sales.withColumn(
        "sale_date", defects.valid_date_or_null("sale_date", today)
    )


def prepare_sends_for_attribution(sends: DataFrame, today: date) -> DataFrame:
    """Convert sends to the schema that `attribution` expects.

    Every send counts towards cost, but those that bounced or had a placeholder destination get a null
    recipient, which excludes them from attribution. Overflowed or negative costs become null.
    """
    is_attributable = _is_valid_destination(normalize_destination()) & ~null_as_false(
        col("outcome") == "bounced"
    )
    return sends.select(
        when(is_attributable, col("recipient_id")).alias("recipient"),
        defects.valid_date_or_null("sent_date", today).alias("sent_on"),
        "campaign_id",
        *(nullif(trim(name), lit("")).alias(name) for name in ("channel", "segment")),
        when(col("cost_cents").between(0, values.INT_MAX - 1), col("cost_cents")).alias(
            "cost_cents"
        ),
    )


def get_suppressed_destinations(
    consumer_lists: Iterable[DataFrame], fax_list: DataFrame
) -> DataFrame:
    """Return each `destination` suppressed by at least one row, with its `medium`: 'email', 'phone' or 'fax'."""

    def build_suppression(
        medium: str, column: str, is_allowed: Column
    ) -> dict[str, Column]:
        return {
            "medium": lit(medium),
            "destination": when(~is_allowed, normalize_destination(column)),
        }

    consumer_suppressions = [
        df.select(
            explode_rows(
                [
                    build_suppression("email", "email_address", contacts.is_allowed()),
                    build_suppression(
                        "phone",
                        "phone_number",
                        contacts.is_allowed(get_compliance_flags(df)),
                    ),
                ]
            )
        )
        for df in consumer_lists
    ]
    fax_suppressions = fax_list.select(
        explode_rows(
            [
                build_suppression(
                    "fax",
                    "fax_number",
                    null_as_false(col("dnf") == contacts.FAX_ALLOWED["dnf"]),
                )
            ]
        )
    )
    return (
        union_all([*consumer_suppressions, fax_suppressions])
        .filter(_is_valid_destination(col("destination")))
        .distinct()
    )


def audit_compliance(sends: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Count sends to `get_suppressed_destinations` and their potential penalties, per campaign and channel.

    Sends are pre-aggregated by destination, so a destination with millions of sends does not skew the join.
    """
    is_call = col("channel").isin(*CALL_CHANNELS)
    group_keys = [
        "campaign_id",
        defects.null_as_empty("channel").alias("channel"),
        normalize_destination().alias("destination"),
    ]
    medium = when(is_call, "phone").otherwise(col("channel"))
    send_counts = sends.groupBy(*group_keys).count().withColumn("medium", medium)
    flagged_df = send_counts.join(
        apply_join_hint(suppressions.withColumn("barred", lit(True))),
        ["medium", "destination"],
        "left",
    )
    audit_df = flagged_df.groupBy("campaign_id", "channel").agg(
        total("count").alias("sends"),
        total("count", where=col("barred")).alias("violations"),
        count("barred").alias("barred_destinations"),
    )
    call_violations = when(is_call, col("violations")).otherwise(0)
    return audit_df.withColumns(
        {name: call_violations * dollars for name, dollars in CALL_PENALTIES.items()}
    )


def get_delivery_results(
    sends: DataFrame, today: date, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Return `last_tested` and `status` for each `channel` and `destination` that has a send with a final outcome.

    Any complaint makes the status permanently 'complained'. Otherwise it depends on the latest send date:
    'dead' if every send that day bounced, else 'live' within `fresh_days` and 'stale' after that.
    """
    outcome = col("outcome")
    sent_date = col("sent_date")
    is_completed = (
        outcome.isin("delivered", "complaint", "bounced")
        & (sent_date > values.EPOCH)
        & (sent_date <= today)
    )
    status = (
        when(bool_or(outcome == "complaint"), "complained")
        .when(
            ~F.max(when(outcome == "delivered", sent_date)).eqNullSafe(
                F.max(sent_date)
            ),
            "dead",
        )
        .when(F.max(sent_date) >= today - timedelta(fresh_days), "live")
        .otherwise("stale")
    )
    completed_sends = sends.filter(
        is_completed & _is_valid_destination(normalize_destination())
    )
    per_destination = completed_sends.groupBy(
        "channel", normalize_destination().alias("destination")
    )
    return per_destination.agg(
        F.max(sent_date).alias("last_tested"), status.alias("status")
    )


def with_delivery_status(
    df: DataFrame, column: str, channel: str, results: DataFrame
) -> DataFrame:
    """Add one channel's `last_tested` and `status` from `get_delivery_results`. Unmatched rows are 'untested'."""
    channel_results = results.filter(col("channel") == channel).select(
        col("destination").alias("_key"), "last_tested", "status"
    )
    joined_df = skew_join(
        df.withColumn("_key", normalize_destination(column)), channel_results, "_key"
    )
    return joined_df.drop("_key").fillna({"status": "untested"})


def deliverability(validated: DataFrame) -> DataFrame:
    """Return one row with the row count per status and the percentage of tested rows that are still deliverable."""
    report = validated.agg(
        *count_aggregates(
            {f"{status}_rows": col("status") == status for status in DELIVERY_STATUSES}
        )
    )
    deliverable_rows = col("live_rows") + col("stale_rows")
    tested_rows = col("total_rows") - col("untested_rows")
    return report.withColumn("deliverable_pct", pct(deliverable_rows, tested_rows))


def cohort_value(
    sales: DataFrame, today: date, churn_months: int = CHURN_MONTHS
) -> DataFrame:
    """Compute monthly activity, churn and lifetime value for buyer cohorts defined by first purchase month.

    A buyer counts as churned after `churn_months` consecutive months without a purchase, and may reactivate.
    Refunds reduce revenue, but those before the cohort month are excluded. Sales are pre-aggregated per buyer
    and month, so every window partition is bounded by the number of months.
    """
    valid_sales = get_usable_sales(sales, today).filter(
        col("recipient_id").isNotNull() & (col("sale_date") > values.EPOCH)
    )
    monthly_df = valid_sales.groupBy(
        "recipient_id", trunc("sale_date", "month").alias("month")
    ).agg(
        F.sum("amount_cents").alias("revenue"),
        bool_or(col("amount_cents") > 0).alias("bought"),
    )

    def months_since_cohort(month: Column) -> Column:
        return months_between(month, "cohort_month").cast("int")

    buyer_window = Window.partitionBy("recipient_id").orderBy("month")
    purchase_month = when(col("bought"), col("month"))
    preceding_window = buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    monthly_df = monthly_df.withColumns(
        {
            "cohort_month": F.min(purchase_month).over(buyer_window),
            "last": F.max(purchase_month).over(preceding_window),
        }
    )
    monthly_df = monthly_df.dropna(subset="cohort_month").withColumn(
        "month", months_since_cohort(col("month"))
    )

    # A purchase marks its buyer as retained for `churn_months`. Overlap with the previous purchase is counted once.
    exploded_df = monthly_df.withColumn(
        "month_no", explode(sequence("month", col("month") + churn_months - 1))
    )
    is_sale_month = col("month_no") == col("month")
    already_retained = null_as_false(
        col("month_no") < months_since_cohort(col("last")) + churn_months
    )
    cohort_metrics = exploded_df.groupBy("cohort_month", "month_no").agg(
        count_if(is_sale_month & col("bought")).alias("active"),
        count_if(col("bought") & ~already_retained).alias("retained"),
        total("revenue", where=is_sale_month).alias("revenue"),
    )

    metrics_by_month = map_from_entries(
        collect_list(struct("month_no", struct("active", "retained", "revenue")))
    )
    month_offsets = sequence(lit(0), months_since_cohort(lit(today.replace(day=1))))
    month_spine = (
        cohort_metrics.groupBy("cohort_month")
        .agg(metrics_by_month.alias("cells"))
        .withColumn("month_no", explode(month_offsets))
    )
    cohort_size = col("cells")[0].active
    month_metrics = try_element_at("cells", "month_no")
    cumulative_revenue = F.sum(month_metrics.revenue).over(
        Window.partitionBy("cohort_month").orderBy("month_no")
    )
    return month_spine.select(
        "cohort_month",
        "month_no",
        cohort_size.alias("cohort_buyers"),
        zeroifnull(month_metrics.active).alias("active_buyers"),
        (cohort_size - zeroifnull(month_metrics.retained)).alias("churned_buyers"),
        zeroifnull(month_metrics.revenue).alias("revenue_cents"),
        (cumulative_revenue / cohort_size).alias("lifetime_value_cents"),
    )
