"""Last-touch attribution of sales to campaigns.

Sends have `recipient`, `sent_on`, `campaign_id`, `channel`, `segment` and `cost_cents`. Sales have
`recipient`, `sold_on` and `amount_cents`. Amounts are integer cents, so sums are exact in any order.
A negative amount is a refund, which reduces revenue and is not counted as a sale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, last, lit, struct, when

from listwright.functions import values
from listwright.functions.columns import total
from listwright.functions.ratios import pct

TOUCHPOINT_COLUMNS = ("campaign_id", "channel", "segment")
UNATTRIBUTED = "unattributed"


def attribute_sales(
    sends: DataFrame, sales: DataFrame, window_days: int = 30
) -> DataFrame:
    """Attribute each recipient's daily sales to the latest send on that day or up to `window_days` earlier.

    Ties between same-day sends go to the highest campaign ID. Unattributed sales have a null
    `touch`. Both inputs are pre-aggregated to one row per recipient and day, so each window
    partition is bounded by the number of days, regardless of the recipient's send or sale volume.
    """
    touchpoints = sends.dropna(subset=["recipient", "sent_on"]).select(
        "recipient",
        col("sent_on").alias("day"),
        struct("sent_on", *TOUCHPOINT_COLUMNS).alias("touch"),
    )
    is_purchase = (col("amount_cents") > 0).cast("int")
    purchases = sales.select(
        "recipient",
        col("sold_on").alias("day"),
        is_purchase.alias("sales"),
        "amount_cents",
    )
    daily_df = (
        touchpoints.unionByName(purchases, allowMissingColumns=True)
        .groupBy("recipient", "day")
        .agg(
            F.max("touch").alias("touch"),
            F.sum("sales").alias("sales"),
            total("amount_cents").alias("revenue_cents"),
        )
    )
    running_window = (
        Window.partitionBy("recipient")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_lookback = datediff("day", "touch.sent_on") <= window_days
    return (
        daily_df.withColumn(
            "touch", last("touch", ignorenulls=True).over(running_window)
        )
        .dropna(subset="sales")
        .withColumn("touch", when(within_lookback, col("touch")))
    )


def campaign_roi(
    sends: DataFrame,
    sales: DataFrame,
    group_by: Sequence[str] = ("segment", "channel"),
    window_days: int = 30,
) -> DataFrame:
    """Compute sends, cost, attributed sales, revenue, conversion rate and ROI for each group of sends.

    Sales with no matching send are grouped under 'unattributed', so revenue reconciles with total sales.
    """

    def group_labels(prefix: str) -> list[Column]:
        return [
            coalesce(col(prefix + name).cast("string"), lit(values.UNKNOWN))
            for name in group_by
        ]

    cost_df = sends.select(*group_labels(""), lit(1), "cost_cents").toDF(
        *group_by, "sends", "cost_cents"
    )
    attributed_labels = [
        when(col("touch").isNull(), UNATTRIBUTED).otherwise(label)
        for label in group_labels("touch.")
    ]
    revenue_df = attribute_sales(sends, sales, window_days).select(
        *attributed_labels, "sales", "revenue_cents"
    )
    sum_exprs = [
        total(name).alias(name)
        for name in ("sends", "cost_cents", "sales", "revenue_cents")
    ]
    rates = {
        "conversion_pct": pct("sales", "sends"),
        "roi_pct": pct(col("revenue_cents") - col("cost_cents"), "cost_cents"),
    }
    combined_df = cost_df.unionByName(
        revenue_df.toDF(*group_by, "sales", "revenue_cents"), allowMissingColumns=True
    )
    return combined_df.groupBy(*group_by).agg(*sum_exprs).withColumns(rates)
