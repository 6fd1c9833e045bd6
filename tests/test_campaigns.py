"""Test attribution, compliance audits, delivery results and cohorts. All sends and sales are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta

from listwright.operators import attribution, campaigns
from listwright.plans.campaigns import jobs
from listwright.sources.contact_tables import SCHEMAS
from listwright.sources.tables import create_table
from tests.comparison import rows

SENDS_SCHEMA = "recipient string, sent_on date, campaign_id int, channel string, segment string, cost_cents int"
SALES_SCHEMA = "recipient string, sold_on date, amount_cents int"
TODAY = date(2026, 6, 1)


def test_last_touch_attribution_matches_brute_force(table):
    rng = random.Random(4)

    def generate_event():
        recipient = rng.choice([None, "hot", "hot", *[f"r{rng.randrange(60)}"] * 3])
        return recipient, rng.choice(
            [None, *[date(2026, 1, 1) + timedelta(rng.randrange(60))] * 20]
        )

    channels = ["email", "post"]
    segments = ["own", "rent", None]
    sends = [
        (*generate_event(), n, rng.choice(channels), rng.choice(segments), 7)
        for n in range(300)
    ]
    sales = [(*generate_event(), rng.randrange(-100, 900)) for _ in range(300)]
    expected_revenue = Counter()
    for recipient, sold_on, amount in sales:
        recipient_sends = [
            send
            for send in sends
            if recipient and sold_on and send[0] == recipient and send[1]
        ]
        last_touch = max(
            (send for send in recipient_sends if 0 <= (sold_on - send[1]).days <= 10),
            default=None,
        )
        expected_revenue[
            (
                (last_touch[4] or "unknown", last_touch[3])
                if last_touch
                else ("unattributed",) * 2
            )
        ] += amount

    report = attribution.campaign_roi(
        table(SENDS_SCHEMA, *sends), table(SALES_SCHEMA, *sales), window_days=10
    ).collect()
    assert {
        (row.segment, row.channel): row.revenue_cents for row in report
    } == expected_revenue
    assert sum(row.sends for row in report) == 300
    assert sum(row.sales for row in report) == sum(amount > 0 for *_, amount in sales)


def test_campaign_roi_from_stored_tables(spark, table, tmp_path):
    sent_on = date(2026, 1, 1)
    create_table(
        table(
            SENDS_SCHEMA,
            *[(recipient, sent_on, 1, "post", "own", 100) for recipient in "ab"],
        ),
        f"{tmp_path}/sends",
    )
    create_table(
        table(
            SALES_SCHEMA,
            ("a", sent_on + timedelta(30), 150),
            ("b", sent_on + timedelta(31), 9),
        ),
        f"{tmp_path}/sales",
    )
    assert rows(
        jobs.campaign_returns(spark, f"{tmp_path}/sends", f"{tmp_path}/sales")
    ) == [
        ("own", "post", 2, 200, 1, 150, 50.0, -25.0),
        ("unattributed", "unattributed", 0, 0, 1, 9, None, None),
    ]


def test_delivery_status_uses_latest_outcome_unless_complaint_exists(table):
    history = {
        "complained": [(400, "complaint"), (1, "delivered")],
        "dead": [(9, "delivered"), (2, "bounced"), (1, "deferred"), (-1, "delivered")],
        "live": [(90, "bounced"), (90, "delivered")],
        "stale": [(91, "delivered")],
        "noemail@signup.example": [(1, "delivered")],
    }
    sends = [
        ("email", f" {recipient.upper()}", TODAY - timedelta(days_ago), outcome)
        for recipient in history
        for days_ago, outcome in history[recipient]
    ]
    send_log = table(
        "channel string, destination string, sent_date date, outcome string", *sends
    )
    results = campaigns.get_delivery_results(send_log, TODAY)
    statuses = campaigns.with_delivery_status(
        table("to string", *history, None), "to", "email", results
    )
    assert all(
        row.status == ("untested" if "@" in (row.to or "@") else row.to)
        for row in statuses.collect()
    )
    assert rows(campaigns.deliverability(statuses)) == [(6, 1, 1, 1, 1, 2, 50.0)]


def test_buyer_churns_after_three_months_and_can_reactivate(table):
    sales = [
        (1, 7, date(2025, 12, 31), -5),
        (2, 7, date(2026, 1, 31), 100),
        (3, 7, date(2026, 2, 1), -40),
    ]
    sales += [
        (4, 7, date(2026, 5, 9), 20),
        (5, 8, date(2026, 1, 1), 60),
        (6, 9, date(2026, 1, 1), -60),
    ]
    cohorts = campaigns.cohort_value(
        table(SCHEMAS["campaign_sales"], *sales, sales[1]), TODAY
    )
    assert rows(cohorts.drop("cohort_month")) == [
        (0, 2, 2, 0, 160, 80.0),
        (1, 2, 0, 0, -40, 60.0),
        (2, 2, 0, 0, 0, 60.0),
        (3, 2, 0, 2, 0, 60.0),
        (4, 2, 1, 1, 20, 70.0),
        (5, 2, 0, 1, 0, 70.0),
    ]
