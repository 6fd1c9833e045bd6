"""Build a lookup from domain checks and use it to verify and segment business contacts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from listwright.functions.columns import total
from listwright.functions.defects import is_filled
from listwright.operators.joins import apply_join_hint
from listwright.operators.lookups import LOOKUP_KEY, build_lookup, update_from_lookup
from listwright.operators.shape import add_columns, count_aggregates
from listwright.sources.catalog import NewColumn

MIN_CONFIDENCE = 0.5
HIGH_CONFIDENCE = 0.8
FRESH_DAYS = 90
SEGMENTS = ("mail_server", "high_confidence", "premium")
WORKING_MAIL_SERVER = "is_verified = 1"
# Current time in UTC regardless of the session time zone, to match the domain check timestamps.
CURRENT_TIME_SQL = "timestampadd(SECOND, unix_seconds(current_timestamp()), TIMESTAMP_NTZ '1970-01-01')"

# Columns added by verification, with their defaults for unverified contacts.
VERIFICATION_COLUMNS = (
    NewColumn("verified_name", "string", "''"),
    NewColumn("verified_city", "string", "''"),
    NewColumn("verified_phone", "string", "''"),
    NewColumn("is_verified", "int", "0"),
    NewColumn("confidence_score", "float", "0"),
    NewColumn("last_verified_at", "timestamp_ntz"),
)
# Maps each verification column to its source column in the domain checks.
CHECK_COLUMNS = {
    "verified_name": "normalized_name",
    "verified_city": "city",
    "verified_phone": "phone",
    "is_verified": "mx_valid",
    "confidence_score": "confidence_score",
    "last_verified_at": "last_verified_at",
}
ORDER_BY_CONFIDENCE = ("confidence_score", "last_verified_at", "is_verified")
ORDER_BY_RECENCY = ("last_verified_at", "confidence_score", "is_verified")


def is_confident(df: DataFrame, threshold: float) -> Column:
    """Check whether `confidence_score` is at least `threshold`.

    The threshold is cast to the column's type so that a float score of 0.7 meets a threshold of 0.7.
    """
    return expr(_confidence_condition_sql(df, threshold))


def _confidence_condition_sql(df: DataFrame, threshold: float) -> str:
    score_type = df.schema["confidence_score"].dataType.simpleString()
    return f"NOT isnan(confidence_score) AND confidence_score >= CAST({float(threshold)}D AS {score_type})"


def domain_lookup(
    checks: DataFrame,
    order_by: Sequence[str] = ORDER_BY_CONFIDENCE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Build a lookup with one check per domain, considering only checks that meet `min_confidence`."""
    return build_lookup(
        checks, "domain", CHECK_COLUMNS, order_by, is_confident(checks, min_confidence)
    )


def verify_contacts(contacts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add any missing verification columns and update the contacts whose domain is in the lookup."""
    return update_from_lookup(
        add_columns(contacts, VERIFICATION_COLUMNS), lookup, "domain"
    )


def segment_conditions(
    contacts: DataFrame,
    now_sql: str = CURRENT_TIME_SQL,
    threshold: float = HIGH_CONFIDENCE,
    max_age_days: int = FRESH_DAYS,
) -> dict[str, str]:
    """Return each segment's predicate as SQL for use in view definitions. `now_sql` is the reference time."""
    confidence_sql = _confidence_condition_sql(contacts, threshold)
    return {
        "mail_server": WORKING_MAIL_SERVER,
        "high_confidence": f"verified_name <> '' AND {confidence_sql}",
        "premium": f"{WORKING_MAIL_SERVER} AND {confidence_sql} AND last_verified_at >= {now_sql} - INTERVAL {max_age_days:d} DAYS",
    }


def timestamp_sql(as_of: date | datetime | None) -> str:
    """Return a SQL expression for the UTC timestamp `as_of`, or for the current time if None."""
    return CURRENT_TIME_SQL if as_of is None else f"TIMESTAMP_NTZ '{as_of.isoformat()}'"


def segment_verified(contacts: DataFrame) -> DataFrame:
    """Return contacts with a working mail server."""
    return contacts.filter(WORKING_MAIL_SERVER)


def segment_high_confidence(
    contacts: DataFrame, threshold: float = HIGH_CONFIDENCE
) -> DataFrame:
    """Return contacts with a verified company name and high confidence, regardless of mail server status."""
    return contacts.filter(
        segment_conditions(contacts, threshold=threshold)["high_confidence"]
    )


def segment_premium(
    contacts: DataFrame,
    as_of: date | datetime | None = None,
    threshold: float = HIGH_CONFIDENCE,
    max_age_days: int = FRESH_DAYS,
) -> DataFrame:
    """Return recently verified contacts with a working mail server and high confidence.

    The last verification must be at most `max_age_days` before `as_of`, which defaults to the current time.
    """
    return contacts.filter(
        segment_conditions(contacts, timestamp_sql(as_of), threshold, max_age_days)[
            "premium"
        ]
    )


def _verification_conditions(df: DataFrame) -> dict[str, Column]:
    return {
        "has_verified_name": is_filled("verified_name"),
        "is_verified_count": col("is_verified") == 1,
        "high_confidence": is_confident(df, HIGH_CONFIDENCE),
    }


def verification_counts(verified_df: DataFrame) -> DataFrame:
    """Return a summary row counting contacts with a verified name, a working mail server and high confidence."""
    return verified_df.agg(*count_aggregates(_verification_conditions(verified_df)))


def verification_summary(contacts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute `verification_counts` and `matched_rows` from per-domain counts, without applying the update."""
    domain_counts = contacts.groupBy("domain").count()
    joined_df = domain_counts.join(
        apply_join_hint(lookup), col("domain") == col(LOOKUP_KEY), "left"
    )
    conditions = {
        "total_rows": None,
        "matched_rows": col(LOOKUP_KEY).isNotNull(),
        **_verification_conditions(lookup),
    }
    return joined_df.agg(
        *[
            total("count", where=condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
