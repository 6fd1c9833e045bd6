"""Contact compliance rules and suppression lists. An unknown flag value is always treated as an opt-out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from listwright.functions import contacts, defects
from listwright.operators.joins import skew_join
from listwright.operators.shape import union_all


def filter_contactable(
    df: DataFrame, flags: Mapping[str, object] = contacts.CALL_ALLOWED
) -> DataFrame:
    """Return rows whose own flags all allow contact. This is the first step of any campaign."""
    return df.filter(contacts.is_allowed(flags))


def get_compliance_flags(df: DataFrame) -> dict[str, object]:
    """Map each compliance flag present in `df` to the value that allows contact."""
    known_flags = contacts.CALL_ALLOWED | contacts.FAX_ALLOWED
    return {
        flag: value
        for flag, value in known_flags.items()
        if flag in map(str.lower, df.columns)
    }


def get_suppressed_emails(contact_lists: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct `email` addresses that have opted out in any list."""
    opted_out = (
        df.filter(~contacts.is_allowed()).select(
            contacts.normalize_email().alias("email")
        )
        for df in contact_lists
    )
    return union_all(opted_out).filter(defects.is_filled("email")).distinct()


def get_suppressed_phones(contact_lists: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct usable `phone_number` values that have opted out in any row of any list."""
    opted_out = (
        df.filter(~contacts.is_allowed(get_compliance_flags(df))).select("phone_number")
        for df in contact_lists
    )
    return union_all(opted_out).filter(contacts.is_usable_phone()).distinct()


def get_callable_contacts(df: DataFrame) -> DataFrame:
    """Return rows with a usable phone number that has no opt-out anywhere in the table."""
    candidates = filter_contactable(df, get_compliance_flags(df)).filter(
        contacts.is_usable_phone()
    )
    return skew_join(
        candidates, get_suppressed_phones([df]), "phone_number", "left_anti"
    ).select(*df.columns)


def apply_suppression_lists(
    df: DataFrame, contact_lists: Iterable[DataFrame]
) -> DataFrame:
    """Add `may_email` and `may_call`, honouring opt-outs from all lists."""
    contact_lists = list(contact_lists)
    keyed = df.withColumn("email", contacts.normalize_email())
    flagged = skew_join(
        keyed,
        get_suppressed_emails(contact_lists).withColumn("_no_email", lit(True)),
        "email",
    )
    suppressed_phones = get_suppressed_phones(contact_lists).withColumn(
        "_no_call", lit(True)
    )
    return skew_join(
        flagged, suppressed_phones, "phone_number", keys_like=keyed
    ).select(
        *df.columns,
        (defects.is_filled("email") & col("_no_email").isNull()).alias("may_email"),
        (contacts.usable_phone_or_null().isNotNull() & col("_no_call").isNull()).alias(
            "may_call"
        ),
    )


def build_fax_send_list(listings: DataFrame) -> DataFrame:
    """Return one row per usable fax number that has a valid listing and no do-not-fax flag on any of its rows."""
    is_valid_listing = contacts.is_allowed(contacts.FAX_ALLOWED)
    validated_date = when(
        is_valid_listing & ~defects.is_placeholder_date("validated_date"),
        col("validated_date"),
    )
    fax_numbers = (
        listings.filter(contacts.is_usable_phone("fax_number"))
        .groupBy("fax_number")
        .agg(
            count_if(is_valid_listing).alias("listings"),
            F.max(validated_date).alias("last_validated"),
            defects.null_as_empty(
                F.min(when(is_valid_listing, contacts.usable_phone_or_null()))
            ).alias("phone_number"),
            bool_and(col("dnf").eqNullSafe(contacts.FAX_ALLOWED["dnf"])).alias(
                "_allowed"
            ),
        )
    )
    return fax_numbers.filter(col("_allowed") & (col("listings") > 0)).drop("_allowed")
