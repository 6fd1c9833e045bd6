"""Ordered cleaning rules for each table."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from listwright.functions import defects, values
from listwright.functions.columns import all_of
from listwright.operators import rules
from listwright.operators.rules import Rule

PROFILE_SITES = ("profiles.example/in",)


def placeholder_rules() -> dict[str, Rule]:
    """Return rules that clear the most common placeholder in each of three tables, keyed by table name."""
    return {
        "business_contacts_supp": rules.clear_placeholders(
            "phone_number", [values.OVERFLOW_PHONE]
        ).called("overflow_phone"),
        "consumer_emails_supp": rules.null_placeholder_dates("date_of_birth").called(
            "epoch_birth"
        ),
        "enrichment_reference": rules.clear_placeholders(
            "phone_number", [values.ZERO_PHONE]
        ).called("zero_phone"),
    }


def consumer_emails(today: date) -> list[Rule]:
    """Return the cleaning rules for the main email list, excluding its sort keys."""
    return [
        rules.clear_numeric_text("first_name"),
        rules.clear_numeric_text("last_name"),
        rules.clear_invalid_format("phone_number", values.PHONE_FORMAT),
        rules.clear_numeric_text("address", max_digits=5),
        rules.clear_junk_tokens("county"),
        rules.null_future_dates("registration_date", today),
    ]


def consumer_email_sort_key_rules() -> list[Rule]:
    """Return the cleaning rules for the sort keys of the main email list."""
    return [*profile_sort_key_rules(), rules.clear_header_leaks("city")]


def supplemental_emails() -> list[Rule]:
    """Return the cleaning rules for the supplemental email list."""
    return [
        rules.null_placeholder_dates("date_of_birth"),
        rules.enforce_domain("gender", values.GENDERS),
        rules.enforce_domain("ownrent", values.TENURES),
        rules.clear_header_leaks("address"),
    ]


def company_size_rules() -> list[Rule]:
    """Return the cleaning rules for revenue and employee count in the main business table."""
    return [
        rules.reset_overflow("annual_revenue", values.MAX_REVENUE).called(
            "revenue_overflow"
        ),
        rules.reset_numeric_sentinels(
            "annual_revenue", [values.PLACEHOLDER_REVENUE]
        ).called("revenue_placeholder"),
        rules.reset_overflow("employee_count", values.MAX_EMPLOYEES).called(
            "employee_overflow"
        ),
    ]


def industry_code_rule() -> Rule:
    """Return the rule that clears malformed SIC codes in the main business table."""
    return rules.clear_invalid_format("sic_code", values.SIC_FORMAT).called(
        "sic_format"
    )


def proposed_business_rules() -> list[Rule]:
    """Return the strict plan for the main business table. It also deletes rows, so preview it first."""
    return [
        rules.delete_rows("drop_no_email", defects.is_blank("email_address")),
        *company_size_rules(),
        rules.clear_header_leaks("sic_code").called("sic_header"),
        industry_code_rule(),
    ]


def supplemental_business() -> list[Rule]:
    """Return the cleaning rules for the multi-vendor business table.

    Vendors use junk tokens in `dnc` to mean "no flag", so these are cleared too, which makes those
    rows contactable. All other `dnc` values are preserved.
    """
    return [
        rules.clear_placeholders("phone_number", [values.OVERFLOW_PHONE]),
        rules.reset_overflow("annual_revenue", values.MAX_REVENUE),
        rules.reset_overflow("employee_count", values.MAX_EMPLOYEES),
        *map(
            rules.clear_junk_tokens,
            ["company_name", "first_name", "last_name", "title", "dnc"],
        ),
        rules.clear_misplaced_values("contact_name", values.PUNCTUATED_PHONE_PATTERN),
        rules.clear_misplaced_values("address", values.PUNCTUATED_PHONE_PATTERN),
    ]


def seniority_contacts() -> list[Rule]:
    """Return the cleaning rules for the professional profiles."""
    return [
        rules.clear_misplaced_values("title_level", values.URL_PATTERN),
        rules.clear_invalid_urls("profile_url", PROFILE_SITES),
        rules.clear_numeric_text("county_name", trim=False),
        rules.clear_invalid_format("sic_code", values.DIGITS),
    ]


def phone_list_rules(today: date) -> list[Rule]:
    """Return the cleaning rules shared by both versions of the phone list."""
    return [
        rules.clear_fake_emails("email_address"),
        rules.enforce_domain("gender", values.GENDERS),
        rules.enforce_domain("ownrent", values.TENURES),
        *map(rules.clear_junk_tokens, ["first_name", "last_name", "address", "city"]),
        rules.null_placeholder_dates("uploaded_date"),
        rules.null_future_dates("uploaded_date", today),
        rules.reset_numeric_sentinels("hhincome"),
    ]


def old_phone_number_rule() -> Rule:
    """Return the rule that clears malformed numbers, needed only for the old version of the phone list."""
    return rules.clear_invalid_format("phone_number", values.PHONE_FORMAT)


def postal_consumers() -> list[Rule]:
    """Return the cleaning rules for the postal list. The last rule deletes rows left with no ZIP, phone or email."""
    has_no_contact_info = all_of(
        map(defects.is_blank, ["zip5", "phone_number", "email_address"])
    )
    return [
        *map(rules.clear_numeric_text, ["first_name", "last_name"]),
        *map(rules.clear_junk_tokens, ["first_name", "last_name"]),
        rules.clear_junk_tokens("zip5", [values.ZERO_ZIP]),
        rules.clear_invalid_format("zip5", values.ZIP_FORMAT, trim=True),
        rules.clear_placeholders("phone_number", values.PLACEHOLDER_PHONES),
        rules.clear_invalid_format("phone_number", values.PHONE_FORMAT),
        rules.delete_rows("unreachable", has_no_contact_info),
    ]


def profiles() -> list[Rule]:
    """Return the cleaning rules for the third-party profiles, excluding their sort keys."""
    return [
        rules.delete_rows("header_row", defects.is_header("first_name")),
        rules.delete_rows("invalid_gender", ~col("gender").isin("", *values.GENDERS)),
        rules.clear_placeholders("phone_number", [values.ZERO_PHONE]),
        rules.clear_header_leaks("city"),
        rules.clear_header_leaks("net_worth_segment", "NET_WORTH"),
        rules.clear_header_leaks("phone_number", "PHONE"),
        rules.clear_header_leaks("ethnic_code"),
        rules.clear_invalid_format("zip5", values.ZIP_FORMAT, trim=True),
        rules.clear_out_of_range("latitude", low=0),
    ]


def profile_sort_key_rules() -> list[Rule]:
    """Return the cleaning rules for the sort keys of the third-party profiles."""
    return [
        rules.clear_numeric_text("state", trim=False),
        rules.null_placeholder_dates("date_of_birth"),
    ]


def for_table(table_name: str, today: date) -> list[Rule]:
    """Return the default cleaning plan for a contact table."""
    plan_factories = {
        "consumer_emails": lambda: consumer_emails(today),
        "consumer_emails_supp": supplemental_emails,
        "consumer_phones": lambda: phone_list_rules(today),
        "consumer_phones_v0": lambda: [
            *phone_list_rules(today),
            old_phone_number_rule(),
        ],
        "postal_consumers": postal_consumers,
        "enrichment_reference": profiles,
        "business_contacts": lambda: [*company_size_rules(), industry_code_rule()],
        "business_contacts_supp": supplemental_business,
        "seniority_contacts": seniority_contacts,
    }
    if table_name not in plan_factories:
        raise ValueError(
            f"{table_name} has no standing plan; these tables do: {', '.join(plan_factories)}"
        )
    return plan_factories[table_name]()
