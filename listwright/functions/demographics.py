"""Standard demographic and firmographic codes and bands. Placeholders are never assigned to a real band."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, lit, lower, nullif, trim, when, year

from listwright.functions import values
from listwright.functions.columns import ColumnOrName, as_column
from listwright.functions.defects import valid_date_or_null, is_full_match

# Standard codes mapped to their vendor spellings.
GENDER_SPELLINGS = {"F": ("f", "female"), "M": ("m", "male")}
TENURE_SPELLINGS = {"O": ("o", "h", "own", "owner"), "R": ("r", "rent", "renter")}

# Company size thresholds, by annual revenue in dollars and by employee count.
MID_MARKET_REVENUE = (10**6, 10**8)
ENTERPRISE_REVENUE = 10**9
ENTERPRISE_EMPLOYEES = 1000

# Household income brackets mapped to their lower bounds in dollars.
INCOME_BRACKETS = {
    "under_35k": 1,
    "35k_to_75k": 35_000,
    "75k_to_150k": 75_000,
    "150k_and_over": 150_000,
}

# Standard Industrial Classification (SIC) divisions, by the first two digits of the code.
SIC_DIVISIONS = {
    "agriculture": (1, 9),
    "mining": (10, 14),
    "construction": (15, 17),
    "manufacturing": (20, 39),
    "transport_and_utilities": (40, 49),
    "wholesale": (50, 51),
    "retail": (52, 59),
    "finance": (60, 67),
    "services": (70, 89),
    "public_administration": (91, 97),
}


def standardize_code(
    column: ColumnOrName, spellings: Mapping[str, Sequence[str]]
) -> Column:
    """Map a value to its standard code, ignoring case and surrounding spaces. Unrecognized values become ''."""
    normalized = lower(trim(column))
    return coalesce(
        *[
            when(normalized.isin(*variants), code)
            for code, variants in spellings.items()
        ],
        lit(""),
    )


def age_cohort(
    column: ColumnOrName = "date_of_birth", today: date | None = None
) -> Column:
    """Return the generational cohort by birth year, or null for a missing, placeholder or future date."""
    birth_year = year(valid_date_or_null(column, today))
    return (
        when(birth_year < 1965, "senior")
        .when(birth_year <= 1980, "gen_x")
        .when(birth_year <= 1996, "millennial")
        .when(birth_year > 1996, "younger")
    )


def valid_revenue_or_null(column: ColumnOrName = "annual_revenue") -> Column:
    """Return the revenue, or null if it is missing, out of range, a placeholder or an overflow value."""
    revenue = as_column(column)
    in_range = (revenue > values.PLACEHOLDER_REVENUE) & (revenue <= values.MAX_REVENUE)
    return when(in_range & (revenue != values.INT_MAX), revenue)


def valid_employees_or_null(column: ColumnOrName = "employee_count") -> Column:
    """Return the employee count, or null if it is missing or out of range."""
    employees = as_column(column)
    return when(employees.between(1, values.MAX_EMPLOYEES), employees)


def revenue_band(column: ColumnOrName = "annual_revenue") -> Column:
    """Classify revenue as 'small', 'mid_market' or 'large'. Missing or invalid revenue returns null."""
    revenue, (low, high) = valid_revenue_or_null(column), MID_MARKET_REVENUE
    return (
        when(revenue < low, "small")
        .when(revenue <= high, "mid_market")
        .when(revenue > high, "large")
    )


def company_band(
    revenue: ColumnOrName = "annual_revenue", employees: ColumnOrName = "employee_count"
) -> Column:
    """Return 'enterprise' if both revenue and employee count qualify, otherwise the `revenue_band`."""
    is_enterprise = (valid_revenue_or_null(revenue) > ENTERPRISE_REVENUE) & (
        valid_employees_or_null(employees) >= ENTERPRISE_EMPLOYEES
    )
    return when(is_enterprise, "enterprise").otherwise(revenue_band(revenue))


def income_bracket(column: ColumnOrName = "hhincome") -> Column:
    """Return the household income bracket, or null if unknown. Overflow counts as unknown, not as high income."""
    income = nullif(as_column(column), lit(values.INT_MAX))
    return coalesce(
        *[
            when(income >= lower_bound, name)
            for name, lower_bound in reversed(INCOME_BRACKETS.items())
        ]
    )


def industry_division(column: ColumnOrName = "sic_code") -> Column:
    """Return the division of a four-digit SIC code, or null if the code is malformed or unassigned."""
    major_group = when(
        is_full_match(column, values.SIC_FORMAT),
        floor(as_column(column).try_cast("int") / 100),
    )
    return coalesce(
        *[
            when(major_group.between(*bounds), name)
            for name, bounds in SIC_DIVISIONS.items()
        ]
    )
