"""Contact enrichment with profile attributes, and match rate reporting.

Both tables require `first_name`, `last_name` and `zip5`, or the columns that `identity` derives from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    getbit,
    isnotnull,
    lit,
    nullif,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from listwright.functions import defects, values
from listwright.functions.columns import (
    collection_literal,
    null_as_false,
    quoted,
    total,
)
from listwright.functions.contacts import phone_match_key
from listwright.functions.ratios import pct, rounded_ratio, wide
from listwright.operators import identity
from listwright.operators.identity import (
    FIRST_NAME,
    IDENTITY,
    LAST_NAME,
    ZIP,
    filter_matchable,
    with_identity,
)
from listwright.operators.joins import (
    skew_join,
    two_sided_skew_join,
    join_for_partitioned_write,
)
from listwright.operators.shape import (
    Tables,
    count_aggregates,
    explode_rows,
    alias_columns,
    apply_per_table,
    single_row,
)

# Placeholder values that cause false matches on common join keys.
JOIN_PLACEHOLDERS = {
    "phone_number": (*values.PLACEHOLDER_PHONES, ""),
    "zip5": (values.ZERO_ZIP, ""),
}


def _drop_added_identity_columns(enriched: DataFrame, contacts: DataFrame) -> DataFrame:
    return enriched.drop(*(name for name in IDENTITY if name not in contacts.columns))


def _min_struct(attributes: Sequence[str]) -> Column:
    return expr(f"min(struct({', '.join(map(quoted, attributes))}))")


def enrich(
    contacts: DataFrame, profiles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join profile attributes to contacts on identity, returning one row per matching contact-profile pair."""
    profile_attributes = filter_matchable(profiles).selectExpr(
        *IDENTITY, *map(quoted, attributes)
    )
    return _drop_added_identity_columns(
        two_sided_skew_join(filter_matchable(contacts), profile_attributes, IDENTITY),
        contacts,
    )


def select_best_profiles(profiles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the minimum `profile` struct per identity, comparing attributes in the given order with nulls first.

    Packing into a struct lets hundreds of attributes pass through joins and shuffles as a single block of bytes.
    """
    return (
        filter_matchable(profiles)
        .groupBy(*IDENTITY)
        .agg(_min_struct(attributes).alias("profile"))
    )


def enrich_with_best_profile(
    contacts: DataFrame,
    best_profiles: DataFrame,
    *,
    keys_like: DataFrame | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Return each contact row exactly once, with its `profile` from `select_best_profiles`, or null if unmatched.

    Profiles stored `bucketed` by identity are not shuffled, even if the contacts have hot keys.
    Hot keys are detected from `keys_like`, if provided.
    """
    enriched = skew_join(
        with_identity(contacts),
        best_profiles,
        IDENTITY,
        keys_like=keys_like,
        bucketed=bucketed,
    )
    return _drop_added_identity_columns(enriched, contacts)


def enrich_for_partitioned_write(
    contacts: DataFrame, best_profiles: DataFrame, by: str
) -> DataFrame:
    """Return the rows of `enrich_with_best_profile`, distributed for a write partitioned by the string column `by`.

    Only identity keys are joined to the profiles. Matching profiles are then shuffled to the writer tasks, so
    full contact rows are shuffled only once. Nulls in `by` become '', which is written to the same partition.
    """
    contacts = contacts.withColumn(by, defects.null_as_empty(by))
    lookup_keys = (
        filter_matchable(contacts)
        .groupBy(*IDENTITY)
        .agg(collect_set(by).alias("_folders"))
    )
    # The lookup keys grow with the contact list, so never broadcast them. They are unique, so there are no hot keys.
    matched = enrich_with_best_profile(
        lookup_keys.hint("merge"), best_profiles, keys_like=lookup_keys.limit(0)
    ).dropna(subset="profile")
    partition_profiles = matched.select(
        *IDENTITY, explode("_folders").alias(by), "profile"
    )
    return join_for_partitioned_write(
        contacts, partition_profiles, IDENTITY, by, with_identity
    ).select(*contacts.columns, "profile")


def enrich_with_fallback(
    contacts: DataFrame, profiles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Enrich each contact row once, matching on identity with a fallback to `phone_number`, and add `match_type`.

    Placeholder phone numbers are excluded, as each would match every profile with the same placeholder.
    """
    profiles_with_phone = profiles.withColumn("_phone", phone_match_key()).dropna(
        subset="_phone"
    )
    phone_lookup = profiles_with_phone.groupBy("_phone").agg(
        _min_struct(attributes).alias("_fallback")
    )
    keyed = contacts.withColumn("_phone", phone_match_key())
    joined = skew_join(
        enrich_with_best_profile(keyed, select_best_profiles(profiles, attributes)),
        phone_lookup,
        "_phone",
        keys_like=keyed,
    )
    match_type = (
        when(isnotnull("profile"), "identity")
        .when(isnotnull("_fallback"), "phone")
        .otherwise("none")
    )
    enriched = joined.withColumn("_chosen", coalesce("profile", "_fallback"))
    return enriched.select(
        *contacts.columns, match_type.alias("match_type"), "_chosen.*"
    )


def identity_defects(tables: Tables) -> DataFrame:
    """Count each table's rows with a blank, placeholder or matchable identity key."""
    conditions = {
        "blank_key_rows": identity.has_blank_part(),
        "placeholder_key_rows": identity.has_placeholder_zip(),
        "matchable_rows": identity.is_complete(),
    }
    return apply_per_table(
        tables, lambda df: with_identity(df).agg(*count_aggregates(conditions))
    )


def match_rate(
    contacts: DataFrame, profiles: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of contacts with a matching profile, overall or grouped by contact columns.

    `match_rate_pct` counts rows as a left join would return them, so duplicate profiles inflate it.
    `contact_rate_pct` counts each contact once. Profiles are pre-aggregated to counts per identity
    to avoid join fan-out.
    """
    profile_counts = (
        filter_matchable(profiles).groupBy(*IDENTITY).agg(count("*").alias("_profiles"))
    )
    joined = skew_join(
        with_identity(contacts).select(*IDENTITY, *by), profile_counts, IDENTITY
    )
    counts = {
        "total_records": coalesce("_profiles", lit(1)),
        "matched_records": "_profiles",
        "contact_rows": lit(1),
        "matched_contacts": col("_profiles").isNotNull().cast("int"),
    }
    return pooled_match_rate(joined.select(*by, *alias_columns(counts)), by)


def pooled_match_rate(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up a `match_rate` report to coarser groups without repeating the join."""
    total_records = total("total_records")
    matched_records = total("matched_records")
    contact_rows = total("contact_rows")
    matched_contacts = total("matched_contacts")
    return rates.groupBy(*by).agg(
        total_records.alias("total_records"),
        matched_records.alias("matched_records"),
        pct(matched_records, total_records).alias("match_rate_pct"),
        contact_rows.alias("contact_rows"),
        matched_contacts.alias("matched_contacts"),
        pct(matched_contacts, contact_rows).alias("contact_rate_pct"),
    )


def match_rate_from_enriched(
    contacts: DataFrame, enriched: DataFrame, row_id: str, by: str = "state"
) -> DataFrame:
    """Compute `match_rate` grouped by one column, reusing the output of `enrich` to avoid another join.

    `row_id` must be present in both tables and uniquely identify a contact row.
    """
    group_key = defects.null_as_empty(by).alias(by)
    contact_counts = contacts.groupBy(group_key).agg(
        count("*").alias("contact_rows"), count("*").alias("total_records")
    )
    match_counts = enriched.groupBy(group_key).agg(
        count("*").alias("matched_records"),
        count_distinct(row_id).alias("matched_contacts"),
        (count("*") - count_distinct(row_id)).alias("total_records"),
    )
    return pooled_match_rate(
        contact_counts.unionByName(match_counts, allowMissingColumns=True), [by]
    )


def match_rate_by(
    contacts: DataFrame,
    profiles: DataFrame,
    by: str = "state",
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute `match_rate` grouped by one column, ranked highest first as `<by>_rank` in each `within` group."""
    rates = match_rate(
        contacts.withColumn(by, defects.null_as_empty(by)), profiles, [*within, by]
    )
    rank_window = Window.partitionBy(*within).orderBy(desc("match_rate_pct"), by)
    return rates.withColumn(f"{by}_rank", row_number().over(rank_window))


def match_rate_summary(
    contacts: DataFrame, profiles: DataFrame, by: str, k: int = 3
) -> DataFrame:
    """Report each group's pooled match rate, mean state rate, `k` best and worst states and projected profile count."""
    state = when(defects.is_full_match("state", values.STATE_FORMAT), col("state"))
    rates = match_rate(contacts.withColumn("state", state), profiles, [by, "state"])
    state_rate = when(
        col("state").isNotNull(), 100 * col("matched_records") / col("total_records")
    )
    matched_records = F.sum("matched_records")
    total_records = F.sum("total_records")

    def collect_top_states(sort_key: Column) -> Column:
        # State codes are two uppercase letters, so the collected list has at most 676 entries.
        ranked = sort_array(
            collect_list(when(sort_key.isNotNull(), struct(sort_key, "state")))
        )
        return nullif(array_join(F.slice(ranked["state"], 1, k), ","), lit(""))

    return rates.groupBy(by).agg(
        (100 * matched_records / total_records).alias("pooled_rate_pct"),
        avg(state_rate).alias("mean_state_rate_pct"),
        collect_top_states(-state_rate).alias("best_states"),
        collect_top_states(state_rate).alias("worst_states"),
        rounded_ratio(
            wide(F.sum("contact_rows")) * matched_records, total_records
        ).alias("projected_profiles"),
    )


def unmatched_reasons(
    contacts: DataFrame, profiles: DataFrame, by: str = "state"
) -> DataFrame:
    """Count contacts by group and match outcome.

    Outcomes, in order of precedence: 'incomplete', 'matched', 'other_zip' (a profile has the same name
    but a different ZIP), 'zip_not_covered' (no profile has the ZIP) and 'name_not_found'.
    """
    keyed = with_identity(contacts).select(
        *IDENTITY, defects.null_as_empty(by).alias(by)
    )
    matchable_profiles = filter_matchable(profiles)
    flagged = keyed
    for match_flag, key in {
        "_identity": IDENTITY,
        "_names": (FIRST_NAME, LAST_NAME),
        "_zip": (ZIP,),
    }.items():
        lookup = (
            matchable_profiles.select(*key).distinct().withColumn(match_flag, lit(True))
        )
        flagged = skew_join(flagged, lookup, key, keys_like=keyed)
    reason = (
        when(~identity.is_complete(), "incomplete")
        .when(col("_identity"), "matched")
        .when(col("_names"), "other_zip")
        .when(col("_zip"), "name_not_found")
        .otherwise("zip_not_covered")
    )
    return flagged.groupBy(by, reason.alias("reason")).agg(
        count("*").alias("contact_rows")
    )


def key_contamination(
    profiles: DataFrame, contacts: DataFrame, placeholders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the rows on each side and the `false_pairs` a join would produce, per join column and placeholder.

    Pair counts can overflow 64 bits, so they are computed as exact decimals.
    """
    placeholder_keys = [
        (column, value)
        for column, column_values in placeholders.items()
        for value in column_values
    ]
    aggregates = count_aggregates(
        {
            f"_{index}": col(column) == value
            for index, (column, value) in enumerate(placeholder_keys)
        }
    )
    counts_by_side = profiles.agg(lit(True).alias("_profiles"), *aggregates).union(
        contacts.agg(lit(False), *aggregates)
    )
    report_rows = [
        {"column_name": lit(column), "placeholder": lit(value), "rows": f"_{index}"}
        for index, (column, value) in enumerate(placeholder_keys)
    ]
    in_profiles = col("_profiles")
    profile_rows = total("rows", where=in_profiles)
    contact_rows = total("rows", where=~in_profiles)
    return (
        counts_by_side.select("_profiles", "total_rows", explode_rows(report_rows))
        .groupBy("column_name", "placeholder")
        .agg(
            profile_rows.alias("reference_rows"),
            pct(profile_rows, total("total_rows", where=in_profiles)).alias(
                "reference_pct"
            ),
            contact_rows.alias("contact_rows"),
            (wide(profile_rows) * contact_rows).alias("false_pairs"),
        )
    )


def _pack_flags(flags: Sequence[str]) -> list[Column]:
    """Pack flag columns into 64-bit bitmasks, setting a bit for each flag that is exactly 'Y'."""
    return [
        expr(
            " | ".join(
                f"shiftleft(bigint({quoted(flag)} <=> 'Y'), {bit})"
                for bit, flag in enumerate(batch)
            )
        )
        for batch in batched(flags, 64)
    ]


def flag_count(flags: Sequence[str]) -> Column:
    """Count the flag columns that are exactly 'Y' in each row."""
    return expr(
        f"size(filter(array({', '.join(map(quoted, flags))}), flag -> flag = 'Y'))"
    )


def interest_audiences(
    contacts: DataFrame,
    profiles: DataFrame,
    flags: Sequence[str],
    is_marketable: Column,
) -> DataFrame:
    """Report each flag's audience size, marketable row count and share of all matched contact rows.

    A contact row is in the audience if any matching profile has the flag set. Hundreds of flags are
    shuffled as a few bitmasks and unpacked in the final aggregation.
    """
    bitmasks = {
        f"word_{index}": bitmask for index, bitmask in enumerate(_pack_flags(flags))
    }
    interests = filter_matchable(profiles).select(*IDENTITY, *alias_columns(bitmasks))
    matchable_contacts = filter_matchable(contacts).select(
        *IDENTITY, null_as_false(is_marketable).alias("marketable")
    )
    by_identity = interests.unionByName(
        matchable_contacts, allowMissingColumns=True
    ).groupBy(*IDENTITY)
    matched = (
        by_identity.agg(
            count("marketable").alias("total_rows"),
            count_if("marketable").alias("marketable_rows"),
            array(*map(bit_or, bitmasks)).alias("words"),
        )
        .filter((col("total_rows") > 0) & get("words", 0).isNotNull())
        .drop(*IDENTITY)
    )
    zero_count_row = single_row(contacts.sparkSession, {"total_rows": 0})

    flag_index = col("place")
    has_flag = getbit(get("words", shiftright(flag_index, 6)), flag_index % 64) == 1
    return (
        matched.unionByName(zero_count_row, allowMissingColumns=True)
        .withColumn("place", explode(sequence(lit(0), lit(len(flags) - 1))))
        .groupBy("place")
        .agg(
            get(collection_literal(list(flags), "array<string>"), flag_index).alias(
                "interest"
            ),
            total("total_rows", where=has_flag).alias("contact_rows"),
            total("marketable_rows", where=has_flag).alias("marketable_rows"),
            pct(total("total_rows", where=has_flag), total("total_rows")).alias(
                "share_pct"
            ),
        )
        .drop("place")
    )
