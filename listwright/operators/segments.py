"""Operators for sizing and selecting audience segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from listwright.functions import contacts, geo, values
from listwright.functions.columns import all_of, any_of, total
from listwright.functions.defects import is_filled
from listwright.functions.ratios import pct
from listwright.operators.compliance import get_compliance_flags
from listwright.operators.estimates import distinct_estimate, distinct_sketches
from listwright.operators.identity import IDENTITY, filter_matchable
from listwright.operators.joins import skew_join
from listwright.operators.shape import (
    Tables,
    count_aggregates,
    explode_rows,
    alias_columns,
    apply_per_table,
    select_and_union,
    single_row,
    union_tables,
    with_total,
)
from listwright.sources.tables import literal_table


class Fence(NamedTuple):
    """A named circular area defined by its center coordinates and radius."""

    name: str
    latitude: float
    longitude: float
    radius_km: float

    @classmethod
    def parse(cls, text: str) -> Fence:
        """Parse a `name,latitude,longitude,radius_km` string."""
        name, *numbers = text.split(",")
        return cls(name, *map(float, numbers))


def channel_reach(tables: Tables, channels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count suppressed rows and each channel's contactable rows (`<channel>_rows`) per table, with an 'all' total.

    `channels` maps each channel to its required non-empty columns. A table missing any of them
    has zero reach on that channel.
    """

    def count_reach(df: DataFrame) -> DataFrame:
        is_allowed = contacts.is_allowed(get_compliance_flags(df))
        conditions = {"suppressed_rows": ~is_allowed}
        for channel, columns in channels.items():
            has_columns = set(columns) <= set(df.columns)
            conditions[f"{channel}_rows"] = (
                all_of([is_allowed, *map(is_filled, columns)])
                if has_columns
                else lit(False)
            )
        return df.agg(*count_aggregates(conditions))

    return with_total(apply_per_table(tables, count_reach))


def segment_bands(
    tables: Tables, band: Column, output_column: str = "band"
) -> DataFrame:
    """Return `contact_rows` and `share_pct` per table and low-cardinality band. Null bands become 'unknown'."""
    banded_df = select_and_union(
        tables, coalesce(band, lit(values.UNKNOWN)).alias(output_column)
    )
    band_counts = banded_df.groupBy("table_name", output_column).agg(
        count("*").alias("contact_rows")
    )
    table_total = F.sum("contact_rows").over(Window.partitionBy("table_name"))
    return band_counts.withColumn("share_pct", pct("contact_rows", table_total))


def segment_sizes(
    df: DataFrame, attribute: str, segments: Sequence[str], is_reachable: Column
) -> DataFrame:
    """Return total rows, reachable rows and share per `attribute` value, grouping unlisted values as 'unknown'."""
    segment = when(col(attribute).isin(*segments), col(attribute)).otherwise(
        values.UNKNOWN
    )
    segment_counts = df.groupBy(segment.alias("segment")).agg(
        *count_aggregates({"reachable_rows": is_reachable})
    )
    counts_with_total = segment_counts.withColumn(
        "all_rows", df.agg(count("*")).scalar()
    )
    return counts_with_total.select(
        *segment_counts.columns, pct("total_rows", "all_rows").alias("share_pct")
    )


def recipient_cube(
    df: DataFrame, recipient: Column, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Return row counts and exact distinct `recipients` per dimension combination, including 'all' subtotals.

    A cube with a distinct count would shuffle every recipient once per subtotal. This shuffles
    recipients once and then derives the cube cells they belong to. Dimensions must have low cardinality,
    since the product of their cardinalities bounds the cells per recipient. Nulls become 'unknown'.
    """
    dimension_names = list(dimensions)
    filled_dimensions = {
        name: coalesce(dimension, lit(values.UNKNOWN))
        for name, dimension in dimensions.items()
    }
    cells_df = df.select(
        recipient.alias("_recipient"),
        struct(*alias_columns(filled_dimensions)).alias("_cell"),
    )

    def expand_subtotals(cell: Column) -> Column:
        combinations = product(
            *[(cell[name], lit(values.ALL)) for name in dimension_names]
        )
        return array(
            *[
                struct(*alias_columns(dict(zip(dimension_names, combo))))
                for combo in combinations
            ]
        )

    cell_sets = cells_df.groupBy("_recipient").agg(
        sort_array(collect_set("_cell")).alias("_cells")
    )
    recipient_counts = cell_sets.groupBy("_cells").agg(count("*").alias("recipients"))
    row_counts = (
        cells_df.groupBy("_cell")
        .count()
        .select(array("_cell").alias("_cells"), col("count").alias("contact_rows"))
    )
    expanded_cells = array_distinct(flatten(transform("_cells", expand_subtotals)))
    grand_total = single_row(
        df.sparkSession, dict.fromkeys(dimension_names, values.ALL)
    )
    return (
        row_counts.unionByName(recipient_counts, allowMissingColumns=True)
        .select(inline(expanded_cells), "contact_rows", "recipients")
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*dimension_names)
        .agg(
            total("contact_rows").alias("contact_rows"),
            total("recipients").alias("recipients"),
        )
    )


def approximate_reach(
    df: DataFrame,
    group_column: str,
    distinct_columns: Mapping[str, Column],
    sketch_bits: int = 14,
) -> DataFrame:
    """Return `contact_rows` and approximate distinct counts per group, with an 'all' total.

    The total merges the per-group sketches, so the input is scanned once and only sketches are shuffled.
    Each task builds a sketch per group, so the default size is kept small (0.8% standard error).
    """
    estimates = {name: distinct_estimate(name) for name in distinct_columns}
    return (
        distinct_sketches(df, distinct_columns, [group_column], sketch_bits)
        .withColumn(group_column, explode(array(group_column, lit(values.ALL))))
        .unionByName(
            single_row(df.sparkSession, {group_column: values.ALL}),
            allowMissingColumns=True,
        )
        .groupBy(group_column)
        .agg(total("row_count").alias("contact_rows"), *alias_columns(estimates))
    )


def profile_segments(
    df: DataFrame,
    profiles: DataFrame,
    segments: Mapping[str, Column],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per contact and `segment` where any profile with the same identity meets the condition.

    Pass the source table of `df` as `keys_like` if it is cheaper to scan for skewed identity keys.
    """
    matched_segments = array_compact(
        array(*[when(bool_or(condition), name) for name, condition in segments.items()])
    )
    memberships = (
        filter_matchable(profiles.filter(any_of(segments.values())))
        .groupBy(*IDENTITY)
        .agg(matched_segments.alias("_segments"))
    )
    matchable_df = filter_matchable(df)
    skew_reference_df = (
        matchable_df if keys_like is None else filter_matchable(keys_like)
    )
    joined_df = skew_join(
        matchable_df, memberships, IDENTITY, "inner", keys_like=skew_reference_df
    )
    return joined_df.select(explode("_segments").alias("segment"), *df.columns)


def phones_in_geofences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return the usable phone numbers in each geofence with their minimum `distance_km`.

    A number is excluded if any of its rows has an opt-out. There is a single shuffle, limited to
    rows that are inside a geofence or have an opt-out.
    """
    is_allowed = contacts.is_allowed(get_compliance_flags(df))
    fence_distances = {}
    for i, fence in enumerate(fences):
        distance = geo.distance_km(
            "latitude", "longitude", fence.latitude, fence.longitude
        )
        fence_distances[f"_{i}"] = when(
            geo.has_valid_coordinates() & (distance <= fence.radius_km), distance
        )
    fence_rows = [
        {"fence": lit(fence.name), "distance_km": column}
        for fence, column in zip(fences, fence_distances)
    ]
    return (
        df.filter(contacts.is_usable_phone())
        .select(
            "phone_number",
            is_allowed.alias("_allowed"),
            *alias_columns(fence_distances),
        )
        .filter(~col("_allowed") | coalesce(*fence_distances).isNotNull())
        .groupBy("phone_number")
        .agg(
            bool_and("_allowed").alias("_allowed"),
            *[F.min(column).alias(column) for column in fence_distances],
        )
        .filter("_allowed")
        .select("phone_number", explode_rows(fence_rows))
        .dropna(subset="distance_km")
        .select("fence", "phone_number", "distance_km")
    )


def segment_movements(
    snapshots: Mapping[date, DataFrame], segment_names: Sequence[str], key: str
) -> DataFrame:
    """Return the row count per date and segment, and the rows that entered or left since the previous snapshot.

    Each snapshot must contain a row `count` per `segment` and `key`.
    """
    days = sorted(snapshots)
    daily_counts = union_tables({str(day): snapshots[day] for day in days}, "day")
    all_segments = literal_table(
        daily_counts.sparkSession, [[name] for name in segment_names], "segment string"
    )
    daily_totals = [total("count", where=col("day") == str(day)) for day in days]
    history_df = (
        daily_counts.unionByName(all_segments, allowMissingColumns=True)
        .groupBy("segment", key)
        .agg(array(lit(0), *daily_totals).alias("sizes"))
    )
    sizes = col("sizes")
    delta = col("now") - col("before")
    transitions = explode_rows(
        {"as_of": lit(day), "before": sizes[i], "now": sizes[i + 1]}
        for i, day in enumerate(days)
    )
    return (
        history_df.select("segment", transitions)
        .groupBy("as_of", "segment")
        .agg(
            total("now").alias("contact_rows"),
            total(delta, where=delta > 0).alias("entered_rows"),
            total(-delta, where=delta < 0).alias("left_rows"),
        )
    )
