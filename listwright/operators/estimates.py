"""Approximate distinct counts and quantiles.

Each input task produces a sketch of several kilobytes. With a million tasks this would overload a single
reducer, so sketches are merged in two stages: first within buckets, then across buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

from listwright.functions.columns import ColumnOrName, collection_literal
from listwright.functions.hashing import (
    SKETCH_BITS,
    distinct_sketch,
    estimate_distinct_count,
)
from listwright.operators.shape import explode_rows, alias_columns

SKETCH_BUCKETS = 128
# Number of evenly spaced quantiles used to summarize each bucket.
QUANTILE_STEPS = 2000
QUANTILE_SKETCH_SIZE = 16_384


def _group_by_sketch_bucket(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn("_lane", spark_partition_id() % SKETCH_BUCKETS).groupBy(
        "_lane", *by
    )


def distinct_sketches(
    df: DataFrame,
    columns: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Compute `row_count` and an HLL sketch of each named column per group and bucket, for `distinct_estimate`."""
    sketches = {name: distinct_sketch(column, bits) for name, column in columns.items()}
    return (
        _group_by_sketch_bucket(df, by)
        .agg(count("*").alias("row_count"), *alias_columns(sketches))
        .drop("_lane")
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Merge HLL sketches and estimate the distinct count of their union."""
    return estimate_distinct_count(hll_union_agg(sketch_col))


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of an integer column.

    Returns one row per group and `percentile`, with `value_count` and an observed value within 0.05% of that rank.
    """
    probabilities = collection_literal(
        [(step + 0.5) / QUANTILE_STEPS for step in range(QUANTILE_STEPS)],
        "array<double>",
    )
    # Unlike `percentile_approx`, the KLL sketch does not convert integers to doubles.
    sketch = kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE)
    bucket_quantiles = _group_by_sketch_bucket(df.dropna(subset=value_col), by).agg(
        count("*").alias("_weight"),
        kll_sketch_get_quantile_bigint(sketch, probabilities).alias("_steps"),
    )
    group_window = Window.partitionBy(*by)
    ranked_values = (
        bucket_quantiles.withColumn("value_count", F.sum("_weight").over(group_window))
        .select(*by, "value_count", "_weight", explode("_steps").alias(value_col))
        .withColumn(
            "_rank",
            F.sum("_weight").over(group_window.orderBy(value_col)) / QUANTILE_STEPS,
        )
    )
    percentile_aggs = {
        f"_{percentile}": F.min(
            when(100 * col("_rank") >= percentile * col("value_count"), col(value_col))
        )
        for percentile in percentiles
    }
    percentile_rows = [
        {"percentile": lit(percentile), value_col: f"_{percentile}"}
        for percentile in percentiles
    ]
    return (
        ranked_values.groupBy(*by, "value_count")
        .agg(*alias_columns(percentile_aggs))
        .select(*by, "value_count", explode_rows(percentile_rows))
    )
