"""Tests that estimates stay within their error bounds when merging many skewed partitions."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from listwright.operators import duplicates, estimates
from tests.comparison import rows


def test_distinct_estimate_is_independent_of_partitioning(spark):
    dfs = [
        spark.range(300_000, numPartitions=n).selectExpr("id % 200000 AS id")
        for n in (1, 7, 300)
    ]
    [(total_rows, unique_ids, _, _)] = {
        duplicates.duplicates_approx(df, "id").first() for df in dfs
    }
    assert total_rows == 300_000
    assert unique_ids == pytest.approx(200_000, rel=0.02)


def test_quantile_rank_error_is_bounded_with_skewed_partitions(spark):
    sparse_high = spark.range(3000, numPartitions=150).select(
        (col("id") * 1000).alias("v")
    )
    dense_low = spark.range(200_000, numPartitions=3).select(
        pmod(xxhash64("id"), lit(50_000)).alias("v")
    )
    amounts = sparse_high.union(dense_low).withColumn("g", lit("one"))
    sorted_values = sorted(row.v for row in amounts.collect())
    quantiles = rows(
        estimates.approximate_quantiles(
            amounts, ["g"], "v", [0, 1, 25, 50, 75, 99, 100]
        )
    )
    assert len(quantiles) == 7
    for _, count, percentile, value in quantiles:
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.0005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_quantiles_preserve_values_beyond_double_precision(table):
    amounts = table("g int, v bigint", (1, 2**53 + 1), (1, 999_999_999_999_999_999))
    quantiles = estimates.approximate_quantiles(amounts, ["g"], "v", [25, 99])
    assert rows(quantiles.select("v")) == [(2**53 + 1,), (999_999_999_999_999_999,)]
