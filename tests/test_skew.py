"""Tests that results stay correct and partitions stay balanced when one hot key holds a third of all rows."""

import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from listwright.operators import joins
from listwright.operators.medians import exact_medians
from listwright.session import configured
from listwright.sources.tables import create_table
from tests.comparison import rows

ROWS = 60_000


@pytest.fixture(autouse=True)
def many_plain_partitions(spark):
    """Use 32 shuffle partitions and disable AQE, which would coalesce these small partitions and hide any skew."""
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        yield


def create_skewed_df(spark, hot_key="hot"):
    """Return a DataFrame in which a third of the rows are exact duplicates keyed by `hot_key`."""
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id").cast("string"))
    return spark.range(ROWS, numPartitions=16).select(
        key.alias("key"), when(~is_hot, col("id")).alias("n")
    )


def create_lookup_df(spark):
    key = when(col("id") == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(0, ROWS, 2).select(key.alias("key"), (-col("id")).alias("found"))


def max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def assert_same_rows(left_df, right_df):
    assert left_df.exceptAll(right_df).union(right_df.exceptAll(left_df)).isEmpty()


@pytest.mark.parametrize("hot_key", ["hot", "unmatched", None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_is_balanced(
    spark, as_if_large, how, hot_key
):
    skewed_df = create_skewed_df(spark, hot_key)
    lookup_df = create_lookup_df(spark)
    joined_df = joins.skew_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max_partition_size(joined_df) < ROWS / 8


def test_plain_join_is_skewed(spark, as_if_large):
    assert (
        max_partition_size(
            create_skewed_df(spark).join(create_lookup_df(spark), "key", "left")
        )
        >= ROWS / 3
    )


def test_two_sided_skew_join_splits_hot_keys_on_either_side(spark, as_if_large):
    left_df = create_skewed_df(spark, "1")
    right_df = create_skewed_df(spark, "2").withColumnRenamed("n", "m")
    joined_df = joins.two_sided_skew_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_size(joined_df) < ROWS / 5


def test_partition_assignment_is_deterministic_when_retry_reorders_rows(
    spark, as_if_large
):
    single_key_df = spark.range(ROWS, numPartitions=4).withColumn("key", lit("hot"))
    partition_assignments = [
        joins.repartition_for_write(
            single_key_df.sortWithinPartitions(order).checkpoint(), "key"
        ).select("id", spark_partition_id())
        for order in (asc("id"), desc("id"))
    ]
    assert max_partition_size(partition_assignments[0]) < ROWS / 8
    assert_same_rows(*partition_assignments)


def test_uniformly_distributed_keys_are_not_salted(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.skew_join(spark.range(ROWS), spark.range(ROWS), "id")
        assert "_salt" not in joined_df._jdf.queryExecution().toString()


def test_skew_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="copies"):
        joins.skew_join(spark.range(1), spark.range(1), "id", "full")
    with pytest.raises(TypeError, match="same type"):
        joins.skew_join(
            spark.range(1), spark.range(1).select(col("id").cast("double")), "id"
        )


def test_narrow_projection_of_large_wide_table_is_not_broadcast(spark, tmp_path):
    flag_exprs = [f"'' AS flag_{n}" for n in range(80)]
    wide_df = spark.range(ROWS).selectExpr("md5(string(id)) AS key", *flag_exprs)
    keys_df = create_table(wide_df, f"{tmp_path}/wide").select("key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):
        assert not joins.fits_broadcast(keys_df)
        joined_dfs = [
            create_skewed_df(spark).join(right_df, "key", "left")
            for right_df in (keys_df, joins.apply_join_hint(keys_df))
        ]
        plans = [df._jdf.queryExecution().toString() for df in joined_dfs]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]
    assert joins.fits_broadcast(keys_df)


def test_highly_compressed_wide_table_is_not_broadcast(spark, tmp_path):
    flag_exprs = [f"'' AS flag_{n}" for n in range(300)]
    wide_df = create_table(
        spark.range(ROWS).selectExpr("md5(string(id)) AS key", *flag_exprs),
        f"{tmp_path}/wide",
    )
    assert joins.fits_broadcast(wide_df.select("key"))
    assert not joins.fits_broadcast(wide_df)


def test_repartition_for_write_preserves_rows_and_splits_hot_key(spark, as_if_large):
    repartitioned_df = joins.repartition_for_write(create_skewed_df(spark), "key")
    assert_same_rows(repartitioned_df, create_skewed_df(spark))
    assert max_partition_size(repartitioned_df) < ROWS / 8


@pytest.mark.parametrize("hot_key", ["hot", "unmatched", None])
def test_join_for_partitioned_write_matches_plain_join_and_is_balanced(
    spark, as_if_large, hot_key
):
    skewed_df, lookup_df = (
        df.withColumn("folder", F.hash("key") % 3)
        for df in (create_skewed_df(spark, hot_key), create_lookup_df(spark))
    )
    joined_df = joins.join_for_partitioned_write(
        skewed_df, lookup_df, "key", "folder", with_keys=lambda df: df
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, ["folder", "key"], "left"))
    assert max_partition_size(joined_df) < ROWS / 8


def test_sorted_table_splits_hot_sort_key_across_files(spark, tmp_path):
    create_table(create_skewed_df(spark), f"{tmp_path}/sorted", sort_by=["key"])
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "sorted").glob("*.parquet")
    ]
    assert sum(row_counts) == ROWS
    assert max(row_counts) < ROWS / 8


def test_medians_are_exact_when_groups_span_partitions(spark):
    group = expr(
        "CASE id % 3 WHEN 0 THEN 'spread' WHEN 1 THEN 'ties' ELSE hex(id % 3001) END"
    )
    value = when(col("id") % 3 == 1, col("id") % 2).when(
        col("id") % 50 != 0, xxhash64("id") % 10_000
    )
    readings_df = spark.range(12_000, numPartitions=6).select(
        group.alias("g"), value.cast("double").alias("v")
    )
    groups = {}
    for key, reading in readings_df.dropna().collect():
        groups.setdefault(key, []).append(reading)
    assert rows(exact_medians(readings_df, "g", "v")) == sorted(
        (key, statistics.median(v)) for key, v in groups.items()
    )
