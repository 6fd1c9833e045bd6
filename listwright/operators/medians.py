"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from listwright.functions.columns import ColumnNames, as_column_names
from listwright.operators.joins import apply_join_hint
from listwright.sources.workspace import stage


def exact_medians(df: DataFrame, by: ColumnNames, value_col: str) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two for an even count.

    The built-in `median` holds a whole group in one task's memory. Here the values are sorted across
    range partitions and numbered, so a large group spans many tasks. The group's row count in each
    partition then identifies the two middle row IDs.
    """
    keys = as_column_names(by)
    numbered = stage(
        df.select(*keys, value_col, spark_partition_id().alias("_origin"))
        .dropna(subset=value_col)
        .repartitionByRange(*keys, value_col, "_origin")
        .sortWithinPartitions(*keys, value_col)
        .select(
            *keys,
            value_col,
            spark_partition_id().alias("_slice"),
            monotonically_increasing_id().alias("_row"),
        ),
        "sorted-values",
    )
    window = Window.partitionBy(*keys)
    group_size = F.sum("_size").over(window)
    middle_ranks = array(shiftright(group_size - 1, 1), shiftright(group_size, 1))
    offset = col("_rank") - col("_before")
    middle_rows = (
        numbered.groupBy(*keys, "_slice")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first"))
        .withColumns(
            {
                "_before": F.sum("_size").over(window.orderBy("_slice")) - col("_size"),
                "_ranks": middle_ranks,
            }
        )
        .withColumn("_rank", explode("_ranks"))
        .filter((offset >= 0) & (offset < col("_size")))
        .select((col("_first") + offset).alias("_row"))
    )
    return (
        numbered.join(apply_join_hint(middle_rows), "_row")
        .groupBy(*keys)
        .agg(avg(value_col).alias(value_col))
    )
