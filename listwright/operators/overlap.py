"""Measure the key overlap between two tables.

Join cardinality is computed from products of per-key counts without materializing the pairs, so a key with a
billion rows on each side costs no more than any other. Pair counts can exceed 64 bits, so they are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from listwright.functions.columns import ColumnOrName, as_column, total
from listwright.functions.defects import is_filled
from listwright.functions.hashing import hash_bucket
from listwright.functions.ratios import pct, wide


def count_rows_per_key(
    main_df: DataFrame, other_df: DataFrame, *keys: ColumnOrName
) -> DataFrame:
    """Return the `main_rows` and `other_rows` counts for each key in either table, including null keys."""
    tagged_dfs = [
        df.select(*keys, lit(is_main).alias("_main"))
        for df, is_main in ((main_df, True), (other_df, False))
    ]
    combined = tagged_dfs[0].union(tagged_dfs[1])
    return combined.groupBy(*combined.columns[:-1]).agg(
        count_if("_main").alias("main_rows"),
        count_if(~col("_main")).alias("other_rows"),
    )


def is_sampled(key: ColumnOrName, one_in: int = 100, bucket: int = 0) -> Column:
    """Return true for one in `one_in` keys by hashing the string value, so all tables and runs sample the same keys."""
    if not 0 <= bucket < one_in:
        raise ValueError(f"there is no bucket {bucket} among {one_in}")
    return as_column(key).isNotNull() & (hash_bucket(one_in, key) == bucket)


def hash_sample(
    df: DataFrame, key: ColumnOrName, one_in: int = 100, bucket: int = 0
) -> DataFrame:
    """Return all rows for the sampled keys. Different buckets give disjoint samples; blank keys are excluded."""
    return df.filter(is_filled(key) & is_sampled(key, one_in, bucket))


def exact_overlap(
    main_df: DataFrame, other_df: DataFrame, key: ColumnOrName
) -> DataFrame:
    """Return one row with each side's distinct non-empty key count, the shared key count and the join cardinality."""
    has_key = is_filled(key)
    return overlap_from_counts(
        count_rows_per_key(
            main_df.filter(has_key),
            other_df.filter(has_key),
            as_column(key).alias("key"),
        )
    )


def overlap_from_counts(key_counts: DataFrame) -> DataFrame:
    """Compute the `exact_overlap` metrics from the output of `count_rows_per_key`."""
    in_main = col("main_rows") > 0
    in_other = col("other_rows") > 0
    overlap = key_counts.agg(
        count_if(in_main).alias("main_keys"),
        count_if(in_other).alias("other_keys"),
        count_if(in_main & in_other).alias("shared_keys"),
        total(wide("main_rows") * col("other_rows")).alias("row_pairs"),
    )
    return overlap.withColumn("overlap_pct", pct("shared_keys", "other_keys"))


def sampled_overlap(
    main_df: DataFrame,
    other_df: DataFrame,
    key: ColumnOrName,
    one_in: int = 100,
    *,
    match_blank: bool = False,
) -> DataFrame:
    """Estimate join cardinality from the same sample of keys on both sides.

    Unsampled keys are aggregated into a single group within each task, so the same scan gives exact
    row counts while only the sample is shuffled. Empty keys are excluded unless `match_blank` is set.
    """
    key_filter = as_column(key).isNotNull() if match_blank else is_filled(key)
    sampled_key = when(is_sampled(key, one_in), as_column(key)).alias("key")
    pair_count = total(
        wide("main_rows") * col("other_rows"), where=col("key").isNotNull()
    )
    return count_rows_per_key(
        main_df.filter(key_filter), other_df.filter(key_filter), sampled_key
    ).agg(
        total("main_rows").alias("main_rows"),
        total("other_rows").alias("other_rows"),
        pair_count.alias("sample_pairs"),
        (pair_count * one_in).alias("overlap_estimate"),
    )
