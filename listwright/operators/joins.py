"""Equi-joins that handle data skew, where one key holds a large share of the rows.

Hot keys are common in contact data: blank names, placeholder addresses, a firm with a million employees.
Adaptive query execution alone is not enough, because it cannot split a join whose other side was just
aggregated by the join key, as most lookups are.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from listwright.functions.columns import (
    ColumnNames,
    as_column_names,
    collection_literal,
)
from listwright.functions.hashing import hash_bucket

# Rows are counted per hash slot, so the collected counts stay small regardless of key cardinality.
SLOTS_PER_PARTITION = 16
MAX_SLOTS = 32_768
# The target row count per salt is twice the average slot size, with these lower bounds for joins and writes.
MIN_PIECE_ROWS = 200
MIN_FILE_ROWS = 10_000
# The nominal width of a row of about ten columns.
NARROW_ROW_BYTES = 200


class KeyDistribution:
    """The distribution of a table's rows over its keys, computed lazily and reusable across joins."""

    def __init__(
        self, rows: DataFrame, on: ColumnNames, min_piece_rows: int | None = None
    ) -> None:
        self._rows = rows
        self._keys = as_column_names(on)
        self._min_piece_rows = min_piece_rows or MIN_PIECE_ROWS

    def pieces(self, keys: list[str]) -> Column | None:
        """Return the number of salts for each value of `keys`, or None if no key needs salting."""
        if max(self._pieces_per_slot) == 1:
            return None
        return get(
            collection_literal(self._pieces_per_slot, "array<int>"),
            hash_bucket(len(self._pieces_per_slot), *keys),
        )

    @cached_property
    def _pieces_per_slot(self) -> list[int]:
        num_slots = min(SLOTS_PER_PARTITION * shuffle_partitions(self._rows), MAX_SLOTS)
        counts = dict(
            self._rows.groupBy(hash_bucket(num_slots, *self._keys)).count().collect()
        )
        rows_per_salt = max(2 * sum(counts.values()) / num_slots, self._min_piece_rows)
        return [
            math.ceil(counts.get(slot, 1) / rows_per_salt) for slot in range(num_slots)
        ]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether both Spark's size estimate and a conservative one are within the broadcast threshold."""
    spark_estimate, conservative_estimate, threshold = _estimate_sizes(df)
    return max(spark_estimate, conservative_estimate) <= threshold


def apply_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if both size estimates fit the threshold, or a sort-merge join if only Spark's does."""
    spark_estimate, conservative_estimate, threshold = _estimate_sizes(df)
    if spark_estimate > threshold:
        return df
    return df.hint("broadcast" if conservative_estimate <= threshold else "merge")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    keys_like: DataFrame | KeyDistribution | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a lookup that has one or a few rows per key.

    A small lookup is broadcast. Otherwise one scan of the key columns finds the hot keys.
    Their rows are salted across tasks and only the lookup rows they need are replicated, which
    adds at most half of the lookup's size. `keys_like` is a cheaper table to scan instead, useful
    when `rows` is the result of other joins, or a `KeyDistribution` to reuse.
    If the lookup is stored `bucketed` by the keys, only its replicated rows are shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched lookup rows"
        )
    keys = _validate_join_keys(rows, lookup, on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    key_dist = (
        keys_like
        if isinstance(keys_like, KeyDistribution)
        else KeyDistribution(rows if keys_like is None else keys_like, keys)
    )
    num_salts = key_dist.pieces(keys)
    if num_salts is None:
        return rows.join(apply_join_hint(lookup), keys, how)
    is_salted = num_salts > 1 if bucketed else lit(True)
    replicated = apply_join_hint(
        _replicate_for_salts(lookup.filter(is_salted), num_salts, "_salt")
    )
    salted = (
        _add_salt(rows.filter(is_salted), num_salts, "_salt")
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )
    return (
        rows.filter(~is_salted).join(apply_join_hint(lookup), keys, how).union(salted)
        if bucketed
        else salted
    )


def two_sided_skew_join(
    left: DataFrame, right: DataFrame, on: ColumnNames
) -> DataFrame:
    """Inner join two tables that may both have hot keys, salting each side and replicating the other to match."""
    keys = _validate_join_keys(left, right, on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)
    num_left_salts, num_right_salts = (
        KeyDistribution(side, keys).pieces(keys) for side in (left, right)
    )
    salt_cols = []
    if num_left_salts is not None:
        left, right = _add_salt(left, num_left_salts, "_row"), _replicate_for_salts(
            right, num_left_salts, "_row"
        )
        salt_cols.append("_row")
    if num_right_salts is not None:
        left, right = _replicate_for_salts(left, num_right_salts, "_column"), _add_salt(
            right, num_right_salts, "_column"
        )
        salt_cols.append("_column")
    return left.join(apply_join_hint(right), [*keys, *salt_cols]).drop(*salt_cols)


def repartition_for_write(
    rows: DataFrame,
    on: ColumnNames,
    *,
    keys_like: DataFrame | KeyDistribution | None = None,
    cut_by: Column | None = None,
) -> DataFrame:
    """Repartition for a write partitioned by key: a small key produces one file, a large key spans many tasks.

    If `cut_by` is given, that number determines each row's salt, and the row's partition ID is added as `_task`.
    """
    keys = as_column_names(on)
    num_partitions = shuffle_partitions(rows)
    if not isinstance(keys_like, KeyDistribution):
        keys_like = KeyDistribution(
            rows if keys_like is None else keys_like, keys, MIN_FILE_ROWS
        )
    num_salts = keys_like.pieces(keys)
    if cut_by is not None:
        hash_cols = (
            keys if num_salts is None else [*keys, pmod(cut_by, num_salts).cast("int")]
        )
        return rows.withColumn(
            "_task", pmod(F.hash(*hash_cols), num_partitions)
        ).repartitionById(num_partitions, "_task")
    if num_salts is None:
        return rows.repartition(num_partitions, *keys)
    return (
        _add_salt(rows, num_salts, "_salt")
        .repartition(num_partitions, *keys, "_salt")
        .drop("_salt")
    )


def join_for_partitioned_write(
    rows: DataFrame,
    lookup: DataFrame,
    on: ColumnNames,
    partition_col: str,
    with_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Left join on the keys and `partition_col`, using the partitioning of `repartition_for_write`.

    One shuffle of each side serves both the join and a write partitioned by that column. `with_keys` adds
    the join keys to the rows, and is applied again after the shuffle so derived keys need not be shuffled.
    Hot keys are salted as in `skew_join`.
    """
    keyed = with_keys(rows)
    keys = _validate_join_keys(keyed, lookup, [partition_col, *as_column_names(on)])
    num_salts = KeyDistribution(keyed, keys).pieces(keys)
    split_hash, salt_cols = F.hash(*keys).cast("bigint"), []
    if num_salts is not None:
        keyed, lookup = _add_salt(keyed, num_salts, "_salt"), _replicate_for_salts(
            lookup, num_salts, "_salt"
        )
        split_hash, salt_cols = split_hash + col("_salt"), ["_salt"]
    partition_dist = KeyDistribution(rows, partition_col, MIN_FILE_ROWS)
    left, right = (
        repartition_for_write(
            side, partition_col, keys_like=partition_dist, cut_by=split_hash
        )
        for side in (keyed, lookup)
    )
    left = with_keys(left.drop(*(key for key in keys if key not in rows.columns)))
    # A sort-merge join with `partition_col` as the first key also produces the sort order the write needs.
    return left.join(right.hint("merge"), [*keys, *salt_cols, "_task"], "left").drop(
        *salt_cols, "_task"
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _estimate_sizes(df: DataFrame) -> tuple[int, int, int]:
    """Return Spark's size estimate, a conservative estimate and the broadcast threshold, in bytes.

    Hundreds of one-letter flag columns cause two underestimates. Spark assumes all columns take equal space,
    so the few other columns appear tiny, and it ignores that flags which compress well in Parquet take kilobytes
    per row in memory. The conservative estimate uses the full input file sizes, scaled by row width.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    width_factor = math.ceil(plan.schema().defaultSize() / NARROW_ROW_BYTES)
    return (
        plan.stats().sizeInBytes(),
        input_bytes * width_factor,
        plan.conf().autoBroadcastJoinThreshold(),
    )


def _validate_join_keys(
    left: DataFrame, right: DataFrame, on: ColumnNames
) -> list[str]:
    keys = as_column_names(on)
    mismatched_keys = [
        key for key in keys if dict(left.dtypes)[key] != dict(right.dtypes)[key]
    ]
    if mismatched_keys:
        raise TypeError(
            f"the join columns {mismatched_keys} must have the same type on both sides"
        )
    return keys


def _add_salt(rows: DataFrame, num_salts: Column, salt_col: str) -> DataFrame:
    """Add a deterministic salt to each row.

    Hashing the input partition ID spreads out identical rows. Unlike a random number it does not depend on
    row order, so a task retried after executor loss sends every row to the same partition.
    """
    return rows.withColumn(salt_col, pmod(F.hash(spark_partition_id(), "*"), num_salts))


def _replicate_for_salts(
    rows: DataFrame, num_salts: Column, salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return rows.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
