"""Deterministic hashes for sampling, batching, row comparison and distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    pmod,
    xxhash64,
)

from listwright.functions.columns import ColumnOrName, as_column, quoted

# A sketch has 2**16 registers: about 32 KB, with a standard error of 0.4%.
SKETCH_BITS = 16


def key_hash(*columns: ColumnOrName) -> Column:
    """Compute an order-sensitive 64-bit hash of the columns cast to strings.

    The cast gives int 7 and bigint 7 the same hash. Null is replaced with '' because `xxhash64`
    skips nulls, which would make (a, null, b) collide with (a, b, null).
    """
    return xxhash64(
        *[coalesce(as_column(column).cast("string"), lit("")) for column in columns]
    )


def hash_bucket(num_buckets: int, *columns: ColumnOrName) -> Column:
    """Assign a bucket from 0 to `num_buckets` - 1, based only on the columns' string values."""
    if num_buckets < 1:
        raise ValueError(f"need at least one bucket, got {num_buckets}")
    return pmod(key_hash(*columns), lit(num_buckets)).cast("int")


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Fingerprint each row with two 64-bit hashes, so that comparisons shuffle only 16 bytes per row.

    Null equals null and differs from every other value, and NaN equals NaN. The probability of two
    different rows colliding on both hashes is about 1 in 10**38.
    """
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in map(quoted, columns))
    return [
        expr(f"xxhash64({seed}, {hash_args})").alias(f"_digest_{seed}")
        for seed in (1, 2)
    ]


def distinct_sketch(column: ColumnOrName, bits: int = SKETCH_BITS) -> Column:
    """Aggregate the non-empty values into a fixed-size HyperLogLog sketch."""
    return hll_sketch_agg(as_column(column).cast("string"), bits)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Estimate the distinct count from a sketch, independent of row order.

    An unmerged sketch uses a running estimate that depends on row order. Merging the sketch
    with itself forces the estimate to be computed from its registers alone.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
