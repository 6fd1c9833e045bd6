"""A Bloom filter cascade for exact set membership tests over a known universe of keys.

The first level stores the member (listed) keys. The second stores the first level's false positives in the
universe, the third stores the members that pass the second, and so on until a level has no false positives.
A key is a member if it passes an odd number of levels (Larisch et al., "CRLite", 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from listwright.llm.arrays import (
    GOLDEN_GAMMA,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
)
from listwright.llm.batches import Columns, Slices, with_arrow_columns, map_slices
from listwright.sources.workspace import stage

# An optimally sized filter with n probes has a false positive rate of 1 in 2**n.
MIN_PROBES = 4
MAX_PROBES = 32


@dataclass(frozen=True)
class _BloomLayout:
    """Maps keys to bits in a filter of `words` 64-bit words. The seed decorrelates false positives across levels."""

    words: int
    probes: int
    seed: int

    def places(self, keys: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' word indices and bit masks for each probe."""
        hashes = hash_strings(keys, self.seed)
        for _ in range(self.probes):
            hashes = mix64(hashes + GOLDEN_GAMMA)
            bit_indices = (hashes % np.uint64(64 * self.words)).view(np.int64)
            yield bit_indices >> 6, np.int64(1) << (bit_indices & 63)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the universe it was built on. Other keys may be false positives."""

    levels: tuple[tuple[_BloomLayout, np.ndarray], ...] = ()

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> BloomCascade:
        """Build the cascade from two DataFrames with a non-null `key` column. Duplicate keys are allowed.

        The universe is scanned twice and never shuffled. The first level is sized to produce about as many
        false positives as there are members, so the whole cascade takes under ten bytes per member.
        """
        num_members = members_df.count()
        if not num_members:
            return cls()
        num_probes = math.ceil(math.log2(max(universe_df.count() / num_members, 1)))
        cascade = cls()._extended(
            members_df, num_members, min(max(num_probes, MIN_PROBES), MAX_PROBES)
        )
        positives_df = cascade._passing_all(universe_df).select(
            "key", lit(False).alias("listed")
        )
        labeled_df = positives_df.union(members_df.select("key", lit(True)))
        candidates_df = stage(
            labeled_df.groupBy("key").agg(F.max("listed").alias("listed")),
            "contested-keys",
        )
        while True:
            false_positives_df = cascade._passing_all(
                candidates_df.filter(col("listed") == (len(cascade.levels) % 2 == 0))
            )
            num_false_positives = false_positives_df.count()
            if not num_false_positives:
                return cascade
            cascade = cascade._extended(
                false_positives_df, num_false_positives, MIN_PROBES
            )

    def levels_passed(self, keys: pa.Array) -> np.ndarray:
        """Count the levels each key passes before it is first rejected."""
        pass_counts = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        for layout, bitset in self.levels:
            in_filter = np.ones(len(active_indices), bool)
            for word_indices, masks in layout.places(keys.take(active_indices)):
                in_filter &= bitset[word_indices] & masks != 0
            active_indices = active_indices[in_filter]
            pass_counts[active_indices] += 1
        return pass_counts

    def add_listed(self, df: DataFrame, keys: Column, output: str) -> DataFrame:
        """Add a column with the members found in each row's `keys` array. Broadcasts the cascade to avoid a join."""
        broadcast_cascade = df.sparkSession.sparkContext.broadcast(self)

        def filter_members(key_lists: pa.Array) -> Columns:
            is_member = (
                broadcast_cascade.value.levels_passed(key_lists.flatten()) % 2 == 1
            )
            offsets = lengths_to_offsets(is_member)[
                lengths_to_offsets(key_lists.value_lengths().to_numpy())
            ]
            return [to_list_array(key_lists.flatten().filter(is_member), offsets)]

        return with_arrow_columns(
            df, [keys], filter_members, f"`{output}` array<string>"
        )

    def _passing_all(self, keys_df: DataFrame) -> DataFrame:
        broadcast_cascade = keys_df.sparkSession.sparkContext.broadcast(self)

        def filter_partition(slices: Slices) -> Iterator[Columns]:
            for (batch,) in slices:
                yield [
                    batch.filter(
                        broadcast_cascade.value.levels_passed(batch)
                        == len(broadcast_cascade.value.levels)
                    )
                ]

        return map_slices(keys_df.select("key"), filter_partition, "key string")

    def _extended(
        self, keys_df: DataFrame, num_keys: int, num_probes: int
    ) -> BloomCascade:
        """Return a new cascade with one more level. Executors set the bits; only the aggregated words are collected."""
        layout = _BloomLayout(
            math.ceil(num_keys * num_probes / math.log(2) / 64),
            num_probes,
            seed=len(self.levels),
        )
        masks_df = map_slices(
            keys_df.select("key"),
            lambda slices: (
                probe for (batch,) in slices for probe in layout.places(batch)
            ),
            "word bigint, mask bigint",
        )
        nonzero_words = (
            masks_df.groupBy("word").agg(bit_or("mask").alias("bits")).toArrow()
        )
        bitset = np.zeros(layout.words, np.int64)
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return BloomCascade((*self.levels, (layout, bitset)))
