"""Tests for word tokenization, string hashing and the helpers that run NumPy code over a DataFrame."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from listwright.llm import arrays, batches, corpus
from listwright.llm.words import TokenizedTexts
from listwright.session import configured, clone_session
from tests.comparison import rows
from tests.llm.texts import lower, split_words


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉ😀 \t\n\x0b\x0c\r\x1c\x85\xa0\x00", max_size=12), max_size=6)
)
def test_tokenization_matches_regex_reference(texts):
    words = TokenizedTexts.split(pa.array(["skipped", *texts], pa.string())[1:])
    actual = arrays.to_list_array(
        words.distinct.take(words.ids), words.offsets
    ).to_pylist()
    assert actual == [split_words(lower(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é", max_size=20), max_size=30))
def test_hash_uses_entire_string_and_is_independent_of_batch(texts):
    batch_hashes = arrays.hash_strings(pa.array(texts, pa.string())).tolist()
    assert batch_hashes == [arrays.hash_strings(pa.array([text]))[0] for text in texts]
    assert len(set(batch_hashes)) == len(set(texts))


def test_slice_by_size_covers_all_items_and_splits_after_oversized_item():
    assert list(arrays.slice_by_size(np.array([4, 4, 4, 50, 1, 0]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(arrays.slice_by_size(np.zeros(0, int), 10)) == []


def test_map_groups_preserves_groups_across_arrow_batches(spark):
    def count_rows(group):
        return [group["key"][0].as_py()], [len(group)]

    keys_df = spark.range(1000).select((col("id") % 7).alias("key"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        counts = rows(
            batches.map_groups(keys_df, "key", count_rows, "key bigint, n bigint")
        )
    assert counts == rows(keys_df.groupBy("key").count())


def test_default_batch_size_limit_applies_unless_session_overrides_it(spark):
    def text_lengths(texts):
        return [[len(text) for text in texts.to_pylist()]]

    for overrides, expected in [
        ({}, str(batches.BATCH_BYTES)),
        ({batches.BATCH_BYTES_SETTING: "9m"}, "9m"),
    ]:
        spark.conf.unset(batches.BATCH_BYTES_SETTING)
        session = clone_session(spark, overrides)
        assert rows(
            batches.with_arrow_columns(
                session.range(1), [lit("abc")], text_lengths, "n int"
            )
        ) == [(0, 3)]
        assert session.conf.get(batches.BATCH_BYTES_SETTING) == expected


def test_invalid_utf8_is_decoded_with_replacement_characters(table):
    assert rows(
        table("text binary", b"a\xffb", None).select(batches.sanitize_text("text"))
    ) == [("",), ("a\ufffdb",)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(5000).toDF("doc_id")
    sample = rows(corpus.bounded_sample(ids_df, 100))
    assert len(sample) == 100 and sample == rows(
        corpus.bounded_sample(ids_df.repartition(7), 100)
    )
