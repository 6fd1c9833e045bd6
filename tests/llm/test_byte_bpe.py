"""Tests that byte-level BPE token IDs match two reference encoders and that decoding is lossless."""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listwright.llm import jobs
from listwright.llm.byte_bpe import ByteBpe, decode_tokens, encode_texts
from listwright.llm.corpus import load, resolve_vocabulary_path
from tests.comparison import rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(resolve_vocabulary_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "byte_bpe_50k.tiktoken"])
def vocabulary(request):
    return ByteBpe.load(resolve_vocabulary_path(request.param))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text(f"ast'1,.é😀\u180e\u200b{WHITE_SPACE}")
        | st.text(" \n'sa,.\xa0")
        | st.text(),
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, by_ranks, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(by_ranks.encode_ordinary, texts)
    )
    assert vocabulary.decode(ids, offsets).to_pylist() == [
        text.encode() for text in texts
    ]


def test_offsets_match_hf_tokenizer_and_round_trip_preserves_duplicates(
    documents, vocabulary, odd_texts
):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs_df = documents(
        odd_texts[:-1], "n_tokens", "TOKEN_IDS", "decoded_text", "other"
    )
    result = decode_tokens(
        encode_texts(docs_df.union(docs_df), vocabulary), vocabulary
    ).collect()
    assert len(result) == 2 * docs_df.count()
    for row in result:
        expected = tokenizer.encode(row.text or "", add_special_tokens=False)
        assert (row.token_ids, row.n_tokens) == (
            pack_ids(expected.ids),
            len(expected.ids),
        )
        assert list(zip(row.char_starts, row.char_ends)) == expected.offsets
        assert (row.decoded_text, row.other) == (row.text or "", "x")


def test_decode_handles_partial_characters_unknown_ids_and_nulls(
    table, vocabulary, by_ranks
):
    first_id, second_id = by_ranks.encode_ordinary("😀")
    sequences = [
        pack_ids([first_id]),
        pack_ids([second_id]),
        pack_ids([64, 999_999]),
        pack_ids([64]) + b"\x01",
        None,
    ]
    decoded = (
        decode_tokens(
            table("n int, token_ids binary", *enumerate(sequences)), vocabulary
        )
        .orderBy("n")
        .collect()
    )
    assert decoded[0].decoded_bytes + decoded[1].decoded_bytes == "😀".encode()
    assert [row.decoded_text for row in decoded] == [
        "\ufffd",
        "\ufffd",
        "a\ufffd",
        "a",
        "",
    ]


def test_load_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(resolve_vocabulary_path("word_bpe_49k.json"))


def test_job_digests_match_tiktoken(spark, sample_dir, corpus_dir, odd_texts, by_ranks):
    for data_dir in (sample_dir, corpus_dir(documents=enumerate(odd_texts))):
        expected = []
        for doc_id, text in rows(
            load(spark, data_dir, "documents").select("doc_id", "text")
        ):
            ids = by_ranks.encode_ordinary(text or "")
            digests = (
                hashlib.sha256(data).hexdigest()
                for data in (pack_ids(ids), (text or "").encode())
            )
            expected.append((doc_id, len(ids), *digests))
        assert rows(jobs.token_round_trip(spark, data_dir)) == expected
