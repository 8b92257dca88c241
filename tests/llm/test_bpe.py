"""Test byte-level BPE round trips and parity with the tiktoken and tokenizers libraries run on unchunked text."""

import base64
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from rxtide.llm import bpe, jobs
from rxtide.llm.corpus import resolve_vocabulary_path
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    with_clashing_columns,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0\u2028'stlred1.!@[`{éàЖ漢😀\u0301", max_size=30
)


@pytest.fixture(scope="module")
def ranked_codec(tokenizer_file):
    return bpe.BytePairCodec.from_ranks(resolve_vocabulary_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def by_tiktoken(tokenizer_file):
    lines = map(
        bytes.split, resolve_vocabulary_path(jobs.RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def split_by_offsets(flat_values, offsets):
    return [part.tolist() for part in np.split(flat_values, offsets[1:-1])]


@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30), min_size=1, max_size=8))
def test_chunked_encoding_matches_tiktoken(ranked_codec, by_tiktoken, texts):
    assert split_by_offsets(*ranked_codec.encode(pa.array(texts))) == list(
        map(by_tiktoken, texts)
    )


def test_chunk_boundary_characters_match_tiktoken(ranked_codec, by_tiktoken):
    texts = [
        f"a{chr(codepoint)}'s {chr(codepoint)}. {chr(codepoint)}  {chr(codepoint)}1"
        for codepoint in range(0x3100)
    ]
    assert split_by_offsets(*ranked_codec.encode(pa.array(texts))) == list(
        map(by_tiktoken, texts)
    )


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_offsets_match_tokenizers_library(codec, plain_tokenizer, texts):
    ids, bounds = codec.encode(pa.array(texts))
    starts, ends = (
        split_by_offsets(positions, bounds)
        for positions in codec.offsets(pa.array(texts), ids, bounds)
    )
    expected = plain_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [list(zip(*doc_offsets)) for doc_offsets in zip(starts, ends)] == [
        encoding.offsets for encoding in expected
    ]


def test_full_cache_does_not_change_token_ids(tokenizer_file, by_tiktoken, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 60)
    codec = bpe.BytePairCodec.from_json(tokenizer_file)
    for text in ("one two", "one two three four two", "one four"):
        assert split_by_offsets(*codec.encode(pa.array([text]))) == [by_tiktoken(text)]


def test_edge_case_texts_round_trip(spark, ranked_codec, by_tiktoken):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    docs_df = with_clashing_columns(
        documents(spark, texts), "token_ids", "decoded_text"
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, ranked_codec), ranked_codec)
    expected = [(by_tiktoken(text or ""), text or "") for text in texts]
    assert values(decoded_df, "token_ids", "decoded_text", by="doc_id") == expected
    assert (
        bpe.decode(
            bpe.encode(documents(spark, []), ranked_codec), ranked_codec
        ).collect()
        == []
    )


def test_edge_case_texts_round_trip_in_single_pass(spark, ranked_codec, by_tiktoken):
    texts = [*EDGE_CASE_TEXTS, make_long_text()]
    result_df = bpe.encode_and_decode(
        with_clashing_columns(documents(spark, texts), "token_ids", "decoded_bytes"),
        ranked_codec,
    )
    expected = [(by_tiktoken(text or ""), (text or "").encode()) for text in texts]
    assert values(result_df, "token_ids", "decoded_bytes", by="doc_id") == expected
    assert bpe.encode_and_decode(documents(spark, []), ranked_codec).collect() == []


def test_decode_preserves_partial_utf8_sequences(spark, codec, by_tiktoken):
    ids = by_tiktoken("a😀")
    id_sequences = [ids, ids[:-1], ids[-1:], None, [None, -1, 10**6], [50256]]
    decoded_df = bpe.decode(
        spark.createDataFrame(
            enumerate(id_sequences), "place int, token_ids array<bigint>"
        ),
        codec,
    )
    decoded_bytes, texts = zip(
        *values(decoded_df, "decoded_bytes", "decoded_text", by="place")
    )
    assert decoded_bytes[1] + decoded_bytes[2] == decoded_bytes[0] == "a😀".encode()
    assert texts == ("a😀", "a\ufffd", "\ufffd", "", "\ufffd" * 3, "<|endoftext|>")


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec.from_json(resolve_vocabulary_path("word_bpe_49k.json"))


def test_tokenize_job_reports_token_id_and_text_digests(
    spark, small_source, by_tiktoken
):
    expected = []
    for row in (
        pq.read_table(f"{small_source}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = by_tiktoken(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"])))
    assert (
        sorted(map(tuple, jobs.tokenize_documents(spark, small_source).collect()))
        == expected
    )
