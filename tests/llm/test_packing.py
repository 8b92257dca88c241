"""Tests that sequence packing assigns each chunk once, wastes little capacity and round-trips documents."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxtide.llm import jobs, packing, packing_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    make_long_text,
    with_clashing_columns,
    write_source,
)

HISTOGRAMS = st.lists(
    st.sampled_from([0, 0, 1, 2, 7, 40]), min_size=1, max_size=20
).map(lambda n: np.array([0, *n]))


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


def assert_gapless(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        assert end <= capacity
    return len(sequences)


@given(HISTOGRAMS, st.sampled_from([1, 10**10]))
def test_plan_allocates_exactly_one_slot_per_chunk(histogram, scale):
    slot_counts = np.zeros_like(histogram)
    for parts, repeats in packing_plan.plan_sequences(histogram * scale):
        assert repeats > 0
        assert 0 < sum(length * count for length, count in parts) < len(histogram)
        for length, count in parts:
            slot_counts[length] += count * repeats
    assert list(slot_counts) == list(histogram * scale)


@given(HISTOGRAMS)
def test_fit_covers_all_full_patterns_and_converges_to_optimum(histogram):
    capacity = len(histogram) - 1
    lengths = [*np.flatnonzero(histogram)[::-1], 0]
    patterns = packing_plan.enumerate_full_patterns(histogram)
    expected = [
        triple
        for triple in combinations_with_replacement(lengths, 3)
        if sum(triple) == capacity
    ]
    assert sorted(map(tuple, patterns.T)) == sorted(expected)
    repeats = packing_plan.fit_repeat_counts(patterns, histogram)
    matrix = (patterns == np.arange(capacity + 1)[:, None, None]).sum(axis=1)
    weights = np.arange(capacity + 1) / capacity
    gains = (
        matrix.T
        @ (weights * (histogram - matrix @ repeats))
        / np.sqrt(weights @ matrix**2)
    )
    assert (repeats >= 0).all()
    assert (gains <= packing_plan.TOLERANCE).all()
    assert gains[repeats > 0] == pytest.approx(0, abs=1e-6)


@given(HISTOGRAMS)
def test_histogram_best_fit_matches_per_chunk_best_fit(histogram):
    free_space = []
    for length in np.repeat(np.arange(len(histogram)), histogram)[::-1]:
        if not any(space >= length for space in free_space):
            free_space.append(len(histogram) - 1)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    assert count_sequences(packing_plan.best_fit_decreasing(histogram)) == len(
        free_space
    )


def test_patterns_find_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert count_sequences(packing_plan.plan_sequences(histogram)) == 600
    assert count_sequences(packing_plan.best_fit_decreasing(histogram)) == 700


def test_packing_round_trips_edge_case_documents(spark, codec, plain_tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127, 128)),
        make_long_text(),
    ]
    chunks_df = packing.chunk_documents(
        with_clashing_columns(documents(spark, texts), "piece", "ids"), codec, 64
    )
    packed_df = packing.pack(
        with_clashing_columns(chunks_df, "offset", "shard", "rank"), 64
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_packed_chunks(packed_df).collect()
    }
    assert_gapless(rows, 64)
    restored = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == len(restored[row.doc_id])
        assert row.length == 64 or row.piece == 0
        restored[row.doc_id] += np.frombuffer(
            sequences[row.sequence_id], "<u4", row.length, 4 * row.offset
        ).tolist()
    assert restored == {
        doc_id: [*plain_tokenizer.encode(text or "").ids, 2]
        for doc_id, text in enumerate(texts)
    }


def test_equal_length_duplicate_rows_fill_sequences_completely(spark_at_scale, codec):
    docs = documents(spark_at_scale, ["a b c"] * 1000, [None, 7] * 500)
    assert (
        assert_gapless(packing.build_packing_layout(docs, codec, 40).collect(), 40)
        == 100
    )
    assert (
        packing.build_packing_layout(documents(spark_at_scale, []), codec).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(spark.range(1).withColumn("length", F.lit(length).cast("int")), 8)


def test_job_packs_all_tokens_with_high_utilization(
    spark, medium_source, plain_tokenizer
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_source}/documents.parquet").to_pylist()
    }
    ids = {
        doc_id: np.array([*plain_tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    rows = jobs.pack_documents(spark, medium_source).collect()
    n_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in rows) == n_tokens
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert assert_gapless(rows, 1024) <= 1.005 * n_tokens / 1024


def test_job_assembles_all_document_chunks(spark, tmp_path, plain_tokenizer):
    capacity, expected, actual = 32, [], []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = [
            *plain_tokenizer.encode(text or "", add_special_tokens=False).ids,
            packing.EOS_TOKEN_ID,
        ]
        expected += [
            (doc_id, ids[max(stop - capacity, 0) : stop])
            for stop in range(len(ids), 0, -capacity)
        ]
    source = write_source(tmp_path, documents=make_documents_table(EDGE_CASE_TEXTS))
    for sequence in jobs.assemble_sequences(spark, source, capacity=capacity).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= capacity
        actual += zip(
            sequence.doc_ids,
            (
                chunk.tolist()
                for chunk in np.split(ids, np.cumsum(sequence.lengths)[:-1])
            ),
        )
    assert sorted(actual) == sorted(expected)
