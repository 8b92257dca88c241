"""Tests for fingerprints against a per-bin reference and exact Jaccard similarities. All texts are synthetic."""

from itertools import count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxtide.llm import fingerprints, jobs
from rxtide.llm.fingerprints import Fingerprinter, fingerprint_to_hex, with_fingerprint
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    make_random_text,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(fingerprinter, text):
    min_hashes = {}
    for value in fingerprinter.shingle_hashes(pa.array([text]))[0].tolist():
        bin_index = (value >> 32) * fingerprinter.bins >> 32
        min_hashes[bin_index] = min(value, min_hashes.get(bin_index, value))
    packed = 0
    for bin_index in range(fingerprinter.bins):
        if (value := min_hashes.get(bin_index)) is None:
            probes = (
                fingerprinter.probe(np.uint64([bin_index]), attempt).item()
                for attempt in count(1)
            )
            source_bin = next(
                candidate for candidate in probes if candidate in min_hashes
            )
            value = fingerprints._mix_hashes(
                np.uint64([min_hashes[source_bin]]) + bin_index
            ).item()
        packed |= value % (1 << fingerprinter.bits) << bin_index * fingerprinter.bits
    return np.frombuffer(
        packed.to_bytes(fingerprinter.bins * fingerprinter.bits // 8, "little"), "<i8"
    ).tolist()


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    docs = documents(
        spark,
        [left for left, _ in pairs],
        other=pa.array([right for _, right in pairs], pa.string()),
    )
    pairs_df = with_fingerprint(
        with_fingerprint(docs, fingerprinter), fingerprinter, "other", "theirs"
    )
    return values(
        pairs_df.withColumn("near", fingerprinter.likeness("fingerprint", "theirs")),
        "near",
        by="doc_id",
    )


def make_shingle_text(start, n_shingles):
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


@pytest.mark.parametrize(
    "fingerprinter",
    [Fingerprinter(), Fingerprinter(64, 1, 2, seed=1), Fingerprinter(12, 16)],
)
def test_batched_fingerprints_match_per_text_reference(fingerprinter):
    texts = [
        "",
        make_random_text(1, 7),
        make_random_text(2, 60),
        "One two",
        make_random_text(3, 3000),
        make_random_text(2, 60),
    ]
    expected = [reference_fingerprint(fingerprinter, text) for text in texts]
    assert fingerprinter.kernel()(pa.array(texts)).to_pylist() == expected


def test_shingles_map_one_to_one_to_hashes():
    texts = [
        text or ""
        for text in [
            *EDGE_CASE_TEXTS,
            "a b c d",
            "A b\nc d e a b c d e",
            "b c d e",
            make_random_text(1, 200),
        ]
    ]
    tokenized = [[word.encode().lower() for word in words_of(text)] for text in texts]
    shingles = [
        tuple(words[start : start + 5])
        for words in tokenized
        for start in range(max(len(words) - 4, 1))
    ]
    hashes = Fingerprinter().shingle_hashes(pa.array(texts))[0].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(1024, 1), Fingerprinter(256, 8)]
)
def test_estimates_are_unbiased_for_short_and_long_texts(spark, fingerprinter):
    cases = [
        (size, size * quarters // 4) for size in (4, 40, 1000) for quarters in (1, 2, 3)
    ]
    pairs = [
        (make_shingle_text(5000 * n, size), make_shingle_text(5000 * n + shift, size))
        for size, shift in cases
        for n in range(100)
    ]
    estimates = np.reshape(
        compute_similarities(spark, pairs, fingerprinter), (len(cases), -1)
    )
    exact_jaccard = [(size - shift) / (size + shift) for size, shift in cases]
    assert estimates.mean(axis=1) == pytest.approx(exact_jaccard, abs=0.015)
    assert estimates.std(axis=1).max() < 0.055


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(compute_similarities(spark, [(f"one{n}", f"other{n}") for n in range(300)]))
        < 0.1
    )


def test_similarity_of_edge_case_pairs(spark):
    long_text = make_long_text()
    pairs = [
        (None, ""),
        (None, " \n"),
        ("A b", "a\tB"),
        (long_text, long_text),
        (None, "word"),
        (long_text, long_text[: len(long_text) // 2]),
    ]
    assert compute_similarities(spark, pairs) == [
        1,
        1,
        1,
        1,
        pytest.approx(0, abs=0.08),
        pytest.approx(0.5, abs=0.1),
    ]


def test_overwrites_existing_column_and_formats_fingerprints_as_hex(spark):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *[1] * 8]), "fingerprint"
    )
    result_df = with_fingerprint(docs)
    assert sorted(result_df.columns) == sorted(docs.columns)
    null_similarity = Fingerprinter().likeness(
        "fingerprint", F.lit(None).cast("array<bigint>")
    )
    actual = result_df.select(
        "fingerprint", fingerprint_to_hex("fingerprint"), null_similarity
    ).collect()
    assert len(actual) == len(EDGE_CASE_TEXTS)
    assert all(
        tuple(rest) == ("".join(f"{word % 2**64:016x}" for word in words), None)
        for words, *rest in actual
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []


def test_job_fingerprints_every_document_without_shuffle(spark, small_source, capsys):
    result_df = jobs.fingerprint_documents(spark, small_source, bins=64, bits=2)
    assert [len(words) for words in values(result_df, "fingerprint")] == [2] * 200
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(("bins", "bits"), [(256, 3), (10, 4), (0, 4), (4096, 1)])
def test_rejects_invalid_bit_packing_settings(bins, bits):
    with pytest.raises(ValueError, match="bits"):
        Fingerprinter(bins, bits)
