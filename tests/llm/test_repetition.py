"""Tests for repetition counts against a brute-force reference, and for rule thresholds."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from rxtide.llm import repetition
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    with_clashing_columns,
    words_of,
)

SIZES = (2, 5, 10)
PHRASES = st.sampled_from(
    ["a ", "bé ", "a b c d e f g h ", "#|\t", "\n", " \n", "x y z\n", "\r\n"]
)


def brute_force(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    dup_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def ngrams(size):
        return [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]

    counts = Counter(ngrams(8))
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "line_chars": sum(map(len, lines)),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": sum(map(len, dup_lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, gram in enumerate(ngrams(8))
                if counts[gram] > 1
                for k in range(8)
            }
        ),
    }
    for size in SIZES:
        first_seen = {}
        dup_positions = {
            i + k
            for i, gram in enumerate(ngrams(size))
            if first_seen.setdefault(gram, i) < i
            for k in range(size)
        }
        metrics[f"dup_{size}gram_chars"] = sum(len(words[i]) for i in dup_positions)
    return metrics


def assert_counts_match_reference(docs, texts):
    metric_names = list(brute_force(""))
    actual = values(
        repetition.measure_repetition(docs, SIZES), *metric_names, by="doc_id"
    )
    assert [dict(zip(metric_names, row)) for row in actual] == list(
        map(brute_force, texts)
    )


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(PHRASES, min_size=3, max_size=30).map("".join),
        min_size=40,
        max_size=60,
    )
)
def test_counts_match_brute_force(spark, texts):
    assert_counts_match_reference(documents(spark, texts), texts)


def test_counts_edge_case_documents_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"a b c d e f g h {make_long_text()} a b c d e f g h",
        "p q r s t u v w",
        "p q r s t u v w",
    ]
    assert_counts_match_reference(
        with_clashing_columns(documents(spark, texts), "n_words"), texts
    )
    assert repetition.apply_repetition_rules(documents(spark, [])).collect() == []


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    def make_unique_words(start, count):
        return " ".join(f"{number:04}" for number in range(start, start + count))

    def make_repeated_5gram_text(n_filler_words):
        return " ".join(
            [
                *(f"{make_unique_words(0, 5)} {number:04}" for number in range(10, 15)),
                make_unique_words(100, n_filler_words),
            ]
        )

    cases = [
        (None, "too_short"),
        (make_unique_words(0, 19), "too_short"),
        (make_unique_words(0, 20), None),
        (f"{make_unique_words(0, 85)} {make_unique_words(0, 15)}", None),
        (f"{make_unique_words(0, 84)} {make_unique_words(0, 15)}", "repeated_windows"),
        (make_repeated_5gram_text(70), None),
        (make_repeated_5gram_text(69), "duplicate_5grams"),
        ("\n".join([make_unique_words(0, 20), "x" * 33, "x" * 33]), None),
        ("\n".join([make_unique_words(0, 20), "x" * 34, "x" * 34]), "duplicate_lines"),
    ]
    result_df = repetition.apply_repetition_rules(
        with_clashing_columns(documents(spark, [text for text, _ in cases]), "kept")
    )
    expected = [
        (rule, rule in ("too_short", "repeated_windows"), rule is None)
        for _, rule in cases
    ]
    assert (
        values(result_df, "failed_rule", "base_failed", "kept", by="doc_id") == expected
    )
