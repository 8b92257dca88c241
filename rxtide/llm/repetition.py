"""Repetition quality filters based on the fraction of a text covered by duplicate word n-grams and lines."""

from collections.abc import Collection, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import first_match
from rxtide.llm.blocks import sanitize_text, with_kernel_columns
from rxtide.llm.text import (
    HASH_BASE,
    Tokens,
    segment_sums,
    split_lines,
    split_words,
    to_bytes,
)

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_WINDOW_PERCENT = 30
# Maximum percentage of characters in duplicate n-grams (keyed by n) and duplicate lines. The n-gram thresholds are five
# percentage points above those of Rae et al. (2021), which reject valid short texts that repeat a single sentence.
MAX_NGRAM_PERCENT = {5: 20, 6: 19, 7: 18, 8: 17, 9: 16, 10: 15}
MAX_LINE_PERCENT = 20

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "line_chars",
    "dup_line_chars",
)


def measure_repetition(
    docs: DataFrame,
    ngram_sizes: Collection[int] = tuple(MAX_NGRAM_PERCENT),
    text: str = "text",
) -> DataFrame:
    """Add length and repetition metrics computed over each full text. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``line_chars`` for non-blank lines, and ``n_dup_lines`` and ``dup_line_chars`` for repeats of an earlier one;
    - ``n_repeat_words``: words in 8-word windows that occur at least twice, including the first occurrence;
    - ``dup_<n>gram_chars``: code points of words in n-grams that occurred earlier, counting each word once.

    N-grams are compared by 64-bit rolling hash. All counts are 0 for a null or empty text. Rows are processed
    independently, so duplicate rows are preserved and empty input stays empty. Existing output columns are replaced.
    """
    schema = ", ".join(
        f"{name} bigint"
        for name in [*COUNT_COLUMNS, *map(_ngram_column_name, ngram_sizes)]
    )
    return with_kernel_columns(
        docs,
        sanitize_text(text),
        partial(_compute_repetition_counts, ngram_sizes=set(ngram_sizes)),
        schema,
    )


def apply_repetition_rules(
    docs: DataFrame,
    max_ngram_percent: Mapping[int, int] = MAX_NGRAM_PERCENT,
    max_line_percent: int = MAX_LINE_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Add the ``measure_repetition`` metrics and the result columns ``base_failed``, ``failed_rule`` and ``kept``.

    The base rules reject texts that are null, have fewer than 20 words, or have over 30% of their words in repeated
    windows. The coverage rules reject texts that exceed the given percentage of characters in duplicate lines or
    n-grams. A text exactly at a threshold passes. ``failed_rule`` names the first failing rule, and ``kept`` is true
    if all rules pass.
    """
    base_rules = {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repeated_windows": 100 * F.col("n_repeat_words")
        > MAX_WINDOW_PERCENT * F.col("n_words"),
    }
    coverage_rules = {
        "duplicate_lines": 100 * F.col("dup_line_chars")
        > max_line_percent * F.col("line_chars")
    }
    for size, percent in max_ngram_percent.items():
        coverage_rules[f"duplicate_{size}grams"] = 100 * F.col(
            _ngram_column_name(size)
        ) > percent * F.col("word_chars")
    failed_rule = first_match(base_rules | coverage_rules)
    result_cols = {
        "base_failed": first_match(base_rules).isNotNull(),
        "failed_rule": failed_rule,
        "kept": failed_rule.isNull(),
    }
    return measure_repetition(docs, list(max_ngram_percent), text).withColumns(
        result_cols
    )


def _ngram_column_name(size: int) -> str:
    return f"dup_{size}gram_chars"


def _compute_repetition_counts(
    texts: pa.Array, ngram_sizes: set[int]
) -> dict[str, np.ndarray]:
    data, byte_offsets = to_bytes(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    word_lengths = words.lengths()
    line_lengths = lines.lengths()
    is_duplicate_line = _is_repeat_occurrence(
        lines.owners * len(lines.vocabulary) + lines.codes
    )
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": segment_sums(IS_SYMBOL[data], byte_offsets),
        "line_chars": segment_sums(line_lengths, lines.bounds),
        "n_dup_lines": segment_sums(is_duplicate_line, lines.bounds),
        "dup_line_chars": segment_sums(line_lengths * is_duplicate_line, lines.bounds),
    }
    for size, starts, hashes in _find_duplicate_ngrams(
        words, ngram_sizes | {WINDOW_WORDS}
    ):
        in_duplicate_ngram = _ngram_coverage_mask(
            starts[_is_repeat_occurrence(hashes)], size, len(word_lengths)
        )
        counts[_ngram_column_name(size)] = segment_sums(
            word_lengths * in_duplicate_ngram, words.bounds
        )
        if size == WINDOW_WORDS:
            counts["n_repeat_words"] = segment_sums(
                _ngram_coverage_mask(starts, size, len(word_lengths)), words.bounds
            )
    return counts


def _find_duplicate_ngrams(
    words: Tokens, sizes: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the start indices and hashes of the n-grams that occur at least twice in the same text.

    The rolling hash is extended by one word per size. An n-gram can repeat only if its prefix does, so after the
    smallest size only the few positions that still repeat are tracked. Hashes are seeded with the text index.
    """
    word_hashes = words.hashes()
    starts = np.arange(len(word_hashes))
    hashes = words.owners.astype(np.uint64)
    remaining_words = words.bounds[1:][words.owners] - starts
    for size in range(1, max(sizes) + 1):
        hashes = hashes * HASH_BASE + word_hashes.take(starts + size - 1, mode="clip")
        if size in sizes:
            in_bounds = remaining_words[starts] >= size
            starts = starts[in_bounds]
            hashes = hashes[in_bounds]
            is_duplicate = _is_duplicated(hashes)
            starts = starts[is_duplicate]
            hashes = hashes[is_duplicate]
            yield size, starts, hashes


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    duplicates = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    return pc.is_in(pa.array(values), pa.array(duplicates)).to_numpy(
        zero_copy_only=False
    )


def _is_repeat_occurrence(values: np.ndarray) -> np.ndarray:
    is_repeat = np.ones(len(values), bool)
    is_repeat[np.unique(values, return_index=True)[1]] = False
    return is_repeat


def _ngram_coverage_mask(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one of the n-grams."""
    covered = np.zeros(n_words, bool)
    for offset in range(size):
        covered[starts + offset] = True
    return covered
