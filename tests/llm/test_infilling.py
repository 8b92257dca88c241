"""Tests for fill-in-the-middle (FIM): round trips and parity with a line-based reference. All texts are synthetic."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxtide.llm.infilling import (
    GRAPHEME_PATTERN,
    WORD_PATTERN,
    InfillingSettings,
    SentinelTokens,
    restored,
    with_infilling,
)
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def split_lines(text):
    *terminated_lines, last_line = text.split("\n")
    return [f"{line}\n" for line in terminated_lines] + [last_line] * bool(last_line)


def reference_infill(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(
        f"7:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    lines = split_lines(text)
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    first_cut, second_cut = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix = "".join(lines[:first_cut])
    middle = "".join(lines[first_cut:second_cut])
    suffix = "".join(lines[second_cut:])
    if draws[3] % 100 < 50:
        return (
            len(lines),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(lines),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_edge_cases_match_reference_and_round_trip(spark):
    sentinel_texts = ["a<\nP>\n<\nS\n>\n<M", "M>\n<", "has\na <M> marker\n", "<P>"]
    multiline_texts = ["\n", "\n\n\n", "a\r\nb\rc\u2028d\n", "😀\n漢\ne\u0301\n👩‍🔬"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(sentinel_texts + multiline_texts) * 12,
        make_long_text().replace(" ", "\n"),
        "x\ny",
        "x\ny",
        "x\ny",
    ]
    ids = [*range(len(texts) - 3), -5, -5, None]
    docs = with_clashing_columns(
        documents(spark, texts, ids), *RESULT_COLUMNS, "prefix"
    )
    actual = values(
        with_infilling(docs).withColumn("restored", restored()),
        "doc_id",
        "text",
        *RESULT_COLUMNS,
        "restored",
    )
    expected = [
        (doc_id, text, *reference_infill(doc_id, text), text or "")
        for doc_id, text in zip(ids, texts)
    ]
    assert Counter(actual) == Counter(expected)
    assert {form for _, _, _, form, *_ in actual} == {"plain", "psm", "spm"}


@given(st.text("a\n\r😀"), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_splits_at_sampled_line_boundaries(text, first_draw, second_draw):
    lines = split_lines(text)
    first_cut, second_cut = sorted(
        draw % (len(lines) + 1) for draw in (first_draw, second_draw)
    )
    actual = InfillingSettings().find_cuts(
        pa.StructArray.from_arrays(
            [[text], [first_draw], [second_draw]], ["text", "one", "other"]
        )
    )
    sizes = [
        len("".join(part)) for part in (lines[:first_cut], lines[first_cut:second_cut])
    ]
    assert [value for (value,) in actual.values()] == [len(lines), *sizes]


@pytest.mark.parametrize(
    ("unit", "pieces"),
    [
        (WORD_PATTERN, [" ", "ab ", "c\n", "d"]),
        (GRAPHEME_PATTERN, ["👩‍🔬", "e\u0301", "x"]),
    ],
)
def test_supports_custom_units_sentinels_and_rates(spark, unit, pieces):
    sentinels = SentinelTokens("[pre]", "[suf]", "[mid]")
    text = "".join(pieces)
    settings = InfillingSettings(
        unit, percent=60, spm_percent=20, seed=1, markers=sentinels
    )
    result_df = with_infilling(documents(spark, [text] * 1000), settings).withColumn(
        "back", restored(markers=sentinels)
    )
    actual = result_df.toPandas()
    assert (set(actual.back), set(actual.n_units)) == ({text}, {len(pieces)})
    assert set(actual.prefix_chars.dropna()) == {
        len("".join(pieces[:count])) for count in range(len(pieces) + 1)
    }
    assert Counter(actual.form) == pytest.approx(
        {"plain": 400, "psm": 480, "spm": 120}, abs=45
    )


def test_text_not_fully_matched_by_unit_pattern_is_unchanged(spark):
    result_df = with_infilling(
        documents(spark, ["a;b;c"]), InfillingSettings(unit="[^;]*;")
    )
    assert values(result_df, *RESULT_COLUMNS) == [(None, "plain", None, None, "a;b;c")]


def test_empty_input_returns_no_rows(spark):
    assert with_infilling(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "markers", ["|a|,|b|,|c|", "<a>,<a>,<b>", "<a>,[<a>],<b>", ",a,b"]
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="overlap"):
        InfillingSettings(markers=SentinelTokens(*markers.split(",")))


def test_rejects_unit_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        InfillingSettings(unit="a*")
