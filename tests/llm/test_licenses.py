"""Tests for license scanning against brute-force edit distances. Misspellings in the notices are intentional."""

from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rxtide.llm import jobs, licenses
from rxtide.llm.licenses import Notice, NoticeMatcher, scan_licenses
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_table,
    make_long_text,
    with_clashing_columns,
    write_source,
)

NOTICE = Notice("apache", "under the apache license", 2)
EDITS = st.tuples(
    st.integers(0, len(NOTICE.text)),
    st.integers(0, 1),
    st.sampled_from(["", "e", "x", " ", "é"]),
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for diagonal, up, target_char in zip(prev_row, prev_row[1:], target):
            row.append(
                min(diagonal + (source_char != target_char), up + 1, row[-1] + 1)
            )
    return row[-1]


@given(
    st.lists(EDITS, max_size=4),
    st.sampled_from(["", "u ", "it is "]),
    st.sampled_from(["", " e", " as it is"]),
)
def test_seed_search_finds_all_matches_within_max_edits(edits, prefix, suffix):
    text = NOTICE.text
    for position, n_deleted, inserted in edits:
        text = text[:position] + inserted + text[position + n_deleted :]
    words = f"{prefix}{text}{suffix}".split()
    spans = (
        " ".join(words[start:stop])
        for start, stop in combinations(range(len(words) + 1), 2)
    )
    min_distance = min(edit_distance(span, NOTICE.text) for span in spans)
    (matches,) = NoticeMatcher([NOTICE]).scan(pa.array([" ".join(words)]))["matches"]
    assert [match[2] for match in matches] == (
        [min_distance] if min_distance <= NOTICE.max_edits else []
    )
    for *_, start, end in matches:
        assert edit_distance(" ".join(words)[start:end], NOTICE.text) == min_distance


def test_notices_of_different_licenses_differ_by_more_than_max_edits():
    for left, right in combinations(
        licenses.LICENSE_NAME_NOTICES + licenses.LICENSE_TEXT_NOTICES, 2
    ):
        assert left.label == right.label or edit_distance(left.text, right.text) > max(
            left.max_edits, right.max_edits
        )


def test_match_offsets_refer_to_original_text(spark):
    text = "Voilà 😀: Under  the\nAPACHE-Licence; MIT_license, mit license."
    (row,) = scan_licenses(documents(spark, [text])).collect()
    actual = [
        (match.label, match.edits, match.first_word, text[match.start : match.end])
        for match in row.matches
    ]
    assert actual == [
        ("apache", 1, 2, "Under  the\nAPACHE-Licence"),
        ("mit", 0, 6, "MIT_license"),
        ("mit", 0, 8, "mit license"),
    ]
    assert (row.n_words, row.labels, row.score) == (10, ["apache", "mit"], 1)


def test_handles_edge_cases_and_near_misses(spark):
    cases = [
        *((text, [], 0) for text in EDGE_CASE_TEXTS),
        ("submit license forms, mit licenses, émit license", [], 0),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 1),
        ("CC BY-NC-SA 4.0", ["cc-by-nc", "cc-by-nc-sa"], 1),
        (
            "Attribution-NonCommercial-NoDerivatives (CC BY-NC-ND 4.0)",
            ["cc-by-nc", "cc-by-nc-nd"],
            1,
        ),
        ("Released under the BSL license, or under the MIP license", [], 0),
        ("Released under the BSD licence", ["bsd"], pytest.approx(20 / 21)),
        ("All rights reservd", ["reserved"], pytest.approx(18 / 19)),
        (f"{make_long_text()} GNU Lesser General Public License", ["gpl", "lgpl"], 1),
    ]
    docs = with_clashing_columns(
        documents(spark, [case[0] for case in cases]), "labels", "matches", "score"
    )
    assert values(scan_licenses(docs), "labels", "score", by="doc_id") == [
        case[1:] for case in cases
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("notice", [Notice("a", "MIT License"), Notice("a", "ab", 2)])
def test_rejects_malformed_notice(notice):
    with pytest.raises(ValueError):
        NoticeMatcher([notice])


def test_job_accepts_unnormalized_custom_notices(spark, tmp_path):
    # The license and the texts are made up for this test.
    texts = [
        "Under the OWL Pubic Licence 2.1",
        "Under the EEL Public Licence 2.1",
        "MIT License, all rights reserved",
    ]
    source = write_source(
        tmp_path, documents=make_documents_table([*texts, "do NOT copy", None])
    )
    notices_path = tmp_path / "notices.csv"
    header = "label,text,max_edits,intact\n"
    notices_path.write_text(
        header
        + 'owl,"OWL Public Licence, 2.1",3,OWL\nclosed,Do not copy!,,\nclosed,do not copy,0,\n'
    )
    actual = values(
        jobs.scan_licenses(spark, source, str(notices_path)),
        "labels",
        "n_base",
        by="doc_id",
    )
    assert actual == [("owl", 0), ("", 0), ("mit", 1), ("closed", 0), ("", 0)]

    notices_path.write_text(header + "free,MIT License,1,\n")
    with pytest.raises(ValueError, match="always searched"):
        jobs.scan_licenses(spark, source, str(notices_path))


@pytest.mark.parametrize(
    "row",
    [
        (None, "a", 0, None),
        ("x", "?!", 0, None),
        ("x", "a", -1, None),
        ("x", "a", 0, "b"),
    ],
)
def test_rejects_notice_that_can_never_match(row):
    with pytest.raises(ValueError):
        Notice.as_written(*row)
