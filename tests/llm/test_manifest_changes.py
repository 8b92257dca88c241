"""Tests for manifest diffs against a row-count reference implementation, using synthetic documents."""

from collections import Counter
from dataclasses import replace

import pytest

from rxtide.llm import jobs
from rxtide.llm.manifest import Manifest
from rxtide.llm.manifest_changes import diff_manifests, find_unmatched_leaves
from tests.helpers import values
from tests.llm.test_manifest import document, make_documents_df, leaf_of

UNCHANGED_DOCS = [document(n, "steady") for n in range(30)]
OLD_DOCS = [
    *UNCHANGED_DOCS,
    *(document(n) for n in range(40, 60)),
    *[document(70)] * 25,
    document(None, None, None),
    document(80, "closed"),
]
NEW_DOCS = [
    document(40, "archive"),
    document(41, text="edited"),
    *(document(n) for n in range(43, 61)),
    *[document(70)] * 22,
    document(None, None, ""),
    *UNCHANGED_DOCS,
]


def reference_changes(old_docs, new_docs):
    before, after = (
        Counter((row["source"], row["doc_id"], leaf_of(row)) for row in rows)
        for rows in (old_docs, new_docs)
    )
    added, removed = (
        Counter(leaf[:2] for leaf in diff.elements())
        for diff in (after - before, before - after)
    )
    change_types = {
        (True, True): "changed",
        (True, False): "added",
        (False, True): "removed",
    }
    return Counter(
        (*key, change_types[key in added, key in removed], added[key], removed[key])
        for key in added | removed
    )


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    versions = {"earlier": (OLD_DOCS, 3), "later": (NEW_DOCS, 3), "empty": ([], 4)}
    folders = {name: str(tmp_path_factory.mktemp(name)) for name in versions}
    for name, (rows, fanout) in versions.items():
        Manifest.of(make_documents_df(spark, rows), fanout=fanout).write(folders[name])
    return folders


def test_manifest_diff_matches_reference(any_spark, folders):
    changes_df = jobs.compare_manifests(any_spark, folders["later"], folders["earlier"])
    assert Counter(map(tuple, changes_df.collect())) == reference_changes(
        OLD_DOCS, NEW_DOCS
    )


def test_skips_leaf_comparison_for_sources_with_matching_subroot(spark, folders):
    old_manifest, new_manifest = (
        Manifest.read(spark, folders[name]) for name in ("earlier", "later")
    )
    assert set(values(find_unmatched_leaves(new_manifest, old_manifest), "source")) == {
        None,
        "archive",
        "web",
    }
    assert find_unmatched_leaves(new_manifest, new_manifest).isEmpty()


def test_diff_against_empty_corpus_reports_all_documents_as_added(spark, folders):
    changes_df = jobs.compare_manifests(spark, folders["later"], folders["empty"])
    assert Counter(map(tuple, changes_df.collect())) == reference_changes([], NEW_DOCS)


def test_rejects_manifests_with_different_fields(spark, folders):
    manifest = Manifest.read(spark, folders["later"])
    with pytest.raises(ValueError, match="cannot be compared"):
        diff_manifests(manifest, replace(manifest, fields=("text",)))
