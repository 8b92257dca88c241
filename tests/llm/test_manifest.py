"""Tests for the Merkle manifest against in-memory reference trees. All documents are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from rxtide.llm import hash_trees, jobs
from rxtide.llm.hash_trees import flatten_path_digests
from rxtide.llm.manifest import HASHED_FIELDS, Manifest
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    make_long_text,
    with_clashing_columns,
    write_source,
)


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def document(doc_id, source="web", text="a\nb", **overrides):
    return {
        "doc_id": doc_id,
        "source": source,
        "lang": "en",
        "n_chars": 3,
        "text": text,
    } | overrides


def make_documents_table_from_rows(rows):
    return pa.Table.from_pylist(rows, make_documents_table([]).schema)


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table_from_rows(rows)).coalesce(3)


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in HASHED_FIELDS
        )
    )


def merkle_root_and_siblings(nodes, fanout):
    positions, siblings = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_siblings, position in zip(siblings, positions):
            leaf_siblings += [
                node
                for i, node in enumerate(groups[position // fanout])
                if i != position % fanout
            ]
        nodes, positions = [sha256_hex(*group) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], siblings


def reference_proofs(rows, fanout):
    def sort_key(row):
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        merkle_root_and_siblings(list(map(leaf_of, group)), fanout)
        for group in source_groups
    ]
    root, subroot_paths = merkle_root_and_siblings(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row["doc_id"], leaf_of(row), subroot, root, (*leaf_path, *subroot_path))
        for group, (subroot, leaf_paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        )
        for row, leaf_path in zip(group, leaf_paths)
    ]


def assert_proofs_match_reference(docs, rows, fanout=3):
    verified_df = (
        Manifest.of(docs, fanout=fanout)
        .verify(docs)
        .withColumn("siblings", flatten_path_digests("proof"))
    )
    actual = values(
        verified_df, "doc_id", "leaf", "subroot", "root", "siblings", "verified"
    )
    assert Counter((*row[:4], tuple(row[4])) for row in actual) == Counter(
        reference_proofs(rows, fanout)
    )
    assert all(is_verified for *_, is_verified in actual)


def test_proofs_match_reference_for_edge_cases_and_small_trees(spark):
    sources = [None, "", "+", "Z", "a", "é", "～", "😀", "x" * 300, "web"]
    rows = [
        document(n * 37 % 11 - 5, source)
        for size, source in enumerate(sources, 1)
        for n in range(size)
    ]
    rows += [
        document(100 + n, "odd", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "-", make_long_text()])
    ]
    rows += [
        document(None, "odd", None, lang=None, n_chars=None),
        *[document(7, "odd")] * 3,
        document(7, "odd", "b"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows),
        "digest",
        "lo",
        "hi",
        "leaf",
        "root",
        "source_key",
        "path",
    )
    assert_proofs_match_reference(docs, rows)


@pytest.mark.parametrize("fanout", [2, 3])
def test_multi_tier_trees_with_skewed_source_and_doc_id(
    spark_at_scale, monkeypatch, fanout
):
    monkeypatch.setattr(hash_trees, "TILE_NODES", 9)
    sizes = [1, 8, 9, 10, 82, 2, 27, 28, 1, 64]
    rows = [
        document(100 * tree_id + n, f"s{tree_id}")
        for tree_id, size in enumerate(sizes)
        for n in range(size)
    ]
    rows += [document(5000, "s4")] * 130
    assert_proofs_match_reference(make_documents_df(spark_at_scale, rows), rows, fanout)


def test_single_document_root_equals_leaf_hash(spark):
    leaf = leaf_of(document(1))
    assert list(
        map(
            tuple,
            Manifest.of(make_documents_df(spark, [document(1)])).proofs().collect(),
        )
    ) == [(1, leaf, leaf, leaf, [])]


def test_empty_corpus_has_no_root(spark):
    manifest = Manifest.of(make_documents_df(spark, []))
    assert manifest.root is None
    assert manifest.verify(make_documents_df(spark, [])).collect() == []


def test_published_manifest_detects_changed_missing_and_added_rows(
    spark, tmp_path_factory
):
    rows = [document(n, f"s{n % 3}") for n in range(20)]
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    modified_rows = [
        document(0, "s0", "ab"),
        document(1, "s2"),
        *rows[3:],
        document(20),
    ]
    original_source, modified_source = (
        write_source(
            tmp_path_factory.mktemp("corpus"),
            documents=make_documents_table_from_rows(snapshot),
        )
        for snapshot in (rows, modified_rows)
    )
    proofs = reference_proofs(rows, 3)
    expected = [
        (f"s{n}", size, *proofs[7 * n][2:4]) for n, size in enumerate([7, 7, 6])
    ]
    assert (
        sorted(
            map(
                tuple,
                jobs.publish_manifest(spark, original_source, manifest_dir).collect(),
            )
        )
        == expected
    )
    assert sorted(
        values(
            jobs.verify_documents(spark, modified_source, manifest_dir),
            "doc_id",
            "finding",
        )
    ) == [
        (0, "changed"),
        (0, "unlisted"),
        (1, "changed"),
        (1, "unlisted"),
        (2, "missing"),
        (20, "unlisted"),
    ]
