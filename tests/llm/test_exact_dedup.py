"""Tests for radix-based exact deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxtide.llm.exact_dedup import (
    MAX_BUCKET_BYTES,
    group_identical_texts,
    mark_exact_duplicates,
)
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    make_random_text,
    with_clashing_columns,
)

# Texts that end or differ just before, at, and just after a radix digit boundary.
BOUNDARY_TEXTS = [
    "a" * (boundary + offset) + suffix
    for boundary in (64, 512)
    for offset in (-1, 0, 1)
    for suffix in ("", "\0", "é")
]


def assert_duplicates_marked(marked_df, texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    doc_groups = [ids_by_text[text or ""] for text in texts]
    expected = [
        (group[-1], len(group), doc_id == group[-1])
        for doc_id, group in enumerate(doc_groups)
    ]
    assert values(marked_df, "keep_id", "group_size", "kept", by="doc_id") == expected


@given(st.lists(st.sampled_from(["", *BOUNDARY_TEXTS]).map(str.encode)))
def test_radix_partitioning_groups_identical_texts(texts):
    expected = {
        tuple(i for i, other in enumerate(texts) if other == text) for text in texts
    }
    assert sorted(map(tuple, group_identical_texts(texts))) == sorted(expected)


@pytest.mark.parametrize(
    "max_bucket_bytes", [MAX_BUCKET_BYTES, 0], ids=["split in tasks", "split by Spark"]
)
def test_edge_case_texts_are_compared_byte_for_byte(spark, max_bucket_bytes):
    long_text = make_long_text()
    texts = [
        *EDGE_CASE_TEXTS,
        *BOUNDARY_TEXTS,
        *BOUNDARY_TEXTS[::2],
        "One",
        "one ",
        long_text + "a",
        long_text + "b",
        long_text + "a",
    ]
    docs = with_clashing_columns(
        documents(spark, texts), "kept", "prefix", "column_0", "depth", "last"
    )
    marked_df = mark_exact_duplicates(docs, max_bucket_bytes=max_bucket_bytes)
    assert_duplicates_marked(marked_df, texts)
    assert values(marked_df, "text", "prefix", "`a.b c`", by="doc_id") == [
        (text, "extra", "extra") for text in texts
    ]


@pytest.mark.parametrize(
    "max_bucket_bytes", [MAX_BUCKET_BYTES, 0], ids=["split in tasks", "split by Spark"]
)
def test_keeps_one_row_per_text_with_duplicate_and_null_ids(spark, max_bucket_bytes):
    docs = documents(
        spark, ["a", "a", "a", "b", "b", "c", "c"], [7, 7, 3, None, -5, None, None]
    )
    deduped_df = mark_exact_duplicates(docs, max_bucket_bytes=max_bucket_bytes).filter(
        "kept"
    )
    expected = [("a", 7, 7, 3), ("b", -5, -5, 2), ("c", None, None, 2)]
    assert (
        values(deduped_df, "text", "doc_id", "keep_id", "group_size", by="text")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_deduplicates_buckets_spanning_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    texts = random.Random(1).choices([*BOUNDARY_TEXTS[:6], *map(str, range(20))], k=90)
    assert_duplicates_marked(mark_exact_duplicates(documents(session, texts)), texts)


def test_skewed_text_and_shared_prefix_are_spread_across_tasks(spark_at_scale):
    header = make_random_text(1, 150)
    texts = [
        [make_random_text(2, 200), f"{header} {i % 400}", make_random_text(i, 9)][i % 3]
        for i in range(1500)
    ]
    texts += texts[:2]
    marked_df = mark_exact_duplicates(documents(spark_at_scale, texts))
    assert_duplicates_marked(marked_df, texts)
    with_task_df = marked_df.withColumns(
        {"kind": F.col("doc_id") % 3, "task": F.spark_partition_id()}
    )
    row_counts = Counter(values(with_task_df, "kind", "task"))
    assert max(count for (kind, _), count in row_counts.items() if kind > 0) < 300
    # Duplicates of the hot text bypass the shuffle and stay in their input partitions.
    hot_text_tasks = {task for kind, task in row_counts if kind == 0}
    assert len(hot_text_tasks) > 1 and hot_text_tasks.isdisjoint(
        task for kind, task in row_counts if kind > 0
    )
