"""Tests for near-duplicate detection and connected components against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxtide.llm import near_dedup
from rxtide.llm.components import connected_components
from rxtide.llm.minhash import MinHash
from rxtide.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rxtide.llm.overlaps import count_overlaps
from rxtide.llm.salting import compute_group_sizes, salted_join
from tests.helpers import values
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    with_clashing_columns,
    words_of,
)


def make_word_sequence(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def shingles(text):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups.update(dict.fromkeys(groups[dst], groups[src]))
    return {node: min(group) for node, group in groups.items()}


def assert_near_duplicates_grouped(grouped_df, texts):
    shingle_ids = {}
    sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text)
        }
        for text in texts
    ]
    pairs = combinations([i for i, shingle_set in enumerate(sets) if shingle_set], 2)
    overlaps = ((left, right, len(sets[left] & sets[right])) for left, right in pairs)
    edges = [
        (left, right)
        for left, right, n in overlaps
        if 100 * n >= 75 * (len(sets[left]) + len(sets[right]) - n)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    expected = [
        (len(shingle_set), components[i], components[i] == i)
        for i, shingle_set in enumerate(sets)
    ]
    assert (
        values(grouped_df, "n_shingles", "component_id", "kept", by="doc_id")
        == expected
    )


def test_handles_edge_cases_exact_threshold_and_transitive_matches(spark):
    long_text = make_long_text()
    boundary = [
        make_word_sequence(0, 79),
        make_word_sequence(0, 104),
        make_word_sequence(200, 278),
        make_word_sequence(200, 304),
    ]
    chain = [
        make_word_sequence(1000 + 10 * step, 1104 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE\n",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        *boundary,
        *chain,
        long_text,
        f"{long_text} end",
    ]
    docs = with_clashing_columns(documents(spark, texts), "kept", "component", "digest")
    assert_near_duplicates_grouped(find_near_duplicates(docs), texts)


def test_finds_all_matches_in_skewed_buckets(spark_at_scale, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_SETS", 16)
    rng = random.Random(5)

    def make_variant(variant_id):
        words = make_word_sequence(0, 120).split()
        for i in rng.sample(range(0, 120, 10), rng.randint(2, 6)):
            words[i] = rng.choice(["this", "that", f"own{variant_id}"])
        return " ".join(words)

    shared_prefix_texts = [
        f"{make_word_sequence(500, 560)} {make_word_sequence(1000 * n, 1000 * n + rng.randint(5, 40))}"
        for n in range(1, 150)
    ]
    texts = [
        *map(make_variant, range(250)),
        *shared_prefix_texts,
        *[make_word_sequence(700, 730)] * 200,
    ]
    rng.shuffle(texts)
    assert_near_duplicates_grouped(
        find_near_duplicates(documents(spark_at_scale, texts)), texts
    )


def test_groups_templated_pages_with_at_most_two_tiles_per_page(spark, monkeypatch):
    tile_row_count = spark.sparkContext.accumulator(0)
    link_tile = near_dedup._link_tile
    rng = random.Random(8)
    monkeypatch.setattr(
        near_dedup,
        "_link_tile",
        lambda tile, *args: tile_row_count.add(len(tile)) or link_tile(tile, *args),
    )

    def make_page():
        words = make_word_sequence(0, 200).split()
        for i in rng.sample(range(200), 6):
            words[i] = f"other{rng.randrange(20)}"
        return " ".join(words)

    texts = [make_page() for _ in range(2000)]
    assert_near_duplicates_grouped(find_near_duplicates(documents(spark, texts)), texts)
    assert 1000 < tile_row_count.value <= 2 * len(texts)


def test_overlap_counts_match_pairwise_intersections():
    rng = random.Random(4)
    sets = [
        set(),
        *(
            {*rng.sample(range(30), 20), *rng.sample(range(900), rng.randrange(40))}
            for _ in range(199)
        ),
    ]
    arrow_sets = pa.array(map(list, sets), pa.list_(pa.int64()))
    for probes, targets in (
        (range(200), range(200)),
        (range(90), range(90, 200)),
        (range(3), ()),
    ):
        actual = count_overlaps(
            arrow_sets, np.array(probes, int), np.array(targets, int)
        )
        assert list(map(list, actual)) == [
            [len(sets[probe] & sets[target]) for target in targets] for probe in probes
        ]


def test_finds_matches_between_non_hub_documents(spark):
    single_band_minhash = MinHash(bands=1, band_size=1)
    variants = [
        f"{make_word_sequence(0, 50)} {make_word_sequence(100 * n, 100 * n + 30)}{suffix}"
        for n in range(1, 12)
        for suffix in ("", " x")
    ]
    buckets = single_band_minhash.summarize(
        pa.array([make_word_sequence(0, 50), *variants])
    )["buckets"].to_pylist()
    texts = [
        text for text, bucket in zip(variants, buckets[1:]) if bucket == buckets[0]
    ]
    assert len(texts) >= 6
    assert_near_duplicates_grouped(
        find_near_duplicates(documents(spark, texts), single_band_minhash), texts
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    texts = [
        make_word_sequence(0, 50),
        make_word_sequence(0, 50),
        make_word_sequence(0, 51),
        make_word_sequence(0, 51),
        make_word_sequence(0, 50),
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [-4, -4, 9, 9, None, 2]), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", by="doc_id") == [None, -4, -4, 2]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_estimates_jaccard_and_lsh_finds_pairs_at_threshold():
    minhash = MinHash()
    texts = pa.array(
        [
            make_word_sequence(200 * pair, 200 * pair + size)
            for pair in range(500)
            for size in (79, 104)
        ]
    )
    signatures = minhash.signatures(minhash.shingle_sets(texts))
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (agreement.mean(), agreement.var()) == (
        pytest.approx(96, abs=1),
        pytest.approx(24, abs=5),
    )
    assert agreement.min() >= minhash.min_agreement > minhash.n_hashes / 3
    buckets = np.array(minhash.summarize(texts)["buckets"].to_pylist())
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert len(np.unique(buckets[::2])) == buckets[::2].size


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(-20, 20), 40)
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)
    ]
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        *random_edges,
        (50, 50),
        *random_edges[:5],
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a bigint, b bigint")
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected_non_roots = sorted(
        (node, component) for node, component in expected.items() if node != component
    )
    assert values(components_df, "node", "component", by="node") == expected_non_roots


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(6000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined = salted_join(
        skewed_df, compute_group_sizes(skewed_df, "key"), "key", spread_by="id"
    )
    joined = joined.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.size) for row in joined) == [
        (n, 1 if n % 3 else 2000) for n in range(6000)
    ]
    assert len({row.task for row in joined if row.key == -1}) > 4
