"""Near-duplicate detection: MinHash LSH candidates, exact similarity verification, and connected components.

Buckets are never expanded into all pairs, regardless of their size:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket member is compared only with the bucket's hub, which connects nearly all similar nodes.
3. If a bucket still spans several components, its outliers (``is_stray``: members outside the hub's component) may have
   additional edges. An exact upper bound on similarity prunes most outliers, such as those that only share a passage.
4. Overlapping unresolved buckets, such as all pages of one template, are grouped and partitioned into blocks of bounded
   size. Each pair of blocks that share a bucket (a *tile*) is compared once, however many bands they share. A tile
   returns no more edges than it has members.

Wide intermediate tables, which benefit from column pruning, are staged as Parquet; narrow ones are checkpointed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxtide.functions.core import alias_columns, record
from rxtide.llm.blocks import sanitize_text, with_kernel_columns
from rxtide.llm.components import connected_components
from rxtide.llm.minhash import MinHash
from rxtide.llm.overlaps import count_overlaps
from rxtide.llm.salting import compute_group_sizes, salted_join
from rxtide.operators.joins import Lookup
from rxtide.workspace import materialize, stage

# Approximate limits on the number of sets and total shingles per block (one side of a tile).
TILE_SETS = 1 << 14
TILE_SHINGLES = 1 << 20


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Shingles are the distinct word 5-grams of a text after lowercasing A-Z; a shorter text is a single shingle. Texts
    with similar shingle sets are connected. ``component_id`` is the smallest ``doc_id`` in the connected component, and
    ``kept`` is true for that document. Long texts are not truncated.

    Texts that are null or contain no words never match. Rows with a null id never match either, and are kept with a
    null component. Duplicate rows get the same result, and different texts with the same id may merge their
    components. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text(text).alias("text")
    )
    summary_schema = "n_shingles bigint, digest binary, buckets array<bigint>, signature array<tinyint>"
    summaries = stage(
        with_kernel_columns(
            texts, F.col("text"), minhash.summarize, summary_schema
        ).drop("text")
    )
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    node_aggs = {
        name: F.any_value(name) for name in ("n_shingles", "buckets", "signature")
    }
    nodes = stage(
        compute_group_sizes(
            summaries.filter(is_eligible), "digest", node=F.min("doc_id"), **node_aggs
        )
    )

    members, buckets = _find_shared_buckets(nodes)
    shingle_sets = stage(
        _build_candidate_shingle_sets(
            texts,
            members,
            _find_candidate_pairs(members, buckets, nodes, minhash),
            minhash,
        )
    )
    components = connected_components(_verify_hub_pairs(shingle_sets, minhash))
    if (
        extra_edges := _find_cross_component_edges(
            _find_unresolved_members(members, buckets, components),
            buckets,
            shingle_sets,
            minhash,
        )
    ) is not None:
        components = connected_components(components.union(extra_edges))

    by_digest = stage(
        _with_component(nodes, components).select("digest", "size", "component")
    )
    clustered = salted_join(
        summaries.filter(is_eligible), by_digest, "digest", spread_by="doc_id"
    )
    component = F.coalesce("component", "doc_id")
    return clustered.unionByName(
        summaries.filter(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), text: str = "text"
) -> DataFrame:
    """Remove near-duplicate rows, preserving all columns. Rows that share an id are all kept if any of them is."""
    keep_flags = (
        find_near_duplicates(docs, minhash, text)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    return Lookup.of(
        keep_flags.filter(~F.col("kept")).select("doc_id"), ["doc_id"]
    ).match(docs, "left_anti")


def _find_shared_buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members and sizes of buckets with at least two nodes. ``popularity`` sums a node's bucket sizes."""
    entries = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = materialize(
        compute_group_sizes(entries, "bucket").filter(F.col("size") > 1)
    )
    members = salted_join(entries, buckets, "bucket", spread_by="node")
    return (
        materialize(
            members.withColumn(
                "popularity", F.sum("size").over(Window.partitionBy("node"))
            )
        ),
        buckets,
    )


def _hub_value(name: str) -> Column:
    """Select a column from the bucket's hub: the member with the highest ``popularity``, likely the original text."""
    return F.min_by(name, F.struct(-F.col("popularity"), "node"))


def _find_candidate_pairs(
    members: DataFrame, buckets: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (node, hub) pairs that share a bucket and meet the minimum signature agreement."""
    hubs = members.groupBy("bucket").agg(_hub_value("node").alias("hub"))
    with_hubs = salted_join(
        members.select("bucket", "node"),
        hubs,
        "bucket",
        spread_by="node",
        sizes=buckets,
    )
    signatures = nodes.select("node", "signature")
    pairs = materialize(
        with_hubs.filter("node != hub")
        .select("node", "hub")
        .distinct()
        .join(signatures, "node")
    )
    joined = salted_join(
        pairs,
        signatures.toDF("hub", "theirs"),
        "hub",
        "node",
        sizes=compute_group_sizes(pairs, "hub"),
    )
    matching_positions = F.array_remove(
        F.zip_with("signature", "theirs", lambda left, right: left == right), False
    )
    return joined.filter(F.size(matching_positions) >= minhash.min_agreement).select(
        "node", "hub"
    )


def _build_candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, pairs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``shingles`` only for nodes that may be compared, since shingle sets are larger than their texts.

    Extra columns let later steps avoid shuffling unneeded sets: ``hubs`` lists the hubs to compare the node with,
    ``size`` counts the pairs in which it is the hub, and ``in_crowd`` flags membership in a bucket of three or more.
    """
    endpoints = F.array(
        record(node=F.col("node"), hub=F.col("hub")),
        record(node=F.col("hub"), hub=F.col("hub")),
    )
    roles = pairs.select(F.inline(endpoints)).unionByName(
        _filter_multi_pair_buckets(members).select("node"), allowMissingColumns=True
    )
    is_hub = F.col("hub") == F.col("node")
    role_aggs = {
        "hubs": F.collect_set(F.when(~is_hub, F.col("hub"))),
        "size": F.count_if(is_hub),
        "in_crowd": F.bool_or(F.col("hub").isNull()),
    }
    candidates = materialize(roles.groupBy("node").agg(*alias_columns(role_aggs)))
    candidate_texts = Lookup.of(candidates.select("node"), ["node"]).match(
        texts.toDF("node", "text"), "left_semi"
    )
    with_roles = candidate_texts.repartition("node").distinct().join(candidates, "node")
    return with_kernel_columns(
        with_roles, F.col("text"), minhash.list_shingles, "shingles array<bigint>"
    ).drop("text")


def _verify_hub_pairs(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
    pairs = shingle_sets.select("node", "shingles", F.explode("hubs").alias("hub"))
    hubs = (
        shingle_sets.filter(F.col("size") > 0)
        .select("node", "shingles", "size")
        .toDF("hub", "theirs", "size")
    )
    overlap = F.array_intersect("shingles", "theirs")
    is_similar = minhash.similar(
        *(
            F.size(shingles).cast("bigint")
            for shingles in (overlap, "shingles", "theirs")
        )
    )
    return (
        salted_join(pairs, hubs, "hub", spread_by="node")
        .filter(is_similar)
        .select("node", "hub")
    )


def _filter_multi_pair_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with more than two nodes, where at least one pair excludes the hub."""
    return members.filter(F.col("size") > 2).drop("size")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_unresolved_members(
    members: DataFrame, buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Return members of multi-pair buckets that still span several components, with ``component`` and ``is_stray``."""
    labeled = materialize(
        _with_component(_filter_multi_pair_buckets(members), components)
    )
    unresolved_buckets = _find_multi_component_groups(
        labeled,
        "bucket",
        hub_component=_hub_value("component"),
        smallest=F.min("n_shingles"),
    )
    unresolved = salted_join(
        labeled, unresolved_buckets, "bucket", spread_by="node", sizes=buckets
    )
    return materialize(
        unresolved.withColumn("is_stray", F.col("component") != F.col("hub_component"))
    )


def _find_cross_component_edges(
    unresolved: DataFrame, buckets: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame | None:
    """Return the cross-component edges missed by the hub comparisons, or None if there are none."""
    if unresolved.isEmpty():
        return None
    nodes = unresolved.groupBy("node").agg(
        F.min("component").alias("component"), F.max("is_stray").alias("is_stray")
    )
    shingle_sets = stage(
        shingle_sets.filter("in_crowd")
        .select("node", "shingles")
        .join(nodes.hint("shuffle_hash"), "node")
    )

    # Upper bound: an outlier shares at most ``foreign`` shingles with a match that has at least ``smallest`` shingles.
    outliers = unresolved.filter("is_stray").join(
        _count_cross_component_shingles(shingle_sets), "node"
    )
    can_match = minhash.similar(
        F.col("foreign"), F.col("n_shingles"), F.greatest("smallest", "foreign")
    )
    candidates = materialize(outliers.filter(can_match).drop("foreign"))
    if candidates.isEmpty():
        return None
    remaining = candidates.unionByName(unresolved.filter(~F.col("is_stray")))
    edges = materialize(
        _compare_in_tiles(
            _assign_blocks(remaining, buckets), buckets, shingle_sets, minhash
        )
    )
    return None if edges.isEmpty() else edges


def _find_multi_component_groups(
    rows: DataFrame, key: str, **extra_aggs: Column
) -> DataFrame:
    """Return the size and any extra aggregates for each group that spans more than one component."""
    return (
        compute_group_sizes(
            rows, key, spans=F.min("component") < F.max("component"), **extra_aggs
        )
        .filter("spans")
        .drop("spans")
    )


def _count_cross_component_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count each outlier's shingles that also occur in an unresolved node of another component."""
    shingles = shingle_sets.withColumn("shingle", F.explode("shingles"))
    shared = materialize(_find_multi_component_groups(shingles, "shingle"))
    matched = salted_join(
        shingles.filter("is_stray").select("shingle", "node"),
        shared,
        "shingle",
        spread_by="node",
    )
    return matched.groupBy("node").agg(F.count("*").alias("foreign"))


def _assign_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each node in an unresolved bucket a ``block``, and list its (bucket, is_stray) entries in ``places``.

    Outliers get separate blocks that sort first, so a few outliers need only one pass over many resolved duplicates.
    """
    unresolved_buckets = _find_multi_component_groups(
        members, "bucket", anchor=F.min("node")
    ).drop("size")
    unresolved = salted_join(
        members, unresolved_buckets, "bucket", spread_by="node", sizes=buckets
    )
    node_aggs = {
        "places": F.collect_list(F.struct("bucket", "is_stray")),
        "anchors": F.collect_set("anchor"),
        "is_settled": ~F.bool_or("is_stray"),
        "load": F.greatest(F.lit(1 / TILE_SETS), F.max("n_shingles") / TILE_SHINGLES),
    }
    nodes = materialize(unresolved.groupBy("node").agg(*alias_columns(node_aggs)))
    bucket_groups = connected_components(nodes.select("node", F.explode("anchors")))
    nodes = materialize(
        _with_component(nodes, bucket_groups).withColumn(
            "side", F.struct("is_settled", "component")
        )
    )
    block_counts = materialize(
        compute_group_sizes(nodes, "side", n_blocks=F.ceil(F.sum("load")))
    )
    block = record(
        side=F.col("side"), number=F.pmod(F.xxhash64("node"), "n_blocks")
    ).alias("block")
    return materialize(
        salted_join(nodes, block_counts, "side", spread_by="node").select(
            "node", block, "places"
        )
    )


def _compare_in_tiles(
    blocks: DataFrame, buckets: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Replicate shingle sets to their tiles and return the edges found in each tile.

    A node is compared with every block that has a node in the same bucket, provided either node is an outlier there.
    """
    memberships = blocks.select("node", "block", F.inline("places"))
    block = F.col("block")
    is_outlier = F.col("is_stray")
    bucket_aggs = {
        "all_blocks": F.collect_set(block),
        "stray_blocks": F.collect_set(F.when(is_outlier, block)),
    }
    joined = salted_join(
        memberships,
        memberships.groupBy("bucket").agg(*alias_columns(bucket_aggs)),
        "bucket",
        spread_by="node",
        sizes=buckets,
    )
    other_block = F.explode(
        F.when(is_outlier, F.col("all_blocks")).otherwise(F.col("stray_blocks"))
    ).alias("other")
    assignments = joined.select("node", block, other_block).distinct()

    row = F.least(block, "other")
    column = F.greatest(block, "other")
    tile_cols = {
        "row": row,
        "column": column,
        "probes": block == row,
        "targets": block == column,
    }
    tile_inputs = shingle_sets.join(assignments.hint("shuffle_hash"), "node").select(
        "component", "shingles", *alias_columns(tile_cols)
    )
    tiles = tile_inputs.groupBy("row", "column")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, minhash), "node bigint, component bigint"
    )


def _link_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a spanning forest of the similarity edges between a tile's probe and target components."""
    shingle_sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy().copy()
    edges = []
    probes, targets = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("probes", "targets")
    )
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    target_sizes = sizes[targets]
    for probe, overlaps in zip(probes, count_overlaps(shingle_sets, probes, targets)):
        matched = components[
            targets[minhash.similar(overlaps, sizes[probe], target_sizes)]
        ]
        if len(to_merge := np.unique(matched[matched != components[probe]])):
            edges += [(components[probe], other) for other in to_merge]
            components[np.isin(components, to_merge)] = components[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "component"]
    )
