"""Merkle trees stored as tables using nested interval encoding.

Leaves are ranked consecutively from 0 across all trees. Each node stores the half-open range of ranks that it covers,
``[lo, hi)``, and its tree's range, ``[tree_lo, tree_hi)``. There are no pointers: a node's ancestors are the nodes
whose intervals contain its own, and its siblings cover the rest of its parent's interval.

Trees are built and traversed one *tier* (several consecutive levels) at a time. A *tile* is the subtree within a tier
rooted at one of its top nodes. No group or join key covers more than one tile, however skewed the tree sizes are.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxtide.functions.core import ColumnLike, column, evaluate_once, fill_null, record
from rxtide.workspace import stage

TILE_NODES = 1024
TREE_COLUMNS = ("tree_lo", "tree_hi")
NODE_COLUMNS = ("lo", "hi", "digest")


@dataclass(frozen=True, eq=False)
class Forest:
    """Merkle trees stored as materialized ``leaves`` and ``parents``, which have a 1-based ``level`` and ``children``.

    Each group of ``fanout`` consecutive nodes, including a shorter final group, gets a parent until one root remains.
    A parent's digest is the SHA-256 of its children's concatenated hex digests. A single leaf is its own root.
    """

    leaves: DataFrame
    parents: DataFrame
    fanout: int
    height: int

    @classmethod
    def grow(cls, leaves_df: DataFrame, fanout: int) -> "Forest":
        """Build trees bottom-up from materialized leaves that have at least ``NODE_COLUMNS`` and ``TREE_COLUMNS``."""
        if not 2 <= fanout <= TILE_NODES:
            raise ValueError(
                f"The fanout must be from 2 to {TILE_NODES}, not {fanout}."
            )
        max_leaves = leaves_df.agg(F.max(_tree_size())).first()[0] or 0
        height = next(level for level in count(1) if fanout**level >= max_leaves)
        nodes_df, tier_dfs = leaves_df, []
        for levels in _group_levels_into_tiers(fanout, height):
            tier_dfs.append(stage(_build_tier(nodes_df, levels, fanout)))
            nodes_df = tier_dfs[-1].filter(F.col("level") == levels[-1])
        return cls(leaves_df, reduce(DataFrame.union, tier_dfs), fanout, height)

    def roots(self) -> DataFrame:
        """Return the root ``digest`` of each tree, keyed by ``TREE_COLUMNS``."""
        nodes_df = self.leaves.select(*TREE_COLUMNS, *NODE_COLUMNS).union(
            self.parents.select(*TREE_COLUMNS, *NODE_COLUMNS)
        )
        return nodes_df.filter(F.col("hi") - F.col("lo") == _tree_size()).select(
            *TREE_COLUMNS, "digest"
        )

    def with_paths(self, leaves_df: DataFrame) -> DataFrame:
        """Add each leaf's Merkle proof as ``path``: the sibling digests ``before`` and ``after`` its node per level.

        Accepts any subset of the leaves, without duplicates. Only the lowest tier is traversed per leaf; leaves in the
        same tile share the rest of the path.
        """
        *upper_tiers, lowest_tier = reversed(
            _group_levels_into_tiers(self.fanout, self.height)
        )
        upper_paths_df = None
        for levels in upper_tiers:
            base_nodes_df = self.parents.filter(F.col("level") == levels[0] - 1).select(
                "tree_lo", "lo"
            )
            upper_paths_df = self._climb(base_nodes_df, levels, upper_paths_df)
        return self._climb(leaves_df, lowest_tier, upper_paths_df)

    def _climb(
        self, nodes_df: DataFrame, levels: range, upper_paths_df: DataFrame | None
    ) -> DataFrame:
        """Add each node's path through ``levels``, followed by its tile root's path from ``upper_paths_df``."""
        rank = F.col("rank")
        level = F.col("level")
        children = F.col("children")
        node_levels_df = nodes_df.select(
            _tile_start(self.fanout ** levels[-1]).alias("tile"),
            F.col("lo").alias("rank"),
            F.struct("*").alias("node"),
            F.explode(F.lit(list(levels))).alias("level"),
        )
        # Keep each node's payload on only one of its exploded rows.
        node_levels_df = node_levels_df.withColumn(
            "node", F.when(level == levels[0], F.col("node"))
        )
        left_digests = F.filter(children, lambda child: child["hi"] <= rank)["digest"]
        right_digests = F.filter(children, lambda child: child["lo"] > rank)["digest"]
        step = F.when(
            children.isNotNull(),
            record(
                level=level, siblings=record(before=left_digests, after=right_digests)
            ),
        )
        path = F.sort_array(F.collect_list("step"))["siblings"]
        paths_df = (
            self._with_ancestors(node_levels_df, levels)
            .select("tile", "rank", "node", step.alias("step"))
            .repartition("tile")
            .groupBy("tile", "rank")
            .agg(F.any_value("node", True).alias("node"), path.alias("path"))
        )
        if upper_paths_df is not None:
            paths_df = paths_df.join(
                upper_paths_df.select("lo", "path").toDF("tile", "rest"), "tile", "left"
            )
            paths_df = paths_df.withColumn(
                "path", F.concat("path", fill_null("rest", F.array()))
            )
        return paths_df.select("node.*", "path")

    def _with_ancestors(self, node_levels_df: DataFrame, levels: range) -> DataFrame:
        """Left join each row to the ancestor at its ``level`` whose interval contains ``rank``, adding ``children``.

        This is a bucketed range join, with buckets as wide as a full node at each level. A node spans at most two
        buckets, and each bucket holds only a few nodes, since any tree reaching that level fills a fair share of one.
        """
        bucket_width = F.lit([self.fanout**level for level in range(levels.stop)])[
            F.col("level")
        ]
        bucket = F.explode(
            F.sequence(
                _integer_divide("lo", bucket_width),
                _integer_divide(F.col("hi") - 1, bucket_width),
            )
        )
        ancestors_df = self.parents.filter(
            F.col("level").between(levels[0], levels[-1])
        )
        ancestors_df = ancestors_df.select(
            "lo",
            "hi",
            "children",
            F.col("level").alias("at_level"),
            bucket.alias("bucket"),
        )
        same_bucket = (F.col("at_level") == F.col("level")) & (
            F.col("bucket") == _integer_divide("rank", bucket_width)
        )
        contains_rank = (F.col("lo") <= F.col("rank")) & (F.col("rank") < F.col("hi"))
        return node_levels_df.join(
            ancestors_df.hint("merge"), same_bucket & contains_rank, "left"
        )


def hash_digests(digests: Column) -> Column:
    """Concatenate an array of strings and return its SHA-256 digest."""
    return F.sha2(F.array_join(digests, ""), 256)


def fold(leaf: ColumnLike, path: ColumnLike) -> Column:
    """Compute the root digest from a leaf digest and its Merkle path. Returns null for a null leaf."""

    def hash_with_siblings(digest: Column, siblings: Column) -> Column:
        return hash_digests(
            F.concat(siblings["before"], F.array(digest), siblings["after"])
        )

    return F.when(column(leaf).isNotNull(), F.aggregate(path, leaf, hash_with_siblings))


def flatten_path_digests(path: ColumnLike) -> Column:
    """Flatten a Merkle path into an array of digests, ordered by level and then left to right."""
    return F.flatten(
        F.transform(
            path, lambda siblings: F.concat(siblings["before"], siblings["after"])
        )
    )


def _group_levels_into_tiers(fanout: int, height: int) -> list[range]:
    tier_depth = next(
        n_levels for n_levels in count(1) if fanout ** (n_levels + 1) > TILE_NODES
    )
    return [
        range(start, min(start + tier_depth, height + 1))
        for start in range(1, height + 1, tier_depth)
    ]


def _build_tier(nodes_df: DataFrame, levels: range, fanout: int) -> DataFrame:
    """Build the parents at all ``levels`` from the nodes just below, collecting each tile into a row in one shuffle."""

    def tree_has_level(level: int) -> Column:
        return _tree_size() > fanout ** (level - 1)

    sorted_nodes = F.sort_array(F.collect_list(F.struct(*NODE_COLUMNS))).alias(
        f"level_{levels[0] - 1}"
    )
    tiles_df = (
        nodes_df.filter(tree_has_level(levels[0]))
        .groupBy(*TREE_COLUMNS, _tile_start(fanout ** levels[-1]).alias("tile"))
        .agg(sorted_nodes)
    )
    for level in levels:
        parents = _build_parent_nodes(F.col(f"level_{level - 1}"), level, fanout)
        tiles_df = tiles_df.withColumn(
            f"level_{level}", evaluate_once(F.when(tree_has_level(level), parents))
        )
    parents_by_level = F.array_compact(F.array(*[f"level_{level}" for level in levels]))
    return tiles_df.select(*TREE_COLUMNS, F.inline(F.flatten(parents_by_level)))


def _build_parent_nodes(nodes: Column, level: int, fanout: int) -> Column:
    def slice_children(start: Column) -> Column:
        indices = F.sequence(start, F.least(start + fanout, F.size(nodes)) - 1)
        return F.transform(
            indices,
            lambda index: record(**{name: nodes[index][name] for name in NODE_COLUMNS}),
        )

    def build_parent(children: Column) -> Column:
        lo = F.array_min(children["lo"])
        hi = F.array_max(children["hi"])
        return record(
            level=level,
            lo=lo,
            hi=hi,
            digest=hash_digests(children["digest"]),
            children=children,
        )

    starts = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout))
    return F.transform(F.transform(starts, slice_children), build_parent)


def _tree_size() -> Column:
    return F.col("tree_hi") - F.col("tree_lo")


def _tile_start(n_leaves: int) -> Column:
    """Return the ``lo`` of a node's tile root, where a full tile covers ``n_leaves`` leaves."""
    return F.col("lo") - (F.col("lo") - F.col("tree_lo")) % n_leaves


def _integer_divide(value: ColumnLike, divisor: Column) -> Column:
    return F.call_function("div", column(value), divisor)
