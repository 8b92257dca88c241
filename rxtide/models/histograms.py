"""Histogram-based regression trees for large tables, grown level by level.

Rows are binned once, to one byte per feature. Each level of all trees then takes one job: tasks aggregate their rows by
tree, node and bin, the partial histograms are shuffled by tree, and only the best splits are collected. Only the
smaller of two siblings is aggregated; the other is derived by subtraction from the parent. No state is stored per row
and tree: node assignments are recomputed in every pass, and bootstrap weights are derived from the row id, so they do
not depend on partitioning.

Histogram updates dominate the cost. Several features therefore share a *grid*, a joint histogram with one cell per
combination of their bins, which is marginalized when the task ends. The fewer nodes a level has, the more features fit
in a grid. When a task has many rows per distinct node of a forest, ``rxtide.models.regions`` aggregates them for all
trees at once.

A row count and a label sum are stored as the real and imaginary parts of one complex number.
"""

import math
import sys
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.functions.stats import SEED, random_key
from rxtide.models.regions import Regions, drawn_sums
from rxtide.operators.cleaning import sample_rows
from rxtide.schema import LABEL

# Pickle this module by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, bin edges are quantiles of a sample. All rows are still binned and aggregated.
BINS = 32
EDGE_SAMPLE_ROWS = 10_000
# A split (cut) is encoded as ``feature * BINS + bin`` and sends rows above that bin right. This leaf marker sends none.
NO_CUT = BINS - 1
MAX_DEPTH = 14
BLOCK_ROWS = 60_000
# Number of nodes whose row bitmasks for one block fit in the CPU cache.
CACHED_NODES = 16
MAX_TASK_ROWS = 4_000_000
TASK_HISTOGRAM_CELLS = 1 << 24
COLLECTED_HISTOGRAM_CELLS = 1 << 22
TREES_PER_REDUCER = 25
RECENT_TREES = 4
MAX_BOOTSTRAP_WEIGHT = 8
SUM_BITS = 37
# This many rows sum exactly in a double for any bootstrap weights, with the count packed above the low ``SUM_BITS``.
MAX_EXACT_ROWS = (1 << (53 - SUM_BITS)) // MAX_BOOTSTRAP_WEIGHT - 1
# Processing a region costs about as much as routing this many rows through one tree.
ROWS_PER_REGION = 2500
# Blocks are concatenated until they hold this many binned values, to amortize the per-region overhead.
JOINED_BINS = 24_000_000
# From this depth on, a region's rows are so scattered that sorting the rows first pays off.
UNORDERED_LEVELS = 5
# A row's cell indices for this many grids are packed into the 16-bit lanes of one word, to fetch and offset together.
LANES = 4
LANE_BROADCAST_MULTIPLIER = np.uint64(0x0001_0001_0001_0001)
GRID_CELLS = (1 << 16) // LANES
PARENT = -1

Block = tuple[np.ndarray, np.ndarray, np.ndarray]
PackedHistograms = tuple[np.ndarray, np.ndarray]


class TreeLevel(NamedTuple):
    """The split, variance reduction, and left and right totals (count and label sum) of each node in a level.

    In a level of ``n`` nodes, node ``i`` has children ``i`` and ``n + i`` in the next level.
    """

    cuts: np.ndarray
    gains: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @property
    def left_is_smaller(self) -> np.ndarray:
        return self.left.real < self.right.real


Tree = list[TreeLevel]


class HistogramLayout:
    """Memory layout of the histograms for ``width`` nodes, given each feature's bin count in ``sizes``.

    Grids that fit 16-bit lanes share a *table* of cells. On very wide levels, each grid has its own table.
    """

    def __init__(self, sizes: Sequence[int], width: int) -> None:
        self.sizes, self.width, grids = sizes, width, []
        for feature in sorted(range(len(sizes)), key=lambda feature: -sizes[feature]):
            first_fit = next(
                (grid for grid in grids if self._size([*grid, feature]) <= GRID_CELLS),
                None,
            )
            if first_fit is None:
                grids.append([feature])
            else:
                first_fit.append(feature)
        n_lanes = LANES if max(map(self._size, grids)) <= GRID_CELLS else 1
        self.lane = np.uint16 if n_lanes > 1 else np.uint64
        self.tables = [
            grids[start : start + n_lanes] for start in range(0, len(grids), n_lanes)
        ]

    def empty(self, kind: type) -> list[np.ndarray]:
        return [np.zeros(sum(map(self._size, grids)), kind) for grids in self.tables]

    def words(self, bins: np.ndarray) -> np.ndarray:
        """Return the cell indices for node 0, packed into one word per table and row."""
        words = np.zeros((len(self.tables), bins.shape[1], 1), np.uint64)
        for lanes, grids in zip(words.view(self.lane), self.tables):
            for lane, (grid, start) in enumerate(zip(grids, self._starts(grids))):
                cell_indices = bins[grid[0]].astype(self.lane)
                for feature in grid[1:]:
                    cell_indices *= self.sizes[feature]
                    cell_indices += bins[feature]
                lanes[:, lane] = cell_indices * self.width + start
        return words[:, :, 0]

    def add(
        self,
        tables: Sequence[np.ndarray],
        words: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        """Accumulate the ``totals`` of the selected ``rows`` into the cells of their ``nodes``, in place."""
        if self.lane is np.uint64:
            for table, table_words in zip(tables, words):
                np.add.at(
                    table, (table_words.take(rows) + nodes).view(np.int64), totals
                )
            return
        node_offsets = nodes * LANE_BROADCAST_MULTIPLIER
        lane_totals = totals.repeat(LANES)
        for table, table_words, grids in zip(tables, words, self.tables):
            cell_indices = (table_words.take(rows, mode="clip") + node_offsets).view(
                self.lane
            )
            if len(grids) == LANES:
                np.add.at(table, cell_indices.astype(np.intp), lane_totals)
            else:
                for lane in range(len(grids)):
                    np.add.at(table, cell_indices[lane::LANES].astype(np.intp), totals)

    def histograms(self, tables: Sequence[np.ndarray]) -> np.ndarray:
        """Marginalize the grids into totals indexed by feature, bin and node."""
        marginals = np.zeros((len(self.sizes), BINS, self.width), tables[0].dtype)
        for table, grids in zip(tables, self.tables):
            for grid, cells in zip(grids, np.split(table, self._starts(grids)[1:])):
                for feature in grid:
                    cells = cells.reshape(self.sizes[feature], -1, self.width)
                    marginals[feature, : len(cells)], cells = np.einsum(
                        "ijk->ik", cells
                    ), cells.sum(axis=0)
        return marginals if np.iscomplexobj(marginals) else _as_complex(marginals)

    def _size(self, grid: Sequence[int]) -> int:
        return self.width * math.prod(self.sizes[feature] for feature in grid)

    def _starts(self, grids: Sequence[Sequence[int]]) -> list[int]:
        return list(accumulate(map(self._size, grids[:-1]), initial=0))


@dataclass(frozen=True, eq=False)
class BinnedRows:
    """Cached ``blocks`` of bins, labels and random keys, with the upper bin ``edges`` of each feature."""

    blocks: RDD
    edges: np.ndarray

    def forest(self, trees: int, depth: int) -> list[Tree]:
        """Fit a forest, training each tree on a bootstrap sample of all rows."""
        batch_size = max(
            1, TASK_HISTOGRAM_CELLS // (self.edges.size << max(depth - 2, 0))
        )
        batches = [
            range(start, min(start + batch_size, trees))
            for start in range(0, trees, batch_size)
        ]
        return [
            tree
            for tree_ids in batches
            for tree in self._grow(tree_ids, depth, bootstrap=True)
        ]

    def boosted(self, weights: Sequence[float], depth: int) -> list[Tree]:
        """Fit one boosted tree per weight: the first to the labels, the rest to the negative squared-error gradient.

        Every few rounds, the predictions of finished trees are subtracted from the cached labels so that later passes
        need not re-evaluate them. The passes are many and short, so these residual blocks are cached uncompressed.
        """
        trees, recent_trees, datasets = [], [], [self]
        try:
            for weight in weights:
                if len(recent_trees) > RECENT_TREES:
                    blocks = datasets[-1].blocks.map(
                        partial(_to_residual_block, recent_trees[:-1])
                    )
                    datasets.append(
                        BinnedRows(
                            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
                            self.edges,
                        )
                    )
                    recent_trees = recent_trees[-1:]
                trees.append(datasets[-1]._grow_one(depth, recent_trees))
                recent_trees = [*recent_trees, (weight, trees[-1])]
                if len(datasets) > 1:
                    datasets.pop(0).blocks.unpersist()
        finally:
            for dataset in datasets:
                dataset.blocks.unpersist()
        return trees

    def _grow_one(self, depth: int, earlier: Sequence[tuple[float, Tree]]) -> Tree:
        """Grow one tree. If the partial histograms are few and small, collect them to avoid a shuffle per level."""
        if (
            self.blocks.getNumPartitions() * (self.edges.size << depth)
            > COLLECTED_HISTOGRAM_CELLS
        ):
            return self._grow([0], depth, earlier=earlier)[0]
        tree, histograms = [], None
        for _ in range(depth):
            smaller_child = sum(
                _unpack_histograms(packed)
                for _, packed in self._sums({0: tree}, False, earlier).collect()
            )
            histograms = _derive_level_histograms(tree, smaller_child, histograms)
            tree = [*tree, _find_best_splits(histograms)]
        return tree

    def _sums(
        self,
        trees: Mapping[int, Tree],
        bootstrap: bool,
        earlier: Sequence[tuple[float, Tree]],
    ) -> RDD:
        n_levels = max(map(len, trees.values()))
        layout = HistogramLayout(
            (np.isfinite(self.edges).sum(axis=1) + 1).tolist(),
            1 << max(n_levels - 1, 0),
        )
        if bootstrap:
            return self.blocks.mapPartitionsWithIndex(
                partial(_build_forest_histograms, layout, trees)
            )
        return self.blocks.mapPartitionsWithIndex(
            partial(_build_block_histograms, layout, trees, bootstrap, earlier)
        )

    def _grow(
        self,
        numbers: Sequence[int],
        depth: int,
        bootstrap: bool = False,
        earlier: Sequence[tuple[float, Tree]] = (),
    ) -> list[Tree]:
        trees, cached_rdds = {tree_id: [] for tree_id in numbers}, []
        n_reducers = max(
            min(len(trees), self.blocks.getNumPartitions()),
            math.ceil(len(trees) / TREES_PER_REDUCER),
        )
        try:
            for _ in range(depth):
                sums = self._sums(trees, bootstrap, earlier)
                if cached_rdds:
                    sums = sums.union(
                        cached_rdds[-1].map(
                            lambda entry: ((entry[0], PARENT), entry[2])
                        )
                    )
                by_tree = sums.repartitionAndSortWithinPartitions(
                    n_reducers, itemgetter(0)
                )
                cached_rdds.append(
                    by_tree.mapPartitions(
                        partial(_grow_next_levels, trees, depth)
                    ).persist(StorageLevel.DISK_ONLY)
                )
                best_splits = dict(cached_rdds[-1].map(itemgetter(0, 1)).collect())
                trees = {
                    tree_id: [*tree, TreeLevel(*best_splits[tree_id])]
                    for tree_id, tree in trees.items()
                }
                by_tree.cleanShuffleDependencies()
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return list(trees.values())


@contextmanager
def binned(
    rows: DataFrame, columns: Sequence[str], count: int, cores: int
) -> Iterator[BinnedRows]:
    """Bin ``count`` labelled rows, partition them for the given ``cores``, and cache them until the context exits.

    Repartitioning evenly requires a shuffle, which writes a copy to disk. With several partitions per core, as when
    fits run concurrently, coalescing is balanced enough and avoids that write.
    """
    feature_cols = [F.col(name).cast("double") for name in columns]
    sample = (
        sample_rows(rows, EDGE_SAMPLE_ROWS, count=count).select(*feature_cols).toArrow()
    )
    edges = np.array(
        [_compute_bin_edges(column.to_numpy()) for column in sample.columns]
    )
    n_partitions = min(
        math.ceil(count / BLOCK_ROWS),
        cores * math.ceil(count / (cores * MAX_TASK_ROWS)),
    )

    def add_round_robin_keys(
        partition_id: int, blocks: Iterable[Block]
    ) -> Iterator[tuple[tuple[int, int], Block]]:
        return (
            ((partition_id + index, partition_id), block)
            for index, block in enumerate(blocks)
        )

    keyed_df = rows.select(
        *feature_cols, F.col(LABEL).cast("double"), random_key("bootstrap")
    )
    packed_df = keyed_df.mapInArrow(
        partial(_bin_batches, edges), "bins binary, labels binary, keys binary"
    )
    blocks = packed_df.rdd.map(_as_block)
    if blocks.getNumPartitions() >= 2 * cores:
        repartitioned = blocks.coalesce(n_partitions)
    else:
        repartitioned = (
            blocks.mapPartitionsWithIndex(add_round_robin_keys)
            .repartitionAndSortWithinPartitions(n_partitions, itemgetter(0))
            .values()
        )
    blocks = repartitioned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield BinnedRows(blocks, edges)
    finally:
        blocks.unpersist()
        repartitioned.cleanShuffleDependencies()


def mean_from_totals(totals: np.ndarray) -> np.ndarray:
    """Divide label sums by row counts, returning 0 where there are no rows."""
    return totals.imag / np.maximum(totals.real, 1)


def leaf_means(tree: Tree) -> np.ndarray:
    return mean_from_totals(np.concatenate([tree[-1].left, tree[-1].right]))


def predict_forest(
    edges: np.ndarray,
    cuts: np.ndarray,
    outputs: np.ndarray,
    features: Sequence[np.ndarray],
) -> np.ndarray:
    """Average the trees' predictions. ``cuts`` (in level order) and the leaf ``outputs`` have one row per tree."""
    n_rows = len(features[0])
    level_offsets = (1 << np.arange(1, cuts.shape[1].bit_length())) - 1
    split_masks = _build_split_bitmasks(_assign_bins(edges, features), cuts)
    leaf_ids = (
        _assign_rows_to_nodes(np.split(tree_cuts, level_offsets), split_masks, n_rows)[
            0
        ]
        for tree_cuts in cuts
    )
    return sum(
        leaf_values.take(nodes) for leaf_values, nodes in zip(outputs, leaf_ids)
    ) / len(outputs)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values as edges: all of them if few, otherwise those near the quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    edges = (values[:-1] + values[1:]) / 2
    if len(values) > BINS:
        midranks = np.cumsum(counts)[:-1] + counts[1:] / 2
        edge_indices = [-1]
        for quantile in range(1, BINS):
            edge_indices.append(
                max(
                    edge_indices[-1] + 1,
                    np.searchsorted(midranks, len(sample) * quantile / BINS, "right"),
                )
            )
        edges = edges[[index for index in edge_indices[1:] if index < len(edges)]]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _assign_bins(edges: np.ndarray, features: Sequence[np.ndarray]) -> np.ndarray:
    bins = np.zeros((len(features), len(features[0])), np.uint8)
    for feature, edge in zip(*np.nonzero(np.isfinite(edges))):
        bins[feature] += (features[feature] > edges[feature, edge]).view(np.uint8)
    return bins


def _bin_batches(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        *features, labels, keys = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        if not all(np.isfinite(values).all() for values in (*features, labels)):
            raise ValueError("Trees need a finite number for every input and label.")
        arrays = {
            "bins": _assign_bins(edges, features),
            "labels": labels,
            "keys": keys.astype(np.uint32),
        }
        return pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield build_block(buffered)
            buffered = []
    if any(map(len, buffered)):
        yield build_block(buffered)


def _as_block(parts: Sequence[bytes]) -> Block:
    """Deserialize bins (by feature and row), labels and keys. Labels are downcast to int16 when that is lossless."""
    bins, labels, keys = map(np.frombuffer, parts, (np.uint8, np.float64, np.uint32))
    downcast = labels.clip(-(2**15), 2**15 - 1).astype(np.int16)
    return (
        bins.reshape(-1, len(labels)),
        downcast if np.array_equal(downcast, labels) else labels,
        keys,
    )


def _build_forest_histograms(
    grids: HistogramLayout,
    trees: Mapping[int, Tree],
    task: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[tuple[int, int], PackedHistograms]]:
    """Build the bootstrap histograms of ``_build_block_histograms`` by region, while that is both faster and exact.

    Any remaining blocks fall back to per-tree aggregation and yield a separate entry per tree.
    """
    cuts = [
        np.array([level.cuts for level in levels]) for levels in zip(*trees.values())
    ]
    right_is_smaller = np.array(
        [~tree[-1].left_is_smaller if tree else [False] for tree in trees.values()]
    )
    regions = Regions(cuts, right_is_smaller, len(grids.sizes), BINS)
    blocks = iter(blocks)
    sums = None
    count, abs_label_sum = 0, 0.0
    while batch := _next_blocks(blocks):
        labels = np.concatenate([labels for _, labels, _ in batch], dtype=float)
        count = count + len(labels)
        abs_label_sum = abs_label_sum + np.abs(labels).sum()
        is_packable = _fits_packed_integer(count, abs_label_sum) and np.array_equal(
            labels, np.rint(labels)
        )
        if not is_packable or count * len(trees) < ROWS_PER_REGION * regions.count:
            break
        if sums is None:
            sums = np.zeros((len(trees), grids.width, len(grids.sizes), BINS), np.int64)
        _accumulate_region_sums(
            sums,
            regions,
            list(trees),
            _concat_blocks(batch, [level[0] for level in cuts[:-1]]),
        )
    if sums is not None:
        for index, tree_id in enumerate(trees):
            yield (tree_id, task), _pack_histograms(
                _as_complex(sums[index].transpose(1, 2, 0).ravel())
            )
    if batch:
        del sums
        yield from _build_block_histograms(
            grids, trees, True, (), task, chain(batch, blocks)
        )


def _next_blocks(blocks: Iterator[Block]) -> list[Block]:
    batch, size = [], 0
    while size < JOINED_BINS and (block := next(blocks, None)):
        batch.append(block)
        size += block[0].size
    return batch


def _concat_blocks(
    blocks: Sequence[Block], cuts_by_level: Sequence[np.ndarray]
) -> Block:
    """Concatenate blocks. For deep trees, sort rows by one tree's nodes, which improves locality for the others too."""
    arrays = (np.concatenate(chunks, axis=-1) for chunks in zip(*blocks))
    if len(cuts_by_level) < UNORDERED_LEVELS:
        return tuple(arrays)
    nodes = [
        _assign_rows_to_nodes(
            cuts_by_level, _build_split_bitmasks(bins, cuts_by_level), len(labels)
        )[0]
        for bins, labels, _ in blocks
    ]
    order = np.concatenate(nodes).argsort(kind="stable")
    return tuple(array.take(order, axis=-1, mode="clip") for array in arrays)


def _accumulate_region_sums(
    sums: np.ndarray, regions: Regions, numbers: Sequence[int], block: Block
) -> None:
    """Accumulate rows with integer labels into the packed ``sums``, indexed by tree, node, feature and bin."""
    (bins, labels, keys), (multipliers, weight_table) = block, _build_poisson_tables(
        numbers
    )
    bins_by_row = np.zeros((len(labels), len(bins) + len(bins) % 2), np.uint8)
    totals = labels + float(1 << SUM_BITS)
    bins_by_row[:, : len(bins)] = bins.T
    for rows, trees, nodes in regions.rows(bins):
        n_chunks = math.ceil(len(rows) / MAX_EXACT_ROWS)
        for chunk in range(n_chunks):
            chunk_rows = rows[
                len(rows) * chunk // n_chunks : len(rows) * (chunk + 1) // n_chunks
            ]
            chunk_bins, chunk_totals, chunk_keys = (
                array.take(chunk_rows, axis=0, mode="clip")
                for array in (bins_by_row, totals, keys)
            )
            sample_weights = [
                weight_table.take((chunk_keys * multiplier) >> 16, mode="clip")
                for multiplier in multipliers[trees]
            ]
            sums[trees, nodes] += drawn_sums(
                chunk_bins, chunk_totals, sample_weights, BINS
            )[:, : len(bins)]


def _build_block_histograms(
    grids: HistogramLayout,
    trees: Mapping[int, Tree],
    bootstrap: bool,
    earlier: Sequence[tuple[float, Tree]],
    task: int,
    blocks: Iterable[Block],
) -> Iterator[tuple[tuple[int, int], PackedHistograms]]:
    """Yield this task's histograms per tree: for the smaller child of each last-level node, or for a new tree's root.

    While it remains exact, each cell is one integer with the count in its high bits and the sum in its low bits.
    """
    sums = {tree_id: grids.empty(np.int64) for tree_id in trees}
    sampler = _make_bootstrap_sampler(trees)
    distinct_cuts = np.unique(
        _flatten_cuts([*trees.values(), *(tree for _, tree in earlier)])
    )
    is_packable = True
    count = 0
    abs_label_sum = 0.0
    flushed_histograms = {}
    for bins, labels, keys in blocks:
        labels = np.asarray(labels, float)
        split_masks = _build_split_bitmasks(bins, [distinct_cuts])
        words = grids.words(bins)
        if earlier:
            labels = 2 * (labels - _weighted_output(earlier, split_masks, len(labels)))
        count = count + len(labels)
        abs_label_sum = abs_label_sum + np.abs(labels).sum()
        if is_packable and not (
            _fits_packed_integer(count, abs_label_sum)
            and np.array_equal(labels, np.rint(labels))
        ):
            is_packable = False
            for tree_id in trees:
                flushed_histograms[tree_id], sums[tree_id] = _pack_histograms(
                    grids.histograms(sums[tree_id])
                ), grids.empty(complex)
        totals = (
            labels.astype(np.int64) + (1 << SUM_BITS)
            if is_packable
            else 1 + 1j * labels
        )
        for tree_id, tree in trees.items():
            parents, row_mask = _smaller_children(tree, split_masks, len(labels))
            rows, sample_weights = (
                sampler(tree_id, keys, row_mask)
                if bootstrap
                else (np.flatnonzero(row_mask), 1)
            )
            nodes, row_totals = (
                values.take(rows, mode="clip") for values in (parents, totals)
            )
            grids.add(sums[tree_id], words, rows, nodes, row_totals * sample_weights)
    while sums:
        tree_id, tables = sums.popitem()
        histograms = grids.histograms(tables).ravel()
        yield (tree_id, task), _pack_histograms(
            histograms
            if is_packable
            else histograms + _unpack_histograms(flushed_histograms.pop(tree_id))
        )


def _fits_packed_integer(count: int, abs_label_sum: float) -> bool:
    """Return whether the count and sum of ``count`` integer labels fit a packed int64 for any bootstrap weights."""
    return MAX_BOOTSTRAP_WEIGHT * abs_label_sum < 1 << (
        SUM_BITS - 1
    ) and MAX_BOOTSTRAP_WEIGHT * count + 1 < 1 << (63 - SUM_BITS)


def _as_complex(cells: np.ndarray) -> np.ndarray:
    """Unpack integers with a count in the high bits and a sum in the low bits into complex totals."""
    totals = np.empty(cells.shape, complex)
    counts = (cells + (1 << (SUM_BITS - 1))) >> SUM_BITS
    totals.real, totals.imag = counts, cells - (counts << SUM_BITS)
    return totals


def _flatten_cuts(trees: Iterable[Tree]) -> np.ndarray:
    return np.concatenate([[NO_CUT], *(level.cuts for tree in trees for level in tree)])


def _build_poisson_tables(numbers: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return per-tree hash multipliers, and Poisson(1) weights indexed by the high 16 bits of ``key * multiplier``."""
    multipliers = [
        np.random.default_rng([SEED, tree_id]).integers(2**32, dtype=np.uint32) | 1
        for tree_id in numbers
    ]
    cdf = np.cumsum(
        [1 / math.e / math.factorial(k) for k in range(MAX_BOOTSTRAP_WEIGHT)]
    )
    return np.array(multipliers), np.searchsorted(
        cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)


def _make_bootstrap_sampler(
    numbers: Collection[int],
) -> Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns the indices and weights of the selected rows in a tree's bootstrap sample."""
    multipliers, weight_table = _build_poisson_tables(numbers)
    multipliers = dict(zip(numbers, multipliers))
    min_sampled_hash = np.uint32(np.count_nonzero(weight_table == 0) << 16)

    def draw_sample(
        tree_id: int, keys: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys * multipliers[tree_id]
        rows = np.flatnonzero(row_mask & (hashes >= min_sampled_hash))
        return rows, weight_table.take(
            hashes.take(rows, mode="clip") >> 16, mode="clip"
        )

    return draw_sample


def _build_split_bitmasks(bins: np.ndarray, cuts: Iterable[np.ndarray]) -> np.ndarray:
    """Build a bitmask for each split, marking the rows that go to the right child."""
    split_masks = np.zeros(
        (len(bins) * BINS, math.ceil(bins.shape[1] / 64) * 8), np.uint8
    )
    for cut in np.unique(np.concatenate([[NO_CUT], *cuts])).tolist():
        split_masks[cut, : math.ceil(bins.shape[1] / 8)] = np.packbits(
            bins[cut // BINS] > cut % BINS
        )
    return split_masks.view(np.uint64)


def _assign_rows_to_nodes(
    cuts_by_level: Sequence[np.ndarray], split_masks: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows through the given splits, returning each row's node and each node's row bitmask."""
    dtype = np.uint8 if len(cuts_by_level) <= 8 else np.uint16
    nodes = np.zeros(size, dtype)
    node_masks = np.empty((1 << len(cuts_by_level), split_masks.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    for cuts in cuts_by_level:
        width = len(cuts)
        left = node_masks[:width]
        right = node_masks[width : 2 * width]
        split_masks.take(cuts, axis=0, out=right, mode="clip")
        right &= left
        left ^= right
        nodes += _union_bitmasks(right, size).view(np.uint8) * dtype(width)
    return nodes, node_masks


def _smaller_children(
    tree: Tree, split_masks: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's last-level node and whether it goes to the smaller child. An empty tree selects all rows."""
    nodes, node_masks = _assign_rows_to_nodes(
        [level.cuts for level in tree[:-1]], split_masks, size
    )
    if tree:
        cuts = tree[-1].cuts
        flip_masks = -tree[-1].left_is_smaller.astype(np.uint64)[:, None]
        chunks = [
            slice(start, start + CACHED_NODES)
            for start in range(0, len(cuts), CACHED_NODES)
        ]
        node_masks = [
            np.bitwise_or.reduce(
                (split_masks[cuts[chunk]] ^ flip_masks[chunk]) & node_masks[chunk]
            )
            for chunk in chunks
        ]
    return nodes, _union_bitmasks(node_masks, size)


def _union_bitmasks(masks: Sequence[np.ndarray], size: int) -> np.ndarray:
    return np.unpackbits(np.bitwise_or.reduce(masks).view(np.uint8), count=size).view(
        bool
    )


def _weighted_output(
    trees: Sequence[tuple[float, Tree]], split_masks: np.ndarray, size: int
) -> np.ndarray:
    predictions = np.zeros(size)
    for weight, tree in trees:
        nodes, _ = _assign_rows_to_nodes(
            [level.cuts for level in tree], split_masks, size
        )
        predictions += (weight * leaf_means(tree)).take(nodes, mode="clip")
    return predictions


def _to_residual_block(trees: Sequence[tuple[float, Tree]], block: Block) -> Block:
    """Replace a block's labels with residuals and drop its keys, which are only needed for bootstrap sampling."""
    bins, labels, keys = block
    split_masks = _build_split_bitmasks(
        bins, [_flatten_cuts(tree for _, tree in trees)]
    )
    return bins, labels - _weighted_output(trees, split_masks, len(labels)), keys[:0]


def _pack_histograms(histograms: np.ndarray) -> PackedHistograms:
    """Encode histograms as a bitmask of non-empty cells and their totals, in single precision when lossless."""
    non_empty = histograms.real > 0
    totals = histograms[non_empty]
    downcast = totals.astype(np.complex64)
    return np.packbits(non_empty), (
        downcast if np.array_equal(downcast, totals) else totals
    )


def _unpack_histograms(packed: PackedHistograms) -> np.ndarray:
    non_empty = np.unpackbits(packed[0]).view(bool)
    cells = np.zeros(len(non_empty), complex)
    cells[non_empty] = packed[1]
    return cells


def _grow_next_levels(
    trees: Mapping[int, Tree],
    depth: int,
    sums: Iterable[tuple[tuple[int, int], PackedHistograms]],
) -> Iterator[tuple[int, tuple[np.ndarray, ...], PackedHistograms | None]]:
    """Merge ``sums`` sorted by tree and task. Yield each tree's next level, with its histograms unless it is the last."""
    for tree_id, entries in groupby(sums, lambda entry: entry[0][0]):
        tree = trees[tree_id]
        smaller_child = 0
        parents = None
        for (_, task), packed in entries:
            if task == PARENT:
                parents = _unpack_histograms(packed)
            else:
                smaller_child += _unpack_histograms(packed)
        histograms = _derive_level_histograms(tree, smaller_child, parents)
        yield tree_id, tuple(_find_best_splits(histograms)), (
            _pack_histograms(histograms) if len(tree) + 1 < depth else None
        )


def _derive_level_histograms(
    tree: Tree, smaller_child: np.ndarray, parents: np.ndarray | None
) -> np.ndarray:
    """Build the next level's histograms, deriving each larger child by subtracting its sibling from the parent."""
    smaller_child = smaller_child.reshape(-1, BINS, 1 << max(len(tree) - 1, 0))
    if not tree:
        return smaller_child
    parents = parents.reshape(smaller_child.shape)
    left_is_smaller = tree[-1].left_is_smaller
    larger_child = np.where(
        parents.real > smaller_child.real, parents - smaller_child, 0
    )
    return np.dstack(
        [
            np.where(is_smaller, smaller_child, larger_child)
            for is_smaller in (left_is_smaller, ~left_is_smaller)
        ]
    )


def _find_best_splits(histograms: np.ndarray) -> TreeLevel:
    """Find the splits that minimize squared error, given histograms by feature, bin and node. Ties go to the first."""
    left = histograms.cumsum(axis=1)
    gains = np.concatenate(
        [_split_gains(cumulative, cumulative[-1] - cumulative) for cumulative in left]
    )
    nodes = np.arange(gains.shape[1])
    cuts = np.where(gains.max(axis=0) > 0, gains.argmax(axis=0), NO_CUT)
    left, node_totals = (
        left[cuts // BINS, cuts % BINS, nodes],
        left[cuts // BINS, -1, nodes],
    )
    return TreeLevel(
        cuts,
        gains[cuts, nodes] / np.maximum(node_totals.real, 1) ** 2,
        left,
        node_totals - left,
    )


def _split_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (mean_from_totals(left) - mean_from_totals(right)) ** 2 * (
        left.real * right.real
    )
