"""Test forests that share histogram computation across common tree nodes. All input data is synthetic."""

from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest

from rxtide.models import ensembles, histograms, trees
from rxtide.models.histograms import BINS, HistogramLayout, TreeLevel
from tests.test_large_trees import INPUTS, design, scores

SIZES = [32, 2, 32, 7, 1]


def make_blocks(num_blocks, sizes=SIZES, rows_per_block=10_000):
    rng, blocks = np.random.default_rng(1), []
    for _ in range(num_blocks):
        bins = np.array(
            [
                rng.integers(num_bins, size=rows_per_block, dtype=np.uint8)
                for num_bins in sizes
            ]
        )
        labels = (
            (bins[0] > 9) * 300.0
            - bins[-1] * 8.0
            + bins.sum(axis=0)
            + rng.integers(-99, 99, rows_per_block)
        )
        blocks.append(
            (bins, labels, rng.integers(2**32, size=rows_per_block, dtype=np.uint32))
        )
    return blocks


def group_by_tree(entries):
    histograms_by_tree = defaultdict(int)
    for (tree_id, _), packed in entries:
        histograms_by_tree[tree_id] += histograms._unpack_histograms(packed)
    return {tree_id: cells.tolist() for tree_id, cells in histograms_by_tree.items()}


def assert_same_sums_at_every_level(blocks, depth, sizes=SIZES, numbers=range(3, 8)):
    forest, parent_histograms = {tree_id: [] for tree_id in numbers}, []
    for level in range(depth):
        layout = HistogramLayout(sizes, 1 << max(level - 1, 0))
        level_histograms = list(
            histograms._build_forest_histograms(layout, forest, 0, blocks)
        )
        assert group_by_tree(level_histograms) == group_by_tree(
            histograms._build_block_histograms(layout, forest, True, (), 0, blocks)
        )
        next_levels = list(
            histograms._grow_next_levels(
                forest,
                depth,
                sorted(level_histograms + parent_histograms, key=itemgetter(0)),
            )
        )
        forest = {
            tree_id: [*forest[tree_id], TreeLevel(*splits)]
            for tree_id, splits, _ in next_levels
        }
        parent_histograms = [
            ((tree_id, histograms.PARENT), packed) for tree_id, _, packed in next_levels
        ]
    return level_histograms


@pytest.mark.parametrize("sizes", [SIZES, [32, 32], [3]])
def test_shared_regions_match_per_tree_bootstrap_histograms(monkeypatch, sizes):
    monkeypatch.setattr(histograms, "ROWS_PER_REGION", 0)
    monkeypatch.setattr(histograms, "JOINED_BINS", 20_000 * len(sizes))
    assert_same_sums_at_every_level(make_blocks(3, sizes), 10, sizes)


@pytest.mark.parametrize("late", [0.5, -1e12])
def test_blocks_after_fractional_or_out_of_range_label_are_still_aggregated(
    monkeypatch, late
):
    monkeypatch.setattr(histograms, "JOINED_BINS", 1)
    blocks = make_blocks(3)
    blocks[1][1][5] = late
    assert len(assert_same_sums_at_every_level(blocks, 3, numbers=[0, 1])) == 4


def test_sums_are_exact_for_single_cell_at_max_bootstrap_weight():
    (multiplier,), weights = histograms._build_poisson_tables([0])
    key = (2**32 - 1) * pow(int(multiplier), -1, 2**32) % 2**32
    num_rows = 3 * histograms.MAX_EXACT_ROWS
    block = (
        np.zeros((1, num_rows), np.uint8),
        np.full(num_rows, 300_001.0),
        np.full(num_rows, key, np.uint32),
    )
    actual = group_by_tree(
        histograms._build_forest_histograms(
            HistogramLayout([1], 1), {0: []}, 0, [block]
        )
    )
    assert (weights[-1], actual[0][0]) == (
        histograms.MAX_BOOTSTRAP_WEIGHT,
        histograms.MAX_BOOTSTRAP_WEIGHT * num_rows * (1 + 300_001j),
    )


def test_forest_on_large_input_avoids_per_tree_traversal(spark, monkeypatch):
    with histograms.binned(
        design(spark, 20_000, 1), INPUTS.numeric, 20_000, cores=1
    ) as table:
        with monkeypatch.context() as patch:
            patch.setattr(histograms, "_smaller_children", None)
            shared_region_forest = table.forest(5, 2)
        monkeypatch.setattr(histograms, "ROWS_PER_REGION", 10**9)
        np.testing.assert_equal(shared_region_forest, table.forest(5, 2))


def test_large_forest_computes_predictions_and_importances_without_disk_round_trip(
    spark, monkeypatch
):
    df = design(spark, 500, 1)
    with monkeypatch.context() as patch:
        patch.setattr(ensembles, "output_folder", None)
        model = trees.fit_forest(design(spark, 55_000, 1), INPUTS, trees=3, depth=3)
        predictions = scores(model, df)
        importances = model.importances()
    assert predictions == scores(model.pipeline, df)
    assert importances == pytest.approx(
        model.pipeline.stages[-1].featureImportances.toArray(), abs=1e-12
    )
