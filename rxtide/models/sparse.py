"""Conjugate gradient least squares for categorical features with too many levels for a dense Gram matrix.

The full matrix is never materialized. Numeric and low-cardinality features form a small dense block. The row for any
other level is its ``LevelSums``, which are sparse and kept in a table, as are those of an absorbed fixed effect.
Each matrix-vector product scans those tables once and never reads the sales. Starting from 0 on standardized features,
the solver converges to the same minimum-norm solution as the dense normal equations.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxtide.models.absorption import FixedEffectsFit, LevelSums
from rxtide.models.base import Inputs
from rxtide.models.moments import (
    COLLINEARITY_TOLERANCE,
    ConvergenceError,
    indicator_offsets,
    moments_of,
)
from rxtide.operators.joins import FIELD_BYTES
from rxtide.session import MAX_BROADCAST_BYTES, MAX_EQUATIONS, run_concurrently

MAX_STEPS = 2000
# Convergence threshold on the norm of the correlations between the standardized features and the residuals.
TOLERANCE = 1e-10
ABSORBED = -1

MatVec = Callable[[np.ndarray], np.ndarray]


def fit_sparse(
    design: DataFrame, inputs: Inputs, absorbed: LevelSums | None = None
) -> FixedEffectsFit:
    """Fit the same model as ``absorb_fixed_effects``, or ordinary least squares if ``absorbed`` is None."""
    spark, (*offsets, label_index) = design.sparkSession, indicator_offsets(inputs)
    offset_by_col = dict(zip(inputs.categorical, offsets))
    dense_categories = _select_smallest_categories(
        inputs.categorical, MAX_EQUATIONS.of(spark)
    )
    sparse_tasks = [
        partial(LevelSums.of, design, inputs, col)
        for col in inputs.categorical
        if col not in dense_categories
    ]
    dense, *level_sums = run_concurrently(
        spark,
        [
            partial(moments_of, design, Inputs(inputs.numeric, dense_categories)),
            *sparse_tasks,
        ],
    )

    dense_mask = np.ones(label_index + 1, bool)
    for sums in level_sums:
        dense_mask[offset_by_col[sums.code] :][: inputs.categorical[sums.code]] = False
    level_dfs = [
        sums.table.select(
            F.col(sums.code) + offset_by_col[sums.code], "size", "entries"
        )
        for sums in level_sums
    ]
    levels_df = reduce(DataFrame.union, level_dfs).toDF("slot", "size", "entries")

    indices, counts = (
        column.to_numpy()
        for column in levels_df.select("slot", "size").toArrow().columns
    )
    totals, scales = np.zeros((2, len(dense_mask)))
    totals[dense_mask], totals[indices], sum_squares = (
        dense.products[0],
        counts,
        counts * (1 - counts / max(dense.count, 1)),
    )
    scales[dense_mask], scales[indices] = [0, *dense.scales[:-1], 0], (
        sum_squares > 0
    ) / np.sqrt(sum_squares + (sum_squares == 0))

    if absorbed is not None:
        levels_df = levels_df.union(
            absorbed.table.select(F.lit(ABSORBED), "size", "entries")
        )
    level_matvec = _make_level_matvec(levels_df, dense_mask)

    def gram_matvec(vector: np.ndarray) -> np.ndarray:
        product = level_matvec(vector)
        product[dense_mask] += dense.products @ vector[dense_mask]
        return product

    intercept_basis = np.eye(1, len(dense_mask))[0]
    label_basis = np.eye(1, len(dense_mask), label_index)[0]
    # As in ``absorb_fixed_effects``, rows with no absorbed level, if any, determine the intercept.
    unabsorbed_sums = gram_matvec(intercept_basis)
    has_unabsorbed = round(unabsorbed_sums[0]) > 0

    def scatter_matvec(vector: np.ndarray) -> np.ndarray:
        product = gram_matvec(vector)
        return (
            product - unabsorbed_sums * product[0] / unabsorbed_sums[0]
            if has_unabsorbed
            else product
        ) * scales

    weights = np.zeros_like(scales)
    if label_scale := dense.scales[-1]:
        rhs = scatter_matvec(label_basis) * label_scale
        weights = (
            conjugate_gradients(lambda vector: scatter_matvec(vector * scales), rhs)
            * scales
            / label_scale
        )
    sums = unabsorbed_sums if has_unabsorbed else totals
    intercept = float(sums @ (label_basis - weights) / max(sums[0], 1))
    residual_coefs = label_basis - weights - intercept * intercept_basis
    return FixedEffectsFit(
        intercept, weights[1:-1], float(residual_coefs @ gram_matvec(residual_coefs))
    )


def conjugate_gradients(matvec: MatVec, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of ``matvec(x) = rhs`` for a symmetric positive semi-definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(MAX_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= TOLERANCE**2:
            return solution
        product = matvec(direction)
        # Stop if only collinear directions remain: the residual is rounding error, and another step would amplify it.
        if direction @ product <= COLLINEARITY_TOLERANCE * (direction @ direction):
            return solution
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual / residual_norm_sq)
    raise ConvergenceError(f"The weights were still moving after {MAX_STEPS} steps.")


def _select_smallest_categories(
    sizes: Mapping[str, int], max_levels: int
) -> dict[str, int]:
    """Select the lowest-cardinality features that fit within ``max_levels`` total levels, preserving input order."""
    sorted_cols = sorted(sizes, key=sizes.get)
    selected = {
        col
        for col, total in zip(sorted_cols, accumulate(map(sizes.get, sorted_cols)))
        if total <= max_levels
    }
    return {col: size for col, size in sizes.items() if col in selected}


def _make_level_matvec(levels_df: DataFrame, dense_mask: np.ndarray) -> MatVec:
    """Build the matvec for the levels' contribution to the Gram matrix. ``levels_df`` is collected only if small."""
    width, absorbed_index = len(dense_mask), ABSORBED

    def batch_matvec(batch: pa.RecordBatch, vector: np.ndarray) -> np.ndarray:
        row_indices = batch["slot"].to_numpy()
        counts = batch["size"].to_numpy()
        entries = batch["entries"]
        col_indices, values = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        parents = entries.value_parent_indices().to_numpy()
        is_absorbed = row_indices == absorbed_index
        dots = np.bincount(parents, values * vector[col_indices], len(row_indices))
        # By symmetry, a level's row is also its column in the dense rows. Absorbed levels subtract their mean instead.
        factors = np.where(
            is_absorbed[parents],
            (-dots / counts)[parents],
            vector[row_indices][parents] * dense_mask[col_indices],
        )
        return np.bincount(col_indices, values * factors, width) + np.bincount(
            row_indices[~is_absorbed], dots[~is_absorbed], width
        )

    n_entries = levels_df.agg(F.sum(F.size("entries"))).first()[0] or 0
    if n_entries * FIELD_BYTES <= MAX_BROADCAST_BYTES.of(levels_df.sparkSession):
        batches = levels_df.toArrow().combine_chunks().to_batches()
        return lambda vector: sum(
            (batch_matvec(batch, vector) for batch in batches), np.zeros(width)
        )

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            product = sum(
                (batch_matvec(batch, vector) for batch in batches), np.zeros(width)
            )
            yield pa.record_batch(
                {"slot": np.flatnonzero(product), "sum": product[product != 0]}
            )

        sums_df = (
            levels_df.mapInArrow(sum_partition, "slot bigint, sum double")
            .groupBy("slot")
            .sum("sum")
        )
        return np.bincount(
            *(column.to_numpy() for column in sums_df.toArrow().columns), width
        ).astype(float)

    return distributed_matvec
